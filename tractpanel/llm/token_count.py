"""Count the word pieces of texts without building the pieces.

The vocabulary becomes a trie with failure links. Each link knows how many
pieces are complete when the match falls back along it, so greedy
longest-match-first counting reads every character once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tractpanel.llm.columns import text_function

#: Stands before every word, as in the vocabularies of SentencePiece models.
WORD_START = "▁"
COUNTS = "struct<n_words: bigint, n_tokens: bigint, n_unknown: bigint>"


def read_pieces(model_path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


class PieceCounter:
    """The trie. Node 0 is the root; ``fall`` and ``popped`` are a node's failure link and its number of pieces."""

    def __init__(self, pieces: Iterable[str], cached_words: int = 200_000) -> None:
        self.next: list[dict[str, int]] = [{}]
        ends = [False]
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][c]
            ends[node] = node > 0
        self.fall: list[int] = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [(0, c, node) for c, node in self.next[0].items()]
        while level:
            for parent, c, node in level:
                if ends[node]:
                    self.fall[node], self.popped[node] = 0, 1
                    continue
                back, popped = self.fall[parent], self.popped[parent]
                while back >= 0 and c not in self.next[back]:
                    popped += self.popped[back]
                    back = self.fall[back]
                if back >= 0:
                    self.fall[node], self.popped[node] = self.next[back][c], popped
            level = [(node, c, child) for _, _, node in level for c, child in self.next[node].items()]
        self.cached_words = cached_words
        self.cache: dict[str, int] = {}

    def pieces_in(self, word: str) -> int:
        """Pieces of one word with its start mark; 0 if the vocabulary cannot spell it."""
        node = n = 0
        for c in WORD_START + word:
            while c not in self.next[node]:
                n += self.popped[node]
                node = self.fall[node]
                if node < 0:
                    return 0
            node = self.next[node][c]
        while node:
            n += self.popped[node]
            node = self.fall[node]
            if node < 0:
                return 0
        return n

    def count(self, text: str | None) -> tuple[int, int, int]:
        """Words, tokens and unknown words of a text. An unknown word is one token."""
        words = text.split() if text else []
        tokens = unknown = 0
        for word in words:
            n = self.cache.get(word)
            if n is None:
                n = self.pieces_in(word)
                if len(word) <= 64:
                    if len(self.cache) >= self.cached_words:
                        self.cache.clear()
                    self.cache[word] = n
            if n:
                tokens += n
            else:
                unknown += 1
        return len(words), tokens + unknown, unknown


def count_tokens(docs: DataFrame, pieces: list[str], out: str = "tokens", text: str = "text") -> DataFrame:
    """``docs`` with a column ``out``: words, tokens and unknown words of the text.

    Words are split at white space. ``pieces`` is the vocabulary, whose size
    does not depend on the data. A null or empty text has zero of each.
    ``out`` replaces a column of that name; other columns stay.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))
    return docs.withColumn(out, text_function(lambda value: counter.value.count(value), COUNTS)(text))
