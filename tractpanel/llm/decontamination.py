"""Find benchmark passages in documents with a Wu-Manber search over words.

Every window of ten consecutive benchmark words is a search string. A table
of word pairs tells how far the search may jump when a pair ends no string,
so most words of a clean document are never looked at. A pair that does end
a string selects a bucket of strings, which are compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import free_name, text_function

#: Bytes to words: A-Z become a-z; digits, a-z and all bytes of non-ASCII characters stay; the rest separates.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FOUND = "struct<n_words: bigint, hits: array<struct<start: bigint, stop: bigint>>, items: array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class PhraseSearch:
    """Shift tables and buckets for the word windows of some items, one pair of them per window length."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = 10) -> None:
        self.items: list[tuple[str | None, list[bytes]]] = []
        self.shifts: dict[int, dict] = {}
        self.buckets: dict[int, dict] = {}
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            self.items.append((item, words))
            size = min(window, len(words))
            shifts, buckets = self.shifts.setdefault(size, {}), self.buckets.setdefault(size, {})
            block = min(2, size)
            for start in range(len(words) - size + 1):
                for end in range(block, size + 1):
                    key = tuple(words[start + end - block : start + end])
                    shifts[key] = min(shifts.get(key, size), size - end)
                last = tuple(words[start + size - block : start + size])
                bucket = buckets.setdefault(last, {}).setdefault(words[start], [])
                bucket.append((len(self.items) - 1, start))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word spans covered by occurrences, and the ids of the items that occur."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for size, shifts in self.shifts.items():
            buckets, block = self.buckets[size], min(2, size)
            jump = size - block + 1
            end = size
            while end <= len(words):
                last = tuple(words[end - block : end])
                step = shifts.get(last, jump)
                if step:
                    end += step
                    continue
                start = end - size
                hit = False
                for item, at in buckets[last].get(words[start], ()):
                    name, text = self.items[item]
                    if (not hit or name not in found) and words[start:end] == text[at : at + size]:
                        hit = True
                        if name is not None:
                            found.add(name)
                if hit:
                    spans.append((start, end))
                end += 1
        return merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans with overlapping or touching ones joined, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    out: str = "passages",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """``docs`` with a column ``out``: word count, hit word spans, and the ids of items found in the text.

    An item with fewer words than ``window`` is searched for as a whole.
    Items reach the executors in blocks of about ``block_bytes`` of text. A
    benchmark larger than one block takes one pass over the documents per
    block, with a checkpoint between passes.

    A null or wordless text has no hits. A null or wordless item is never
    found. An item without an id marks words as hit but is not listed.
    Repeated items count once per id. Existing columns stay as they are;
    ``out`` replaces a column of that name.
    """
    listed = items.select(F.col(item_id).cast("string"), F.col(item_text)).where(F.col(item_text).isNotNull())
    total = listed.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    sc = docs.sparkSession.sparkContext
    result, so_far = docs, free_name(docs, "passages_so_far")
    for block in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block).distinct().collect()
        tables = sc.broadcast(PhraseSearch([tuple(r) for r in rows], window))

        def search(value: str | None, before=None, tables=tables):
            words = words_of(value)
            spans, found = tables.value.find(words)
            if before:
                spans = merged(spans + [tuple(s) for s in before["hits"]])
                found |= set(before["items"])
            return len(words), spans, sorted(found)

        if block == 0:
            result = result.withColumn(so_far, text_function(search, FOUND)(text))
        else:
            result = result.checkpoint().withColumn(so_far, text_function(search, FOUND)(text, so_far))
    return result.withColumn(out, F.col(so_far)).drop(so_far) if so_far != out else result


def hit_words(passages: str = "passages"):
    """Number of document words inside any found passage."""
    return F.aggregate(f"{passages}.hits", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
