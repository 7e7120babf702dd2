"""Find credentials in text: fixed patterns, and random-looking strings by two Markov models.

The fixed patterns cover assignments such as ``password = "..."``, cloud
access keys and long hexadecimal digests. All other tokens are judged by
the log-likelihood ratio of two first-order character models, one of random
strings and one of ordinary words and identifiers. Both models are counted
from labelled samples.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import text_function

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{2,}")
#: A word, a number, or one with the other behind it, as in ``sha256`` or ``10km``.
PART = r"(?:[^\W\d_]+\d*|\d+[^\W\d_]*)"
#: Ordinary tokens: such parts, also several joined as in ``well-known``, ``src/main`` or ``2021-03-04``.
ORDINARY = re.compile(rf"(?<![A-Za-z0-9+/_=-]){PART}(?:[+/_=-]+{PART})*(?![A-Za-z0-9+/_=-])")
KINDS = ("assign", "access", "hex", "random")

#: Characters that the models tell apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"

#: Part of each model's transitions that is spread evenly.
UNSEEN = 0.01

SPANS = "array<struct<kind: string, start: bigint, stop: bigint>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns; offsets count code points, the end is exclusive."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class RandomnessModel:
    """Log-likelihood ratio of a random string against an ordinary word, per character transition.

    ``counts`` holds (is_random, two characters, occurrences). Every
    transition starts with one occurrence in both models, so a model without
    samples is uniform. A share of ``UNSEEN`` always stays uniform, so that no
    single new transition decides on a token. Transitions from or to a
    joining character say nothing: a compound counts by its words.
    """

    def __init__(self, counts: Iterable[tuple[bool, str, int]]) -> None:
        size = len(ALPHABET) + 1
        tables = [[[1.0] * size for _ in range(size)] for _ in range(2)]
        for is_random, pair, n in counts:
            a, b = (ALPHABET.find(c) for c in pair)
            tables[bool(is_random)][a][b] += n
        totals = [[sum(row) for row in table] for table in tables]

        def chance(is_random: int, a: int, b: int) -> float:
            return UNSEEN / size + (1 - UNSEEN) * tables[is_random][a][b] / totals[is_random][a]

        self.ratio = {
            ALPHABET[a] + ALPHABET[b]: math.log(chance(1, a, b) / chance(0, a, b))
            for a in range(size - 1)
            for b in range(size - 1)
            if ALPHABET[a].isalnum() and ALPHABET[b].isalnum()
        }

    def score(self, token: str) -> float:
        """The ratio of a whole token; one in capitals, such as a constant's name, is read in small letters."""
        token = token.lower() if token.isupper() else token
        return sum(self.ratio.get(token[i : i + 2], 0.0) for i in range(len(token) - 1))


@lru_cache(maxsize=100_000)
def word_score(model: RandomnessModel, word: str) -> float:
    """The score of a short token, remembered because most of them are words that come again."""
    return model.score(word)


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Samples (``sample``, ``is_random``) from all documents.

    What the fixed patterns find is random; words, numbers and what is joined
    from them outside those finds are ordinary.
    """

    def samples(value: str | None) -> tuple[str, str]:
        """Random and ordinary samples, each joined by spaces: thousands of small values would take far more memory."""
        if not value:
            return "", ""
        secrets, rest, at = [], [], 0
        for kind, start, stop in pattern_spans(value):
            secret = value[start:stop]
            secrets.append(ASSIGN.match(secret)[2] if kind == "assign" else secret)
            rest.append(value[at:start])
            at = max(at, stop)
        rest.append(value[at:])
        return " ".join(secrets), " ".join(w for part in rest for w in ORDINARY.findall(part))

    pick = text_function(samples, "struct<secrets: string, words: string>")
    found = docs.select(pick(text).alias("s"))
    labelled = F.array(F.struct(F.col("s.secrets").alias("all"), F.lit(True).alias("is_random")), F.struct(F.col("s.words").alias("all"), F.lit(False).alias("is_random")))
    return found.select(F.inline(labelled)).select(F.explode(F.split("all", " ")).alias("sample"), "is_random").where("sample <> ''")


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Count the character transitions of labelled samples; at most two tables of the alphabet squared come back.

    Equal samples are counted first, as most words come again.
    """
    known = "[^" + re.escape(ALPHABET).replace("/", "\\/") + "]"
    pairs = (
        samples.where(F.col("is_random").isNotNull())
        .groupBy("is_random", "sample")
        .count()
        .select("is_random", "count", F.regexp_replace("sample", known, " ").alias("s"))
        .where(F.length("s") > 1)
        .select("is_random", "count", "s", F.explode(F.sequence(F.lit(1), F.length("s") - 1)).alias("at"))
        .groupBy("is_random", F.col("s").substr(F.col("at"), F.lit(2)).alias("pair"))
        .agg(F.sum("count"))
    )
    return RandomnessModel([tuple(r) for r in pairs.collect()])


def all_spans(text: str | None, model: RandomnessModel, least: float) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns and, outside them, of tokens that the model takes for random."""
    if not text:
        return []
    found = pattern_spans(text)
    more, known, reach = [], iter(found), 0
    _, begin, end = next(known, ("", len(text), 0))
    for m in TOKEN.finditer(text):
        start, stop = m.span()
        while begin < stop:  # both are sorted, so each known span is passed once
            reach = max(reach, end)
            _, begin, end = next(known, ("", len(text), 0))
        if reach <= start and (word_score(model, m[0]) if stop - start <= 24 else model.score(m[0])) >= least:
            more.append(("random", start, stop))
    return sorted(found + more, key=lambda s: (s[1], KINDS.index(s[0]))) if more else found


def find_secrets(docs: DataFrame, model: RandomnessModel, out: str = "secrets", text: str = "text", least: float = 12.0) -> DataFrame:
    """``docs`` with a column ``out``: the spans (kind, start, stop) of all secrets, by start.

    A token outside the fixed patterns is a secret of kind ``random`` if its
    log-likelihood ratio is ``least`` or more, whatever its length. A
    null or empty text has none. ``out`` replaces a column of that name;
    other columns stay.
    """
    models = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(out, text_function(lambda value: all_spans(value, models.value, least), SPANS)(text))


def redact_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text", least: float = 12.0, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret of the text; overlapping spans become one mark."""
    models = docs.sparkSession.sparkContext.broadcast(model)

    def cut(value: str | None) -> str | None:
        out, at = [], 0
        for _, start, stop in all_spans(value, models.value, least):
            if start >= at:
                out += [value[at:start], mark]
            at = max(at, stop)
        return "".join([*out, value[at:]]) if out else value

    return docs.withColumn(text, text_function(cut, "string")(text))


def spans_text(secrets: str, *kinds: str):
    """Spans as ``kind:start:end``, comma-joined; of the given kinds, or of all."""
    spans = F.filter(secrets, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(secrets)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
