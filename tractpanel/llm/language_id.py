"""Identify the language of a text: first its family, then the language within the family.

Texts are described by the frequencies of hashed letter trigrams. One linear
support vector machine per family finds the family, against all others. Each
pair of languages in a family has a machine of its own, and the pairs vote.

The machines always name a language. Whether a text is in that language at
all shows in how common its trigrams are among the labelled texts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import prepare_workers, text_function
from tractpanel.sources.local import local_frame

#: Language families by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no nb nn sv".split(),
    "romance": "ca es fr gl it pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr uz".split(),
    "indic": "bn gu hi mr ne pa ur".split(),
    "semitic": "ar he mt".split(),
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}
UNKNOWN = "und"
SIZE = 4096
GUESS = "struct<lang: string, score: double>"
#: Lengths in characters for which labelled texts set a limit of their own.
LENGTHS = (4, 16, 64, 256, 1024)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed trigram frequencies, other characters counting as spaces; None without a letter."""
    if not text:
        return None
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    known = letters()[codes]
    if not known.any():
        return None
    codes = np.where(known, codes, np.uint32(32))
    codes = codes[np.r_[True, known[1:] | known[:-1]]]  # one space between words
    codes = np.concatenate([codes, np.array([32, 32], np.uint32)])
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    counts = np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=SIZE)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, classes weighted alike).

    The last weight is the intercept. Accelerated gradient descent; the rows
    of ``x`` are unit vectors, which bounds the curvature.
    """
    x = np.c_[x, np.ones(len(x), np.float32)]
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (4 + penalty)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (x.T @ (share * sign * short)))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


def fit_machines(langs: np.ndarray, x: np.ndarray) -> Iterator[tuple[str, str | None, np.ndarray]]:
    """The machines that these vectors can teach: (family, None, weights), then (language, language, weights) within a family."""
    family = np.array([FAMILY_OF.get(lang, lang) for lang in langs])
    for name in np.unique(family):
        if (family != name).any():
            yield str(name), None, fit_svm(x, family == name)
        for one, other in itertools.combinations(np.unique(langs[family == name]), 2):
            own = (langs == one) | (langs == other)
            yield str(one), str(other), fit_svm(x[own], langs[own] == one)


class LanguageModel:
    """The fitted machines: one per family, and one per pair of languages within a family.

    ``trigrams`` has the sum of each language's vectors.
    """

    def __init__(self, trigrams: dict[str, np.ndarray], machines: dict[tuple[str, str | None], np.ndarray]) -> None:
        self.trigrams = trigrams
        self.members: dict[str, list[str]] = {}
        for lang in sorted(trigrams):
            self.members.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
        self.family = {one: w for (one, other), w in machines.items() if other is None}
        self.pairs = {pair: w for pair, w in machines.items() if pair[1] is not None}

    def guess(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1, the certainty of the least certain decision."""
        x = trigrams(text)
        if x is None or not self.members:
            return UNKNOWN, 0.0
        x = np.append(x, np.float32(1))
        chosen, margins = next(iter(self.members)), []
        if self.family:
            by = {f: float(w @ x) for f, w in self.family.items()}
            chosen, second = sorted(by, key=by.get, reverse=True)[:2]
            margins.append((by[chosen] - by[second]) / 2)
        votes = dict.fromkeys(self.members[chosen], 0)
        won = dict.fromkeys(votes, np.inf)
        for a, b in itertools.combinations(votes, 2):
            m = float(self.pairs[a, b] @ x)
            winner = a if m > 0 else b
            votes[winner] += 1
            won[winner] = min(won[winner], abs(m))
        lang = max(votes, key=lambda k: (votes[k], won[k]))
        margins.append(won[lang])
        return lang, float(1 / (1 + np.exp(-4 * min(min(margins), 50.0))))

    def likeness(self, text: str, lang: str, own: np.ndarray | float = 0.0) -> float:
        """Mean log frequency of the text's trigrams among the labelled texts of ``lang``; 0 if all were equally common.

        Characters that are neither letters nor spaces count as unseen
        trigrams. ``own`` is a labelled text's vector, to be left out.
        """
        x = trigrams(text)
        common = np.maximum(self.trigrams[lang] - own, 0) + 1e-3
        common = np.log(common / common.mean())
        codes = np.frombuffer("".join(text.split()).encode("utf-32-le"), np.uint32)
        share = letters()[codes].mean() if x is not None else 0.0
        return float(share * (x @ common / x.sum()) + (1 - share) * common.min()) if share else float(common.min())


def dealt_rows(labelled: DataFrame, lang: str, text: str, block_rows: int) -> DataFrame:
    """All labelled rows (``lang``, ``text``), dealt over blocks (``block``) of about ``block_rows`` to twice as many.

    A language with few texts is dealt over the first blocks only, so that
    each language meets every other one in a block.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    blocks = math.ceil(sum(counts.values()) / block_rows)
    least = max(1, block_rows // max(1, len(counts)))
    dealt = local_frame(labelled.sparkSession, [(k, min(blocks, math.ceil(n / least))) for k, n in counts.items()], "lang string, blocks int")
    rows = rows.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(*labelled.columns).alias("hash"))
    return rows.join(F.broadcast(dealt), "lang").select("lang", "text", F.pmod("hash", "blocks").alias("block"))


def fit_language_model(labelled: DataFrame, lang: str = "lang", text: str = "text", block_rows: int = 2_000) -> LanguageModel:
    """Fit on all labelled texts.

    The texts are dealt over blocks of about ``block_rows`` by a hash of all
    columns. Machines are fitted to each block, and their mean is the model.
    Rows with a null language, or a text without letters, are left out.
    """
    prepare_workers()

    def fit(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["lang", "text"])
        known = [(name, v) for name, value in zip(block["lang"], block["text"]) if (v := trigrams(value)) is not None]
        langs, x = np.array([name for name, _ in known]), np.array([v for _, v in known], np.float32)
        sums = [(str(name), None, True, x[langs == name].sum(axis=0)) for name in np.unique(langs)]
        machines = [(one, other, False, w) for one, other, w in fit_machines(langs, x)]
        return pd.DataFrame([*sums, *machines], columns=["one", "other", "is_sum", "w"])

    fitted = dealt_rows(labelled, lang, text, block_rows).groupBy("block").applyInPandas(fit, "one string, other string, is_sum boolean, w array<float>")
    key = ["one", "other", "is_sum"]
    merged = fitted.select(*key, F.posexplode("w").alias("at", "w")).groupBy(*key, "at").agg(F.when(F.col("is_sum"), F.sum("w")).otherwise(F.avg("w")).alias("w"))
    found = merged.groupBy(*key).agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "w"))), lambda v: v["w"]).alias("w")).collect()
    vectors = {(r["one"], r["other"], r["is_sum"]): np.array(r["w"], np.float32) for r in found}
    return LanguageModel({k[0]: w for k, w in vectors.items() if k[2]}, {k[:2]: w for k, w in vectors.items() if not k[2]})


def fit_limits(
    labelled: DataFrame, model: LanguageModel, lang: str = "lang", text: str = "text", lost: float = 0.005, fewest: int = 20
) -> dict[tuple[str, int], float]:
    """The least likeness of a text in a language, by language and length (:data:`LENGTHS`).

    ``labelled`` is what ``model`` was fitted with. Each labelled text is cut
    to every length and compared with the others; a share ``lost`` of them
    lies below the limit, to within 0.0001. Where fewer than ``fewest`` texts
    are long enough, there is no limit.
    """
    models = labelled.sparkSession.sparkContext.broadcast(model)

    def by_length(value: str | None, name: str | None) -> list[float] | None:
        own = trigrams(value)
        if own is None or name not in models.value.trigrams:
            return None
        return [models.value.likeness(value[:n], name, own) for n in LENGTHS if n <= len(value)]

    likeness = text_function(by_length, "array<double>")(text, lang)
    limits = (
        labelled.select(F.col(lang).alias("lang"), F.posexplode(likeness).alias("place", "likeness"))
        .groupBy("lang", "place")
        .agg(F.percentile_approx("likeness", lost, 10_000).alias("limit"), F.count("*").alias("texts"))
    )
    return {(r["lang"], LENGTHS[r["place"]]): r["limit"] for r in limits.where(F.col("texts") >= fewest).collect()}


def identify_language(docs: DataFrame, model: LanguageModel, out: str = "language", text: str = "text") -> DataFrame:
    """``docs`` with a column ``out``: the language of the whole text and a score.

    A null text, or one without a letter, is ``und`` with score 0. ``out``
    replaces a column of that name; other columns stay.
    """
    models = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(out, text_function(lambda value: models.value.guess(value), GUESS)(text))


def keep_identified(docs: DataFrame, model: LanguageModel, limits: dict[tuple[str, int], float], text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the model, by the ``limits`` of :func:`fit_limits`.

    A text without a letter goes. One shorter than the least length, or in a
    language without limits, stays.
    """
    models = docs.sparkSession.sparkContext.broadcast((model, limits))

    def known(value: str | None) -> bool:
        model, limits = models.value
        lang, _ = model.guess(value)
        if lang == UNKNOWN:
            return False
        reached = [limits[lang, n] for n in LENGTHS if n <= len(value) and (lang, n) in limits]
        return not reached or model.likeness(value, lang) >= reached[-1]

    return docs.where(text_function(known, "boolean")(text))
