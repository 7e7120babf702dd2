"""Score text quality by compression with two dictionaries.

One dictionary is built from texts labelled good, one from texts labelled
bad. A text that compresses better with the good dictionary resembles the
good texts. The difference in compressed size per byte of text is turned
into a probability by a logistic curve, fitted on labelled texts that the
dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import spread, text_function

PIECE = 1000


def pieces_of(text: str | None) -> list[bytes]:
    """The UTF-8 text cut into pieces, which are compressed one by one so that the dictionary matters throughout."""
    data = text.encode() if text else b""
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


class CompressionModel:
    """Two dictionaries and the logistic curve over the normalised size difference."""

    def __init__(self, bad: bytes, good: bytes, slope: float = 1.0, intercept: float = 0.0) -> None:
        self.bad, self.good, self.slope, self.intercept = bad, good, slope, intercept

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list:
        import zstandard

        def of(samples: bytes):
            return zstandard.ZstdCompressor(
                level=1,
                dict_data=zstandard.ZstdCompressionDict(samples),
                write_content_size=False,
                write_dict_id=False,
                write_checksum=False,
            )

        return [of(self.bad), of(self.good)]

    def difference(self, text: str | None) -> float:
        """How many bytes more the bad dictionary needs, per byte of text; 0 for a null or empty text."""
        pieces = pieces_of(text)
        if not pieces:
            return 0.0
        bad, good = (sum(len(c.compress(p)) for p in pieces) for c in self.compressors)
        return (bad - good) / sum(map(len, pieces))

    def score(self, text: str | None) -> float:
        z = self.slope * self.difference(text) + self.intercept
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, z))))


def fit_curve(points: Iterable[tuple[float, int]], steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through (value, 0 or 1), by Newton's method with a weak prior."""
    points = list(points)
    scale = max((abs(x) for x, _ in points), default=1.0) or 1.0
    a = b = 0.0
    for _ in range(steps):
        ga, gb, haa, hab, hbb = 1e-3 * a, 1e-3 * b, 1e-3, 0.0, 1e-3
        for x, y in points:
            x /= scale
            p = 1 / (1 + math.exp(-max(-50.0, min(50.0, a * x + b))))
            w = p * (1 - p)
            ga, gb = ga + (p - y) * x, gb + (p - y)
            haa, hab, hbb = haa + w * x * x, hab + w * x, hbb + w
        det = haa * hbb - hab * hab
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        step = min(1.0, 5 / max(abs(da), abs(db), 1e-9))
        a, b = a - step * da, b - step * db
    return a / scale, b


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality", rows: int = 6_000) -> DataFrame:
    """``text`` and ``quality`` of about ``rows`` labelled documents for each label, chosen by a hash of their ids.

    The ids are chosen from the labels alone. As they are few at any size of
    the corpus, they go to the documents, whose texts are not shuffled.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("quality")).where(F.col("quality").isin(0, 1))
    counts = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    share = F.when(F.col("quality") == 1, rows / counts.get(1, 1)).otherwise(rows / counts.get(0, 1))
    chosen = known.where(spread("id") < share)
    return docs.join(F.broadcast(chosen), docs[doc_id] == chosen["id"]).select("text", "quality")


def dictionary_of(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves if they are too few to train one."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:].ljust(8)


def fit_quality(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    pieces: int = 8_000,
    curve_rows: int = 2_000,
    dictionary_bytes: int = 32 << 10,
) -> CompressionModel:
    """Fit on labelled texts (1 good, 0 bad), which are stored once; pass a sample of a large corpus.

    Two thirds of the texts give the dictionaries, about ``pieces`` pieces of
    1,000 bytes for each label; about ``curve_rows`` others give the curve.
    All are chosen by a hash. Rows with a null label, and null or empty
    texts, are left out. Without any text the model scores 0.5.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(label).cast("int").alias("y"))
    rows = rows.where(F.col("y").isin(0, 1) & (F.length("t") > 0)).withColumn("at", spread("t", "y")).checkpoint()
    cut = text_function(pieces_of, "array<binary>")
    parts = rows.where(F.col("at") < 2 / 3).select("y", F.posexplode(cut("t")).alias("n", "p")).checkpoint()
    counts = {r[0]: r[1] for r in parts.groupBy("y").count().collect()}
    samples = []
    for y in (0, 1):
        chosen = parts.where((F.col("y") == y) & (spread("p", "n") < pieces / counts.get(y, 1)))
        samples.append(sorted(bytes(r[0]) for r in chosen.select("p").collect()))
    bad, good = (dictionary_of(s, dictionary_bytes) for s in samples)
    model = CompressionModel(bad, good)
    models = labelled.sparkSession.sparkContext.broadcast(model)
    rest = rows.where(F.col("at") >= 2 / 3)
    share = min(1.0, curve_rows / max(1, rest.count()))
    difference = text_function(lambda value: models.value.difference(value), "double")
    points = rest.where(spread("y", "t", "at") < share).select(difference("t"), "y").collect()
    return CompressionModel(bad, good, *fit_curve(sorted(tuple(p) for p in points)))


def score_quality(docs: DataFrame, model: CompressionModel, out: str = "quality_score", text: str = "text") -> DataFrame:
    """``docs`` with a column ``out``: the probability from 0 to 1 that the whole text is good.

    A null or empty text gets the score of a text that neither dictionary
    suits better. ``out`` replaces a column of that name; other columns stay.
    """
    models = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(out, text_function(lambda value: models.value.score(value), "double")(text))
