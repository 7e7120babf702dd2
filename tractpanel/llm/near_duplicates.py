"""Group near-duplicate texts with DartMinHash signatures.

Every shingle of a text owns a region as wide as its weight, into which a
hash function throws darts. Each dart has a time and one of the signature's
coordinates, and each coordinate keeps its earliest dart. Two texts agree in
a coordinate with the probability of their weighted Jaccard similarity.

Texts that agree in a whole band of coordinates form a group. Nobody compares
a group with itself: its members are compared with a few pivots, above all with
the text that shares most groups with others, from which copies are mostly
made. Groups that still fall into parts get new, longer bands and new pivots.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractpanel.llm.columns import stored_table, text_function
from tractpanel.llm.decontamination import words_of
from tractpanel.llm.graph import components
from tractpanel.llm.hashing import MULTIPLIER, Substrings, mixed

SKETCH = "struct<same: binary, bands: array<bigint>>"
#: Cumulative probabilities of a Poisson variable with mean 1: the number of darts in one unit of region and time.
POISSON_1 = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(20)])
#: Bands, coordinates in a band and pivots of a group, round by round.
ROUNDS = ((24, 5, 1), (48, 8, 4))
#: Bits of an outline, a power of 2.
OUTLINE_BITS = 2048


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words, with repeats; of the whole text if it has fewer words."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32) + 1
    starts = np.r_[0, ends[:-1]]
    size = min(size, len(words))
    first, last = starts[: len(starts) - size + 1], ends[size - 1 :]
    return Substrings(data).hashes(first, last)


def dart_signature(items: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The earliest dart of each of ``k`` coordinates, for distinct items with positive weights."""
    width = np.ceil(weights).astype(np.int64)
    cells = np.repeat(items, width)
    level = np.arange(len(cells)) - np.repeat(np.cumsum(width) - width, width)
    room = np.repeat(weights, width) - level  # of a last cell, the part that the weight covers
    cells = mixed(cells + level.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    signature, empty = np.zeros(k, np.uint64), np.ones(k, bool)
    begin, until = 0, max(1, math.ceil(k * (math.log(k) + 3) / weights.sum()))
    while True:
        times = np.arange(begin, until, dtype=np.uint64)
        seeds = mixed(cells[:, None] ^ (times * np.uint64(0xA0761D6478BD642F))[None, :])
        darts = np.searchsorted(POISSON_1, (seeds >> np.uint64(11)).ravel() / float(1 << 53), side="right")
        number = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
        thrown = mixed(np.repeat(seeds.ravel(), darts) + (number + 1).astype(np.uint64) * np.uint64(MULTIPLIER))
        where = mixed(thrown + np.uint64(1))
        time = np.repeat(np.tile(times, len(cells)), darts) + (thrown >> np.uint64(11)) / float(1 << 53)
        inside = (where >> np.uint64(40)) / float(1 << 24) < np.repeat(np.repeat(room, len(times)), darts)
        thrown, where, time = thrown[inside], (where[inside] & np.uint64(0xFFFFFFFF)) % np.uint64(k), time[inside]
        late_first = np.argsort(-time, kind="stable")
        late_first = late_first[empty[where[late_first]]]
        signature[where[late_first]] = thrown[late_first]
        empty[where] = False
        if not empty.any():
            return signature
        begin, until = until, 2 * until


def weighted_shingles(text: str | None, weighted: bool) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text and their weights: how often they occur, or 1."""
    items, counts = np.unique(shingles(text), return_counts=True)
    return items, counts.astype(float) if weighted else np.ones(len(items))


def sketch(text: str | None, bands: int, rows: int, weighted: bool = False) -> tuple[bytes, list[int]] | None:
    """A digest of the text's shingles, and one key per band of the signature; None without words."""
    items, weights = weighted_shingles(text, weighted)
    if not len(items):
        return None
    same = hashlib.blake2b(items.tobytes() + weights.tobytes(), digest_size=16).digest()
    signature = dart_signature(items, weights, bands * rows).reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        keys = mixed(keys * np.uint64(MULTIPLIER) + signature[:, row])
    return same, keys.view(np.int64).tolist()


def shingle_set(text: str | None, weighted: bool = False) -> bytes:
    """Sorted distinct shingle hashes; if weighted, the second and later occurrences of a shingle count as shingles of their own."""
    items = np.sort(shingles(text))
    if weighted and len(items):
        place = np.arange(len(items))
        items = items + (place - np.searchsorted(items, items)).astype(np.uint64) * np.uint64(MULTIPLIER)
    return np.unique(items).tobytes()


def outline(text: str | None, weighted: bool = False) -> tuple[int, list[int]]:
    """The number of the text's shingles, and a bit set for each.

    Every bit that two outlines differ in stands for a shingle of only one text.
    """
    items = np.frombuffer(shingle_set(text, weighted), np.uint64)
    bits = np.zeros(OUTLINE_BITS, bool)
    bits[mixed(items) % np.uint64(OUTLINE_BITS)] = True
    return len(items), np.packbits(bits).view(np.int64).tolist()


def similarity(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two shingle sets."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    if not len(short):
        return 0.0
    common = np.count_nonzero(long[np.minimum(np.searchsorted(long, short), len(long) - 1)] == short)
    return float(common / (len(short) + len(long) - common))


def shared_groups(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The ``members`` (``group``, ``node``) of groups that are in several parts, with their ``part`` and the group's size.

    The join has a key of its own, so that Spark can split large groups.
    """
    known = members.join(joined, "node", "left").select("group", "node", F.coalesce("component", "node").alias("part"))
    groups = known.groupBy("group").agg(F.count("*").alias("size"), F.min("part").alias("least"), F.max("part").alias("most"))
    open_groups = groups.where("least <> most").select(F.xxhash64("group").alias("key"), "size")
    return known.withColumn("key", F.xxhash64("group")).join(open_groups, "key")


def pivot_pairs(shared: DataFrame, pivots: int) -> DataFrame:
    """``node`` and the ``pivots`` of other parts that it is to be compared with, from all of its groups.

    The first pivot is the text with the most group mates over all groups,
    the others are chosen by a hash. They are aggregates: no group is gathered.
    """
    nodes = shared.groupBy("node", "part").agg(F.sum("size").alias("mates"), F.collect_list("key").alias("keys"))  # one key for each band at most
    ranked = nodes.select("node", "part", "mates", F.explode("keys").alias("key"), F.struct("node", "part").alias("text"))
    chosen = [F.max_by("text", F.struct("mates", "node"))]
    chosen += [F.min_by("text", F.xxhash64("node", F.lit(i))) for i in range(1, pivots)]
    per_group = ranked.groupBy("key").agg(F.array_distinct(F.array(*chosen)).alias("chosen"))
    pairs = ranked.join(per_group.withColumnRenamed("key", "chosen_key"), F.col("key") == F.col("chosen_key"))
    pairs = pairs.select("node", "part", F.explode("chosen").alias("pivot")).where("part <> pivot.part")
    return pairs.groupBy("node").agg(F.collect_set("pivot.node").alias("pivots"))


def pairs_apart(texts: DataFrame, shared: DataFrame, least: float, weighted: bool) -> DataFrame:
    """``node`` and, as its ``pivots``, all texts of other parts in its groups that can have a similarity of ``least``.

    Texts of a group's largest part meet only those of other parts. With a and
    b shingles, similar texts differ in (a + b) * (1 - least) / (1 + least)
    shingles at most, so their outlines drop no link.
    """
    nodes = stored_table(shared.select("node").distinct(), "apart")
    outlined = text_function(lambda text: outline(text, weighted), "struct<size: bigint, bits: array<bigint>>")
    outlines = stored_table(texts.join(nodes, texts["doc_id"] == nodes["node"]).select("node", outlined("text").alias("o")).select("node", "o.*"), "outlines")
    parts = shared.groupBy("key", "part").count().groupBy("key").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    members = shared.select("key", "node", "part").join(parts, "key").join(outlines, "node")
    members = members.select("key", "node", "part", "size", "bits", (F.col("part") == F.col("largest")).alias("main"))
    a, b = members.where("not main").alias("a"), members.alias("b")
    differ = sum((F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(OUTLINE_BITS // 64)), F.lit(0))
    most = (F.col("a.size") + F.col("b.size")) * ((1 - least) / (1 + least)) + 1e-6
    once = F.col("b.main") | (F.col("a.node") < F.col("b.node"))
    meet = (F.col("a.key") == F.col("b.key")) & (F.col("a.part") != F.col("b.part")) & once
    pairs = a.join(b, meet & (F.abs(F.col("a.size") - F.col("b.size")) <= most) & (differ <= most))
    return pairs.groupBy("a.node").agg(F.collect_set("b.node").alias("pivots"))


def similar_pairs(texts: DataFrame, pairs: DataFrame, least: float, weighted: bool) -> DataFrame:
    """Links ``a`` and ``b`` between each ``node`` and those of its ``pivots`` with a similarity of ``least`` or more.

    The pairs and the shingles of the pivots are stored as tables, so Spark
    knows their sizes. As long as they are small it sends them to the texts.
    Otherwise the texts move, one copy for each pivot: they compress well,
    which hashes of their shingles do not.
    """
    pairs = stored_table(pairs, "pairs")
    shingled = text_function(lambda text: shingle_set(text, weighted), "binary")
    alike = text_function(lambda text, pivot_set: similarity(shingle_set(text, weighted), pivot_set) >= least, "boolean")
    nodes = texts.join(pairs, texts["doc_id"] == pairs["node"])
    wanted = pairs.select(F.explode("pivots").alias("pivot")).distinct()
    pivots = texts.join(wanted, texts["doc_id"] == wanted["pivot"]).select("pivot", shingled("text").alias("pivot_set"))
    pivots = stored_table(pivots, "pivots")
    compared = nodes.select("node", "text", F.explode("pivots").alias("pivot")).join(pivots, "pivot")
    return compared.select(F.col("node").alias("a"), F.col("pivot").alias("b"), alike("text", "pivot_set").alias("alike")).where("alike").select("a", "b")


def near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    least: float = 0.8,
    weighted: bool = False,
) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among all texts linked to this one, directly or through others.

    Two texts are linked if their five-word shingles have a Jaccard
    similarity of ``least`` or more, with ``weighted`` counting how often a
    shingle occurs. Candidates come from the signatures, and the texts decide.
    A pair at 0.8 shares no band of a round with a probability of 0.0002 at
    most; pairs that share one are all compared, or linked through others. Texts with equal shingles are one node of the search. A null, empty
    or wordless text is a class of its own. Rows with a null id are left out;
    ids must be unique.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col("doc_id").isNotNull())
    (bands, rows, pivots), *later = ROUNDS
    sketching = text_function(lambda value: sketch(value, bands, rows, weighted), SKETCH)
    sketches = texts.select("doc_id", sketching("text").alias("s")).select("doc_id", "s.same", "s.bands").checkpoint()
    nodes = sketches.where("same is not null").groupBy("same", "bands").agg(F.min("doc_id").alias("node")).checkpoint()
    joined = nodes.select("node", F.col("node").alias("component")).limit(0)
    shared = shared_groups(nodes.select("node", F.explode("bands").alias("group")), joined).checkpoint()
    grouped = stored_table(shared.select("node").distinct(), "grouped")
    texts = stored_table(texts.join(grouped, texts["doc_id"] == grouped["node"]).select("doc_id", "text"), "texts")  # no others are compared
    joined = components(similar_pairs(texts, pivot_pairs(shared, pivots), least, weighted)).checkpoint()
    for bands, rows, pivots in later:
        rest = stored_table(shared_groups(shared.select("group", "node"), joined).select("node").distinct(), "rest")
        again = text_function(lambda value, bands=bands, rows=rows: sketch(value, bands, rows, weighted), SKETCH)
        members = texts.join(rest, texts["doc_id"] == rest["node"]).select("node", again("text").alias("s")).select("node", F.explode("s.bands").alias("group"))
        shared = shared_groups(members.checkpoint(), joined).checkpoint()
        links = similar_pairs(texts, pivot_pairs(shared, pivots), least, weighted)
        joined = components(links.union(joined.select("node", "component"))).checkpoint()
    apart = shared_groups(shared.select("group", "node"), joined).select("key", "node", "part").checkpoint()
    links = similar_pairs(texts, pairs_apart(texts, apart, least, weighted), least, weighted)
    joined = components(links.union(joined.select("node", "component"))).checkpoint()
    classes = nodes.join(joined, "node", "left").select("same", F.coalesce("component", "node").alias("class_id"))
    return sketches.select("doc_id", "same").join(classes, "same", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def is_extra(doc_id: str = "doc_id", class_id: str = "class_id") -> Column:
    """Whether a document is a copy that its class can do without."""
    return F.col(doc_id) != F.col(class_id)
