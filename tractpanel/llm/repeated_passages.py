"""Remove every byte that lies in a string of 200 bytes occurring elsewhere too.

This is a radix sort of all suffixes, most significant digit first, that goes
no deeper than 200 bytes: suffixes that are still equal then are exactly the
repeated windows. The first digit is a string of 100 bytes. To keep the sort
small, it is not taken at the start of every window but where the window's
smallest hash lies. Equal windows agree on that place, and neighbouring
windows mostly share it, so that a few hundredths of the suffixes stand for
all of them.

1. Windows that share a first digit form a run. Runs are sorted by first
   digit and then by all bytes that their windows cover.
2. A run equal to a neighbour in this order is repeated as a whole. A run
   alone with its first digit has no repeated window.
3. Only the windows of different runs with one first digit are sorted one by
   one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractpanel.llm.columns import prepare_workers, text_function
from tractpanel.llm.hashing import Substrings, mixed

#: Windows of a text that are looked at together; bounds memory for very long texts.
STRETCH = 1 << 18
RUNS = "digit long, whole long, start long, stop long"


def least_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every ``width`` consecutive ones."""
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(x) - width + 1], before[width - 1 : len(x)])


def runs_of(data: bytes, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one first digit: hash of the digit, hash of all covered bytes, first window, last window + 1."""
    digit_size = size // 2
    for offset in range(0, len(data) - size + 1, STRETCH):
        part = np.frombuffer(data, np.uint8, min(STRETCH + size - 1, len(data) - offset), offset)
        text = Substrings(part)
        digits = text.windows(digit_size)
        low = np.uint64((1 << 20) - 1)
        places = (digits & ~low) | np.arange(len(digits), dtype=np.uint64)
        place = least_in_windows(places, size - digit_size + 1) & low
        start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        stop = np.r_[start[1:], len(place)]
        at = place[start].astype(np.int64)
        whole = mixed(text.hashes(start, stop + size - 1) + (at - start).astype(np.uint64))
        yield digits[at].view(np.int64), whole.view(np.int64), start + offset, stop + offset


def runs_in(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    """All runs of a batch: row, then as in :func:`runs_of`; and which come first of their kind, and how many of a kind there are."""
    found, rows = [], []
    for row, text in enumerate(batch.column("text")):
        for run in runs_of((text.as_py() or "").encode(), size):
            found.append(run)
            rows.append(np.full(len(run[0]), row))
    if not found:
        return (np.empty(0, np.int64),) * 7
    digit, whole, start, stop = map(np.concatenate, zip(*found, strict=True))
    _, first, kind, number = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(whole), bool)
    is_first[first] = True
    return np.concatenate(rows), digit, whole, start, stop, is_first, number[kind]


def copies_in(row: np.ndarray, start: np.ndarray, stop: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Row, first window and last window + 1 of the given runs, with those as one whose bytes overlap or touch."""
    new = np.r_[True, (row[1:] != row[:-1]) | (start[1:] > stop[:-1] + size - 1)][: len(row)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(row)][: len(first)] - 1
    return row[first], start[first], stop[last]


def repeated_runs(texts: DataFrame, size: int) -> DataFrame:
    """Runs that may hold repeated windows: ``doc_id``, ``start``, ``stop``, ``equal`` and ``sorts``.

    ``equal`` marks a run that is repeated as a whole. ``sorts`` marks the
    first or last run of each kind, or both, where several kinds share a
    first digit. Of runs that are equal within one batch, only the first is
    sorted, so a passage in a third of all texts does not fill one task. The
    same pass over the batch returns the others as repeated, without a digit:
    another scan could meet other batches.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, digit, whole, start, stop, first, number = runs_in(batch, size)
            copies = copies_in(*(c[number > 1] for c in (row, start, stop)), size)
            ids = batch.column("doc_id").take(pa.array(np.r_[row[first], copies[0]]))
            none = pa.nulls(len(copies[0]), pa.int64())
            columns = [pa.concat_arrays([pa.array(c[first]), none]) for c in (digit, whole)]
            columns += [pa.array(np.r_[c[first], copy]) for c, copy in ((start, copies[1]), (stop, copies[2]))]
            known = pa.array(np.r_[number[first] > 1, np.ones(len(copies[0]), bool)])
            yield pa.RecordBatch.from_arrays([ids, *columns, known], ["doc_id", "digit", "whole", "start", "stop", "known"])

    prepare_workers()
    kind = texts.schema["doc_id"].dataType.simpleString()
    alone = F.when(F.col("digit").isNull(), F.xxhash64("doc_id", "start"))  # spreads the runs that are not sorted
    order = Window.partitionBy("digit", alone).orderBy("whole", "doc_id", "start")
    runs_table = texts.mapInArrow(runs, f"doc_id {kind}, {RUNS}, known boolean")
    near = runs_table.withColumns({"before": F.lag("whole").over(order), "after": F.lead("whole").over(order)})
    equal, sorts = (
        F.coalesce(same(F.col("before")), F.lit(False)) | F.coalesce(same(F.col("after")), F.lit(False))
        for same in (lambda other: other == F.col("whole"), lambda other: other != F.col("whole"))
    )
    return near.select("doc_id", "start", "stop", (equal | F.col("known")).alias("equal"), sorts.alias("sorts")).where("equal or sorts")


def repeated_in_mixed_runs(texts: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``stop``) of repeated windows in runs that are not repeated as a whole."""

    def windows(text: str | None, runs: list) -> list[tuple[bool, int, list[int]]]:
        data = np.frombuffer((text or "").encode(), np.uint8)
        out = []
        for run in runs:
            if run["start"] + size > len(data):
                continue  # found in another text with this id
            part = Substrings(data[run["start"] : run["stop"] + size - 1])
            out.append((not run["equal"], run["start"], part.windows(size).view(np.int64).tolist()))
        return out

    listed = runs.where("sorts").groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "equal")).alias("runs"))
    hashes = text_function(windows, "array<struct<asks: boolean, run: bigint, windows: array<bigint>>>")
    every = (
        texts.join(listed, "doc_id")
        .select("doc_id", F.inline(hashes("text", "runs")))
        .select("doc_id", "asks", "run", F.posexplode("windows").alias("at", "window"))
    )
    order = Window.partitionBy("window").orderBy("doc_id", "run")
    found = every.withColumn("again", F.coalesce(F.lag("at").over(order), F.lead("at").over(order)).isNotNull()).where("again and asks")
    ends = found.groupBy("doc_id", "run").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    return ends.select("doc_id", (F.col("run") + F.col("low")).alias("start"), (F.col("run") + F.col("high") + size).alias("stop"))


def joined(spans: list) -> list[tuple[int, int]]:
    """The spans in order, with overlapping or touching ones as one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def texts_of(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have an id."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col("doc_id").isNotNull())


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 200) -> DataFrame:
    """``doc_id`` and ``spans``: the byte spans (start, stop) covered by repeated windows, for documents that have any.

    Windows do not cross documents, and overlapping occurrences count. Texts
    are taken as UTF-8 bytes; null texts and those shorter than ``size`` have
    no windows. Rows with a null id are left out. Ids should be unique: texts
    that share one are searched together, and what is repeated in one is
    removed at the same place in the others. Strings are compared by 64-bit
    hashes.

    Of each run of neighbouring windows one string is sorted, by a hash of its
    bytes, instead of one record for every byte of text.

    ``docs`` is read more than once, in any order. Write a computed table
    before.
    """
    texts = texts_of(docs, doc_id, text)
    long_enough = texts.where(F.octet_length("text") >= size)
    runs = repeated_runs(long_enough, size).checkpoint()
    whole = runs.where("equal").select("doc_id", "start", (F.col("stop") + size - 1).alias("stop"))
    spans = whole.union(repeated_in_mixed_runs(texts, runs, size))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


CUT = "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>"


def cut(text: str | None, spans: list | None) -> tuple[int, int, int, bytes]:
    """Size of a text in bytes, bytes and spans removed, and the rest (bytes, as a span may split a character)."""
    data = (text or "").encode()
    removed = joined(spans or [])
    at, kept = 0, []
    for start, stop in removed:
        kept.append(data[at:start])
        at = stop
    return len(data), sum(b - a for a, b in removed), len(removed), b"".join([*kept, data[at:]])


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 200, digest: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the text's bytes outside repeated windows.

    With ``digest``, ``kept`` is the SHA-256 of those bytes instead. See
    :func:`repeated_spans` for what counts as repeated, and for odd rows.
    """
    texts = texts_of(docs, doc_id, text)  # as in repeated_spans, so that both joins share one shuffle of the texts

    def result(value: str | None, spans: list | None):
        *counts, kept = cut(value, spans)
        return *counts, hashlib.sha256(kept).digest() if digest else kept

    found = texts.join(repeated_spans(docs, doc_id, text, size), "doc_id", "left")
    return found.select("doc_id", text_function(result, CUT)("text", "spans").alias("r")).select("doc_id", "r.*")


def hexadecimal(column: str) -> Column:
    return F.lower(F.hex(column))
