"""Removal of long passages that an earlier document already has, by level-wise doubling.

A passage counts as repeated when ``window`` consecutive words also start in a
document with a smaller id. Windows are found level by level:

1. Windows of ``window / 2**k`` words (at least ``shortest``) are sampled so that
   any ``window`` consecutive words hold at least one sampled window, and equal
   passages sample the same ones (the smallest values of every stretch).
2. Only windows seen in two documents survive. They are extended to twice the
   length; an extended window is looked at only if its parts survived.
3. This repeats until the wanted length is reached or no candidate survives.

Exact copies are settled by a digest first, so a text that thousands of
documents share is followed through the levels once. Counts per window are
aggregates (smallest and largest id), never lists of documents.

Defined cases: a null text has no words; documents of fewer than ``window``
words lose nothing; rows with equal ids don't remove each other's passages; a
null id counts as larger than all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.llm.words import hash_windows, text_groups
from relweave.session import materialize
from relweave.sources.tables import read_table

LAST_ID = 2**63 - 1


def levels(window: int, shortest: int = 20) -> list[int]:
    """Window lengths from the first level to ``window``, each twice the one before."""
    lengths = [window]
    while lengths[0] % 2 == 0 and lengths[0] // 2 >= shortest:
        lengths.insert(0, lengths[0] // 2)
    return lengths


def _extreme(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest value of each ``span`` consecutive ones, by doubling."""
    reach = 1
    while reach * 2 <= span:
        values, reach = pick(values[:-reach], values[reach:]), reach * 2
    return pick(values[:len(values) - (span - reach)], values[span - reach:]) if span > reach else values


def sample_windows(short: np.ndarray, ends: np.ndarray, length: int, window: int) -> np.ndarray:
    """Positions of the sampled windows among ``short``, the values of all windows of ``length`` words.

    A position is sampled if its value is the smallest of some stretch of
    ``window`` words within one text. ``ends[i]``: word count up to the end of
    the text that holds word i.
    """
    span = window - length + 1
    if len(short) < span:
        return np.empty(0, dtype=np.int64)
    lowest = _extreme(short, span, np.minimum)
    whole = np.arange(len(lowest)) + window <= ends[:len(lowest)]
    padded = np.zeros(len(short) + span - 1, dtype=np.uint64)
    padded[span - 1:span - 1 + len(lowest)] = np.where(whole, lowest, 0)
    return np.flatnonzero(_extreme(padded, span, np.maximum) == short)


def _plausible(short: np.ndarray, alive: np.ndarray, ends: np.ndarray, length: int, window: int) -> np.ndarray:
    """Which windows of twice ``length`` lie in ``window`` words whose smallest short window survived."""
    span, n = window - length + 1, len(short) - length
    if len(short) < span:
        return np.zeros(max(0, n), dtype=bool)
    lowest = _extreme(short, span, np.minimum)
    left = _extreme(np.where(alive[:len(short)], short, np.uint64(2**64 - 1)), span, np.minimum)
    starts = np.flatnonzero((left == lowest) & (np.arange(len(lowest)) + window <= ends[:len(lowest)]))
    steps = np.zeros(len(short) + span + 1, dtype=np.int64)
    steps[starts] += 1
    np.subtract.at(steps, starts + window - 2 * length + 1, 1)
    return np.cumsum(steps)[:n] > 0


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _scan(length: int, window: int):
    """Word count, digest and sampled windows of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            for first, last, words, _, begins in text_groups(texts):
                counts = np.diff(begins)
                short = hash_windows(words, length) | np.uint64(1)
                at = sample_windows(short, np.repeat(begins[1:], counts), length, window)
                bounds = np.searchsorted(at, begins)
                digests = [hashlib.sha256(b" ".join(t.split())).hexdigest() for t in texts[first:last]]
                start = np.repeat(begins[:-1], np.diff(bounds))
                yield pa.record_batch([
                    batch.column(0)[first:last], batch.column(1)[first:last], pa.array(counts.astype(np.int64)),
                    pa.array(digests), _lists(short[at].view(np.int64), bounds),
                    _lists((at - start).astype(np.int32), bounds)],
                    ["id", "row", "n_words", "digest", "values", "places"])
    return run


def _extend(length: int, window: int, sampled: bool):
    """Windows of twice ``length`` whose parts survived (``places``), with their values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, survivors = batch.column(2).to_pylist(), batch.column(3)
            for first, last, words, _, begins in text_groups(texts):
                ends = np.repeat(begins[1:], np.diff(begins))
                alive = np.zeros(len(words) + 2 * length + 1, dtype=bool)
                for i in range(first, last):
                    alive[survivors[i].values.to_numpy() + begins[i - first]] = True
                double = hash_windows(words, 2 * length)
                starts = np.arange(len(double))
                fits = starts + 2 * length <= ends[:len(double)]
                if sampled:
                    fits &= _plausible(hash_windows(words, length) | np.uint64(1), alive, ends, length, window)
                else:
                    fits &= alive[starts] & alive[starts + length]
                at = np.flatnonzero(fits)
                bounds = np.searchsorted(at, begins)
                start = np.repeat(begins[:-1], np.diff(bounds))
                yield pa.record_batch([
                    batch.column(0)[first:last], batch.column(1)[first:last], batch.column(2)[first:last],
                    _lists(double[at].view(np.int64), bounds), _lists((at - start).astype(np.int32), bounds)],
                    ["id", "row", "text", "values", "places"])
    return run


def _cut(window: int):
    """Words left once every word under a removed window is gone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for text, starts in zip(batch.column(2), batch.column(3), strict=True):
                words = np.array(text.as_py().split(), dtype=object)
                steps = np.zeros(len(words) + 1, dtype=np.int64)
                places = np.unique(starts.values.to_numpy())
                steps[places] += 1
                np.subtract.at(steps, places + window, 1)
                left = np.cumsum(steps)[:-1] == 0
                removed.append(len(words) - int(left.sum()))
                digests.append(b" ".join(words[left]))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(removed, pa.int64()),
                                   pa.array(digests, pa.binary())], ["id", "row", "n_removed", "kept"])
    return run


def _shared(windows: DataFrame) -> DataFrame:
    """``value, first_id`` of the windows that occur in at least two documents."""
    each = windows.select("id", F.explode("values").alias("value"))
    return (each.groupBy("value").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .filter("first_id < last_id").drop("last_id"))


def _places(windows: DataFrame, later_only: bool) -> DataFrame:
    """Per document, where its shared windows start; with ``later_only`` those that a smaller id has too."""
    each = windows.select("id", "row", F.explode(F.arrays_zip("values", "places")).alias("w")).select(
        "id", "row", F.col("w.values").alias("value"), F.col("w.places").alias("place"))
    met = each.join(materialize(_shared(windows)), "value")  # staged: a join of plain inputs can split a hot window
    if later_only:
        met = met.filter("first_id < id")
    return met.groupBy("id", "row").agg(F.collect_list("place").alias("places"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Per row ``id, n_words, n_removed, digest, kept``.

    ``digest`` is the hex SHA-256 of the kept words joined by a space. ``kept``
    is that text where something was removed and null where nothing was.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.xxhash64(text_col).alias("row"), F.col(text_col).cast("binary").alias("text"))
    lengths = levels(window)
    scanned = materialize(rows.mapInArrow(
        _scan(lengths[0], window),
        "id long, row long, n_words long, digest string, values array<long>, places array<int>"))
    first = scanned.groupBy("digest").agg(F.min("id").alias("id"))
    windows = materialize(scanned.filter(F.size("values") > 0).select("id", "row", "digest", "values", "places")
                          .join(first, ["digest", "id"], "left_semi"))
    texts = rows
    for length in lengths[:-1]:
        survivors = _places(windows, later_only=False)
        windows = materialize(texts.select("id", "row", "text").join(survivors, ["id", "row"]).mapInArrow(
            _extend(length, window, sampled=length == lengths[0]),
            "id long, row long, text binary, values array<long>, places array<int>").filter(F.size("values") > 0))
        texts = windows
    covered = _places(windows, later_only=True)
    cut = (texts.select("id", "row", "text").join(covered, ["id", "row"])
           .mapInArrow(_cut(window), "id long, row long, n_removed long, kept binary").dropDuplicates(["id", "row"]))
    copied = F.col("first_id") < F.col("id")
    gone = copied & (F.col("n_words") >= window)
    return (scanned.select("id", "row", "n_words", "digest")
            .join(first.select("digest", F.col("id").alias("first_id")), "digest")
            .join(cut, ["id", "row"], "left")
            .select(F.nullif(F.col("id"), F.lit(LAST_ID)).alias("id"), "n_words",
                    F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(gone, F.sha2(F.lit(""), 256)).when(F.col("kept").isNotNull(), F.sha2("kept", 256))
                    .otherwise(F.col("digest")).alias("digest"),
                    F.when(gone, F.lit("")).otherwise(F.col("kept").cast("string")).alias("kept")))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many of them repeat an earlier document's passages, and a digest of the rest."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("digest").alias("kept_sha256"))
