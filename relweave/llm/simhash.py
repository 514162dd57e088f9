"""Near copies by SimHash fingerprints, found through Golay-code keys.

A fingerprint has 64 bits; bit b is set when more than half of a text's word
shingles have it set in their XXH64. Texts whose fingerprints differ in at
most ``max_bits`` (0 to 2) bits are linked, and links join into components.

Candidate search: a fingerprint is cut into three segments. With two differing
bits at least one segment is equal and every other one differs in at most two
bits. A segment of up to 23 bits is decoded with the perfect (23, 12) Golay
code, together with each of its one-bit neighbours: one to six codeword
numbers. Segments that differ in at most two bits share one of them, so
fingerprints that link meet under a key (equal segment, codeword number of the
next segment). Pairs under a key are verified by their bit distance.

Keys with a crowd of fingerprints would give a pair for every two members.
There each fingerprint is listed under itself and its 64 one-bit neighbours
instead: all fingerprints listed under one value lie within two bits, so a link
to the smallest of them keeps every connection at 65 rows a fingerprint.

Defined cases: a null text counts as empty; a text without words has
fingerprint zero and links like any other; a text shorter than a shingle is one
shingle; repeated rows get equal results; a null id keeps its row and gets the
smallest non-null id of its component (null if there is none).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.operators.graph import connected_components
from relweave.session import materialize
from relweave.sources.tables import read_table

SEED = 42
CROWD = 64
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_GOLAY_GENERATOR = 0b110001110101
_nearest: np.ndarray | None = None


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of one lower-cased text."""
    words = text.split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, ones = 0, np.zeros(64, dtype=np.int64)
    while len(block := np.fromiter(islice(hashes, 1 << 15), dtype=np.uint64)):
        bits = np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, text_hash, fingerprint`` (the 64 bits as a signed long) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint((t.as_py() or b"").lower(), shingle) for t in batch.column(2)),
                                dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([*batch.columns[:2], pa.array(marks.view(np.int64))], ["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, text_hash long, fingerprint long")


def nearest_codewords() -> np.ndarray:
    """For each 23-bit value, the number of the one Golay codeword within three bits."""
    global _nearest
    if _nearest is None:
        numbers = np.arange(4096, dtype=np.int32)
        codewords = np.zeros(4096, dtype=np.int32)
        for bit in range(12):
            codewords ^= np.where(numbers >> bit & 1, _GOLAY_GENERATOR << bit, 0).astype(np.int32)
        table = np.empty(1 << 23, dtype=np.int16)
        for errors in range(4):
            for bits in combinations(range(23), errors):
                table[codewords ^ sum(1 << b for b in bits)] = numbers
        _nearest = table
    return _nearest


def golay_keys(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row number, key) for every key of every fingerprint."""
    rows, keys = [], []
    segments = [(marks >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in _SEGMENTS]
    for i, equal in enumerate(segments):
        j = (i + 1) % 3
        flips = np.array([0, *(1 << b for b in range(_SEGMENTS[j][1]))])
        near = np.sort(nearest_codewords()[segments[j][:, None] ^ flips], axis=1).astype(np.int64)
        new = np.ones(near.shape, dtype=bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        at = np.nonzero(new)
        rows.append(at[0])
        keys.append(i << 60 | equal[at[0]] << 12 | near[at])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(marks), 1 << 14):
            part = marks[at:at + (1 << 14)]
            rows, keys = golay_keys(part.view(np.uint64))
            yield pa.record_batch([pa.array(part[rows]), pa.array(keys)], ["fingerprint", "key"])


def links(marks: DataFrame, max_bits: int = 2, crowd: int = CROWD) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints of ``marks`` lying within ``max_bits`` bits.

    Every listed pair is within ``max_bits`` bits. A pair within that distance
    is listed itself, or connected through listed pairs where more than
    ``crowd`` fingerprints share a key.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("three segments and these keys find distances of 0, 1 or 2 bits")
    keyed = materialize(marks.select("fingerprint").distinct().mapInArrow(_with_keys, "fingerprint long, key long"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    met = materialize(keyed.join(shared, "key"))
    groups = met.filter(F.col("members") <= crowd).groupBy("key").agg(F.collect_list("fingerprint").alias("all"))
    pairs = (groups.select(F.explode("all").alias("a"), "all")
             .select("a", F.explode(F.filter("all", lambda b: (b > F.col("a")) & (
                 F.bit_count(b.bitwiseXOR(F.col("a"))) <= max_bits))).alias("b")))
    crowded = met.filter(F.col("members") > crowd).select(F.col("fingerprint").alias("a")).distinct()
    halo = crowded.select("a", F.explode(F.expr(
        "transform(sequence(-1, 63), i -> if(i < 0, a, a ^ shiftleft(1L, i)))")).alias("near"))
    if max_bits == 2:
        hubs = halo.groupBy("near").agg(F.min("a").alias("b"), F.count("*").alias("n")).filter("n > 1")
        stars = halo.join(hubs, "near").select("a", "b")
    else:
        stars = halo.join(crowded.select(F.col("a").alias("b")), F.col("near") == F.col("b")).select("a", "b")
    found = pairs.unionByName(stars).filter("a <> b").distinct()
    return found if max_bits else found.limit(0)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id, text_hash, fingerprint, component, component_id`` for every row.

    ``component_id`` is the smallest id reachable over links, itself included;
    ``component`` is the component's smallest fingerprint.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, shingle))
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    parts = connected_components(links(marked, max_bits), "a", "b")
    placed = materialize(firsts.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.drop("first_id").join(smallest, "component"), "fingerprint").select(
        "id", "text_hash", "fingerprint", "component", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that stay when each component keeps one: the smallest id, rows without an id last.

    Columns are unchanged. A row repeated exactly stays once.
    """
    found = materialize(near_copies(docs, id_col, text_col, shingle, max_bits))
    rank = F.struct(F.col("id").isNull(), "id", "text_hash")
    stays = found.groupBy("component").agg(F.min(rank).alias("stays"))
    others = found.join(stays, "component").filter(rank != F.col("stays"))
    others = others.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs[id_col].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_hash"))
    kept = docs.join(others, same, "left_anti")
    repeats = found.groupBy("id", "text_hash").count().filter("count > 1").select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"))
    if repeats.isEmpty():
        return kept
    return kept.join(repeats, same, "left_anti").unionByName(
        kept.join(repeats, same, "left_semi").dropDuplicates([id_col, text_col]))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    found = near_copies(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
