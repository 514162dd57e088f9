"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table has ``functions`` random projections; a vector's bucket is the tuple of
its projections cut into steps of ``width``. A query visits its own bucket and
perturbed ones, where a projection moves to the next step up or down. Which
perturbations come first follows from the expected distance to the nearest
borders, so one precomputed sequence serves every query: its borders are sorted
by distance and the sequence names them by rank. Candidates of all tables are
merged and ranked by exact Euclidean distance in double precision.

Vectors and probes meet in a shuffle on the bucket; a task keeps the probes of
one bucket and streams its vectors past them. Equal vectors are one entry with
their ``k + 1`` smallest ids (more can't be among anyone's k nearest), so a
vector that a third of all rows share costs as much as any other. Queries for
which the buckets gave fewer than ``k`` neighbours are compared with everything.

The defaults suit unit-length vectors with little structure, where neighbours
are hardly nearer than strangers; clustered vectors allow more functions.

Defined cases: vectors that are null, empty, all zero, or hold a null, infinite
or NaN component take no part, nor do those whose length isn't the most common
one; an id that occurs with several vectors counts with its nearest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relweave.session import materialize
from relweave.sources.tables import read_table

ENTRY = "slot long, kind int, code long, vector array<double>, ids array<long>"
NEAREST = "asked long, distance double, ids array<long>"
SCAN_QUERIES = 1024


def perturbations(functions: int, probes: int) -> list[tuple[int, ...]]:
    """The ``probes`` most promising sets of borders to cross, as ranks by distance; the first crosses none."""
    m = functions
    near = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    far = [1 - (j / (m + 1)) + j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(m, 0, -1)]
    cost = near + far
    found, heap = [()], [(cost[0], (0,))]
    while heap and len(found) < probes:
        score, chosen = heapq.heappop(heap)
        if len({min(i, 2 * m - 1 - i) for i in chosen}) == len(chosen):  # not both borders of one projection
            found.append(chosen)
        last = chosen[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (score + cost[last + 1], (*chosen, last + 1)))
            heapq.heappush(heap, (score - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
    return found


class Tables:
    """The hash functions of all tables, the same in every task."""

    def __init__(self, size: int, tables: int, functions: int, width: float, probes: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((tables, size, functions)) / width
        self.shifts = rng.random((tables, functions))
        self.factors = rng.integers(1, 2**62, (tables, functions)) * 2 + 1
        self.salt = rng.integers(0, 2**62, tables)
        self.order = perturbations(functions, probes)

    def slots(self, vectors: np.ndarray, probe: bool) -> np.ndarray:
        """Bucket numbers, (vector, visit): one visit a table to be stored, all perturbed ones to be asked."""
        visits = []
        for directions, shift, factor, salt in zip(self.directions, self.shifts, self.factors, self.salt, strict=True):
            places = vectors @ directions + shift
            steps = np.floor(places)
            home = (steps.astype(np.int64) * factor).sum(axis=1) + salt
            visits.append(home)
            if probe:
                below = places - steps
                borders = np.argsort(np.concatenate([below, 1 - below], axis=1), axis=1)
                moves = np.concatenate([-factor, factor])[borders]
                visits += [home + moves[:, list(chosen)].sum(axis=1) for chosen in self.order[1:]]
        return np.stack(visits, axis=1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _place(tables: Tables, size: int, probe: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = tables.slots(_matrix(batch.column(1), size), probe)
            for visit in slots.T:
                yield pa.record_batch([pa.array(visit), pa.array(np.full(len(visit), int(not probe), dtype=np.int32)),
                                       *batch.columns], ["slot", "kind", "code", "vector", "ids"])
    return run


class _Best:
    """The nearest entries seen for each asked vector."""

    def __init__(self, keep: int):
        self.keep, self.found = keep, {}

    def compare(self, codes: np.ndarray, asked: np.ndarray, vectors: np.ndarray, ids: pa.Array) -> None:
        squares = (vectors**2).sum(axis=1)
        for code, query in zip(codes.tolist(), asked, strict=True):
            rough = squares - 2 * (vectors @ query)
            if len(rough) > self.keep:
                limit = np.partition(rough, self.keep - 1)[self.keep - 1]
                near = np.flatnonzero(rough <= limit + 1e-9 * (abs(limit) + 1))
            else:
                near = np.arange(len(rough))
            exact = np.sqrt(((vectors[near] - query)**2).sum(axis=1))
            known = self.found.setdefault(code, {})
            for distance, i in zip(exact.tolist(), near.tolist(), strict=True):
                own = ids[i].as_py()
                known[own[0]] = distance, own
            if len(known) > self.keep:
                self.found[code] = dict(sorted(known.items(), key=lambda e: (e[1][0], e[0]))[:self.keep])

    def rows(self) -> pa.RecordBatch:
        flat = [(code, *entry) for code, known in self.found.items() for entry in known.values()]
        columns = zip(*flat, strict=True) if flat else ([], [], [])
        self.found = {}
        return pa.record_batch([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.float64(), pa.list_(pa.int64())), strict=True)], ["asked", "distance", "ids"])


def _meet(size: int, keep: int):
    """Entries sorted by bucket, probes first: compare each bucket's vectors with its probes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, slot, codes, asked = _Best(keep), None, [], []
        for batch in batches:
            slots, kinds = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors, names = _matrix(batch.column(3), size), batch.column(2).to_numpy()
            cuts = np.flatnonzero((np.diff(slots) != 0) | (np.diff(kinds) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(slots)], strict=True):
                if a == b:
                    continue
                if slots[a] != slot:
                    slot, codes, asked = slots[a], [], []
                if kinds[a] == 0:
                    codes.append(names[a:b])
                    asked.append(vectors[a:b])
                elif codes:
                    best.compare(np.concatenate(codes), np.concatenate(asked), vectors[a:b], batch.column(4)[a:b])
            if len(best.found) > 50_000:
                yield best.rows()
        yield best.rows()
    return run


def _scan(codes: np.ndarray, asked: np.ndarray, size: int, keep: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(keep)
        for batch in batches:
            if batch.num_rows:
                best.compare(codes, asked, _matrix(batch.column(1), size), batch.column(2))
        yield best.rows()
    return run


def _top(found: DataFrame, keep: int) -> DataFrame:
    """``asked, distance, vec_id``: the ``keep`` nearest ids of each asked vector."""
    each = found.dropDuplicates(["asked", "ids"]).select("asked", "distance", F.explode("ids").alias("vec_id"))
    each = each.groupBy("asked", "vec_id").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("asked").orderBy("distance", "vec_id")
    return each.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep).drop("place")


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
            tables: int = 12, functions: int = 4, width: float = 1.0, probes: int = 48) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row where ``is_query`` holds."""
    spark, keep = vectors.sparkSession, k + 1
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("query")).filter(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common.n if common else 1
    rows = materialize(rows.filter(F.size("vector") == size).distinct().withColumn("code", F.xxhash64("vector")))
    copies = Window.partitionBy("code").orderBy("id")
    index = materialize(rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= keep)
                        .groupBy("code").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids")))
    queries = rows.filter("query").select(F.col("id").alias("query_id"), F.col("code").alias("asked")).distinct()
    wanted = index.join(queries.select(F.col("asked").alias("code")).distinct(), "code", "left_semi")

    hashes = Tables(size, tables, functions, width, probes)
    entries = index.mapInArrow(_place(hashes, size, False), ENTRY).unionByName(
        wanted.mapInArrow(_place(hashes, size, True), ENTRY))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(_top(entries.repartition(parts, "slot").sortWithinPartitions("slot", "kind")
                             .mapInArrow(_meet(size, keep), NEAREST), keep))

    enough = found.groupBy("asked").count().filter(F.col("count") >= keep).select(F.col("asked").alias("code"))
    short = wanted.join(enough, "code", "left_anti").select("code", "vector").toLocalIterator()
    while block := [row for _, row in zip(range(SCAN_QUERIES), short, strict=False)]:
        scan = _scan(np.array([r.code for r in block]), np.array([r.vector for r in block]), size, keep)
        found = found.unionByName(_top(index.mapInArrow(scan, NEAREST), keep))
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    pairs = found.join(queries, "asked").filter("query_id <> vec_id").groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("score"))
    return (pairs.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
