"""Mixing sources to target weights.

1. Targets: sources share ``share`` times all words by weight; none gets more than
   ``most`` times its own words, and what is above that goes to the others by weight.
2. Each source's documents are permuted by hash and laid end to end, ``most``
   times over. Its target cuts this line; only the document on the cut is taken
   in part. The taken part is divided into blocks of about ``block_words`` words;
   a document belongs to the block its first word lies in.
3. A splitting tree deals the blocks to output shards. The root holds the exact
   block quotas of all sources. A node gives its left half of the shards a
   multivariate hypergeometric draw of its blocks and its right half the rest, down
   to single shards. A draw depends only on the node's place in the tree, so each
   shard computes its own path and all of them agree without talking.
4. A shard takes its own range of each source's permuted block numbers (ranges
   are disjoint) and shuffles its documents.

Running sums go over hash ranges of a source, so a source that holds a third of
all rows is spread over many tasks. The only data in every task is one number
per source, and ``MAX_SOURCES`` bounds it.

Defined cases: a null text has no words and is never taken; a null source is a
source of its own, after all others; repeated rows are taken as often as they
occur; reruns give the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relweave.session import materialize
from relweave.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
MAX_SOURCES = 1_000_000
ROWS_PER_RANGE = 1000
WORD = r"[^\x20\x09-\x0D]+"
#: numpy draws from fewer than 10**9 blocks.
MAX_BLOCKS = 500_000_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, number, target`` from one row (source, source_size, n_docs) per source.

    Weights repeat over the sources in code point order, null last. Ordered by
    how soon they are full, the sources up to some point get ``most`` times
    their size and the others share the rest by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    x = sizes.withColumn("number", F.row_number().over(by_name) - 1)
    x = x.withColumn("weight", F.get(cycle, F.col("number") % len(weights))).withColumn("limit", F.col("source_size") * most)
    everything = Window.partitionBy()
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    x = x.withColumn("total", F.sum("source_size").over(everything) * share)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    x = x.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    rest = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(everything)["level"]
    return x.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(rest * F.col("weight"))).select(
        "source", "source_size", "n_docs", "number", "target")


def _place_in_source(docs: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add ``at``: words of the source's earlier documents in hash order."""
    x = docs.join(sources, docs["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    ranges = F.ceil(F.col("n_docs") / ROWS_PER_RANGE)
    x = x.withColumn("order", F.xxhash64("id", "text_hash", F.lit(seed)))
    x = x.withColumn("range", F.floor((F.col("order") / 2.0**64 + 0.5) * ranges).cast("long"))
    sums = x.groupBy("number", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("number", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("number", "range").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return x.join(sums, ["number", "range"]).withColumn("at", F.col("start") + F.col("inside")).drop(
        "range", "start", "inside", "order")


def shard_blocks(quotas: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, count) of the blocks that ``shard`` gets of each source: one path down the splitting tree."""
    low, high, first, left = 0, shards, np.zeros_like(quotas), quotas
    while high - low > 1:
        middle, total = (low + high) // 2, int(left.sum())
        goes_left = total * (middle - low) // (high - low)
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(left, goes_left, method="marginals")
        if shard < middle:
            high, left = middle, draw
        else:
            low, first, left = middle, first + draw, left - draw
    return first, left


def _step(blocks: int) -> int:
    """A multiplier that permutes 0 .. blocks-1, near the golden section."""
    step = max(1, int(blocks * 0.618))
    while math.gcd(step, blocks) != 1:
        step += 1
    return step


def deal_blocks(spark: SparkSession, quotas: dict[int, int], shards: int, seed: int) -> DataFrame:
    """``number, block, shard`` for every block of every source."""
    numbers = np.array(sorted(quotas), dtype=np.int64)
    counts = np.array([quotas[n] for n in numbers.tolist()], dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                first, count = shard_blocks(counts, shard, shards, seed)
                for i in np.flatnonzero(count):
                    places = [(p * _step(int(counts[i])) + seed) % int(counts[i]) for p in range(first[i], first[i] + count[i])]
                    yield pd.DataFrame({"number": numbers[i], "block": places, "shard": shard})

    return spark.range(shards).mapInPandas(run, "number long, block long, shard long")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, block_words: int = 2048,
        blocks_per_shard: int = 256, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(documents, mix).

    Documents: ``id, text_hash, size, source_size, target, number, at`` for each row.
    Mix: ``id, text_hash, number, at, size, copy, words, shard, position`` for each time a
    document is taken; ``words`` are taken from its start.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    sources = materialize(source_targets(sizes, weights, share, most))
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
    placed = materialize(_place_in_source(sized, sources, seed))

    quotas = {r.number: r.target for r in sources.select("number", "target").collect() if r.target >= 0.5}
    block_words = max(block_words, math.ceil(sum(quotas.values()) / MAX_BLOCKS))
    quotas = {n: math.ceil(round(t) / block_words) for n, t in quotas.items()}
    shards = max(1, math.ceil(sum(quotas.values()) / blocks_per_shard))

    copies = placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
    begin = F.col("copy") * F.col("source_size") + F.col("at")
    words = F.least("size", F.round("target").cast("long") - begin)
    taken = copies.withColumn("words", words).filter("words > 0").withColumn("block", F.floor(begin / block_words).cast("long"))
    # Spark can't see that a shard stands for many blocks, and would send them all to every task.
    dealt = taken.join(deal_blocks(spark, quotas, shards, seed).hint("merge"), ["number", "block"])
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64("number", "at", "copy", F.lit(seed)), "number", "at", "copy")
    return placed, dealt.withColumn("position", F.row_number().over(shuffled)).select(
        "id", "text_hash", "number", "at", "size", "copy", "words", "shard", "position")


def first_words(text: Column, count: Column) -> Column:
    """The first ``count`` words of a text, joined by a space."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(f"({WORD})"), 1), F.lit(1), count.cast("int")), " ")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: the columns of ``docs`` with ``shard, position, copy``, one row each time a document is taken.

    Sort each shard by ``position`` to read it in shuffled order. A document on
    the edge of its source's target has only its first words.
    """
    placed, drawn = mix(docs, id_col, text_col, **options)
    if not placed.groupBy("id", "text_hash").count().filter("count > 1").isEmpty():
        docs = docs.dropDuplicates([id_col, text_col])  # each repeated row has draws of its own
    places = drawn.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("words").alias("_words"),
                          (F.col("words") < F.col("size")).alias("_cut"), F.struct("shard", "position", "copy").alias("_place"))
    same = docs[id_col].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_hash"))
    text = F.when(F.col("_cut"), first_words(docs[text_col], F.col("_words"))).otherwise(docs[text_col])
    kept = [text.alias(c) if c == text_col else docs[c] for c in docs.columns if c not in ("shard", "position", "copy")]
    return docs.join(places, same).select(*kept, "_place.*")


def mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's size and target."""
    placed, drawn = mix(read_table(spark, folder, "documents"))
    taken = drawn.groupBy("number", "at").agg(F.sum("words").alias("taken"))
    words = placed.filter("size > 0").join(taken, ["number", "at"], "left").unionByName(
        placed.filter("size = 0").withColumn("taken", F.lit(0).cast("long")))
    return words.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
