"""What each text filter removes, in every order in which the filters can run.

A document carries the set of filters it fails. A state of the lattice is the
set of filters that have already run; from each state an edge leads to the next
state for every filter that has not. What a filter removes depends on the state
alone, not on the order that led there, so documents are counted once per set
of failures and once more per edge, never per order.

Paths are counted forwards (orders that reach a state) and backwards (orders
that complete it). Their product over an edge is the number of orders that use
the edge: summed over a filter's edges, weighted with what they remove, it gives
the filter's removals over all orders, its Shapley value times the number of
orders. The steps of a single order are read from the edges it passes.

Defined cases: a condition that is null does not fail; a null part is a part of
its own; a table without rows has no parts and no result.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.session import materialize
from relweave.sources.tables import read_table


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` for each step: filters that ran as bits, the next one, and how many orders take it."""
    states = range(1 << n)
    reaching, leaving = [0] * (1 << n), [0] * (1 << n)
    reaching[0] = leaving[-1] = 1
    for state in states:  # a state is larger than all that lead to it
        for f in range(n):
            if state >> f & 1:
                reaching[state] += reaching[state ^ 1 << f]
    for state in reversed(states):
        for f in range(n):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return [(state, f, reaching[state] * leaving[state | 1 << f])
            for state in states for f in range(n) if not state >> f & 1]


def count_failures(docs: DataFrame, filters: Mapping[str, Column], part: str, marks: Mapping[str, Column]) -> DataFrame:
    """``part, failed, docs`` and the ``marks``: documents per part and set of failed filters (as bits), in all and per mark."""
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    return docs.groupBy(F.col(part).alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("docs"), *[F.count_if(mark).alias(name) for name, mark in marks.items()])


def audit_steps(counts: DataFrame, names: str, marks: list[str]) -> DataFrame:
    """One row per part, order of the filters and step, from the result of ``count_failures``.

    ``names`` has one letter for each filter. Columns: ``part, filter_order,
    step, kept, removed, redundant, unique_fails``, a ``<mark>_lost`` for each
    mark, and ``shapley``.
    """
    spark, n = counts.sparkSession, len(names)
    edges = spark.createDataFrame([(state, f, 1 << f, orders) for state, f, orders in lattice_edges(n)],
                                  "state int, filter int, bit int, orders long")
    counts = materialize(counts)
    fails, earlier = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("state")) != 0

    def total(condition: Column, value: str = "docs") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")

    # Each count of a part meets each edge: the lattice has n * 2^(n-1) edges, whatever the number of documents.
    steps = counts.select("*", F.explode(F.array(*[F.lit(s) for s in range(1 << n)])).alias("state")).join(
        F.broadcast(edges), "state").groupBy("part", "state", "filter", "orders").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"), total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        *[total(fails & ~earlier, m).alias(f"{m}_lost") for m in marks])
    steps = materialize(steps)
    shapley = steps.groupBy(F.col("part").alias("_part"), F.col("filter").alias("_filter")).agg(
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    orders = spark.createDataFrame(
        [("".join(names[f] for f in order), i + 1, sum(1 << f for f in order[:i]), f)
         for order in permutations(range(n)) for i, f in enumerate(order)],
        "filter_order string, step int, state int, filter int")
    return (steps.join(shapley, F.col("part").eqNullSafe(F.col("_part")) & (F.col("filter") == F.col("_filter")))
            .join(F.broadcast(orders), ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    *[f"{m}_lost" for m in marks], "shapley"))


def repeats_earlier(docs: DataFrame, id_col: str, text_digest: str, out: str) -> DataFrame:
    """``docs`` with ``out``: whether a row with a smaller id has the same text (by its digest).

    The smallest id of each text is joined back by digest and id together, so a
    text that a third of all rows share is spread like any other. Rows without
    an id or a digest repeat nothing.
    """
    known = F.col(id_col).isNotNull() & F.col(text_digest).isNotNull()
    firsts = docs.filter(known).groupBy(text_digest).agg(F.min(id_col).alias(id_col)).withColumn("_first", F.lit(True))
    return docs.join(firsts, [text_digest, id_col], "left").withColumn(
        out, F.col("_first").isNull() & known).drop("_first")


def text_checks(text: Column) -> dict[str, Column]:
    """The conditions of the common text filters, by name; each is true for texts that fail it."""
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return {
        "short": F.size(words) < 200,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "capitals": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 3 * F.length(text).cast("long"),
        "symbols": text.rlike(r"[#$%&*|]"),
    }


def audit_filters_job(spark: SparkSession, folder: str) -> DataFrame:
    """The filters for short, repetitive, shouting, symbol-laden and repeated texts, per language and order.

    In ``filter_order`` they are A to E. Good and toxic documents, as the labels
    mark them, are counted where they are lost.
    """
    text = F.coalesce("text", F.lit(""))
    docs = materialize(read_table(spark, folder, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.unhex(F.sha2(text, 256)).alias("digest"),
        *[fails.alias(name) for name, fails in text_checks(text).items()]))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    docs = repeats_earlier(docs, "doc_id", "digest", "repeated").join(labels, "doc_id", "left")
    filters = {name: F.col(name) for name in ("short", "repetitive", "capitals", "symbols", "repeated")}
    counts = count_failures(docs, filters, "lang", {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
    return audit_steps(counts, "ABCDE", ["good", "toxic"])
