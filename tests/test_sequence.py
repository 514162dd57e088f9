"""Ordered numbering and carried state against plain Python, under different partition counts."""

import random

import pytest
from pyspark.sql import functions as F

from relweave.operators.dedupe import first_by
from relweave.operators.sequence import carry_last, number_rows, prefix_sum


@pytest.mark.parametrize("buckets", [1, 3, 17])
def test_number_rows_is_global_order(spark, buckets):
    random.seed(3)
    keys = random.sample(range(-500, 5000), 700)
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k long, w long").repartition(5)
    out = number_rows(df, ["k"], "n", start=10, buckets=buckets).collect()
    got = {r.k: r.n for r in out}
    want = {k: i + 10 for i, k in enumerate(sorted(keys))}
    assert got == want


def test_prefix_sum_exclusive_and_inclusive(spark):
    rows = [(k, (k * 13) % 5) for k in range(1, 400)]
    df = spark.createDataFrame(rows, "k long, w long")
    ex = {r.k: r.s for r in prefix_sum(df, ["k"], "w", "s", buckets=6).collect()}
    inc = {r.k: r.s for r in prefix_sum(df, ["k"], "w", "s", inclusive=True, buckets=6).collect()}
    running = 0
    for k, w in rows:
        assert ex[k] == running
        running += w
        assert inc[k] == running


def test_prefix_sum_two_order_columns(spark):
    rows = [(k // 3, k % 3, 1) for k in range(90)]
    df = spark.createDataFrame(rows, "a long, b long, w long")
    got = {(r.a, r.b): r.s for r in prefix_sum(df, ["a", "b"], "w", "s", buckets=4).collect()}
    assert got == {(a, b): i for i, (a, b, _) in enumerate(sorted(rows))}


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, ["k"], "n").count() == 0


@pytest.mark.parametrize("buckets", [1, 4, 50])
def test_carry_last_per_key(spark, buckets):
    random.seed(5)
    rows = []
    for order in range(1, 600):
        key = 1 if order % 3 else random.randint(2, 20)   # key 1 holds two thirds of the rows
        value = random.choice([None, None, f"v{order}"])
        rows.append((key, order, value))
    df = spark.createDataFrame(rows, "key long, o long, v string")
    got = {r.o: r.last for r in carry_last(df, ["key"], "o", F.col("v"), "last", buckets=buckets).collect()}
    seen = {}
    for key, order, value in rows:
        assert got[order] == seen.get(key)
        if value is not None:
            seen[key] = value


def test_first_by_keeps_smallest_order(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("A", 2, "z"), (None, 5, "n"), (None, 4, "m")]
    df = spark.createDataFrame(rows, "name string, o long, v string")
    got = sorted(((r["_k0"], r.o, r.v) for r in first_by(df, [F.lower("name")], ["o"], keep=["o", "v"]).collect()),
                 key=repr)
    assert got == sorted([("a", 1, "y"), (None, 4, "m")], key=repr)
