"""Sketch-based answers stay within their error bounds of the exact answers; the damage model beats chance."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from relweave.plans import damage_model as D
from relweave.plans import media as M
from relweave.plans import strikes as S


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_estimate(spark, scale):
    invoices = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "store_invoices.parquet"))
    est = {(r.billing_country, r.billing_state): (r.n_invoices, r.est_customers)
           for r in M.approx_distinct_buyers_per_state(invoices).collect()}
    exact = {(r.billing_country, r.billing_state): (r.n, r.c) for r in invoices.groupBy(
        "billing_country", "billing_state").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("c")).collect()}
    assert est.keys() == exact.keys()
    for key, (n, c) in exact.items():
        assert est[key][0] == n
        assert abs(est[key][1] - c) <= 0.03 * c


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_altitude_quantiles_and_heavy_airports(spark, scale):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "strike_reports.parquet"))
    load = S.load_strikes(raw)
    feet = {}
    for r in load.incidents.select("flightPhase", S.altitude_feet(F.col("altitude")).alias("f")).collect():
        if r.f is not None:
            feet.setdefault(r.flightPhase, []).append(r.f)
    for r in S.approx_altitude_quantiles(load.incidents).collect():
        values = sorted(feet[r.flightPhase])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    counts = {r.origin: r.c for r in load.incidents.groupBy("origin").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    heavy = {r.aid: r.est_incidents for r in S.approx_top_airports(load.incidents, load.airports).collect()}
    assert {a for a, c in counts.items() if c >= 0.02 * total} <= set(heavy)
    assert all(counts[a] >= 0.01 * total and abs(e - counts[a]) <= 0.005 * total for a, e in heavy.items())


def test_damage_model_beats_chance(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "strike_reports.parquet"))
    examples = D.training_examples(raw)
    model, scored = D.fit_and_score(examples, str(tmp_path / "model"))
    assert D.holdout_auc(scored) >= 0.66
    holdout = examples.filter("holdout").count()
    assert scored.count() == holdout
    assert scored.filter((F.col("p_damage") < 0) | (F.col("p_damage") > 1)).count() == 0
    _, again = D.fit_and_score(examples)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in scored.collect())
