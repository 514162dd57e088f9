"""Distances between co-authors against a plain breadth-first search, and retention on a worked example."""

import datetime as dt
import random

import pytest

from relweave.plans.media import customer_retention
from relweave.plans.publications import coauthor_distances


@pytest.mark.parametrize("source", [None, 3])
def test_distances_match_plain_search(spark, source):
    rng = random.Random(2)
    links = [(p, rng.randrange(12)) for p in range(9) for _ in range(2)]
    links += [(100 + i, a) for i in range(3) for a in (20 + i, 21 + i)] + [(200, 3), (200, 20), (201, 40), (202, 41), (203, 41)]
    links += links[:3]
    near = {a: {b for p, b in links for q, c in links if p == q and c == a and b != a} for _, a in links}
    top = source if source is not None else min(near, key=lambda a: (-len({p for p, b in links if b == a}), a))
    steps, frontier = {top: 0}, [top]
    for a in frontier:
        for b in near[a] - steps.keys():
            steps[b] = steps[a] + 1
            frontier.append(b)
    expected = {(a, steps.get(a), min((b for b in near[a] if a in steps and steps[b] == steps[a] - 1), default=None)) for a in near}
    rows = coauthor_distances(spark.createDataFrame(links, "PMID long, AuthorID long"), source).collect()
    assert len(rows) == len(near) and {tuple(r) for r in rows} == expected and max(steps.values()) >= 4


def test_retention_counts_customers_once_a_month(spark):
    days = [(1, "2020-01-31"), (1, "2020-03-01"), (1, "2020-03-09"), (2, "2020-01-02"), (3, "2019-12-31"), (3, "2020-12-01"), (None, "2020-01-01")]
    invoices = spark.createDataFrame([(c, dt.datetime.fromisoformat(d)) for c, d in days], "customer_id long, invoice_date timestamp")
    found = {(str(r.cohort)[:7], r.months_since): (r.cohort_size, r.num_customers, r.share) for r in customer_retention(invoices).collect()}
    assert found == {("2020-01", 0): (2, 2, 1.0), ("2020-01", 2): (2, 1, 0.5), ("2019-12", 0): (1, 1, 1.0), ("2019-12", 12): (1, 1, 1.0)}
