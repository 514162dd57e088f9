"""Filter audits against running the filters one after another, in every order."""

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from relweave.llm import filter_audit

TEXTS = ["short", "a b " * 120, " ".join(f"w{i}" for i in range(250)), " ".join(f"W{i}" for i in range(250)), "", None,
         " ".join(f"w{i}" for i in range(250)) + " #", "A|A " * 300, "É é x", "w\x0bx\x0cy\r\nz"]


def replay(rows):
    """Expected result by part, order and step; ``rows`` hold (id, text, part, quality, toxic)."""
    failed = []
    for i, text, part, quality, toxic in rows:
        text = text or ""
        words = text.encode().split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": any((other or "") == text and j < i for j, other, *_ in rows)}
        failed.append((part or "", {f for f in fails if fails[f]}, quality == 1, toxic == 1))
    out, shapley = {}, Counter()
    for part in {p for p, *_ in failed}:
        for order in permutations("ABCDE"):
            left = [d for d in failed if d[0] == part]
            everything = left
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[part, f] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in d[1] for d in everything) - len(gone), sum(d[1] == {f} for d in everything),
                    sum(d[2] for d in gone), sum(d[3] for d in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_and_step(spark, tmp_path):
    rng = random.Random(12)
    rows = [(i, rng.choice(TEXTS), rng.choice(["en", "de", None]), rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    table.select("doc_id", "text", "lang").withColumn("failed", F.lit("mine")).write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", "quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit.audit_filters_job(spark, str(tmp_path)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == replay(rows) and len(got) == 3 * 600


def test_each_order_uses_one_edge_a_step():
    edges = filter_audit.lattice_edges(4)
    assert len(edges) == 4 * 8 and sum(orders for *_, orders in edges) == 24 * 4


def test_odd_rows(spark):
    rows = [(1, "x"), (1, "x"), (2, "x"), (None, "x"), (3, None), (4, None)]
    docs = spark.createDataFrame(rows, "id long, digest string")
    got = filter_audit.repeats_earlier(docs, "id", "digest", "repeated").collect()
    assert Counter((r.id, r.repeated) for r in got) == {(1, False): 2, (2, True): 1, (None, False): 1, (3, False): 1, (4, False): 1}
    counts = filter_audit.count_failures(docs.limit(0).withColumn("part", F.lit("a")), {"f": F.col("id") > 1}, "part", {})
    assert filter_audit.audit_steps(counts, "F", []).count() == 0
    counts = filter_audit.count_failures(docs, {"f": F.col("id") > 1, "g": F.col("digest") == "x"}, "digest", {})
    steps = filter_audit.audit_steps(counts, "FG", [])
    assert steps.count() == 8 and {r.part for r in steps.collect()} == {"x", None}
