"""Author statements against a replay that runs one statement after another. Names and emails are made up."""

import os
import random

import pandas as pd
import pytest

from relweave.plans import author_statements as S
from tests.compare import normalise
from tests.test_authors import AFF, EMAIL, _code, replay


def run_statements(people, statements, top):
    """``people`` is {aid: (name, email, affiliation)}; returns (authors, audit entries, refused inserts)."""
    people, updates, log, refused = dict(people), dict.fromkeys(people, 0), [], []

    def image(person):
        return "{Name:%s Email:%s Affiliation:%s}" % (person[0], person[1], AFF[person[2]])

    for number, kind, where, name, email, affiliation in sorted({s[0]: s for s in statements}.values()):
        if kind == "INSERT":
            code = _code(affiliation)
            if None in (name, email, affiliation):
                refused.append((number, "missing_value"))
            elif code not in AFF:
                refused.append((number, "bad_affiliation"))
            elif not EMAIL.match(email):
                refused.append((number, "bad_email"))
            else:
                top += 1
                people[top], updates[top] = (name, email, code), 0
                log.append((number, top, "INSERT", None, image(people[top])))
        elif kind == "UPDATE" and where is not None and name is not None:
            for aid in sorted(people):
                if people[aid][0] == where:
                    before, people[aid] = people[aid], (name, *people[aid][1:])
                    updates[aid] += 1
                    log.append((number, aid, "UPDATE", image(before), image(people[aid])))
    log = [(i, s, *rest) for i, (s, _, *rest) in enumerate(log, 1)]
    return [(aid, *p, updates[aid]) for aid, p in people.items()], log, refused


def rows_of(result):
    log = result.audit_log.select("id", "statement_id", "DmlType", "OldRowData", "NewRowData")
    return [normalise(df.collect()) for df in (result.authors, log, result.rejects)]


@pytest.mark.parametrize("seed", [1, 2])
def test_long_chains_of_names(spark, seed):
    rng = random.Random(seed)
    names = ["a", "b", "c", "d ", "D", "e"]
    people = {i: (rng.choice([*names, "nobody"]), f"p{i}@example.com", 1 + i % 3) for i in range(1, 9)}
    statements = []
    for i in range(-3, 160):
        kind = rng.choice(["UPDATE"] * 8 + ["INSERT", "INSERT", "update", "DELETE"])
        where, name = (rng.choice([*names, None] if rng.random() < 0.2 else names[:3]) for _ in range(2))
        statements.append((i, kind, where, name, rng.choice(["x@example.com", "x@example.com", "x", None]), rng.choice(["1", " 2", "4", None])))
    expected = run_statements(people, statements, 20)
    assert max(r[-1] for r in expected[0]) > 8
    table = spark.createDataFrame([*statements, *statements[:5]],
                                  "statement_id long, kind string, where_name string, name string, email string, affiliation string")
    authors = spark.createDataFrame([(i, *p) for i, p in people.items()], "aid long, name string, email string, affiliation int")
    assert rows_of(S.apply_statements(authors, table, 20)) == [normalise(x) for x in expected]
    if seed == 1:
        alone = S.apply_statements(authors.limit(0), table.filter("kind = 'INSERT'").limit(0))
        assert [x.count() for x in (alone.authors, alone.audit_log, alone.rejects)] == [0, 0, 0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statements_after_the_feed(spark, scale, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    changes, statements = (f"{base}/{name}.parquet" for name in ("author_changes", "author_statements"))
    feed = pd.read_parquet(changes)
    authors, audit, _ = replay(feed)
    inserts = {change for _, change, kind, *_ in audit if kind == "INSERT"}
    top = int(feed[feed.change_id.isin(inserts)].aid.max())
    rows = spark.read.parquet(statements).select("statement_id", "kind", "where_name", "name", "email", "affiliation").collect()
    expected = run_statements({a[0]: a[1:] for a in authors}, [tuple(r) for r in rows], top)
    table = S.apply_statements_to_feed(spark.read.parquet(changes), spark.read.parquet(statements), str(tmp_path / "t"))
    assert normalise(table.read("authors", [2]).collect()) == normalise(expected[0])
    assert normalise(table.read("rejects").collect()) == normalise(expected[2])
    log = table.read("audit_log").orderBy("id").collect()
    assert [r.id for r in log] == list(range(1, len(audit) + len(expected[1]) + 1))
    assert [(r.statement_id, r.DmlType, r.OldRowData, r.NewRowData) for r in log[len(audit):]] == [e[1:] for e in expected[1]]
