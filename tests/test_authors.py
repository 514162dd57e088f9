"""The author feed against a sequential replay of the same changes, one change at a time."""

import datetime as dt
import os
import re

import pandas as pd
import pytest

from relweave.plans import authors as A
from tests.compare import normalise

AFF = {1: "PT", 2: "FT", 3: "Contract"}
EMAIL = re.compile(r"^.+@.+\..+$", re.S)


def _code(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def replay(changes: pd.DataFrame):
    """Apply changes one by one, as a row loop would."""
    rows = changes.drop_duplicates("change_id").sort_values("change_id")
    state, log, rejects = {}, [], []
    for r in rows.itertuples(index=False):
        r = {k: (None if pd.isna(v) else v) for k, v in r._asdict().items()}
        op = (r["op"] or "").strip(" \t\r\n").upper()
        aid = r["aid"]
        code = _code(r["affiliation"])
        complete = r["name"] is not None and r["email"] is not None and r["affiliation"] is not None
        aff_ok = code in AFF
        email_ok = r["email"] is not None and bool(EMAIL.match(r["email"]))
        present = aid in state

        def image(v):
            return "{Name:%s Email:%s Affiliation:%s}" % (v[0], v[1], AFF[v[2]])

        if op not in ("INSERT", "UPDATE", "DELETE"):
            rejects.append((r["change_id"], aid, "bad_op"))
        elif op == "INSERT":
            if present:
                rejects.append((r["change_id"], aid, "duplicate_key"))
            elif not complete:
                rejects.append((r["change_id"], aid, "missing_value"))
            elif not aff_ok:
                rejects.append((r["change_id"], aid, "bad_affiliation"))
            elif not email_ok:
                rejects.append((r["change_id"], aid, "bad_email"))
            else:
                state[aid] = (r["name"], r["email"], code)
                log.append((r["change_id"], "INSERT", None, image(state[aid])))
        elif op == "UPDATE":
            if not present:
                continue
            if not complete:
                rejects.append((r["change_id"], aid, "missing_value"))
            elif not aff_ok:
                rejects.append((r["change_id"], aid, "bad_affiliation"))
            else:
                old = state[aid]
                state[aid] = (r["name"], r["email"], code)
                log.append((r["change_id"], "UPDATE", image(old), image(state[aid])))
        else:
            if present:
                log.append((r["change_id"], "DELETE", image(state.pop(aid)), None))
    authors = [(aid, v[0], v[1], v[2]) for aid, v in state.items()]
    audit = [(i + 1, c, t, o, n) for i, (c, t, o, n) in enumerate(log)]
    return authors, audit, rejects


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_matches_replay(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    path = os.path.join(base, "author_changes.parquet")
    authors, audit, rejects = replay(pd.read_parquet(path))
    result = A.apply_author_changes(spark.read.parquet(path))
    assert normalise(result.authors.collect()) == normalise(authors)
    got_audit = [(r.id, r.change_id, r.DmlType, r.OldRowData, r.NewRowData) for r in result.audit_log.collect()]
    assert normalise(got_audit) == normalise(audit)
    assert normalise(result.rejects.collect()) == normalise(rejects)


def test_small_scenario(spark):
    # made-up authors and emails for the test
    rows = [
        (1, "INSERT", 1, "Ann", "ann@example.com", "3"),
        (2, "INSERT", 2, "Bo", "bo@example.com", "1"),
        (3, "INSERT", 3, "Cy", "cy@example.com", "2"),
        (4, "DELETE", 1, None, None, None),
        (5, "insert", 4, "Di", "di@example.com", "1"),
        (6, " UPDATE", 2, "Bea", "bo@example.com", "1"),
        (7, "INSERT", 5, "Ed", "ann.example.com", "1"),
        (8, "INSERT", 5, "Ed", "ed@example.com", " 1"),
        (9, "UPDATE", 9, "Zed", "z@example.com", "1"),
        (10, "MERGE", 2, "Bo", "bo@example.com", "1"),
        (11, "INSERT", 2, "Bo", "bo@example.com", "1"),
        (8, "INSERT", 5, "Ed", "ed@example.com", " 1"),
    ]
    df = spark.createDataFrame(
        [(c, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=c), o, a, n, e, f) for c, o, a, n, e, f in rows],
        "change_id long, changed_at timestamp_ntz, op string, aid long, name string, email string, affiliation string")
    result = A.apply_author_changes(df)
    assert sorted(tuple(r) for r in result.authors.collect()) == [
        (2, "Bea", "bo@example.com", 1), (3, "Cy", "cy@example.com", 2),
        (4, "Di", "di@example.com", 1), (5, "Ed", "ed@example.com", 1)]
    log = [(r.id, r.change_id, r.DmlType, r.OldRowData, r.NewRowData) for r in result.audit_log.orderBy("id").collect()]
    assert log[3] == (4, 4, "DELETE", "{Name:Ann Email:ann@example.com Affiliation:Contract}", None)
    assert log[4] == (5, 5, "INSERT", None, "{Name:Di Email:di@example.com Affiliation:PT}")
    assert log[5][2:] == ("UPDATE", "{Name:Bo Email:bo@example.com Affiliation:PT}",
                          "{Name:Bea Email:bo@example.com Affiliation:PT}")
    assert len(log) == 7
    assert sorted(tuple(r) for r in result.rejects.collect()) == [
        (7, 5, "bad_email"), (10, 2, "bad_op"), (11, 2, "duplicate_key")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_follow_the_log(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    changes = pd.read_parquet(os.path.join(base, "author_changes.parquet")).drop_duplicates("change_id").set_index("change_id")
    authors, audit, _ = replay(changes.reset_index())
    versions = {}
    for _, change, kind, old, new in audit:
        mine = versions.setdefault(int(changes.aid[change]), [])
        if old != new:
            if mine and mine[-1][2] is None:
                mine[-1][2] = change
            if kind != "DELETE":
                mine.append([new, change, None])
    got = A.author_history_job(spark, base).collect()
    images = [(r.aid, r.version, "{Name:%s Email:%s Affiliation:%s}" % (r.name, r.email, AFF[r.affiliation]), r.from_change, r.to_change)
              for r in got]
    assert normalise(images) == normalise([(aid, i, *v) for aid, mine in versions.items() for i, v in enumerate(mine, 1)])
    assert all(r.valid_from == changes.changed_at[r.from_change] for r in got)
    assert all(r.valid_to == (None if r.to_change is None else changes.changed_at[r.to_change]) for r in got)
    assert normalise([(r.aid, r.name, r.email, r.affiliation) for r in got if r.to_change is None]) == normalise(authors)


def test_latency_example(spark):
    times = [dt.datetime(2024, 1, 1, 10, m) for m in (0, 5, 1, 6)]
    rows = spark.createDataFrame([*enumerate(times), (2, times[2])], "change_id long, changed_at timestamp_ntz")
    got = A.feed_latency(rows).orderBy("change_id").collect()
    assert [r.late_seconds for r in got] == [0, 0, 240, 0] and [r.latest_before for r in got] == [None, times[0], times[1], times[1]]
