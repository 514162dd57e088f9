"""Data-quality rules return exactly the offending rows."""

from relweave.operators.checks import (check_report, duplicate_keys, missing_references, null_counts,
                                       outside_domain, rows_with_nulls)


def test_rules(spark):
    child = spark.createDataFrame([(1, 10, "a"), (2, 11, None), (2, None, "b"), (3, 99, "zz")],
                                  "id long, ref long, dom string")
    parent = spark.createDataFrame([(10,), (11,)], "pk long")
    assert sorted(r.id for r in missing_references(child, parent, "ref", "pk").collect()) == [3]
    assert [tuple(r) for r in duplicate_keys(child, ["id"]).collect()] == [(2, 2)]
    assert sorted(r.id for r in outside_domain(child, "dom", ["a", "b"]).collect()) == [3]
    assert sorted(r.ref for r in rows_with_nulls(child, ["dom"]).collect()) == [11]
    counts = {r.column_name: (r.null_rows, r.total_rows) for r in null_counts(child, ["ref", "dom"], "t").collect()}
    assert counts == {"ref": (1, 4), "dom": (1, 4)}
    report = {r.check: r.violations for r in check_report({"refs": missing_references(child, parent, "ref", "pk"),
                                                           "none": child.filter("id > 100")}).collect()}
    assert report == {"refs": 1, "none": 0}
