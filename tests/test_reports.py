"""Report filing: names, holds, replacement of same-named reports, and folders left untouched."""

from relweave.plans.reports import file_reports, read_reports, replay_calls, store_reports

DOCS = "doc_id long, customer string, year string, quarter string, content binary"


def test_filing(spark, tmp_path):
    docs = spark.createDataFrame([
        (1, "Acme", "2021", "Q2", b"one"), (2, "Acme", "2021", "Q2", b"two"), (3, "Bolt", "2021", "Q2", b"b"),
        (4, "Acme", "2022", "Q1", b"held"), (5, None, "2022", "Q1", b"none")], DOCS)
    holds = spark.createDataFrame([("Acme", "2022", "Q1")], "customer string, year string, quarter string")
    filing = file_reports(docs, holds)
    filed = {r.file_name: (r.doc_id, bytes(r.content)) for r in filing.filed.collect()}
    assert filed == {"Acme.2021.Q2.pdf": (2, b"two"), "Bolt.2021.Q2.pdf": (3, b"b")}
    assert [tuple(r) for r in filing.blocked.collect()] == [(4, "Acme.2022.Q1.pdf")]

    root = str(tmp_path / "reports")
    store_reports(filing.filed, root)
    # a later run files a newer Acme report and nothing else: the Bolt folder stays as it was
    newer = spark.createDataFrame([(9, "Acme", "2021", "Q2", b"nine")], DOCS)
    store_reports(file_reports(newer, holds).filed, root)
    back = {r.file_name: (r.doc_id, bytes(r.content), r.year) for r in read_reports(spark, root).collect()}
    assert back == {"Acme.2021.Q2.pdf": (9, b"nine", "2021"), "Bolt.2021.Q2.pdf": (3, b"b", "2021")}
    assert sorted(p.name for p in (tmp_path / "reports" / "year=2021" / "quarter=Q2").iterdir()) == [
        "customer=Acme", "customer=Bolt"]


def test_many_small_folders_are_shared_by_tasks_and_listed_together(spark, tmp_path):
    docs = spark.range(120).selectExpr("id as doc_id", "concat('C', id div 3) as customer", "'2021' as year",
                                       "concat('Q', id % 3) as quarter", "encode(string(id), 'UTF-8') as content")
    none = spark.createDataFrame([], "customer string, year string, quarter string")
    root = tmp_path / "reports"
    store_reports(file_reports(docs, none).filed, str(root))
    files = list(root.glob("year=*/quarter=*/customer=*/*.parquet"))
    assert len(files) == 120 and len({f.name.split("-")[1] for f in files}) > 1
    context = spark.sparkContext
    context.setJobGroup("list-reports", "list the folders of reports")
    reports = read_reports(spark, str(root))
    listing = context.statusTracker().getJobIdsForGroup("list-reports")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(listing) == 1
    assert {(r.file_name, bytes(r.content)) for r in reports.collect()} == {
        (f"C{i // 3}.2021.Q{i % 3}.pdf", str(i).encode()) for i in range(120)}

    store_reports(file_reports(docs.limit(0), none).filed, str(tmp_path / "empty"))
    assert read_reports(spark, str(tmp_path / "empty")).count() == 0


def test_calls_on_one_busy_folder(spark):
    actions = [("store", "a"), ("lock", None), ("lock", None), ("store", "b"), ("release", None), ("store", None), ("store", "c"), ("Lock", None)] * 30
    rows = [(i, action, "A. B", "2021", "Q2", content) for i, (action, content) in enumerate(actions)]
    rows += [(-2, "lock", "C", "2021", "Q1", None), (900, "lock", "A. B", "2021", "Q2", None), (900, "lock", "A. B", "2021", "Q2", None), (5000, "view", "D", "1", "Q1", None)]
    calls = spark.createDataFrame(rows, "call_id long, action string, customer string, year string, quarter string, content string")
    replay = replay_calls(calls)
    found = {r.customer: (r.file_name, r.report_call_id, r.num_stored, r.num_blocked, r.num_failed_locks, r.locked) for r in replay.folders.collect()}
    assert found == {"A. B": ("A. B.2021.Q2.pdf", 238, 60, 30, 30, True), "C": ("C.2021.Q1.pdf", None, 0, 0, 0, True)}
    assert [(r.doc_id, bytes(r.content)) for r in replay.reports.collect()] == [(238, b"c")]
    assert sorted(r.call_id for r in replay.blocked.collect()) == list(range(3, 240, 8))
