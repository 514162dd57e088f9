"""Writes that follow a crash or another kind of delivery, and rows that are easy to lose."""

from relweave.operators.graph import connected_components, min_label_components
from relweave.operators.sequence import lower_median
from relweave.operators.snapshots import SnapshotTable
from relweave.plans.media import customer_spend
from relweave.plans.publications import PublicationDeliveries
from relweave.plans.reports import file_reports, read_reports, store_reports
from relweave.plans.strikes import LOAD_COLUMNS, StrikeDeliveries

STRIKE = {"aircraft": "Airplane", "airport": "PORT", "flight_date": "3/7/2006 0:00", "airline": "AIR", "origin": "Ohio",
          "flight_phase": "Climb", "sky_conditions": "Overcast", "pilot_warned_flag": "Y", "altitude_ft": "10"}


def test_commit_after_a_commit_that_died(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.commit(spark.range(1))
    spark.range(9).write.parquet(table.path(2))  # written, but never marked as committed
    table.commit(spark.range(3))
    assert table.latest() == 2
    assert table.read().count() == 3


def test_csv_delivery_after_requests_keeps_rids_unique(spark, tmp_path):
    def reports(*rids):
        rows = [(i, *[{**STRIKE, "rid": str(r)}[c] for c in LOAD_COLUMNS]) for i, r in enumerate(rids)]
        return spark.createDataFrame(rows, "line_no long, " + ", ".join(f"{c} string" for c in LOAD_COLUMNS))

    request = spark.createDataFrame(
        [(1, "Airplane", "PORT", 2010, 5, 6, "AIR", "Ohio", "Climb", "Overcast", "Y", "10")],
        "request_id long, aircraft string, airport string, year int, month int, day int, airline string, origin string, "
        "flight_phase string, sky_conditions string, pilot_warned_flag string, altitude_ft string")
    store = StrikeDeliveries(spark, str(tmp_path / "s"))
    store.load(reports(10), 1)
    store.apply_requests(request, 2)
    store.load(reports(11, 12), 3)
    assert sorted(r.rid for r in store.incidents().collect()) == [10, 11, 12]


def test_record_without_a_pmid_is_a_repeat_across_deliveries(spark, tmp_path):
    schema = ("record_id long, PMID long, has_journal boolean, has_title boolean, issn string, journal_title string, "
              "year string, month string, medline_date string, article_title string, "
              "authors array<struct<last_name string, fore_name string, initials string>>")

    def records(record_id, name):
        return spark.createDataFrame([(record_id, None, True, True, "1", "J", "1990", "Jun", None, "T", [(name, "A", "B")])], schema)

    store = PublicationDeliveries(spark, str(tmp_path / "p"))
    store.load(records(1, "First"), 1)
    store.load(records(2, "Second"), 2)
    assert [r.LastName for r in store.table("Authors").collect()] == ["First"]


def test_empty_customer_is_read_back_empty(spark, tmp_path):
    docs = spark.createDataFrame([(1, "", "2021", "Q1", bytearray(b"x")), (2, "Acme", "2021", "Q1", bytearray(b"y"))],
                                 "doc_id long, customer string, year string, quarter string, content binary")
    holds = spark.createDataFrame([], "customer string, year string, quarter string")
    store_reports(file_reports(docs, holds).filed, str(tmp_path / "r"))
    assert {r.doc_id: r.customer for r in read_reports(spark, str(tmp_path / "r")).collect()} == {1: "", 2: "Acme"}


def test_spend_counts_invoices_whose_lines_have_no_price(spark):
    customers = spark.createDataFrame([(1, "L", "USA")], "customer_id long, last_name string, country string")
    invoices = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "invoice_id long, customer_id long")
    lines = spark.createDataFrame([(1, 1, 1, 2.0, 3), (2, 2, 1, None, 1)],
                                  "invoice_line_id long, invoice_id long, track_id long, unit_price double, quantity int")
    row = customer_spend(customers, invoices, lines).first()
    assert (row.num_invoices, row.num_invoices_with_lines, row.total_spent) == (3, 2, 6.0)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    edges = spark.createDataFrame([*chain, *[(1000, n) for n in range(1001, 1050)], (5000, 5000), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {**{n: 1 for n in range(1, 201)}, **{n: 1000 for n in range(1000, 1050)}}
    groups = spark.createDataFrame([(3, "x"), (2, "x"), (2, "y"), (9, "y"), (7, "z")], "m long, g string")
    assert {tuple(r) for r in min_label_components(groups, "m", "g").collect()} == {(3, 2), (2, 2), (9, 2), (7, 7)}


def test_lower_median(spark):
    for values, want in (([5], 5), ([1, 2, 3, 10**12], 2), ([7, 7, 7, 8, -4], 7), ([], None)):
        assert lower_median(spark.createDataFrame([(v,) for v in values], "x long"), "x", ranges=4) == want
