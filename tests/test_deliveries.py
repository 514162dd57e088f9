"""Delivery tables: later deliveries continue ids, reruns change nothing, results equal one full load."""

import os

from pyspark.sql import functions as F

from relweave.plans import publications as P
from relweave.plans import strikes as S
from relweave.sources.xml import parse_article_records


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_strike_deliveries(spark, tmp_path):
    raw = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "strike_reports.parquet"))
    cut = raw.agg(F.percentile("line_no", 0.5)).first()[0]
    store = S.StrikeDeliveries(spark, str(tmp_path / "strikes"))
    assert store.load(raw.filter(F.col("line_no") <= cut), 1)
    assert store.load(raw.filter(F.col("line_no") > cut), 2)
    assert not store.load(raw.filter(F.col("line_no") > cut), 2)
    full = S.load_strikes(raw)
    cols = [c for c in S.INCIDENT_COLUMNS if c != "origin"]
    assert _rows(store.incidents().select(*cols)) == _rows(full.incidents.select(*cols))
    assert store.airports().count() == full.airports.count()
    assert store.store.marks(2)["max_aid"] == full.airports.count()


def test_publication_deliveries(spark, tmp_path):
    records = parse_article_records(
        spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "article_xml.parquet")))
    cut = records.agg(F.percentile("record_id", 0.5)).first()[0]
    store = P.PublicationDeliveries(spark, str(tmp_path / "pubs"))
    assert store.load(records.filter(F.col("record_id") <= cut), 1)
    assert store.load(records.filter(F.col("record_id") > cut), 2)
    assert not store.load(records.filter(F.col("record_id") > cut), 2)
    full = P.build_store(records)
    for name, df in full.tables().items():
        assert _rows(store.table(name)) == _rows(df), name
