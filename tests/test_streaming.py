"""Streams stopped and restarted part-way give the batch result, whatever the arrival order."""

import os

from pyspark.sql import functions as F

from relweave.plans import authors as A
from relweave.plans import strikes as S
from relweave.streaming.feeds import AuthorChangeStream
from relweave.streaming.runner import file_stream, run_batches
from relweave.streaming.strike_stream import StrikeStreamState
from tests.compare import normalise


def stage(df, path, files):
    (df.withColumn("_r", F.rand(11)).repartitionByRange(files, "_r").sortWithinPartitions("_r").drop("_r")
     .write.parquet(path))


def test_strike_stream_restart(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = spark.read.parquet(os.path.join(base, "strike_reports.parquet"))
    stage(raw, str(tmp_path / "in"), 6)
    state = StrikeStreamState(spark, str(tmp_path / "state"))
    ckpt = str(tmp_path / "ckpt")
    stream = file_stream(spark, str(tmp_path / "in"), raw.schema, files_per_batch=1)
    query = stream.writeStream.foreachBatch(state.handle).option("checkpointLocation", ckpt) \
        .trigger(processingTime="0 seconds").start()
    while not state.store.batches():
        query.awaitTermination(0.5)
    query.stop()
    run_batches(file_stream(spark, str(tmp_path / "in"), raw.schema, files_per_batch=1), state.handle, ckpt)
    batch = S.load_strikes(raw)
    names = batch.airports.select(F.col("aid").alias("origin"), "airportName", "state")
    want = batch.incidents.join(names, "origin").drop("origin")
    got = state.incidents_by_name()
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())
    months = batch.incidents.filter(F.col("date").isNotNull()).groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")).count()
    assert normalise(state.monthly_counts().collect()) == normalise(months.collect())


def test_author_stream(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    changes = spark.read.parquet(os.path.join(base, "author_changes.parquet"))
    stage(changes.unionByName(changes.limit(20)), str(tmp_path / "in"), 4)
    stream_state = AuthorChangeStream(spark, str(tmp_path / "state"))
    run_batches(file_stream(spark, str(tmp_path / "in"), changes.schema, files_per_batch=1),
                stream_state.handle, str(tmp_path / "ckpt"))
    want = A.apply_author_changes(changes)
    assert normalise(stream_state.authors().collect()) == normalise(want.authors.collect())
    assert normalise(stream_state.audit_log().collect()) == normalise(want.audit_log.collect())


def test_strike_stream_airports_seen(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = spark.read.parquet(os.path.join(base, "strike_reports.parquet"))
    stage(raw, str(tmp_path / "in"), 3)
    state = StrikeStreamState(spark, str(tmp_path / "state"))
    run_batches(file_stream(spark, str(tmp_path / "in"), raw.schema, files_per_batch=1), state.handle,
                str(tmp_path / "ckpt"))
    seen = state.airports_seen()
    assert seen.count() == seen.select("name_key", "state_key").distinct().count()
    assert seen.count() == S.load_strikes(raw).airports.count()
    quarantined = state.quarantine().count()
    assert quarantined + state.incidents_by_name().count() == raw.count()


def test_strike_stream_compaction(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = spark.read.parquet(os.path.join(base, "strike_reports.parquet"))
    first, second = raw.filter(F.col("line_no") % 2 == 0), raw.filter(F.col("line_no") % 2 == 1)
    stage(first, str(tmp_path / "in" / "a"), 2)
    state = StrikeStreamState(spark, str(tmp_path / "state"), compact_every=2)
    ckpt = str(tmp_path / "ckpt")
    run_batches(file_stream(spark, str(tmp_path / "in" / "*"), raw.schema, files_per_batch=1), state.handle, ckpt)
    assert state.base.versions() == [2]
    stage(second, str(tmp_path / "in" / "b"), 3)
    run_batches(file_stream(spark, str(tmp_path / "in" / "*"), raw.schema, files_per_batch=1), state.handle, ckpt)
    batch = S.load_strikes(raw)
    names = batch.airports.select(F.col("aid").alias("origin"), "airportName", "state")
    want = batch.incidents.join(names, "origin").drop("origin")
    assert normalise(state.incidents_by_name().select(*want.columns).collect()) == normalise(want.collect())
    assert state.compact() and state.base.versions()[-1] == state.store.batches()[-1]
    assert normalise(state.incidents_by_name().select(*want.columns).collect()) == normalise(want.collect())


def test_author_stream_compaction(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    changes = spark.read.parquet(os.path.join(base, "author_changes.parquet"))
    first, second = changes.filter(F.col("change_id") % 3 != 0), changes.filter(F.col("change_id") % 3 == 0)
    stage(first, str(tmp_path / "in" / "a"), 2)
    stream_state = AuthorChangeStream(spark, str(tmp_path / "state"), compact_every=2)
    ckpt = str(tmp_path / "ckpt")
    run_batches(file_stream(spark, str(tmp_path / "in" / "*"), changes.schema, files_per_batch=1),
                stream_state.handle, ckpt)
    assert stream_state.base.versions() == [2]
    stage(second, str(tmp_path / "in" / "b"), 2)
    run_batches(file_stream(spark, str(tmp_path / "in" / "*"), changes.schema, files_per_batch=1),
                stream_state.handle, ckpt)
    want = A.apply_author_changes(changes)
    assert normalise(stream_state.authors().collect()) == normalise(want.authors.collect())
    assert normalise(stream_state.audit_log().collect()) == normalise(want.audit_log.collect())
    assert normalise(stream_state.rejects().collect()) == normalise(want.rejects.collect())
