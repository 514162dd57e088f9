"""File customer reports into a ``year / quarter / customer`` folder hierarchy.

A report is named ``customer.year.quarter.pdf``. Folders on hold are not
touched: their reports are returned as blocked instead of being filed. When
several reports carry the same name, the one with the largest ``doc_id``
replaces the others. The hierarchy is a Parquet table partitioned by year,
quarter and customer with a binary ``content`` column; writing uses dynamic
partition overwrite, so only the folders being filed are replaced and partition
pruning turns a folder lookup into a directory listing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relweave.operators.sequence import carry_last
from relweave.operators.snapshots import folder_names
from relweave.session import materialize, work_dir
from relweave.sources.tables import Tables

FOLDER_KEYS = ["customer", "year", "quarter"]
PARTITION_ORDER = ["year", "quarter", "customer"]
REPORT_COLUMNS = ["file_name", "customer", "year", "quarter", "doc_id", "content"]

REPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("doc_id", T.LongType()),
    T.StructField("content", T.BinaryType()), T.StructField("filed_for", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("quarter", T.StringType()), T.StructField("customer", T.StringType())])


def report_name(customer="customer", year="year", quarter="quarter"):
    """``customer.year.quarter.pdf``."""
    return F.concat(F.concat_ws(".", F.col(customer), F.col(year), F.col(quarter)), F.lit(".pdf"))


@dataclass
class Filing:
    filed: DataFrame     # one row per report name in a free folder
    blocked: DataFrame   # doc_id, file_name of every report in a held folder


def file_reports(docs: DataFrame, holds: DataFrame) -> Filing:
    """Split reports ``(doc_id, customer, year, quarter, content)`` into filed and blocked ones."""
    named = docs.filter(F.col("customer").isNotNull()).withColumn("file_name", report_name())
    held = holds.select(*FOLDER_KEYS).distinct()
    blocked = named.join(held, FOLDER_KEYS, "left_semi").select("doc_id", "file_name")
    free = named.join(held, FOLDER_KEYS, "left_anti")
    # Names and ids are compared first; only the contents that stay move.
    latest = free.groupBy("file_name").agg(F.max("doc_id").alias("doc_id"))
    filed = free.join(latest, ["file_name", "doc_id"], "left_semi").dropDuplicates(["file_name", "doc_id"])
    return Filing(filed.select("file_name", *FOLDER_KEYS, "doc_id", "content"), blocked)


def store_reports(filed: DataFrame, root: str) -> None:
    """Write filed reports under ``root/year=/quarter=/customer=``, replacing only those folders.

    A folder name can't tell an empty customer from none, so the name is kept
    in the data as well (``filed_for``). Every folder costs a file, however
    small, so the folders are dealt over a fixed number of tasks, not merged into
    few tasks by their bytes.
    """
    tasks = int(filed.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (filed.select("file_name", "doc_id", "content", F.col("customer").alias("filed_for"), *PARTITION_ORDER)
     .repartition(tasks, *PARTITION_ORDER)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_ORDER).parquet(root))


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The filed reports, with partition values read as text.

    The customers' folders are named by a pattern, so they are listed by one
    job together, not by one job for each quarter.
    """
    reader = spark.read.schema(REPORT_SCHEMA).option("basePath", root)
    years = any(name.startswith("year=") for name in folder_names(spark, root))
    found = reader.parquet(f"{root}/year=*/quarter=*/customer=*" if years else root)
    return (found.withColumn("customer", F.col("filed_for"))
            .select(*REPORT_COLUMNS))


# --- calls to the archive --------------------------------------------------------------------

ACTIONS = ["lock", "store", "release"]


@dataclass
class ArchiveReplay:
    folders: DataFrame   # one row per folder: its report's call, counts of calls, and whether it ends up locked
    reports: DataFrame   # the report in each folder that has one
    blocked: DataFrame   # store calls that met a locked folder


def replay_calls(calls: DataFrame) -> ArchiveReplay:
    """Replay lock, store and release calls in ``call_id`` order.

    Whether a folder is locked before a call depends on its latest earlier lock
    or release alone: a lock leaves it locked even if it fails. So the state
    before every call is carried within ranges of the order and across them,
    and a folder with a third of all calls is spread over all ranges. Contents
    take no part until it is known which ones stay.
    """
    slim = calls.filter(F.col("action").isin(ACTIONS)).select(
        "call_id", *FOLDER_KEYS, "action", F.col("content").isNotNull().alias("filled")).dropDuplicates(["call_id"])
    switch = F.when(F.col("action") != "store", F.col("action"))
    seen = materialize(carry_last(materialize(slim), FOLDER_KEYS, "call_id", switch, "switched").withColumn(
        "met_lock", F.coalesce(F.col("switched") == "lock", F.lit(False))))
    store, lock = F.col("action") == "store", F.col("action") == "lock"
    filed = store & ~F.col("met_lock") & F.col("filled")
    release = F.col("action") == "release"
    folders = seen.groupBy(*FOLDER_KEYS).agg(
        F.max(F.when(filed, F.col("call_id"))).alias("report_call_id"), F.count_if(filed).alias("num_stored"),
        F.count_if(store & F.col("met_lock")).alias("num_blocked"), F.count_if(lock & F.col("met_lock")).alias("num_failed_locks"),
        F.max(F.when(lock, F.col("call_id"))).alias("_locked"), F.max(F.when(release, F.col("call_id"))).alias("_released"))
    locked = F.col("_locked").isNotNull() & (F.col("_released").isNull() | (F.col("_locked") > F.col("_released")))
    folders = materialize(folders.withColumns({"file_name": report_name(), "locked": locked}).drop("_locked", "_released"))
    last = folders.select(F.col("report_call_id").alias("call_id"), "file_name").filter("call_id is not null")
    reports = calls.join(last, "call_id").dropDuplicates(["call_id"]).select(
        "file_name", *FOLDER_KEYS, F.col("call_id").alias("doc_id"), F.encode("content", "UTF-8").alias("content"))
    return ArchiveReplay(folders, reports, seen.filter(store & F.col("met_lock")).select("call_id", *FOLDER_KEYS))


def replay_report_calls_job(spark: SparkSession, base: str) -> DataFrame:
    """The final folders of the report archive, with the reports as written by year, quarter and customer."""
    replay, root = replay_calls(Tables(spark, base).report_calls), work_dir(spark, "report-archive")
    store_reports(replay.reports, root)
    written = read_reports(spark, root).select(F.col("doc_id").alias("report_call_id"), F.decode("content", "UTF-8").alias("content"))
    return replay.folders.join(written, "report_call_id", "left").select(
        *FOLDER_KEYS, "file_name", "report_call_id", "content", "num_stored", "num_blocked", "num_failed_locks", "locked")


REPLAY_REPORT_CALLS_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) * FROM report_calls WHERE action IN ('lock', 'store', 'release')),
s AS (SELECT *, coalesce(last_value(CASE WHEN action <> 'store' THEN action END IGNORE NULLS) OVER (
             PARTITION BY customer, year, quarter ORDER BY call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'lock', false) AS locked
      FROM c),
f AS (SELECT customer, year, quarter, customer || '.' || year || '.' || quarter || '.pdf' AS file_name,
             max(call_id) FILTER (action = 'store' AND NOT locked AND content IS NOT NULL) AS report_call_id,
             count(*) FILTER (action = 'store' AND NOT locked AND content IS NOT NULL) AS num_stored,
             count(*) FILTER (action = 'store' AND locked) AS num_blocked, count(*) FILTER (action = 'lock' AND locked) AS num_failed_locks,
             coalesce(arg_max(action, call_id) FILTER (action <> 'store') = 'lock', false) AS is_locked
      FROM s GROUP BY 1, 2, 3)
SELECT f.customer, f.year, f.quarter, file_name, report_call_id, c.content, num_stored, num_blocked, num_failed_locks, is_locked AS locked
FROM f LEFT JOIN c ON c.call_id = report_call_id
"""
