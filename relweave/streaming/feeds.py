"""Streams of change requests: incident requests and the course-author feed.

Both keep a log of distinct changes (a re-delivered id has no further
effect) and derive their tables from the log, so the final state equals the
batch job over the whole input whatever the arrival order.

* Incident requests: rids and new airport ids are numbered in request order,
  so each micro-batch recomputes the batch job over the logged requests.
* Author feed: authors are independent of each other, so a micro-batch
  recomputes only the authors it touches, from their full history, and writes
  their new rows, audit entries and rejects as a delta. Audit ids (1, 2, 3...
  in change order) are assigned when the log is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.operators.snapshots import AppendTable, SnapshotTable
from relweave.session import materialize
from relweave.plans import authors as A
from relweave.plans import incidents as I
from relweave.plans import strikes


class IncidentRequestStream:
    """Applies incident requests arriving on a stream to loaded strike tables.

    New distinct requests are appended to a request log (one delta per
    batch); the outputs are recomputed from the log, because rids follow
    request order, and committed as the batch's version.
    """

    def __init__(self, spark: SparkSession, root: str, incidents: DataFrame, airports: DataFrame,
                 as_of_year: int = I.AS_OF_YEAR):
        self.spark = spark
        self.log = AppendTable(spark, f"{root.rstrip('/')}/log")
        self.table = SnapshotTable(spark, f"{root.rstrip('/')}/out")
        self.incidents, self.airports, self.as_of_year = incidents, airports, as_of_year

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.table.has_version(version):
            return
        earlier = [b for b in self.log.batches() if b < version]
        arrived = batch.dropDuplicates(["request_id"])
        old = self.log.read("requests", earlier) if earlier else None
        new = arrived if old is None else arrived.join(old.select("request_id"), "request_id", "left_anti")
        self.log.append({"requests": new}, version)
        logged = self.log.read("requests", [b for b in self.log.batches() if b <= version])
        result = I.add_incidents(logged, self.incidents, self.airports, self.as_of_year)
        self.table.commit_version(version, {
            "incidents": result.incidents.select(*I.REQUEST_INCIDENT_COLUMNS),
            "new_airports": result.new_airports,
            "rejects": result.rejects})

    def incidents_added(self) -> DataFrame:
        return self.table.read("incidents")

    def new_airports(self) -> DataFrame:
        return self.table.read("new_airports")

    def rejects(self) -> DataFrame:
        return self.table.read("rejects")


class AuthorChangeStream:
    """Upserts the author feed arriving on a stream into the authors table and its audit log.

    State is kept as per-batch deltas: the new distinct changes, and for each
    author the batch touches its recomputed row (with a presence flag, so a
    deleted author is a tombstone), audit entries and rejects. The current
    value for an author is the one of the latest batch that touched it.
    ``compact`` (also every ``compact_every`` batches) writes the current
    values as a base, so reads scan the base and the later deltas only. The
    change log itself stays complete: a late change of an author replays that
    author's history.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int | None = None):
        self.spark = spark
        self.store = AppendTable(spark, root)
        self.base = SnapshotTable(spark, f"{root.rstrip('/')}/_base")
        self.compact_every = compact_every

    def _read(self, name: str) -> DataFrame | None:
        """Rows of ``name`` tagged ``_d``: the latest compacted base, then the deltas after it."""
        batches = self.store.batches()
        covered = [v for v in self.base.versions() if batches and v <= batches[-1]]
        parts = []
        if covered:
            parts.append(self.base.read(name, covered[-1]).withColumn("_d", F.lit(covered[-1])))
            batches = [b for b in batches if b > covered[-1]]
        if batches:
            deltas = self.store.read(name, batches, with_batch="_d")
            if deltas is not None:
                parts.append(deltas)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compact(self) -> bool:
        """Write the current authors, entries and rejects as a base; later reads skip older deltas."""
        done = self.store.batches()
        if not done or self.base.has_version(done[-1]):
            return False
        return self.base.commit_version(done[-1], {
            "touched": self._read("touched").select("aid").distinct(),
            "authors": self._latest_per_author("authors"),
            "entries": self._latest_per_author("entries"),
            "rejects": self._latest_per_author("rejects")})

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        delivery = batch_id + 1
        if self.store.has(delivery):
            return
        earlier = [b for b in self.store.batches() if b < delivery]
        arrived = batch.dropDuplicates(["change_id"])
        old_log = self.store.read("log", earlier) if earlier else None
        new = arrived if old_log is None else arrived.join(old_log.select("change_id"), "change_id", "left_anti")
        new = materialize(new)
        touched = new.select("aid").distinct()
        history = new if old_log is None else old_log.join(touched, "aid", "left_semi").unionByName(new)
        classified = materialize(A.classify_changes(history))
        present = A.current_authors(classified).withColumn("present", F.lit(True))
        rows = touched.join(present, "aid", "left").select(
            "aid", "name", "email", "affiliation", F.coalesce("present", F.lit(False)).alias("present"))
        entries = A.audit_entries(classified).join(classified.select("change_id", "aid"), "change_id")
        rejects = A.change_rejects(classified)
        self.store.append({"log": new, "authors": rows, "entries": entries, "rejects": rejects,
                           "touched": touched}, delivery)
        if self.compact_every and delivery % self.compact_every == 0:
            self.compact()

    def _latest_per_author(self, name: str) -> DataFrame:
        """Rows of ``name`` from, for each author, the latest batch that touched that author."""
        last = self._read("touched").groupBy("aid").agg(F.max("_d").alias("_d"))
        return self._read(name).join(last, ["aid", "_d"], "left_semi").drop("_d")

    def authors(self) -> DataFrame:
        return self._latest_per_author("authors").filter("present").select(*A.AUTHOR_COLUMNS)

    def audit_log(self) -> DataFrame:
        return A.number_audit(self._latest_per_author("entries").drop("aid"))

    def rejects(self) -> DataFrame:
        return self._latest_per_author("rejects").select("change_id", "aid", "reason")


def loaded_strike_tables(spark: SparkSession, raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the strike load once under ``root`` and return its incidents and airports."""
    table = SnapshotTable(spark, root)
    version = table.latest() or strikes.write_strike_load(strikes.load_strikes(raw), table)
    return table.read("incidents", version), table.read("airports", version)
