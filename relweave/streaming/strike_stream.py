"""Strike reports as a stream: upsert incidents by rid and keep running monthly counts.

The state is a set of per-micro-batch deltas (``AppendTable``), so a batch
writes only what it changes and never rewrites earlier state:

* ``best``: for each rid the batch touches, the passing raw row with the
  lowest ``line_no`` seen so far (military rows included: the purge applies to
  the chosen row). The current row of a rid is the one of its latest delta.
* ``quarantine``: rows that fail a row rule, and rows that lose their rid to a
  row with a lower ``line_no``.
* ``monthly``: (year, month, +1/-1) changes of the incident counts: when a
  rid's chosen row changes, its old contribution is withdrawn and the new one
  added. The counts are the sums of these changes.
* ``airports``: airport keys (name and state ignoring case) in the batch in
  which they were first seen. Their ids and spellings follow the smallest rid
  and are derived when the incidents are read.

A micro-batch is committed under its batch id; a batch replayed after a
restart finds its commit and is skipped. ``compact`` (also every
``compact_every`` batches) writes the current chosen rows as a base, so
reading the state scans the base and only the deltas after it. The incident table with airport
spellings is derived from the current rows with the rules of the batch load,
so it does not depend on the order in which rows arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.operators.dedupe import first_by
from relweave.operators.snapshots import AppendTable, SnapshotTable
from relweave.plans import strikes
from relweave.session import materialize

_KEEP = ["line_no", "rid_num", "rid"] + [c for c in strikes.LOAD_COLUMNS if c != "rid"]


def _contribution(rows: DataFrame, sign: int) -> DataFrame:
    """(year, month, delta) of rows that count as incidents (non-military, with a date)."""
    dated = rows.filter(~strikes.is_military(F.col("airline"))).withColumn(
        "_d", strikes.parse_mdy(strikes.first_token(F.col("flight_date"))))
    return dated.filter(F.col("_d").isNotNull()).select(
        F.year("_d").alias("year"), F.month("_d").alias("month"), F.lit(sign).cast("long").alias("delta"))


def latest_rows(deltas: DataFrame | None, key: str) -> DataFrame | None:
    """The row of each key from its latest delta (deltas carry ``_delivery``)."""
    if deltas is None:
        return None
    ordered = deltas.withColumn("_order", -F.col("_delivery"))
    cols = [c for c in deltas.columns if c != "_delivery"]
    return first_by(ordered, [key], ["_order"], keep=cols)


class StrikeStreamState:
    """Delta state of the strike stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int | None = None):
        self.spark = spark
        self.store = AppendTable(spark, root)
        self.base = SnapshotTable(spark, f"{root.rstrip('/')}/_base")
        self.compact_every = compact_every

    def _history(self, deliveries: list[int]) -> DataFrame | None:
        """Chosen rows of the listed deliveries, starting from the latest compacted base they cover."""
        if not deliveries:
            return None
        top = max(deliveries)
        covered = [v for v in self.base.versions() if v <= top]
        parts = []
        if covered:
            parts.append(self.base.read("best", covered[-1]).withColumn("_delivery", F.lit(covered[-1])))
            deliveries = [d for d in deliveries if d > covered[-1]]
        if deliveries:
            parts.append(self.store.read("best", deliveries, with_batch="_delivery"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def compact(self) -> bool:
        """Write the current chosen rows as a base, so later reads skip the deltas before it."""
        done = self.store.batches()
        if not done or self.base.has_version(done[-1]):
            return False
        return self.base.commit_version(done[-1], {"best": self.best()})

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        delivery = batch_id + 1
        if self.store.has(delivery):
            return
        earlier = [b for b in self.store.batches() if b < delivery]
        checked = strikes.check_reports(batch)
        failed = checked.filter(F.col("reason").isNotNull()).select("line_no", "rid", "reason")
        passing = materialize(checked.filter(F.col("reason").isNull()).select(*_KEEP))
        touched = passing.select("rid_num").distinct()
        history = self._history(earlier)
        old_rows = None
        if history is not None:
            old_rows = latest_rows(history.join(touched, "rid_num", "left_semi"), "rid_num")
        candidates = passing if old_rows is None else old_rows.select(*_KEEP).unionByName(passing)
        chosen = materialize(first_by(candidates, ["rid_num"], ["line_no"], keep=_KEEP))
        losers = candidates.join(chosen.select("line_no"), "line_no", "left_anti").select(
            "line_no", "rid", F.lit("duplicate_rid").alias("reason"))
        if old_rows is None:
            deltas = _contribution(chosen, 1)
        else:
            replaced = old_rows.join(chosen.select("line_no"), "line_no", "left_anti")
            added = chosen.join(old_rows.select("line_no"), "line_no", "left_anti")
            deltas = _contribution(replaced, -1).unionByName(_contribution(added, 1))
        keys = chosen.select(F.lower("airport").alias("name_key"), F.lower("origin").alias("state_key"),
                             "airport", "origin", "rid_num")
        first_seen = first_by(keys, ["name_key", "state_key"], ["rid_num"], keep=["airport", "origin"])
        known = self.store.read("airports", earlier) if earlier else None
        if known is not None:
            first_seen = first_seen.join(known.select("name_key", "state_key"), ["name_key", "state_key"], "left_anti")
        self.store.append({"best": chosen, "quarantine": failed.unionByName(losers), "monthly": deltas,
                           "airports": first_seen}, delivery)
        if self.compact_every and delivery % self.compact_every == 0:
            self.compact()

    def best(self) -> DataFrame:
        return latest_rows(self._history(self.store.batches()), "rid_num")

    def monthly_counts(self) -> DataFrame:
        counts = self.store.read("monthly").groupBy("year", "month").agg(F.sum("delta").cast("long").alias("num_incidents"))
        return counts.filter(F.col("num_incidents") != 0).select(
            F.col("year").cast("int"), F.col("month").cast("int"), "num_incidents")

    def airports_seen(self) -> DataFrame:
        """Airport keys with the batch that first saw them (``seen_in``)."""
        return self.store.read("airports", with_batch="seen_in")

    def quarantine(self) -> DataFrame:
        """Rows that give no incident: rule failures, lost repeats, and chosen rows of military flights."""
        military = self.best().filter(strikes.is_military(F.col("airline"))).select(
            "line_no", "rid", F.lit("military").alias("reason"))
        return self.store.read("quarantine").unionByName(military)

    def incidents_by_name(self) -> DataFrame:
        """Incidents of the current state with airport spellings instead of ids."""
        best = materialize(self.best())
        airports = strikes.build_airports(best)
        survivors = best.filter(~strikes.is_military(F.col("airline")))
        coded = strikes.code_incidents(strikes.with_airport_ids(survivors, airports, "airport", "origin"))
        names = airports.select(F.col("aid").alias("origin"), "airportName", "state")
        return coded.join(names, "origin").select(
            "rid", "date", "airportName", "state", "airline", "aircraft", "flightPhase", "altitude",
            "conditions", "warning")
