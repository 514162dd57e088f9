"""Course-author change feed: validated changes, the current authors table and its audit log.

Each change is an INSERT, UPDATE or DELETE of one author (``aid``), applied in
``change_id`` order; repeated deliveries of a change are one change. Whether a
change applies depends on whether its aid is present at that moment, which
depends on earlier changes of the same aid only. That state is computed as a
running value per aid (``relweave.operators.sequence.carry_last``) instead of
a row loop:

* presence flips only through valid inserts (absent to present) and deletes
  (present to absent), so an aid is present before a change exactly when the
  latest earlier valid insert-or-delete of that aid is an insert;
* the values an update or delete sees are those of the latest earlier applied
  insert or update.

Every change is then classified at once: applied (and logged), a no-op
(update or delete of an absent aid), or rejected with the first rule it
breaks. A hot aid that receives changes throughout the feed is split over
order ranges, so it never lands in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.functions.text import trim_space
from relweave.operators.sequence import carry_last, carry_next, number_rows, number_within, prefix_max
from relweave.operators.snapshots import SnapshotTable
from relweave.session import materialize, work_dir
from relweave.sources.tables import Tables

# Affiliation lookup: id and name.
AFFILIATIONS = [(1, "PT"), (2, "FT"), (3, "Contract")]
# LIKE pattern an inserted email must match: something, '@', something, '.', something.
EMAIL_PATTERN = "_%@_%._%"
OPS = ["INSERT", "UPDATE", "DELETE"]

AUTHOR_COLUMNS = ["aid", "name", "email", "affiliation"]
AUDIT_COLUMNS = ["id", "change_id", "DmlTimestamp", "DmlType", "OldRowData", "NewRowData"]


def affiliation_code(col: Column) -> Column:
    """Trimmed affiliation text read as an integer (null when it is not one)."""
    return trim_space(col).try_cast("int")


def affiliation_name(code: Column) -> Column:
    expr = F.lit(None).cast("string")
    for aff_id, name in reversed(AFFILIATIONS):
        expr = F.when(code == aff_id, F.lit(name)).otherwise(expr)
    return expr


def row_image(name: Column, email: Column, affiliation: Column) -> Column:
    """Audit image ``{Name:n Email:e Affiliation:a}`` with the affiliation name; null if a part is null."""
    return F.concat(F.lit("{Name:"), name, F.lit(" Email:"), email, F.lit(" Affiliation:"),
                    affiliation_name(affiliation), F.lit("}"))


def classify_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes with their state before the change and what happens to them.

    Adds ``op_norm``, ``present_before``, ``applied`` (INSERT/UPDATE/DELETE or
    null), ``reason`` (reject reason or null), the values before (``old_*``)
    and after (``new_*``) the change.
    """
    x = changes.dropDuplicates(["change_id"])
    op = F.upper(trim_space(F.col("op")))
    code = affiliation_code(F.col("affiliation"))
    complete = F.col("name").isNotNull() & F.col("email").isNotNull() & F.col("affiliation").isNotNull()
    aff_ok = code.isNotNull() & code.isin([a for a, _ in AFFILIATIONS])
    email_ok = F.col("email").like(EMAIL_PATTERN)
    x = x.select("*", op.alias("op_norm"), code.alias("aff_code"), complete.alias("complete"),
                 F.coalesce(aff_ok, F.lit(False)).alias("aff_ok"), F.coalesce(email_ok, F.lit(False)).alias("email_ok"))
    valid_insert = (F.col("op_norm") == "INSERT") & F.col("complete") & F.col("aff_ok") & F.col("email_ok")
    presence_event = F.when(valid_insert, F.lit("I")).when(F.col("op_norm") == "DELETE", F.lit("D"))
    x = x.withColumn("_event", presence_event)
    x = materialize(carry_last(x, ["aid"], "change_id", F.col("_event"), "_last_event"))
    present = F.coalesce(F.col("_last_event") == "I", F.lit(False))
    x = x.withColumn("present_before", present)
    is_ins, is_upd, is_del = (F.col("op_norm") == o for o in OPS)
    applied = (F.when(is_ins & F.col("complete") & F.col("aff_ok") & F.col("email_ok") & ~F.col("present_before"), "INSERT")
               .when(is_upd & F.col("present_before") & F.col("complete") & F.col("aff_ok"), "UPDATE")
               .when(is_del & F.col("present_before"), "DELETE"))
    checked = is_ins | (is_upd & F.col("present_before"))
    reason = (F.when(~F.col("op_norm").isin(OPS) | F.col("op_norm").isNull(), "bad_op")
              .when(is_ins & F.col("present_before"), "duplicate_key")
              .when(checked & ~F.col("complete"), "missing_value")
              .when(checked & ~F.col("aff_ok"), "bad_affiliation")
              .when(is_ins & ~F.col("email_ok"), "bad_email"))
    x = x.withColumn("applied", applied).withColumn("reason", reason)
    values = F.when(F.col("applied").isin("INSERT", "UPDATE"),
                    F.struct(F.col("name").alias("name"), F.col("email").alias("email"),
                             F.col("aff_code").alias("affiliation")))
    x = carry_last(x, ["aid"], "change_id", values, "_old")
    return x.select(
        "change_id", "changed_at", "aid", "op_norm", "present_before", "applied", "reason",
        F.col("_old.name").alias("old_name"), F.col("_old.email").alias("old_email"),
        F.col("_old.affiliation").alias("old_affiliation"),
        F.col("name").alias("new_name"), F.col("email").alias("new_email"), F.col("aff_code").alias("new_affiliation"),
        F.col("_event"))


def current_authors(classified: DataFrame) -> DataFrame:
    """Authors present after the whole feed, with their latest applied values.

    One partial aggregate per aid: the latest presence event and the latest
    applied insert or update.
    """
    last_event = F.max(F.when(F.col("_event").isNotNull(), F.struct("change_id", "_event")))
    last_values = F.max(F.when(F.col("applied").isin("INSERT", "UPDATE"),
                               F.struct("change_id", "new_name", "new_email", "new_affiliation")))
    per_aid = classified.groupBy("aid").agg(last_event.alias("e"), last_values.alias("v"))
    return per_aid.filter(F.col("e._event") == "I").select(
        "aid", F.col("v.new_name").alias("name"), F.col("v.new_email").alias("email"),
        F.col("v.new_affiliation").cast("int").alias("affiliation"))


def audit_entries(classified: DataFrame) -> DataFrame:
    """Audit entries of applied changes, keyed by ``change_id`` (ids are given by ``number_audit``)."""
    applied = classified.filter(F.col("applied").isNotNull())
    old = row_image(F.col("old_name"), F.col("old_email"), F.col("old_affiliation"))
    new = row_image(F.col("new_name"), F.col("new_email"), F.col("new_affiliation"))
    return applied.select(
        "change_id", F.col("changed_at").alias("DmlTimestamp"), F.col("applied").alias("DmlType"),
        F.when(F.col("applied") != "INSERT", old).alias("OldRowData"),
        F.when(F.col("applied") != "DELETE", new).alias("NewRowData"))


def number_audit(entries: DataFrame) -> DataFrame:
    """Audit log with ids 1, 2, 3... in ``change_id`` order."""
    return number_rows(entries, ["change_id"], "id").select(*AUDIT_COLUMNS)


def change_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("change_id", "aid", "reason")


def affiliation_orphans(changes: DataFrame) -> DataFrame:
    """Affiliation texts of the feed that are no known affiliation id, with how many changes carry them."""
    x = changes.dropDuplicates(["change_id"]).filter(F.col("affiliation").isNotNull())
    code = affiliation_code(F.col("affiliation"))
    bad = x.filter(code.isNull() | ~code.isin([a for a, _ in AFFILIATIONS]))
    return bad.groupBy("affiliation").agg(F.count(F.lit(1)).alias("num_changes"))


@dataclass
class AuthorFeedResult:
    authors: DataFrame
    audit_log: DataFrame
    rejects: DataFrame


def apply_author_changes(changes: DataFrame) -> AuthorFeedResult:
    """Apply a whole feed to an empty authors table."""
    classified = materialize(classify_changes(changes))
    return AuthorFeedResult(current_authors(classified), number_audit(audit_entries(classified)),
                            change_rejects(classified))


def commit_author_feed(result: AuthorFeedResult, table: SnapshotTable) -> int:
    """Write the authors snapshot, its audit log and the rejects as one commit (validated beforehand)."""
    return table.commit_many({"authors": result.authors, "audit_log": result.audit_log, "rejects": result.rejects})


# --- jobs -------------------------------------------------------------------------------

def apply_author_changes_job(spark: SparkSession, base: str) -> DataFrame:
    table = SnapshotTable(spark, work_dir(spark, "authors"))
    version = commit_author_feed(apply_author_changes(Tables(spark, base).author_changes), table)
    return table.read("authors", version)


def author_audit_log_job(spark: SparkSession, base: str) -> DataFrame:
    return apply_author_changes(Tables(spark, base).author_changes).audit_log


def author_change_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return apply_author_changes(Tables(spark, base).author_changes).rejects


def author_affiliation_orphans_job(spark: SparkSession, base: str) -> DataFrame:
    return affiliation_orphans(Tables(spark, base).author_changes)


AUTHOR_AFFILIATION_ORPHANS_SQL = """
WITH c AS (SELECT DISTINCT * FROM author_changes)
SELECT affiliation, count(*) AS num_changes FROM c
WHERE affiliation IS NOT NULL AND coalesce(TRY_CAST(trim(affiliation, ' \t\r\n') AS INTEGER) NOT IN (1, 2, 3), true)
GROUP BY affiliation
"""


# --- versions and delays -----------------------------------------------------------------------

def author_history(classified: DataFrame) -> DataFrame:
    """Every version of every author, with the changes that began and ended it, from classified changes.

    An insert, or an update that changes a value, begins a version; the author's
    next version or deletion ends it. The versions without an end are the
    current authors.
    """
    same = F.lit(True)
    for c in ("name", "email", "affiliation"):
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    starts = (F.col("applied") == "INSERT") | ((F.col("applied") == "UPDATE") & ~same)
    turns = materialize(classified.withColumn("starts", starts).filter((F.col("applied") == "DELETE") | F.col("starts")))
    ended = carry_next(turns, ["aid"], "change_id", F.struct("change_id", "changed_at"), "end").filter("starts")
    return number_within(materialize(ended), ["aid"], "change_id", "version").select(
        "aid", "version", F.col("new_name").alias("name"), F.col("new_email").alias("email"),
        F.col("new_affiliation").cast("int").alias("affiliation"), F.col("change_id").alias("from_change"),
        F.col("end.change_id").alias("to_change"), F.col("changed_at").alias("valid_from"), F.col("end.changed_at").alias("valid_to"))


def author_history_job(spark: SparkSession, base: str) -> DataFrame:
    return author_history(materialize(classify_changes(Tables(spark, base).author_changes)))


def feed_latency(changes: DataFrame) -> DataFrame:
    """How many seconds each change was logged after a later one of the feed: what a reader in feed order must allow for."""
    rows = materialize(changes.select("change_id", "changed_at").dropDuplicates(["change_id"]))
    late = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("latest_before")) / 1e6
    return prefix_max(rows, "change_id", "changed_at", "latest_before").select(
        "change_id", "changed_at", "latest_before", F.greatest(F.coalesce(late, F.lit(0.0)), F.lit(0.0)).alias("late_seconds"))


def author_feed_latency_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_latency(Tables(spark, base).author_changes)


AUTHOR_FEED_LATENCY_SQL = """
WITH c AS (SELECT DISTINCT change_id, changed_at FROM author_changes),
b AS (SELECT *, max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before FROM c)
SELECT change_id, changed_at, latest_before,
       greatest(coalesce(date_diff('microsecond', changed_at, latest_before) / 1e6, 0.0), 0.0) AS late_seconds
FROM b
"""
