"""Insert and update statements with conditions on the course authors table, applied in order but all at once.

An update gives a new name to every author with a certain name at that moment,
so an author's name follows a chain: the first update of its name, then the
first later update of the name which that one gave, and so on. Which update
comes next depends only on a name and a moment, so each update points to one
later update, whatever authors pass through it. Pointer doubling then gives
every update the end of its chain in log(longest chain) joins, and authors are
looked up once. Nothing loops over the statements.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relweave.operators.sequence import carry_next, number_rows
from relweave.operators.snapshots import AppendTable
from relweave.plans.authors import (AFFILIATIONS, AUDIT_COLUMNS, EMAIL_PATTERN, affiliation_code, audit_entries,
                                    classify_changes, current_authors, number_audit, row_image)
from relweave.session import materialize, work_dir
from relweave.sources.tables import Tables

#: The moment of authors that are there before the first statement.
START = -(1 << 60)
AUDIT_LOG_COLUMNS = [*AUDIT_COLUMNS, "statement_id"]


@dataclass
class StatementResult:
    authors: DataFrame    # aid, name, email, affiliation, num_updates
    audit_log: DataFrame  # one entry per author and statement that inserted or updated it
    rejects: DataFrame    # statement_id and reason of refused inserts


def check_inserts(statements: DataFrame) -> DataFrame:
    """The INSERT statements with their integer affiliation and ``reason``, the first rule broken (or null)."""
    code = affiliation_code(F.col("affiliation"))
    missing = F.col("name").isNull() | F.col("email").isNull() | F.col("affiliation").isNull()
    reason = (F.when(missing, "missing_value")
              .when(code.isNull() | ~code.isin([a for a, _ in AFFILIATIONS]), "bad_affiliation")
              .when(~F.col("email").like(EMAIL_PATTERN), "bad_email"))
    return statements.filter("kind = 'INSERT'").select(
        "statement_id", "name", "email", code.cast("int").alias("affiliation"), reason.alias("reason"))


def first_updates(moments: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct ``name, since`` of ``moments`` with ``next``, the first update of that name after ``since`` (or null)."""
    # A moment comes right after the statement of its number, so an update is never its own successor.
    asked = moments.filter("name is not null").distinct().select(
        "name", (2 * F.col("since") + 1).alias("place"), F.lit(None).cast("long").alias("update"))
    given = updates.select(F.col("where_name").alias("name"), (2 * F.col("statement_id")).alias("place"),
                           F.col("statement_id").alias("update"))
    found = carry_next(materialize(asked.unionByName(given)), ["name"], "place", F.col("update"), "next")
    return found.filter("update is null").select("name", F.expr("(place - 1) div 2").alias("since"), "next")


def follow_chains(links: DataFrame) -> list[DataFrame]:
    """``id, ahead, steps`` for each ``id, next``, with up to 1, 2, 4, ... steps ahead; the last has all chains to their ends."""
    level = materialize(links.select("id", F.coalesce("next", "id").alias("ahead"), F.col("next").isNotNull().cast("long").alias("steps")))
    levels, walked = [], None
    while walked != (now := level.agg(F.sum("steps")).first()[0]):
        levels.append(level)
        walked = now
        further = level.select(F.col("id").alias("ahead"), F.col("ahead").alias("_ahead"), F.col("steps").alias("_steps"))
        level = materialize(level.join(further, "ahead").select(
            "id", F.col("_ahead").alias("ahead"), (F.col("steps") + F.col("_steps")).alias("steps")))
    return levels or [level]


def walk_chains(walkers: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """One row for each step of each walker: ``walkers`` have ``at``, where they begin, and ``steps``, how many ids they pass.

    Walks are halved level by level, so the number of joins grows with the logarithm of the longest one.
    """
    for k, level in reversed(list(enumerate(levels))):
        ahead = level.select(F.col("id").alias("at"), F.col("ahead").alias("_ahead"))
        near = F.struct(F.col("at"), F.least("steps", F.lit(1 << k)).cast("long").alias("steps"))
        far = F.struct(F.col("_ahead").alias("at"), (F.col("steps") - F.lit(1 << k)).cast("long").alias("steps"))
        parts = F.when(F.col("steps") > (1 << k), F.array(near, far)).otherwise(F.array(near))
        others = [c for c in walkers.columns if c not in ("at", "steps")]
        walkers = walkers.join(ahead, "at").select(*others, F.explode(parts).alias("_part")).select(*others, "_part.at", "_part.steps")
    return walkers.drop("steps")


def apply_statements(authors: DataFrame, statements: DataFrame, max_aid: int = 0) -> StatementResult:
    """Apply ``statements`` in ``statement_id`` order to ``authors``.

    Inserted authors get ids after ``max_aid``, the largest id ever given.
    Audit entries are numbered from 1; they carry no time, since statements have none.
    """
    statements = materialize(statements.dropDuplicates(["statement_id"]))
    checked = check_inserts(statements)
    inserted = number_rows(checked.filter("reason is null").drop("reason"), ["statement_id"], "aid", start=max_aid + 1)
    columns = ["aid", "name", "email", "affiliation", "since"]
    people = materialize(authors.withColumn("since", F.lit(START)).select(columns).unionByName(
        inserted.withColumn("since", F.col("statement_id")).select(columns)))
    updates = statements.filter("kind = 'UPDATE' and where_name is not null and name is not null").select(
        "statement_id", "where_name", "name")
    renamed = updates.select("name", F.col("statement_id").alias("since"))
    nexts = materialize(first_updates(people.select("name", "since").unionByName(renamed), updates))
    levels = follow_chains(renamed.join(nexts, ["name", "since"]).select(F.col("since").alias("id"), "next"))
    ends = levels[-1].join(updates, F.col("ahead") == F.col("statement_id")).select(
        F.col("id").alias("next"), F.col("name").alias("last_name"), (F.col("steps") + 1).alias("num_updates"))
    # Authors who share a name at the start share their way, which is looked up once.
    ways = nexts.join(ends, "next")
    people = materialize(people.join(ways, ["name", "since"], "left"))
    result = people.select("aid", F.coalesce("last_name", "name").alias("name"), "email", "affiliation",
                           F.coalesce("num_updates", F.lit(0)).cast("long").alias("num_updates"))

    walkers = people.filter("next is not null").select("aid", "email", "affiliation", F.col("next").alias("at"), F.col("num_updates").alias("steps"))
    touched = walk_chains(walkers, levels).join(updates, F.col("at") == F.col("statement_id"))
    new = row_image(F.col("name"), F.col("email"), F.col("affiliation"))
    entries = touched.select("statement_id", "aid", F.lit("UPDATE").alias("DmlType"),
                             row_image(F.col("where_name"), F.col("email"), F.col("affiliation")).alias("OldRowData"), new.alias("NewRowData"))
    entries = entries.unionByName(people.filter(F.col("since") != START).select(
        F.col("since").alias("statement_id"), "aid", F.lit("INSERT").alias("DmlType"), F.lit(None).cast("string").alias("OldRowData"),
        new.alias("NewRowData")))
    log = number_rows(entries, ["statement_id", "aid"], "id").select(
        "id", F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp_ntz").alias("DmlTimestamp"),
        "DmlType", "OldRowData", "NewRowData", "statement_id")
    return StatementResult(result, log, checked.filter("reason is not null").select("statement_id", "reason"))


def apply_statements_to_feed(changes: DataFrame, statements: DataFrame, root: str) -> AppendTable:
    """Apply the change feed, then the statements, each as one delivery of the tables under ``root``.

    The second delivery holds the authors after all statements, the refused
    inserts, and the audit entries that continue the log of the first.
    """
    table = AppendTable(changes.sparkSession, root)
    classified = materialize(classify_changes(changes))
    log = number_audit(audit_entries(classified)).withColumn("statement_id", F.lit(None).cast("long"))
    table.append({"authors": current_authors(classified).withColumn("num_updates", F.lit(0).cast("long")), "audit_log": log}, 1)
    applied = classified.filter("applied is not null").agg(
        F.max(F.when(F.col("applied") == "INSERT", F.col("aid"))), F.count("*")).first()
    result = apply_statements(table.read("authors", [1]), statements, applied[0] or 0)
    table.append({"authors": result.authors, "rejects": result.rejects,
                  "audit_log": result.audit_log.withColumn("id", F.col("id") + F.lit(applied[1]))}, 2)
    return table


def apply_author_statements_job(spark: SparkSession, base: str) -> DataFrame:
    """The authors after the change feed and all statements, as written."""
    tables = Tables(spark, base)
    return apply_statements_to_feed(tables.author_changes, tables.author_statements, work_dir(spark, "author-statements")).read("authors", [2])
