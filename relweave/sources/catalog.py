"""Named tables of a database, stored ready for repeated joins on one column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def create_table(spark: SparkSession, name: str, columns: str, join_on: str | None = None, buckets: int | None = None) -> None:
    """Create a Parquet table ``name`` (``database.table``) unless it is there.

    With ``join_on``, rows are dealt into buckets by that column as they are
    written, so joins and aggregates on it read them where they lie, without a
    shuffle, as often as they run. Tables to be joined need the same number of buckets.
    """
    clustered = f" CLUSTERED BY ({join_on}) SORTED BY ({join_on}) INTO {buckets or bucket_count(spark)} BUCKETS" if join_on else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{clustered}")


def add_rows(rows: DataFrame, name: str, key: list[str], join_on: str | None = None) -> None:
    """Append to table ``name`` the rows whose ``key`` it does not have yet; null keys match null keys."""
    spark = rows.sparkSession
    table = spark.table(name)
    known = table.select(*[table[k].alias(f"_{k}") for k in key])
    same = rows[key[0]].eqNullSafe(known[f"_{key[0]}"])
    for k in key[1:]:
        same = same & rows[k].eqNullSafe(known[f"_{k}"])
    new = rows.join(known, same, "left_anti").select(*table.columns)
    # One task for each bucket writes one file.
    (new.repartition(bucket_count(spark), join_on) if join_on else new).write.insertInto(name)
