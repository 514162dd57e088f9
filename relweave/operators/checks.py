"""Data-quality rules as queries: each returns the rows (or counts) that break a rule.

Parquet tables carry no constraints, so keys, references, required values and
domains are checked after the fact. Every check is one aggregate or one join,
so it runs at the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, null_rows, total_rows`` from one scan."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"_n{i}")
             for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(columns)}, {stacked}) AS (column_name, null_rows)",
        "_total AS total_rows")


def rows_with_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a null in any of ``columns``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``n_rows``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def rows_with_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key is held by another row too."""
    dups = duplicate_keys(df, keys).select(*keys)
    return df.join(dups, keys, "left_semi")


def missing_references(child: DataFrame, parent: DataFrame, child_key: str,
                       parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null key matches no parent row (null keys pass)."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_ref_key")).distinct()
    return (child.filter(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("_ref_key"), "left_anti"))


def outside_domain(df: DataFrame, column: str | Column, values: list) -> DataFrame:
    """Rows whose non-null value lies outside ``values``."""
    col = F.col(column) if isinstance(column, str) else column
    return df.filter(col.isNotNull() & ~col.isin(values))


def check_report(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per named check with the number of offending rows, in the given order."""
    parts = [rows.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")
             for name, rows in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
