"""Keep one row per key, chosen by an order, as a partial (map-side) aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: list[str | object], order_cols: list[str],
             keep: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_cols``, with columns ``keep``.

    Implemented as ``min(struct(order..., values...))`` per key, which Spark
    combines on the map side, so a hot key costs one partial row per task
    instead of all its rows in one task. ``keys`` may be column names or
    Columns (for example ``lower(name)``); Column keys are named ``_k0``, ``_k1``...
    """
    key_cols = []
    for i, k in enumerate(keys):
        key_cols.append(F.col(k) if isinstance(k, str) else k.alias(f"_k{i}"))
    keep = [c for c in (keep if keep is not None else df.columns)]
    order_fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)]
    value_fields = [F.col(c).alias(c) for c in keep]
    best = F.min(F.struct(*order_fields, F.struct(*value_fields).alias("_row"))).alias("_best")
    agg = df.groupBy(*key_cols).agg(best)
    key_names = [k if isinstance(k, str) else f"_k{i}" for i, k in enumerate(keys)]
    out_keys = [k for k in key_names if k not in keep]
    return agg.select(*out_keys, *[F.col("_best._row")[c].alias(c) for c in keep])
