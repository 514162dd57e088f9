"""Numbering and running sums in a global order, without a single-partition window.

``row_number().over(Window.orderBy(k))`` moves every row into one task. The
operators here split the order into ranges of the first order column
(buckets with about equal row counts, from approximate quantiles), number rows
inside each bucket with a partitioned window, and add the size of all earlier
buckets, taken from a per-bucket count. The per-bucket
table has one row per bucket, so its broadcast is bounded by the bucket count,
not by the data. Results are deterministic: they depend only on the values of
the order columns, never on partition layout or arrival order, so a retried
task recomputes the same numbers.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relweave.session import materialize

_BUCKET = "_seq_bucket"
SAMPLE_ROWS = 200_000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, parts)


def with_order_bucket(df: DataFrame, order_col: str, buckets: int | None = None,
                      name: str = _BUCKET) -> DataFrame:
    """Add ``name``: the range bucket of numeric ``order_col``.

    Bucket bounds are quantiles of a sample of about ``SAMPLE_ROWS`` values, so
    buckets hold about equal row counts however the values are spread, and
    finding them costs the same for any number of buckets. The bucket is a non-decreasing
    function of the value (a binary search over the bounds), so every value in
    bucket b is at most every value in bucket b + 1, which is all the
    numbering needs.
    """
    n = _bucket_count(df, buckets)
    bounds = []
    if n > 1 and (rows := df.count()):
        sample = df.select(F.col(order_col).cast("double")).sample(min(1.0, SAMPLE_ROWS / rows), seed=1).toPandas()
        values = sample[order_col].dropna().sort_values().to_numpy()
        bounds = values[[len(values) * i // n for i in range(1, n)]] if len(values) else []
    splits = [float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")]
    keyed = df.withColumn("_seq_key", F.col(order_col).cast("double"))
    if len(splits) == 2:
        return keyed.withColumn(name, F.lit(0).cast("long")).drop("_seq_key")
    bucketed = Bucketizer(splits=splits, inputCol="_seq_key", outputCol=name, handleInvalid="keep").transform(keyed)
    return bucketed.withColumn(name, F.col(name).cast("long")).drop("_seq_key")


def lower_median(df: DataFrame, column: str, ranges: int = 1024) -> int | None:
    """The lower median of an integer column: rows are counted per range of values, again and again inside the middle one."""
    low, high, rows = df.agg(F.min(column), F.max(column), F.count(column)).first()
    before = 0
    while low is not None and low < high:
        width = -(-(high - low + 1) // ranges)
        place = F.floor((F.col(column) - low) / width).alias("place")
        counts = df.filter(F.col(column).between(low, high)).groupBy(place).count().orderBy("place").collect()
        for at, count in counts:
            if before + count >= (rows + 1) // 2:
                low, high = low + at * width, min(high, low + (at + 1) * width - 1)
                break
            before += count
    return low


def prefix_sums(df: DataFrame, order_cols: list[str], sums: dict[str, tuple[Column | str, bool]],
                buckets: int | None = None, materialize_input: bool = True) -> DataFrame:
    """Add running sums over all rows before this one in ``order_cols`` order, several in one pass.

    ``sums`` maps an output name to ``(weight, inclusive)``; with ``inclusive``
    the row's own weight counts. ``order_cols`` must order rows uniquely; the
    first of them must be numeric. The input is read three times (range
    sizing, bucket totals, numbering); unless ``materialize_input`` is False it
    is staged first so the work behind it runs once.
    """
    if materialize_input:
        df = materialize(df)
    x = with_order_bucket(df, order_cols[0], buckets)
    names = list(sums)
    for i, name in enumerate(names):
        weight = sums[name][0]
        x = x.withColumn(f"_seq_w{i}", (F.col(weight) if isinstance(weight, str) else weight).cast("long"))
    per_bucket = x.groupBy(_BUCKET).agg(*[F.sum(f"_seq_w{i}").alias(f"_seq_t{i}") for i in range(len(names))])
    ordered = Window.orderBy(_BUCKET)
    offsets = per_bucket.select(_BUCKET, *[
        (F.coalesce(F.sum(f"_seq_t{i}").over(ordered), F.lit(0)) - F.coalesce(F.col(f"_seq_t{i}"), F.lit(0)))
        .alias(f"_seq_o{i}") for i in range(len(names))])
    inner = Window.partitionBy(_BUCKET).orderBy(*order_cols)
    for i, name in enumerate(names):
        frame = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow if sums[name][1] else -1)
        x = x.withColumn(f"_seq_i{i}", F.coalesce(F.sum(f"_seq_w{i}").over(frame), F.lit(0)))
    x = x.join(F.broadcast(offsets), _BUCKET)
    for i, name in enumerate(names):
        x = x.withColumn(name, (F.col(f"_seq_o{i}") + F.col(f"_seq_i{i}")).cast("long"))
    helpers = [_BUCKET] + [f"_seq_{k}{i}" for i in range(len(names)) for k in ("w", "i", "o")]
    return x.drop(*helpers)


def prefix_sum(df: DataFrame, order_cols: list[str], weight: Column | str, out: str,
               inclusive: bool = False, buckets: int | None = None,
               materialize_input: bool = True) -> DataFrame:
    """Add ``out``: the running sum of ``weight`` over all rows before this one in ``order_cols`` order."""
    return prefix_sums(df, order_cols, {out: (weight, inclusive)}, buckets, materialize_input)


def number_rows(df: DataFrame, order_cols: list[str], out: str, start: int | Column = 1,
                buckets: int | None = None, materialize_input: bool = True) -> DataFrame:
    """Add ``out``: 1-based position of the row in ``order_cols`` order, plus ``start - 1``.

    ``start`` may be a literal or a column (for example a high-water mark
    joined in), so new ids continue after existing ones.
    """
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    numbered = prefix_sum(df, order_cols, F.lit(1), "_seq_pos", inclusive=True, buckets=buckets,
                          materialize_input=materialize_input)
    return (numbered.withColumn(out, (F.col("_seq_pos") + start_col - F.lit(1)).cast("long"))
            .drop("_seq_pos"))


def carry_last(df: DataFrame, keys: list[str], order_col: str, value: Column, out: str,
               buckets: int | None = None) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` of an earlier row with the same ``keys``.

    "Earlier" is smaller ``order_col`` (integral, unique within a key). This is
    a per-key running state, computed without putting a whole key in one task:
    each key is split into order ranges; a window carries the value inside a
    range and a per-(key, range) summary carries it across ranges. A key that
    holds a third of all rows is spread over every range.
    """
    x = with_order_bucket(df, order_col, buckets)
    tagged = F.when(value.isNotNull(), F.struct(F.col(order_col).alias("_o"), value.alias("_v")))
    x = x.withColumn("_cl_tag", tagged)
    inside = (Window.partitionBy(*keys, _BUCKET).orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    x = x.withColumn("_cl_in", F.max("_cl_tag").over(inside))
    summary = x.groupBy(*keys, _BUCKET).agg(F.max("_cl_tag").alias("_cl_last"))
    across = (Window.partitionBy(*keys).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*keys, _BUCKET, F.max("_cl_last").over(across).alias("_cl_carry"))
    joined = x.join(carried, [*keys, _BUCKET], "left")
    best = F.coalesce(F.col("_cl_in"), F.col("_cl_carry"))
    return joined.withColumn(out, best["_v"]).drop(_BUCKET, "_cl_tag", "_cl_in", "_cl_carry")


def carry_next(df: DataFrame, keys: list[str], order_col: str, value: Column, out: str,
               buckets: int | None = None) -> DataFrame:
    """Add ``out``: the earliest non-null ``value`` of a later row with the same ``keys`` (``carry_last`` looking ahead)."""
    back = df.withColumn("_cn_order", -F.col(order_col))
    return carry_last(back, keys, "_cn_order", value, out, buckets).drop("_cn_order")


def prefix_max(df: DataFrame, order_col: str, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` of all rows with a smaller ``order_col`` (unique); null for the first.

    Windows run inside ranges of the order; the largest value of all earlier
    ranges comes from a table with one row a range.
    """
    x = with_order_bucket(df, order_col, buckets)
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    tops = x.groupBy(_BUCKET).agg(F.max(value).alias("_pm_top")).select(_BUCKET, F.max("_pm_top").over(earlier).alias("_pm_before"))
    inside = Window.partitionBy(_BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_pm_in", F.max(value).over(inside)).join(F.broadcast(tops), _BUCKET)
    return x.withColumn(out, F.greatest("_pm_in", "_pm_before")).drop(_BUCKET, "_pm_in", "_pm_before")


def number_within(df: DataFrame, keys: list[str], order_col: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... within ``keys`` in ``order_col`` order (unique within a key).

    A key is numbered range by range, so one that holds a third of all rows is
    spread over every range.
    """
    x = with_order_bucket(df, order_col, buckets)
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    counts = x.groupBy(*keys, _BUCKET).agg(F.count("*").alias("_nw_n")).select(
        *keys, _BUCKET, F.coalesce(F.sum("_nw_n").over(before), F.lit(0)).alias("_nw_before"))
    x = x.withColumn("_nw_in", F.row_number().over(Window.partitionBy(*keys, _BUCKET).orderBy(order_col)))
    return x.join(counts, [*keys, _BUCKET]).withColumn(out, (F.col("_nw_before") + F.col("_nw_in")).cast("long")).drop(
        _BUCKET, "_nw_before", "_nw_in")
