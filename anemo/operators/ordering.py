"""Running maxima over a global order, computed in parallel.

A global running aggregate looks like it needs every row in one task.  The
order is cut into contiguous slices instead: slice bounds are approximate
quantiles of the leading order column (one small aggregation, as many values
as there are slices), each slice computes its own running maximum in its own
task, and a table with one row per slice carries the maximum of all earlier
slices.  The slice of a row is computed from its own value, so every branch
of the plan agrees on it, and the per-slice table is small by construction,
so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slice_of(df: DataFrame, column: str, slices: int) -> Column:
    """The slice number of each row: how many slice bounds its value exceeds."""
    qs = [i / slices for i in range(1, slices)]
    bounds = df.select(F.percentile_approx(column, qs, 10000).alias("b")).first()["b"] if qs else None
    distinct = sorted(set(b for b in (bounds or []) if b is not None))
    result = F.lit(0)
    for b in distinct:
        result = result + F.coalesce((F.col(column) > F.lit(b)).cast("int"), F.lit(0))
    return result


def running_max_before(df: DataFrame, value: str, order: Sequence[str], slices: int | None = None) -> DataFrame:
    """Add ``max_before``: the largest ``value`` among rows earlier in ``order``.

    Null before any row; null values neither count nor move the maximum.
    Rows equal in every ordering column are ordered arbitrarily among
    themselves.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.withColumn("_slice", slice_of(df, order[0], n))
    within = Window.partitionBy("_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = sliced.withColumn("_local_before", F.max(value).over(within))
    slice_max = sliced.groupBy("_slice").agg(F.max(value).alias("_slice_max"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slice_max.select("_slice", F.max("_slice_max").over(earlier).alias("_carried"))
    joined = local.join(F.broadcast(carried), "_slice", "left")
    return joined.withColumn("max_before", F.greatest("_carried", "_local_before")).drop(
        "_slice", "_local_before", "_carried"
    )


def interval(delay: str) -> Column:
    """A day-time interval from text such as '10 minutes'."""
    return F.expr(f"INTERVAL '{delay}'")


def watermark_lateness(
    events: DataFrame, event_time: str = "device_time", order: Sequence[str] = ("timestamp", "partition", "offset"),
    delay: str = "10 minutes", slices: int | None = None,
) -> DataFrame:
    """Rows an event-time watermark of ``delay`` would treat as too late.

    Before each row (in ``order``), the watermark is the largest event time
    seen so far minus the delay.  Adds ``watermark`` and ``behind_ms``.
    """
    timed = events.where(F.col(event_time).isNotNull())
    with_max = running_max_before(timed, event_time, order, slices)
    wm = F.col("max_before") - interval(delay)
    late = with_max.withColumn("watermark", wm).where(F.col(event_time) < F.col("watermark"))
    behind_us = F.unix_micros("watermark") - F.unix_micros(event_time)
    return late.withColumn("behind_ms", F.floor(behind_us / F.lit(1000)).cast("long")).drop("max_before")
