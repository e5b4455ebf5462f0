"""Outage gaps: long silences between a device's consecutive readings.

A device may hold a large share of all readings, so its readings are not
gathered into one task.  Readings are grouped by device and time bucket;
consecutive pairs inside a bucket come from a window over that bucket, and
pairs that straddle buckets come from a small table with one row per
device and bucket (its first and last time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def outage_gaps(
    df: DataFrame, key: str = "deviceId", ts: str = "timestamp", threshold_seconds: float = 3600.0,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Pairs of consecutive distinct times more than ``threshold_seconds`` apart."""
    pts = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        F.col(key).alias("_k"), F.col(ts).alias("_t")
    )
    pts = pts.withColumn("_b", F.floor(F.unix_micros("_t") / F.lit(bucket_seconds * MICROS)).cast("long"))
    points = pts.repartition("_k", "_b").dropDuplicates(["_k", "_b", "_t"])
    limit = int(threshold_seconds * MICROS)

    inner = points.withColumn("_prev", F.lag("_t").over(Window.partitionBy("_k", "_b").orderBy("_t")))
    inner_gaps = inner.where(F.col("_prev").isNotNull()).select("_k", F.col("_prev").alias("gap_start"), F.col("_t").alias("gap_end"))

    edges = points.groupBy("_k", "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    edges = edges.withColumn("_prev_last", F.lag("_last").over(Window.partitionBy("_k").orderBy("_b")))
    edge_gaps = edges.where(F.col("_prev_last").isNotNull()).select(
        "_k", F.col("_prev_last").alias("gap_start"), F.col("_first").alias("gap_end")
    )
    gaps = inner_gaps.unionByName(edge_gaps)
    span = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.where(span > F.lit(limit)).select(
        F.col("_k").alias(key), "gap_start", "gap_end", F.floor(span / F.lit(MICROS)).cast("long").alias("gap_seconds")
    )


def true_runs(
    points: DataFrame, key: str = "deviceId", ts: str = "timestamp", flag: str = "flag", bucket_seconds: int = 3600,
) -> DataFrame:
    """Maximal runs of consecutive points (per key, by time) whose ``flag`` is true.

    ``points`` has one row per key and distinct time.  Runs are found inside
    each (key, time bucket) group by a window over that group; runs that
    reach a bucket's first or last point are then stitched across buckets
    with a small table holding one row per such run, so no key is gathered
    into one task.  Returns key, run_start, run_end and points.
    """
    pts = points.select(F.col(key).alias("_k"), F.col(ts).alias("_t"), F.col(flag).alias("_f"))
    pts = pts.withColumn("_b", F.floor(F.unix_micros("_t") / F.lit(bucket_seconds * MICROS)).cast("long"))
    pts = pts.repartition("_k", "_b")
    in_bucket = Window.partitionBy("_k", "_b").orderBy("_t")
    whole_bucket = Window.partitionBy("_k", "_b")
    flagged = pts.withColumns({
        "_prev": F.lag("_f").over(in_bucket),
        "_first": F.min("_t").over(whole_bucket),
        "_last": F.max("_t").over(whole_bucket),
    })
    starts = flagged.withColumn("_start", (F.col("_f") & ~F.coalesce(F.col("_prev"), F.lit(False))).cast("int"))
    numbered = starts.withColumn("_run", F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.where(F.col("_f")).groupBy("_k", "_b", "_run").agg(
        F.min("_t").alias("run_start"), F.max("_t").alias("run_end"), F.count(F.lit(1)).alias("points"),
        F.max((F.col("_t") == F.col("_first")).cast("int")).alias("_at_first"),
        F.max((F.col("_t") == F.col("_last")).cast("int")).alias("_at_last"),
    )
    # One row per non-empty bucket: is its last point flagged?
    buckets = numbered.where(F.col("_t") == F.col("_last")).select("_k", "_b", F.col("_f").alias("_last_flag"))
    buckets = buckets.withColumn("_prev_last_flag", F.lag("_last_flag").over(Window.partitionBy("_k").orderBy("_b")))
    edge = (F.col("_at_first") == 1) | (F.col("_at_last") == 1)
    inner = runs.where(~edge).select("_k", "run_start", "run_end", "points")
    edges = runs.where(edge).join(buckets.select("_k", "_b", "_prev_last_flag"), ["_k", "_b"])
    continues = (F.col("_at_first") == 1) & F.coalesce(F.col("_prev_last_flag"), F.lit(False))
    chain_order = Window.partitionBy("_k").orderBy("_b", "run_start").rowsBetween(Window.unboundedPreceding, 0)
    chained = edges.withColumn("_chain", F.sum((~continues).cast("int")).over(chain_order))
    stitched = chained.groupBy("_k", "_chain").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("points").alias("points")
    ).select("_k", "run_start", "run_end", "points")
    return inner.unionByName(stitched).withColumnRenamed("_k", key)


def idle_periods(df: DataFrame, key: str = "deviceId", ts: str = "timestamp", signal: str = "rpm",
                 bucket_seconds: int = 3600) -> DataFrame:
    """Runs of consecutive readings with the signal at 0 (an idle turbine).

    Readings with no id, time or signal value are left out; repeated readings
    at one time count once, idle only if every copy reads 0.
    """
    points = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(signal).isNotNull()).groupBy(key, ts).agg(
        ((F.min(signal) == 0) & (F.max(signal) == 0)).alias("flag")
    )
    runs = true_runs(points, key, ts, "flag", bucket_seconds)
    return runs.select(key, F.col("run_start").alias("idle_start"), F.col("run_end").alias("idle_end"),
                       F.col("points").alias("readings"))


def missing_offsets(hub: DataFrame, bucket_offsets: int = 1_000_000) -> DataFrame:
    """Per topic and partition: offsets that no record has between the first and the last.

    Copies of a record count once.  A busy partition's offsets are split into
    buckets; the gaps inside a bucket and those between buckets are found
    separately, as for outages, so no partition is gathered into one task.
    """
    keys = ["topic", "partition"]
    points = hub.select(*keys, "offset", F.floor(F.col("offset") / F.lit(bucket_offsets)).alias("_b")).distinct()
    gap = F.col("offset") - F.lag("offset").over(Window.partitionBy(*keys, "_b").orderBy("offset")) - 1
    buckets = points.withColumn("_gap", gap).groupBy(*keys, "_b").agg(
        F.min("offset").alias("_first"), F.max("offset").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("_inner"),
    )
    between = F.col("_first") - F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")) - 1
    found = buckets.withColumn("_between", F.coalesce(between, F.lit(0))).groupBy(*keys).agg(
        F.min("_first").alias("first_offset"), F.max("_last").alias("last_offset"), F.sum("_n").alias("captured"),
        F.max(F.greatest("_inner", "_between")).alias("longest_gap"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("captured")
    return found.select(*keys, "first_offset", "last_offset", "captured", missing.alias("missing"), "longest_gap")
