"""Signal anomaly model: learn each device's normal range, score readings.

The model is a table of robust statistics per device type, device and
signal: the median and the median absolute deviation (MAD), from mergeable
quantile sketches, so training is one grouped aggregation however skewed the
fleet is.  A device's statistics are shrunk toward those of the fleet, the
more the fewer readings it has.  A reading's score is its distance from the
median in robust standard deviations (1.4826 MAD); scores above the threshold
are anomalies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAD_TO_SIGMA = 1.4826
DEFAULT_THRESHOLD = 6.0
#: How many readings of a device weigh as much as the fleet's statistics.
FLEET_WEIGHT = 30


def long_signals(df: DataFrame, device_type: str, signals: Sequence[str]) -> DataFrame:
    """Readings in long form: one row per non-null numeric signal."""
    pairs = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value")) for s in signals])
    return df.select(
        F.lit(device_type).alias("deviceType"), "deviceId", "timestamp",
        F.explode(F.filter(pairs, lambda p: p["value"].isNotNull() & ~F.isnan(p["value"]))).alias("p"),
    ).select("deviceType", "deviceId", "timestamp", F.col("p.signal").alias("signal"), F.col("p.value").alias("value"))


def _robust(df: DataFrame, keys: Sequence[str], accuracy: int) -> DataFrame:
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
    )
    medians = stats.select(*keys, "median")
    # The fleet has one row per type and signal, so it may go to every task.
    dev = df.join(medians if "deviceId" in keys else F.broadcast(medians), list(keys)).withColumn("absdev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("absdev", 0.5, accuracy).alias("mad"))
    return stats.join(mad, list(keys))


def fit_signal_model(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per-device and fleet-wide median and MAD of each signal.

    ``readings`` is in long form (deviceType, deviceId, timestamp, signal,
    value).  Fleet rows carry a null deviceId.
    """
    per_device = _robust(readings, ["deviceType", "deviceId", "signal"], accuracy).withColumn("scope", F.lit("device"))
    fleet = _robust(readings, ["deviceType", "signal"], accuracy).withColumn("deviceId", F.lit(None).cast("string"))
    fleet = fleet.withColumn("scope", F.lit("fleet"))
    return per_device.unionByName(fleet)


def score_signals(readings: DataFrame, model: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  fleet_weight: float = FLEET_WEIGHT) -> DataFrame:
    """Score readings against their device's statistics, shrunk toward the fleet's.

    ``device_weight`` (0 to 1) says how far the device's own count.  A MAD of
    zero (a signal that never varies) makes any change an anomaly and no
    change normal.  Signals that the model does not know have no score.
    """
    device = model.where("scope = 'device'").select(
        "deviceType", "deviceId", "signal", "n", F.col("median").alias("d_median"), F.col("mad").alias("d_mad")
    )
    fleet = model.where("scope = 'fleet'").select(
        "deviceType", "signal", F.col("median").alias("f_median"), F.col("mad").alias("f_mad")
    )
    joined = readings.join(device, ["deviceType", "deviceId", "signal"], "left").join(
        F.broadcast(fleet), ["deviceType", "signal"], "left"
    )
    own = F.coalesce(F.col("n") / (F.col("n") + fleet_weight), F.lit(0.0))
    shrunk = lambda name: own * F.coalesce(f"d_{name}", F.lit(0.0)) + (1 - own) * F.col(f"f_{name}")
    placed = joined.select(
        "deviceType", "deviceId", "timestamp", "signal", "value",
        shrunk("median").alias("median"), shrunk("mad").alias("mad"), own.alias("device_weight"),
    )
    dist = F.abs(F.col("value") - F.col("median"))
    score = F.when(F.col("mad") > 0, dist / (MAD_TO_SIGMA * F.col("mad"))).when(dist == 0, 0.0).when(dist > 0, float("inf"))
    return placed.withColumn("score", score).withColumn("is_anomaly", F.col("score") > threshold)
