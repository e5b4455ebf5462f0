"""Compare two collections of readings in which repeats count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that occur more often on one side, with the number of copies too few or too many.

    All columns are compared, null equal to null.  Each expected copy counts
    +1 and each stored one -1, so one aggregation finds both kinds of
    difference, and equal rows cancel out before the shuffle where they can.
    Adds ``missing`` (expected but not stored) and ``surplus`` (the reverse).
    """
    columns = expected.columns
    signed = expected.select("*", F.lit(1).alias("_sign")).unionByName(stored.select(*columns, F.lit(-1).alias("_sign")))
    balance = signed.groupBy(*columns).agg(F.sum("_sign").alias("_balance")).where(F.col("_balance") != 0)
    return balance.select(
        *columns, F.greatest("_balance", F.lit(0)).alias("missing"), F.greatest(-F.col("_balance"), F.lit(0)).alias("surplus")
    )


def difference_summary(differences: DataFrame, stored: DataFrame, by: list[str]) -> DataFrame:
    """Readings on both sides and their differences, per group of ``by``.

    Only the stored side is counted: the hub's readings are the stored ones
    without the surplus and with the missing, so its payloads need no second
    parse.  Null is a group of its own.
    """
    zero = F.lit(0).cast("long")
    rows = stored.select(*by, F.lit(1).cast("long").alias("stored"), zero.alias("missing"), zero.alias("surplus")).unionByName(
        differences.select(*by, zero.alias("stored"), "missing", "surplus")
    )
    sums = rows.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("stored", "missing", "surplus")])
    hub = F.col("stored") - F.col("surplus") + F.col("missing")
    return sums.select(*by, hub.alias("hub_readings"), F.col("stored").alias("stored_readings"), "missing", "surplus")
