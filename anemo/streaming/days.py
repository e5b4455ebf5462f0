"""Tables derived from a stored, dated table, kept current day by day.

A derived table is rebuilt for exactly the days that a micro-batch brought
rows for, from everything stored for those days.  Late rows thus correct
earlier results, a repeated batch changes nothing, and the work follows the
days touched, not the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def of_days(rows: DataFrame, days: list[date]) -> DataFrame:
    """The rows of the given days; only their partitions are read."""
    return rows.where(F.col("date").isin(days))


def create_dated(spark: SparkSession, schema: StructType | str, path: str) -> None:
    """Make ``path`` a readable table before its first rows come; one that exists stays as it is."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("date").parquet(path)


def replace_days(rows: DataFrame, path: str) -> None:
    """Store ``rows`` by date in place of what ``path`` holds for their days."""
    rows.hint("rebalance", F.col("date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "date"
    ).parquet(path)


def follow_days(stream: DataFrame, checkpoint: str, rebuild: Callable[[list[date]], None],
                trigger: dict[str, Any] | None = None) -> StreamingQuery:
    """Call ``rebuild`` with the days that each micro-batch of a stored table has rows for.

    The list is as long as the calendar, not the data.  Rows without a date
    are left out.  After a failure the batch's days are rebuilt again.
    """
    def run(batch: DataFrame, number: int) -> None:
        days = [r["date"] for r in batch.where(F.col("date").isNotNull()).select("date").distinct().collect()]
        if days:
            rebuild(sorted(days))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return (writer.trigger(**trigger) if trigger else writer).start()
