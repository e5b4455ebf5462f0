"""Date-partitioned, checkpointed stream sinks.

The file sink is exactly-once: each micro-batch is committed to the sink's
``_spark_metadata`` log, and readers of the location trust only that log, so
a batch replayed after a failure never shows twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _apply_trigger(writer, trigger: dict[str, Any] | None):
    return writer.trigger(**trigger) if trigger else writer


def partitioned_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict[str, Any] | None = None,
    partition_by: Sequence[str] = ("date",),
    query_name: str | None = None,
    options: dict[str, str] | None = None,
    rebalance: bool = True,
) -> StreamingQuery:
    """Append a stream to ``path`` partitioned by ``partition_by``; returns the query.

    ``trigger`` takes the keyword form of ``DataStreamWriter.trigger``, such
    as ``{"availableNow": True}`` or ``{"processingTime": "30 seconds"}``;
    without one, micro-batches run back to back.  A null partition value
    lands in the store's default-partition directory.

    Each micro-batch is rebalanced by partition value, so that the number of
    files follows its size, not its number of tasks.  Turn that off for a
    stream with state, whose plan cannot adapt to the size.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if query_name:
        writer = writer.queryName(query_name)
    return _apply_trigger(writer, trigger).start(path)


def await_queries(queries: dict[str, StreamingQuery] | Sequence[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for finite (available-now) queries and surface any failure."""
    items = queries.values() if isinstance(queries, dict) else queries
    for q in items:
        if timeout is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout)
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed") from err


def stop_queries(queries: dict[str, StreamingQuery] | Sequence[StreamingQuery]) -> None:
    items = queries.values() if isinstance(queries, dict) else queries
    for q in items:
        if q.isActive:
            q.stop()
