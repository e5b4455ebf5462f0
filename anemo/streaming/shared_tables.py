"""Tables that several streams and batch jobs append to, in any file format.

The stream file sink keeps one log per folder: readers trust only that log,
and a second stream or a batch job cannot add to it.  A shared table has no
log.  Each writer stores each of its batches in partitions of its own below
the table's, ``<by>=.../source=<writer>/batch=<number>``, and a batch that is
repeated after a failure replaces exactly those.  So every row is stored once,
writers never touch each other's rows, and any reader sees a plain partitioned
table.  A stream that follows the table may see a batch twice if the writer
failed between storing the batch and noting so in its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

WRITER_COLUMNS = ("source", "batch")


def shared_schema(columns: StructType) -> StructType:
    """A shared table's schema: its own columns, then which writer stored the row in which batch."""
    writer, batch = WRITER_COLUMNS
    return StructType([*columns.fields, StructField(writer, StringType()), StructField(batch, LongType())])


def append_batch(rows: DataFrame, path: str, source: str, batch: int, fmt: str = "parquet",
                 partition_by: Sequence[str] = ("date",)) -> None:
    """Store one batch of one writer, replacing what an earlier attempt at it left.

    Rows of one partition meet in few tasks, and those of a busy one are
    split, so the number of files follows the size of the batch.
    """
    writer, number = WRITER_COLUMNS
    marked = rows.withColumns({writer: F.lit(source), number: F.lit(batch).cast("long")})
    marked.hint("rebalance", *[F.col(c) for c in partition_by]).write.format(fmt).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by, *WRITER_COLUMNS).save(path)


def shared_sink(stream: DataFrame, path: str, checkpoint: str, source: str, fmt: str = "parquet",
                partition_by: Sequence[str] = ("date",), trigger: dict[str, Any] | None = None) -> StreamingQuery:
    """Append a stream to a shared table as ``source``; resumes from its checkpoint.

    Batch numbers belong to the checkpoint: a stream that starts afresh needs
    a new ``source`` name, or it would replace the old one's batches.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, batch: append_batch(rows, path, source, batch, fmt, partition_by)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
