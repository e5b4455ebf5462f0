"""Streaming views over the bronze tables: live counts, windows, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anemo.operators import metrics
from anemo.schemas import TURBINE_COLUMNS, TURBINE_SCHEMA
from anemo.session import run_suffix, use_utc
from anemo.sources.files import stream_location, table_stream
from anemo.sources.tables import register_table
from anemo.sources.tables import table_stream as catalog_stream
from anemo.streaming.snapshot import stream_snapshot


def _turbine_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return table_stream(spark, folder, "turbine_landed", TURBINE_SCHEMA)


def live_turbine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per device over the turbine table read as a stream.

    Emits the complete result, ordered by device id (null first), on every
    trigger; the returned rows are the final result.
    """
    counts = metrics.ordered_counts(metrics.count_by_device(_turbine_stream(spark, folder)))
    return stream_snapshot(counts, mode="complete", order_by=["deviceId"])


LIVE_TURBINE_COUNTS_SQL = "SELECT deviceId, count(*) AS count FROM turbine_landed GROUP BY 1 ORDER BY 1 NULLS FIRST"


def turbine_count_snapshot(spark: SparkSession, folder: str, max_rows: int | None = None) -> DataFrame:
    """The live per-device count run once over the available input, as a table."""
    counts = metrics.ordered_counts(metrics.count_by_device(_turbine_stream(spark, folder)))
    return stream_snapshot(counts, mode="complete", order_by=["deviceId"], max_rows=max_rows)


def live_window_counts(spark: SparkSession, folder: str, duration: str = "10 seconds",
                       key: str = "deviceId") -> DataFrame:
    """Rows per device per event-time window over the streamed turbine table.

    No watermark: late rows still count in their own window.
    """
    windows = metrics.ordered_windows(metrics.tumbling_count(_turbine_stream(spark, folder), key, duration), key)
    return stream_snapshot(windows, mode="complete", order_by=["window_start", key])


LIVE_WINDOW_COUNTS_SQL = """SELECT deviceId, to_timestamp(epoch(timestamp)::BIGINT // 10 * 10) AS window_start,
       to_timestamp(epoch(timestamp)::BIGINT // 10 * 10 + 10) AS window_end, count(*) AS count
FROM turbine_landed WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 2, 1 NULLS FIRST"""


def watermarked_window_counts(spark: SparkSession, folder: str, duration: str = "10 seconds",
                              delay: str = "10 minutes") -> DataFrame:
    """Window counts with an event-time watermark over the streamed turbine table."""
    return closed_window_counts(_turbine_stream(spark, folder), duration, delay)


def closed_window_counts(stream: DataFrame, duration: str = "10 seconds", delay: str = "10 minutes",
                         key: str = "deviceId") -> DataFrame:
    """Window counts with an event-time watermark: closed windows only.

    State for a window is dropped once the watermark passes its end, and
    rows arriving after their window was closed are dropped, so state stays
    bounded on an endless stream.  Output is in append mode: each window
    once, final.  Windows still open when the input ends are not emitted.
    """
    windows = metrics.tumbling_count(stream, key, duration, watermark=delay)
    return stream_snapshot(windows, mode="append", order_by=["window_start", key])


def bronze_table_stream(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The turbine table, registered by name, read as a stream to the end."""
    use_utc(spark)
    table_name = name or f"turbine_landed_{run_suffix()}"
    location, options = stream_location(spark, folder, "turbine_landed")
    register_table(spark, table_name, location, "parquet", schema=TURBINE_SCHEMA, options=options)
    rows = stream_snapshot(catalog_stream(spark, table_name), mode="append")
    return rows.select(*TURBINE_COLUMNS)


BRONZE_TABLE_STREAM_SQL = "SELECT date, timestamp, deviceId, rpm, angle FROM turbine_landed"
