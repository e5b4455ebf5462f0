"""Batch jobs over the stored bronze tables (``turbine_landed``, ``weather_landed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.operators import gaps, metrics
from anemo.operators.alerts import WEATHER_ALERT_LIMIT, threshold_alert
from anemo.operators.devices import ATMOSPHERIC_V1, TURBINE_V1, signals_key_value
from anemo.operators.envelopes import encode_readings, envelope_text, to_envelopes
from anemo.operators.layout import compact_table, select_dates, write_by_date
from anemo.operators.quality import collapse_copies
from anemo.plans.common import table
from anemo.schemas import (
    TURBINE_COLUMNS,
    TURBINE_SCHEMA,
    TURBINE_SIGNALS,
    WEATHER_COLUMNS,
    WEATHER_NUMERIC_SIGNALS,
    WEATHER_SCHEMA,
    WEATHER_SIGNALS,
)
from anemo.session import run_folder, run_suffix
from anemo.sources.files import table_path
from anemo.sources.tables import register_table, table_scan


def _turbine(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "turbine_landed")


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "weather_landed")


def weather_threshold_alert(spark: SparkSession, folder: str, signal: str = "temperature",
                            limit: float = WEATHER_ALERT_LIMIT, name: str = "weatherAlert") -> DataFrame:
    """Stored weather readings with the device's alert rule recomputed."""
    return threshold_alert(_weather(spark, folder), signal, limit, name)


WEATHER_THRESHOLD_ALERT_SQL = """SELECT date, deviceId, timestamp, temperature, humidity, windspeed, winddirection,
       temperature > 30 AS weatherAlert FROM weather_landed"""


def daily_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per table, partition date and device."""
    return metrics.daily_counts(_turbine(spark, folder), "turbine_landed").unionByName(
        metrics.daily_counts(_weather(spark, folder), "weather_landed")
    )


DAILY_MESSAGE_COUNTS_SQL = """SELECT 'turbine_landed' AS source, date, deviceId, count(*) AS rows FROM turbine_landed GROUP BY 2, 3
UNION ALL
SELECT 'weather_landed' AS source, date, deviceId, count(*) AS rows FROM weather_landed GROUP BY 2, 3"""


def dedup_turbine_readings(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """A cleaned turbine table with one row per distinct stored reading.

    ``copies`` counts the stored rows each output row stands for.  The table
    is written partitioned by date and returned read back.
    """
    cleaned = collapse_copies(_turbine(spark, folder), TURBINE_COLUMNS)
    target = path or f"{run_folder(spark, 'turbine-clean')}/table"
    cleaned.hint("rebalance", F.col("date")).write.mode("overwrite").partitionBy("date").parquet(target)
    schema = cleaned.schema
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


DEDUP_TURBINE_READINGS_SQL = """SELECT date, timestamp, deviceId, rpm, angle, count(*) AS copies
FROM turbine_landed GROUP BY ALL"""


def bronze_signals_key_value(spark: SparkSession, folder: str) -> DataFrame:
    """Both bronze tables unpivoted: one row per non-null signal, value as text."""
    return signals_key_value(_turbine(spark, folder), TURBINE_V1.type_name, TURBINE_SIGNALS).unionByName(
        signals_key_value(_weather(spark, folder), ATMOSPHERIC_V1.type_name, WEATHER_SIGNALS)
    )


def _kv_sql(tbl: str, device_type: str, signal: str) -> str:
    return (f"SELECT '{device_type}' AS deviceType, deviceId, timestamp, '{signal}' AS key, "
            f"CAST({signal} AS VARCHAR) AS value FROM {tbl} WHERE {signal} IS NOT NULL")


BRONZE_SIGNALS_KEY_VALUE_SQL = "\nUNION ALL\n".join(
    [_kv_sql("turbine_landed", "turbine_v1", s) for s in TURBINE_SIGNALS]
    + [_kv_sql("weather_landed", "atmospheric_v1", s) for s in WEATHER_SIGNALS]
)


def signal_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max and mean of each numeric signal per device and day."""
    return metrics.signal_summary(_turbine(spark, folder), TURBINE_V1.type_name, TURBINE_SIGNALS).unionByName(
        metrics.signal_summary(_weather(spark, folder), ATMOSPHERIC_V1.type_name, WEATHER_NUMERIC_SIGNALS)
    )


def _summary_sql(tbl: str, device_type: str, signal: str) -> str:
    return (f"SELECT '{device_type}' AS deviceType, deviceId, date, '{signal}' AS signal, count({signal}) AS readings, "
            f"min({signal}) AS min_value, max({signal}) AS max_value, avg({signal}) AS mean_value "
            f"FROM {tbl} WHERE {signal} IS NOT NULL GROUP BY deviceId, date")


SIGNAL_DAILY_SUMMARY_SQL = "\nUNION ALL\n".join(
    [_summary_sql("turbine_landed", "turbine_v1", s) for s in TURBINE_SIGNALS]
    + [_summary_sql("weather_landed", "atmospheric_v1", s) for s in WEATHER_NUMERIC_SIGNALS]
)


def replay_to_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings serialised back into hub messages, for replay.

    Each row becomes a broker envelope (device key, JSON body as bytes, the
    alert property as a header); the rows returned show each envelope's body
    and property as text beside the table it came from.
    """
    turbine = encode_readings(_turbine(spark, folder), TURBINE_SIGNALS).withColumn("source", F.lit("turbine_landed"))
    weather = encode_readings(_weather(spark, folder), WEATHER_SIGNALS, "weatherAlert").withColumn(
        "source", F.lit("weather_landed")
    )
    envelopes = to_envelopes(turbine.unionByName(weather), keep=("source",))
    return envelope_text(envelopes, keep=("source",))


def device_outage_gaps(spark: SparkSession, folder: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Silences longer than the threshold between a turbine's consecutive readings."""
    return gaps.outage_gaps(_turbine(spark, folder), "deviceId", "timestamp", threshold_seconds)


DEVICE_OUTAGE_GAPS_SQL = """WITH d AS (SELECT DISTINCT deviceId, timestamp FROM turbine_landed
           WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL),
l AS (SELECT deviceId, lag(timestamp) OVER (PARTITION BY deviceId ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM d)
SELECT deviceId, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000"""


def bronze_compaction(spark: SparkSession, folder: str, dates=None, max_records: int = 1_000_000,
                      destination: str | None = None) -> DataFrame:
    """Rewrite the turbine table's selected dates as few large files elsewhere.

    Returns the destination's rows for those dates, in the source's column
    order.
    """
    target = destination or f"{run_folder(spark, 'compacted')}/turbine"
    compact_table(table(spark, folder, "turbine_landed"), target, dates, max_records)
    stored = spark.read.schema(TURBINE_SCHEMA).parquet(target).select(*TURBINE_COLUMNS)
    return select_dates(stored, dates)


BRONZE_COMPACTION_SQL = "SELECT date, timestamp, deviceId, rpm, angle FROM turbine_landed"


def clustered_date_write(spark: SparkSession, folder: str, max_records: int = 1_000_000,
                         path: str | None = None) -> DataFrame:
    """Write the weather table grouped by date into few large files per date."""
    target = path or f"{run_folder(spark, 'clustered')}/weather"
    write_by_date(table(spark, folder, "weather_landed"), target, "date", max_records,
                  mode="overwrite")
    return spark.read.schema(WEATHER_SCHEMA).parquet(target).select(*WEATHER_COLUMNS)


CLUSTERED_DATE_WRITE_SQL = """SELECT date, deviceId, timestamp, temperature, humidity, windspeed, winddirection
FROM weather_landed"""


def bronze_table_scan(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The weather table read by name, after refreshing its file listing."""
    table_name = name or f"weather_landed_{run_suffix()}"
    register_table(spark, table_name, table_path(folder, "weather_landed"))
    return table_scan(spark, table_name).select(*WEATHER_COLUMNS)


BRONZE_TABLE_SCAN_SQL = CLUSTERED_DATE_WRITE_SQL


def external_table_register(spark: SparkSession, folder: str, name: str | None = None,
                            deadline_seconds: float = 60.0) -> DataFrame:
    """Write the turbine table by date, register it, and read it by name."""
    location = f"{run_folder(spark, 'external')}/turbine"
    _turbine(spark, folder).hint("rebalance", F.col("date")).write.mode("overwrite").partitionBy("date").parquet(location)
    table_name = name or f"turbine_raw_{run_suffix()}"
    register_table(spark, table_name, location, "parquet", deadline_seconds)
    return table_scan(spark, table_name).select(*TURBINE_COLUMNS)


EXTERNAL_TABLE_REGISTER_SQL = BRONZE_COMPACTION_SQL


# Signals the anomaly model learns.  Turbine angle is left out: it is a
# direction on a circle (0 and 360 are neighbours), which a median and median
# absolute deviation on the line would misjudge.
ANOMALY_TURBINE_SIGNALS = ["rpm"]
ANOMALY_WEATHER_SIGNALS = ["temperature", "humidity", "windspeed"]


def signal_anomaly_model(spark: SparkSession, folder: str, train_until=None,
                         threshold: float = 6.0) -> DataFrame:
    """Learn each device's normal signal range from bronze readings and score newer ones.

    Trains on readings dated up to ``train_until`` (by default the date that
    four fifths of the readings do not pass) and scores all others, those
    without a date included.  Returns one row per scored reading and signal
    with the range expected, the robust score and the anomaly flag.
    """
    from anemo.operators.anomaly import fit_signal_model, long_signals, score_signals

    turbine, weather = _turbine(spark, folder), _weather(spark, folder)
    if train_until is None:
        dates = turbine.select("date").unionAll(weather.select("date"))
        day = dates.agg(F.percentile_approx(F.unix_date("date"), 0.8)).first()[0]
        known = F.date_from_unix_date(F.lit(day).cast("int"))
    else:
        known = F.lit(train_until).cast("date")
    learned = F.coalesce(F.col("date") <= known, F.lit(False))

    def long(which) -> DataFrame:
        return long_signals(turbine.where(which), TURBINE_V1.type_name, ANOMALY_TURBINE_SIGNALS).unionByName(
            long_signals(weather.where(which), ATMOSPHERIC_V1.type_name, ANOMALY_WEATHER_SIGNALS)
        )

    return score_signals(long(~learned), fit_signal_model(long(learned)), threshold)


def turbine_idle_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods a turbine stood still: runs of consecutive readings with rpm 0."""
    return gaps.idle_periods(_turbine(spark, folder), "deviceId", "timestamp", "rpm")


TURBINE_IDLE_PERIODS_SQL = """WITH p AS (SELECT deviceId, timestamp, min(rpm) = 0 AND max(rpm) = 0 AS idle FROM turbine_landed
           WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL AND rpm IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY timestamp)
              - row_number() OVER (PARTITION BY deviceId, idle ORDER BY timestamp) AS grp FROM p)
SELECT deviceId, min(timestamp) AS idle_start, max(timestamp) AS idle_end, count(*) AS readings
FROM g WHERE idle GROUP BY deviceId, grp"""


def bronze_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far each device's stored readings trail the hub, per bronze table.

    The latest hub record time is one value (an aggregate of the capture);
    each table's rows per device give the latest stored reading, and the gap
    between the two shows a stalled ingest or a device gone quiet.
    """
    hub_latest = table(spark, folder, "hub_records").agg(F.max("timestamp").alias("hub_latest"))
    latest = F.col("hub_latest")
    parts = []
    for name in ("turbine_landed", "weather_landed"):
        per_device = table(spark, folder, name).groupBy("deviceId").agg(
            F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("latest_reading")
        )
        # The latest hub time is a single row.
        parts.append(per_device.join(F.broadcast(hub_latest)).select(
            F.lit(name).alias("source"), "deviceId", "readings", "latest_reading", "hub_latest",
            F.floor((F.unix_micros(latest) - F.unix_micros("latest_reading")) / F.lit(1_000_000)).cast("long")
            .alias("trailing_seconds"),
        ))
    return parts[0].unionByName(parts[1])


BRONZE_FRESHNESS_SQL = """WITH h AS (SELECT max(timestamp) AS hub_latest FROM hub_records),
d AS (SELECT 'turbine_landed' AS source, deviceId, count(*) AS readings, max(timestamp) AS latest_reading
      FROM turbine_landed GROUP BY 2
      UNION ALL
      SELECT 'weather_landed' AS source, deviceId, count(*) AS readings, max(timestamp) AS latest_reading
      FROM weather_landed GROUP BY 2)
SELECT source, deviceId, readings, latest_reading, hub_latest,
       (epoch_us(hub_latest) - epoch_us(latest_reading)) // 1000000 AS trailing_seconds
FROM d, h"""
