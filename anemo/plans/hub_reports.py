"""Batch reports over the hub capture (``hub_records``, Kafka envelopes).

Each function takes the session and the folder of tables and returns a
DataFrame.  The ``*_SQL`` constants restate the exact answers in DuckDB over
the same tables, for cross-checking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.headers import (
    ALERT_KEYS,
    ENQUEUED_TIME_KEY,
    enqueued_time,
    header_at,
    last_header,
    register_enqueuedtime_function,
    reported_alert,
    reported_alert_text,
)
from anemo.functions.payload import decode_payload
from anemo.operators import latency as lat
from anemo.operators import gaps, metrics, profiles, quality
from anemo.operators.alerts import threshold_alert
from anemo.operators.batches import explode_batch
from anemo.operators.envelopes import envelope_view
from anemo.operators.devices import declared_keys, load_device_types, match_device_type
from anemo.operators.ordering import watermark_lateness
from anemo.operators.readings import flatten_reading, turbine_readings, weather_readings
from anemo.plans.common import table
from anemo.plans.oracle import enqueued_time as sql_enqueued_time
from anemo.plans.oracle import floor_ms, last_header_value, parsed_cte

PARSED = parsed_cte()


def _hub(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "hub_records")


def _readings(spark: SparkSession, folder: str, keep: Sequence[str] = (),
              fields: Sequence[str] | None = None) -> DataFrame:
    return flatten_reading(_hub(spark, folder), keep=keep, fields=fields)


ID_TIME = ("timestamp", "deviceId")


# --- decoding and parsing -------------------------------------------------

def decoded_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload bytes as UTF-8 text, never base64-decoded or trimmed."""
    return _hub(spark, folder).select("partition", "offset", decode_payload("value").alias("payload"))


DECODED_PAYLOADS_SQL = "SELECT partition, \"offset\", decode(value) AS payload FROM hub_records"


def flattened_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's parsed reading as columns, plus its partition date."""
    return _readings(spark, folder)


FLATTENED_READINGS_SQL = f"""WITH {PARSED}
SELECT r_timestamp AS timestamp, r_deviceId AS deviceId, r_temperature AS temperature, r_humidity AS humidity,
       r_windspeed AS windspeed, r_winddirection AS winddirection, r_rpm AS rpm, r_angle AS angle, r_date AS date
FROM parsed"""


def hub_turbine_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings without a temperature, as the turbine table stores them."""
    return turbine_readings(_readings(spark, folder, fields=ID_TIME + ("temperature", "rpm", "angle")))


HUB_TURBINE_READINGS_SQL = f"""WITH {PARSED}
SELECT r_date AS date, r_timestamp AS timestamp, r_deviceId AS deviceId, r_rpm AS rpm, r_angle AS angle
FROM parsed WHERE r_temperature IS NULL"""


def hub_weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a temperature, as the weather table stores them."""
    fields = ID_TIME + ("temperature", "humidity", "windspeed", "winddirection")
    return weather_readings(_readings(spark, folder, fields=fields))


HUB_WEATHER_READINGS_SQL = f"""WITH {PARSED}
SELECT r_date AS date, r_deviceId AS deviceId, r_timestamp AS timestamp, r_temperature AS temperature,
       r_humidity AS humidity, r_windspeed AS windspeed, r_winddirection AS winddirection
FROM parsed WHERE r_temperature IS NOT NULL"""


def turbine_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages has each turbine sent?  Ordered by device id, null first.

    Every record without a parsed temperature counts as a turbine message,
    so unreadable payloads count under a null id.
    """
    readings = _readings(spark, folder, fields=("deviceId", "temperature"))
    counts = metrics.count_by_device(readings.where(F.col("temperature").isNull()))
    return metrics.ordered_counts(counts)


TURBINE_MESSAGE_COUNTS_SQL = f"""WITH {PARSED}
SELECT r_deviceId AS deviceId, count(*) AS count FROM parsed WHERE r_temperature IS NULL
GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def hourly_turbine_counts(spark: SparkSession, folder: str, duration: str = "1 hour") -> DataFrame:
    """Turbine messages per device per one-hour event-time window."""
    readings = _readings(spark, folder, fields=ID_TIME + ("temperature",))
    turbines = readings.where(F.col("temperature").isNull())
    return metrics.ordered_windows(metrics.tumbling_count(turbines, "deviceId", duration))


HOURLY_TURBINE_COUNTS_SQL = f"""WITH {PARSED}
SELECT r_deviceId AS deviceId, date_trunc('hour', r_timestamp) AS window_start,
       date_trunc('hour', r_timestamp) + INTERVAL 1 HOUR AS window_end, count(*) AS count
FROM parsed WHERE r_temperature IS NULL AND r_timestamp IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 2, 1 NULLS FIRST"""


def batch_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Batched payloads split into one row per contained reading text."""
    return explode_batch(_hub(spark, folder))


# --- headers ----------------------------------------------------------------

def header_at_position(spark: SparkSession, folder: str, index: int = 3) -> DataFrame:
    """Key and value of the header at a zero-based position; null if absent."""
    h = header_at("headers", index)
    return _hub(spark, folder).select("partition", "offset", h["key"].alias("header_key"), h["value"].alias("header_value"))


HEADER_AT_POSITION_SQL = """SELECT partition, "offset", headers[4].key AS header_key, headers[4].value AS header_value
FROM hub_records"""


def named_header(spark: SparkSession, folder: str, names: Sequence[str] = ALERT_KEYS) -> DataFrame:
    """The last header whose key is one of ``names``, value as text."""
    h = last_header("headers", names)
    return _hub(spark, folder).select(
        "partition", "offset", h["key"].alias("header_key"), h["value"].cast("string").alias("header_value")
    )


NAMED_HEADER_SQL = """SELECT partition, "offset",
  (list_filter(headers, lambda h: h.key IN ('weatherAlert', 'equipmentAlert')))[-1].key AS header_key,
  decode((list_filter(headers, lambda h: h.key IN ('weatherAlert', 'equipmentAlert')))[-1].value) AS header_value
FROM hub_records"""


def enqueued_times(spark: SparkSession, folder: str) -> DataFrame:
    """The hub's binary enqueue-time header decoded, milliseconds kept."""
    value = last_header("headers", ENQUEUED_TIME_KEY)["value"]
    return _hub(spark, folder).select("partition", "offset", enqueued_time(value).alias("enqueued_time"))


ENQUEUED_TIMES_SQL = f"""SELECT partition, "offset", {sql_enqueued_time()} AS enqueued_time FROM hub_records"""


def enqueued_time_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The decoder called from SQL as ``decode_enqueuedtime_sql``, over a view of the capture."""
    from anemo.session import run_suffix

    view = f"hub_records_{run_suffix()}"
    _hub(spark, folder).createOrReplaceTempView(view)
    register_enqueuedtime_function(spark)
    return spark.sql(
        f"""SELECT partition, offset,
                   decode_enqueuedtime_sql(try_element_at(filter(headers, h -> h.key = '{ENQUEUED_TIME_KEY}'), -1).value)
                     AS enqueuedtime
            FROM {view}"""
    )


ENQUEUED_TIME_SQL_SQL = f"""SELECT partition, "offset", strftime({sql_enqueued_time()}, '%Y-%m-%d %H:%M:%S') AS enqueuedtime
FROM hub_records"""


def header_view(spark: SparkSession, folder: str) -> DataFrame:
    """Payload text, record time, headers and the decoded enqueue time as text."""
    return envelope_view(_hub(spark, folder), keep=("partition", "offset"))


def header_position_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Where each header key sits in the header arrays, and how often."""
    return profiles.header_positions(_hub(spark, folder))


HEADER_POSITION_PROFILE_SQL = """SELECT h.key AS header_key, CAST(pos - 1 AS INTEGER) AS position, count(*) AS occurrences
FROM (SELECT unnest(headers) AS h, unnest(generate_series(1, len(headers))) AS pos FROM hub_records WHERE headers IS NOT NULL)
GROUP BY 1, 2"""


# --- latency ---------------------------------------------------------------

def hub_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: device time, decoded enqueue time and the delay in ms."""
    return lat.hub_latency(_hub(spark, folder))


_LATENCY_CTE = f"""{PARSED},
lat AS (SELECT partition, "offset", r_deviceId AS deviceId, r_timestamp AS device_time,
               {sql_enqueued_time()} AS enqueued_time, r_date
        FROM parsed),
latency AS (SELECT *, {floor_ms('enqueued_time')} - {floor_ms('device_time')} AS latency_ms FROM lat)"""

HUB_LATENCY_REPORT_SQL = f"""WITH {_LATENCY_CTE}
SELECT partition, "offset", deviceId, device_time, enqueued_time, latency_ms FROM latency"""


def latency_by_device_day(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and min, mean and max delivery delay per device and device day."""
    return lat.latency_summary(lat.known_latency(_hub(spark, folder)), ("deviceId", "date"))


LATENCY_BY_DEVICE_DAY_SQL = f"""WITH {_LATENCY_CTE}
SELECT deviceId, r_date AS date, count(*) AS messages, min(latency_ms) AS min_latency_ms,
       max(latency_ms) AS max_latency_ms, avg(latency_ms) AS mean_latency_ms
FROM latency WHERE latency_ms IS NOT NULL GROUP BY 1, 2"""


def latency_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delay per device."""
    return lat.latency_quantiles(lat.known_latency(_hub(spark, folder)), ("deviceId",), (0.5, 0.95, 0.99), accuracy)


def clock_skew_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices with readings stamped later than the hub enqueued them."""
    return lat.clock_skew(lat.known_latency(_hub(spark, folder)))


CLOCK_SKEW_DEVICES_SQL = f"""WITH {_LATENCY_CTE}
SELECT deviceId, count(*) FILTER (WHERE latency_ms < 0) AS ahead_messages,
       max(-latency_ms) FILTER (WHERE latency_ms < 0) AS max_ahead_ms, count(*) AS messages
FROM latency WHERE latency_ms IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE latency_ms < 0) > 0"""


def eventhubs_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per Event Hubs message: device time and the delay to enqueue in ms."""
    return lat.body_latency(table(spark, folder, "hub_bodies"))


EVENTHUBS_LATENCY_REPORT_SQL = f"""WITH {parsed_cte('hub_bodies', 'body')}
SELECT partition, sequenceNumber, r_deviceId AS deviceId, r_timestamp AS device_time,
       {floor_ms('enqueuedTime')} - {floor_ms('r_timestamp')} AS latency_ms
FROM parsed"""


def enqueue_time_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose header enqueue time is missing or disagrees with the record time."""
    return quality.enqueue_mismatches(_hub(spark, folder))


ENQUEUE_TIME_CONSISTENCY_SQL = f"""WITH t AS (SELECT partition, "offset", timestamp, {sql_enqueued_time()} AS header_time FROM hub_records)
SELECT partition, "offset", timestamp, header_time,
       {floor_ms('header_time')} - {floor_ms('timestamp')} AS diff_ms
FROM t WHERE header_time IS NULL OR header_time <> timestamp"""


def watermark_late_records(spark: SparkSession, folder: str, delay: str = "10 minutes") -> DataFrame:
    """Readings a watermark of ``delay`` behind the latest reading would drop."""
    readings = _readings(spark, folder, keep=("partition", "offset", F.col("timestamp").alias("hub_time")),
                         fields=ID_TIME)
    events = readings.select("partition", "offset", "hub_time", "deviceId", F.col("timestamp").alias("device_time"))
    late = watermark_lateness(events, "device_time", ("hub_time", "partition", "offset"), delay)
    return late.select("partition", "offset", "deviceId", "device_time", "watermark", "behind_ms")


WATERMARK_LATE_RECORDS_SQL = f"""WITH {PARSED},
ev AS (SELECT partition, "offset", timestamp AS hub_time, r_deviceId AS deviceId, r_timestamp AS device_time
       FROM parsed WHERE r_timestamp IS NOT NULL),
w AS (SELECT *, max(device_time) OVER (ORDER BY hub_time, partition, "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark FROM ev)
SELECT partition, "offset", deviceId, device_time, watermark,
       (epoch_us(watermark) - epoch_us(device_time)) // 1000 AS behind_ms
FROM w WHERE device_time < watermark"""


# --- alerts ------------------------------------------------------------------

def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a temperature: the recomputed alert beside the reported one."""
    readings = _readings(spark, folder, keep=("partition", "offset", "headers"), fields=ID_TIME + ("temperature",))
    with_alert = threshold_alert(readings.where(F.col("temperature").isNotNull()), name="temperature_alert")
    return with_alert.select(
        "partition", "offset", "deviceId", "timestamp", "temperature", "temperature_alert",
        reported_alert("headers").alias("reported_alert"),
    )


_ALERT_TEXT = f"decode({last_header_value('headers', ALERT_KEYS)})"

ALERT_FEED_SQL = f"""WITH {PARSED}
SELECT partition, "offset", r_deviceId AS deviceId, r_timestamp AS timestamp, r_temperature AS temperature,
       r_temperature > 30 AS temperature_alert,
       CASE WHEN {_ALERT_TEXT} = 'true' THEN true WHEN {_ALERT_TEXT} = 'false' THEN false END AS reported_alert
FROM parsed WHERE r_temperature IS NOT NULL"""


def alert_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and day: messages that reported an alert, none, or no readable flag."""
    readings = _readings(spark, folder, keep=(reported_alert_text("headers").alias("alert_text"),), fields=ID_TIME)
    return metrics.alert_counts(readings)


ALERT_COUNTS_DAILY_SQL = f"""WITH {PARSED}
SELECT r_deviceId AS deviceId, r_date AS date,
       count(*) FILTER (WHERE {_ALERT_TEXT} = 'true') AS alerts,
       count(*) FILTER (WHERE {_ALERT_TEXT} = 'false') AS calm,
       count(*) FILTER (WHERE {_ALERT_TEXT} IS NULL OR {_ALERT_TEXT} NOT IN ('true', 'false')) AS unknown
FROM parsed GROUP BY 1, 2"""


# --- devices -----------------------------------------------------------------

def device_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading time, messages and last hub time per device."""
    readings = _readings(spark, folder, keep=(F.col("timestamp").alias("hub_time"),), fields=ID_TIME)
    return metrics.activity_span(readings)


DEVICE_ACTIVITY_SPAN_SQL = f"""WITH {PARSED}
SELECT r_deviceId AS deviceId, count(*) AS messages, min(r_timestamp) AS first_seen, max(r_timestamp) AS last_seen,
       max(timestamp) AS last_enqueued
FROM parsed GROUP BY 1"""


def approx_distinct_devices_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Records and estimated distinct device keys per UTC hub day."""
    return metrics.daily_distinct_devices(_hub(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that reached the hub on a later UTC day than their device day."""
    readings = _readings(spark, folder, keep=("partition", "offset", F.col("timestamp").alias("hub_time")),
                         fields=ID_TIME)
    return quality.late_arrivals(readings)


LATE_ARRIVALS_SQL = f"""WITH {PARSED}
SELECT partition, "offset", r_deviceId AS deviceId, r_date AS device_date, CAST(timestamp AS DATE) AS hub_date,
       CAST(CAST(timestamp AS DATE) - r_date AS INTEGER) AS days_late
FROM parsed WHERE r_date IS NOT NULL AND r_date < CAST(timestamp AS DATE)"""


def device_schema_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's first matching registered device type, or null."""
    types = load_device_types(table(spark, folder, "device_types"))
    hub = _hub(spark, folder).select("partition", "offset", decode_payload("value").alias("payload"))
    return match_device_type(hub, types).select("partition", "offset", "device_type")


_MATCH_CTE = """src AS (SELECT partition, "offset", decode(value) AS txt, row_number() OVER () AS rid FROM hub_records),
obj AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(try_cast(txt AS JSON)) = 'OBJECT'
                      THEN json_keys(try_cast(txt AS JSON)) END AS keys FROM src),
m AS (SELECT rid, arg_min(d.type_name, d.priority) AS type_name, arg_min(d.target_table, d.priority) AS target_table
      FROM obj JOIN device_types d ON obj.keys IS NOT NULL AND list_has_all(obj.keys, d.required_keys) GROUP BY rid)"""

DEVICE_SCHEMA_MATCHES_SQL = f"""WITH {_MATCH_CTE}
SELECT partition, "offset", m.type_name AS device_type FROM obj LEFT JOIN m USING (rid)"""


def device_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads carrying each top-level JSON key, per parsed device id."""
    return profiles.schema_discovery(_hub(spark, folder))


_KEYS_CTE = f"""{PARSED},
k AS (SELECT r_deviceId AS deviceId, unnest(list_distinct(json_keys(j))) AS json_key FROM parsed WHERE j IS NOT NULL)"""

DEVICE_SCHEMA_DISCOVERY_SQL = f"""WITH {_KEYS_CTE}
SELECT deviceId, json_key, count(*) AS messages FROM k GROUP BY 1, 2"""


def reading_schema_capture(spark: SparkSession, folder: str) -> DataFrame:
    """The type each device type's schema must declare per field, with the values that would not fit."""
    return profiles.reading_schemas(_hub(spark, folder), load_device_types(table(spark, folder, "device_types")))


READING_SCHEMA_CAPTURE_SQL = f"""WITH {_MATCH_CTE},
fields AS (SELECT m.type_name AS device_type, j, unnest(list_distinct(json_keys(j))) AS json_key
           FROM (SELECT *, try_cast(txt AS JSON) AS j FROM obj WHERE keys IS NOT NULL) LEFT JOIN m USING (rid)),
vals AS (SELECT device_type, json_key, json_extract(j, '$."' || json_key || '"') AS v FROM fields),
typed AS (SELECT device_type, json_key, CASE
    WHEN json_type(v) = 'NULL' THEN NULL
    WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN 'double'
    WHEN json_type(v) = 'BOOLEAN' THEN 'boolean'
    WHEN json_type(v) = 'VARCHAR' AND regexp_full_match(v->>'$',
      '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}}|T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z)')
      AND try_cast(v->>'$' AS TIMESTAMP) IS NOT NULL THEN 'timestamp'
    ELSE 'string' END AS type FROM vals),
votes AS (SELECT device_type, json_key, type, count(*) AS n FROM typed GROUP BY 1, 2, 3)
SELECT device_type, json_key,
       arg_min(type, row(-n, list_position(['string', 'double', 'timestamp', 'boolean'], type))) FILTER (type IS NOT NULL) AS field_type,
       sum(n) AS messages, coalesce(sum(n) FILTER (type IS NULL), 0) AS nulls,
       coalesce(sum(n) FILTER (type IS NOT NULL) - max(n) FILTER (type IS NOT NULL), 0) AS misfits
FROM votes GROUP BY 1, 2"""


def hub_capture_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per hub partition, the offsets that the capture lost between its first and its last record."""
    return gaps.missing_offsets(_hub(spark, folder))


HUB_CAPTURE_COMPLETENESS_SQL = """WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM hub_records),
g AS (SELECT *, "offset" - lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") - 1 AS gap FROM o)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS captured,
       max("offset") - min("offset") + 1 - count(*) AS missing, coalesce(max(gap), 0) AS longest_gap FROM g GROUP BY 1, 2"""


def unregistered_signal_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload keys that no registered device type declares."""
    types = load_device_types(table(spark, folder, "device_types"))
    return profiles.unregistered_keys(_hub(spark, folder), declared_keys(types))


UNREGISTERED_SIGNAL_KEYS_SQL = f"""WITH {_KEYS_CTE},
declared AS (SELECT DISTINCT unnest(required_keys) AS key FROM device_types
             UNION SELECT DISTINCT unnest(signals).name FROM device_types)
SELECT json_key, count(*) AS records, count(DISTINCT deviceId) AS devices
FROM k WHERE json_key NOT IN (SELECT key FROM declared) GROUP BY 1"""


# --- duplicates and quality ----------------------------------------------

def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record identities captured more than once."""
    return quality.redelivered_records(_hub(spark, folder))


REDELIVERED_RECORDS_SQL = """SELECT topic, partition, "offset", count(*) AS copies FROM hub_records
GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def resent_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Identical payloads from one key stored at more than one offset."""
    return quality.resent_payloads(_hub(spark, folder))


RESENT_PAYLOADS_SQL = """WITH ids AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM hub_records
                  WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT key, value, count(*) AS sends, min(timestamp) AS first_offset_time, max(timestamp) AS last_offset_time
FROM ids GROUP BY key, value HAVING count(*) >= 2"""


def corrupt_payload_report(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Count payloads per problem class and quarantine every bad record.

    Bad records (every class but 'ok') are written with partition, offset,
    record time, raw value and class to ``quarantine``, a new location (a
    fresh run folder when not given).
    """
    from anemo.session import run_folder

    target = quarantine or run_folder(spark, "quarantine")
    classified = quality.classify_payloads(_hub(spark, folder))
    classified.where(F.col("class") != "ok").write.mode("errorifexists").partitionBy("class").parquet(target)
    # The quarantine holds every bad record, so the bad counts come from it and
    # 'ok' is the rest of the table; the capture is classified only once.
    stored = spark.read.schema(classified.schema).parquet(target)
    bad = stored.groupBy("class").agg(F.count(F.lit(1)).alias("records"))
    total = table(spark, folder, "hub_records").count()
    bad_total = stored.count()
    ok = spark.createDataFrame([("ok", total - bad_total)], "class string, records bigint").where("records > 0")
    return bad.select(F.col("class").cast("string"), "records").unionByName(ok)


CORRUPT_PAYLOAD_CLASSES_SQL = """WITH t AS (SELECT value, decode(value) AS txt FROM hub_records),
v AS (SELECT *, CASE WHEN json_valid(txt) THEN try_cast(txt AS JSON) END AS j FROM t),
c AS (SELECT CASE
  WHEN value IS NULL THEN 'null'
  WHEN octet_length(value) = 0 THEN 'empty'
  WHEN j IS NOT NULL AND json_type(j) = 'ARRAY' THEN 'array'
  WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
  WHEN coalesce(json_type(j, '$.deviceId') <> 'VARCHAR', true) THEN 'no_device'
  WHEN NOT coalesce(json_type(j, '$.timestamp') = 'VARCHAR'
       AND regexp_full_match(j->>'$.timestamp', '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2}|T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z)')
       AND try_cast(j->>'$.timestamp' AS TIMESTAMP) IS NOT NULL, false) THEN 'no_time'
  WHEN list_bool_or([coalesce(json_type(j, '$.' || f) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'NULL'), false)
                     FOR f IN ['temperature', 'humidity', 'windspeed', 'rpm', 'angle']]) THEN 'type_error'
  ELSE 'ok' END AS class FROM v)
SELECT class, count(*) AS records FROM c GROUP BY 1"""


def hub_partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Records, null keys, distinct keys and the dominant key per hub partition."""
    return profiles.partition_skew(_hub(spark, folder))


HUB_PARTITION_SKEW_SQL = """WITH pk AS (SELECT partition, key, count(*) AS n FROM hub_records GROUP BY 1, 2),
agg AS (SELECT partition, sum(n) AS records, coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_key_records,
               count(key) AS distinct_keys FROM pk GROUP BY 1),
top AS (SELECT partition, key, n, row_number() OVER (PARTITION BY partition ORDER BY n DESC, key ASC) AS rk
        FROM pk WHERE key IS NOT NULL)
SELECT agg.partition, records, null_key_records, distinct_keys, decode(top.key) AS top_key, top.n AS top_key_records
FROM agg LEFT JOIN top ON agg.partition = top.partition AND top.rk = 1"""


def hub_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records, payload bytes and distinct device keys per minute of hub time."""
    return profiles.throughput_per_minute(_hub(spark, folder))


HUB_THROUGHPUT_PER_MINUTE_SQL = """SELECT date_trunc('minute', timestamp) AS minute_start, count(*) AS records,
       coalesce(sum(coalesce(octet_length(value), 0)), 0) AS payload_bytes, count(DISTINCT key) AS devices
FROM hub_records GROUP BY 1"""


def batch_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per device key: how often messages are batched and how large they get."""
    return profiles.batch_sizes(_hub(spark, folder))


_IS_ARRAY = "json_valid(decode(value)) AND json_type(try_cast(decode(value) AS JSON)) = 'ARRAY'"

BATCH_SIZE_PROFILE_SQL = f"""SELECT decode(key) AS key, count(*) AS messages,
       count(*) FILTER (WHERE {_IS_ARRAY}) AS batched_messages,
       coalesce(sum(CASE WHEN {_IS_ARRAY} THEN json_array_length(try_cast(decode(value) AS JSON)) END), 0) AS batched_readings,
       max(octet_length(value)) AS max_value_bytes,
       count(*) FILTER (WHERE octet_length(value) > 262144) AS oversize_messages
FROM hub_records GROUP BY 1"""


HEADER_VIEW_SQL = f"""SELECT partition, "offset", decode(value) AS value, timestamp, headers,
       strftime({sql_enqueued_time()}, '%Y-%m-%d %H:%M:%S') AS enqueuedtime
FROM hub_records"""


# --- fleet views ---------------------------------------------------------------

def device_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of each device id (case, white space, dash variants) and which id they stand for."""
    from anemo.operators import fleet

    return fleet.device_id_variants(_readings(spark, folder, fields=ID_TIME))


DEVICE_ID_VARIANTS_SQL = f"""WITH {PARSED},
sp AS (SELECT r_deviceId AS device_id, count(*) AS messages, min(r_timestamp) AS first_seen, max(r_timestamp) AS last_seen,
              lower(trim(translate(r_deviceId, '‐‑‒–—―−﹣－', '---------')))
                AS canonical_key
       FROM parsed WHERE r_deviceId IS NOT NULL GROUP BY 1)
SELECT canonical_key, device_id,
       first_value(device_id) OVER (PARTITION BY canonical_key ORDER BY messages DESC, device_id ASC) AS primary_id,
       messages, sum(messages) OVER (PARTITION BY canonical_key) AS key_messages, first_seen, last_seen
FROM sp"""


def gold_hourly_signal_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Gold table: per device, UTC hour and signal, count, min, mean and max of distinct readings.

    Readings are parsed and deduplicated as for the silver table (resends and
    repeated captures count once), then rolled up by hour.
    """
    from anemo.operators import fleet

    readings = _readings(spark, folder).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    return fleet.hourly_rollup(fleet.distinct_readings(readings))


GOLD_HOURLY_SIGNAL_ROLLUP_SQL = f"""WITH {PARSED},
d AS (SELECT DISTINCT r_timestamp, r_deviceId, r_temperature, r_humidity, r_windspeed, r_winddirection, r_rpm, r_angle
      FROM parsed WHERE r_deviceId IS NOT NULL AND r_timestamp IS NOT NULL),
l AS (SELECT r_deviceId AS deviceId, date_trunc('hour', r_timestamp) AS hour_start, s.signal, s.v
      FROM d, LATERAL (VALUES ('temperature', r_temperature), ('humidity', r_humidity), ('windspeed', r_windspeed),
                              ('rpm', r_rpm), ('angle', r_angle)) s(signal, v)
      WHERE s.v IS NOT NULL)
SELECT deviceId, hour_start, signal, count(*) AS readings, min(v) AS min_value, avg(v) AS mean_value, max(v) AS max_value
FROM l GROUP BY 1, 2, 3"""


def device_firmware_history(spark: SparkSession, folder: str) -> DataFrame:
    """Firmware versions per device (canonical id): messages, spellings, first and last reading."""
    from anemo.operators import fleet

    return fleet.firmware_history(_hub(spark, folder))


DEVICE_FIRMWARE_HISTORY_SQL = f"""WITH {PARSED},
v AS (SELECT lower(trim(translate(r_deviceId, '‐‑‒–—―−﹣－', '---------'))) AS canonical_key,
             r_deviceId, j->>'$.fw' AS fw, r_timestamp
      FROM parsed WHERE j IS NOT NULL AND json_type(j, '$.fw') = 'VARCHAR' AND r_deviceId IS NOT NULL)
SELECT canonical_key, fw, count(*) AS messages, count(DISTINCT r_deviceId) AS spellings,
       min(r_timestamp) AS first_seen, max(r_timestamp) AS last_seen
FROM v GROUP BY 1, 2"""
