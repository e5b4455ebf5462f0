"""Streaming ingest jobs: hub envelopes to bronze, landing, silver, key-value.

The hub capture in the folder stands in for the broker: it is read as a file
stream (each new file is new input, exactly once), with the same envelope
schema the Kafka or Event Hubs source produces, so the same transforms run
against a live subscription: pass one made by ``anemo.sources.kafka`` or
``anemo.sources.eventhubs``, with its server, topic or hub and credentials, as
``source``.  Each job runs its streams over all available
input, waits for them, and returns what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from anemo.functions.headers import ALERT_KEYS
from anemo.functions.payload import decode_payload, parse_reading
from anemo.operators.batches import explode_batch
from anemo.operators.computed import with_computed
from anemo.operators.devices import load_device_types, match_device_type, registered_reading_schema, typed_signals_key_value
from anemo.operators.readings import bronze_table_rows, flatten_reading, reading_columns
from anemo.plans.common import table
from anemo.plans.oracle import ELEMENTS_CTE, last_header_value, parsed_cte, reading_fields
from anemo.schemas import (
    BRONZE_COLUMNS,
    EVENTHUBS_ENVELOPE,
    KAFKA_ENVELOPE,
    READING_FIELDS,
    TURBINE_SCHEMA,
    TURBINE_TABLE,
    WEATHER_SCHEMA,
    WEATHER_TABLE,
)
from anemo.session import run_folder, run_suffix, use_utc
from anemo.sources.eventhubs import normalise_eventhubs
from anemo.sources.files import table_stream
from anemo.sources.tables import register_table, table_scan
from anemo.streaming.device_state import STATE_SIGNALS, latest_state
from anemo.streaming.hubs import eventhubs_messages, ingest_hubs, kafka_messages, register_shared_bronze
from anemo.streaming.ingest import (
    LANDING_SCHEMA,
    LANDING_TABLE,
    StoreLayout,
    bronze_ingest,
    landing_stream,
    raw_landing,
    split_stream,
)
from anemo.streaming.sinks import await_queries, partitioned_sink
from anemo.streaming.snapshot import stream_snapshot

AVAILABLE_NOW: dict[str, Any] = {"availableNow": True}
BRONZE_SCHEMAS = {TURBINE_TABLE: TURBINE_SCHEMA, WEATHER_TABLE: WEATHER_SCHEMA}


def _hub_stream(spark: SparkSession, folder: str, source: DataFrame | None = None) -> DataFrame:
    """A stream of Kafka envelopes: the caller's source, or the hub capture in the folder."""
    use_utc(spark)
    return table_stream(spark, folder, "hub_records", KAFKA_ENVELOPE) if source is None else source


def _bodies_stream(spark: SparkSession, folder: str, source: DataFrame | None = None) -> DataFrame:
    """A stream of Event Hubs envelopes: the caller's source, or the capture in the folder."""
    use_utc(spark)
    return table_stream(spark, folder, "hub_bodies", EVENTHUBS_ENVELOPE) if source is None else source


def read_bronze(spark: SparkSession, layout: StoreLayout, table_name: str) -> DataFrame:
    """A bronze table read back through its sink log, in stored column order."""
    schema = BRONZE_SCHEMAS[table_name]
    return spark.read.schema(schema).parquet(layout.table(table_name)).select(*schema.fieldNames())


def bronze_names(names: dict[str, str] | None = None) -> dict[str, str]:
    """The catalog name of each bronze table: the caller's, or a fresh one."""
    suffix = run_suffix()
    return names or {route: f"{route}_{suffix}" for route in BRONZE_SCHEMAS}


def register_and_read(spark: SparkSession, layout: StoreLayout, deadline_seconds: float,
                      queries: dict[str, StreamingQuery] | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Register both bronze tables and read them by name.

    Registration waits for each sink's first commit; the tables are read once
    the streams have ended, so that every micro-batch is in them.
    """
    names = bronze_names(names)
    for route, schema in BRONZE_SCHEMAS.items():
        register_table(
            spark, names[route], layout.table(route), "parquet", deadline_seconds, schema, ("date",),
            query=(queries or {}).get(route),
        )
    await_queries(queries or {})
    frames = {route: table_scan(spark, name).select(*BRONZE_SCHEMAS[route].fieldNames()) for route, name in names.items()}
    return bronze_table_rows(frames[TURBINE_TABLE], frames[WEATHER_TABLE])


def run_bronze_ingest(
    envelopes: DataFrame, layout: StoreLayout, payload: str = "value", trigger: dict[str, Any] | None = None,
) -> dict[str, StreamingQuery]:
    """Start the bronze sinks over all available input and wait for them."""
    queries = bronze_ingest(envelopes, layout, payload, trigger=trigger or AVAILABLE_NOW)
    await_queries(queries)
    return queries


def kafka_bronze_ingest(spark: SparkSession, folder: str, root: str | None = None, deadline_seconds: float = 120.0,
                        source: DataFrame | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Hub records to date-partitioned turbine_raw and weather_raw tables.

    Parses with the declared reading schema, routes on whether a temperature
    is present, writes each table with its own checkpoint, registers both
    as external tables once data is committed, and returns their rows side
    by side.
    """
    layout = StoreLayout(root or run_folder(spark, "kafka-bronze"))
    queries = bronze_ingest(_hub_stream(spark, folder, source), layout, trigger=AVAILABLE_NOW)
    return register_and_read(spark, layout, deadline_seconds, queries, names)


def eventhubs_bronze_ingest(spark: SparkSession, folder: str, root: str | None = None, deadline_seconds: float = 120.0,
                            source: DataFrame | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """The same bronze ingest, fed through the Event Hubs interface."""
    layout = StoreLayout(root or run_folder(spark, "eventhubs-bronze"))
    queries = bronze_ingest(normalise_eventhubs(_bodies_stream(spark, folder, source)), layout, trigger=AVAILABLE_NOW)
    return register_and_read(spark, layout, deadline_seconds, queries, names)


def _bronze_sql(table: str, payload: str) -> str:
    return f"""WITH {parsed_cte(table, payload)}
SELECT CASE WHEN r_temperature IS NOT NULL THEN 'weather_raw' ELSE 'turbine_raw' END AS "table",
       r_date AS date, r_timestamp AS timestamp, r_deviceId AS deviceId,
       CASE WHEN r_temperature IS NULL THEN r_rpm END AS rpm, CASE WHEN r_temperature IS NULL THEN r_angle END AS angle,
       r_temperature AS temperature, CASE WHEN r_temperature IS NOT NULL THEN r_humidity END AS humidity,
       CASE WHEN r_temperature IS NOT NULL THEN r_windspeed END AS windspeed,
       CASE WHEN r_temperature IS NOT NULL THEN r_winddirection END AS winddirection
FROM parsed"""


KAFKA_BRONZE_INGEST_SQL = _bronze_sql("hub_records", "value")
EVENTHUBS_BRONZE_INGEST_SQL = _bronze_sql("hub_bodies", "body")


def two_hub_bronze_ingest(
    spark: SparkSession, folder: str, root: str | None = None, kafka: DataFrame | None = None,
    eventhubs: DataFrame | None = None, hubs: Sequence[str] = ("kafka", "eventhubs"), names: dict[str, str] | None = None,
) -> DataFrame:
    """Hubs with different interfaces streamed into one shared pair of bronze tables.

    ``kafka`` and ``eventhubs`` are live or stored streams in their own
    envelopes; by default the captures in the folder.  ``hubs`` names those to
    ingest: each has its own checkpoint under ``root`` and may join or stay
    out of any later run.  Returns the rows of both registered tables.
    """
    layout = StoreLayout(root or run_folder(spark, "two-hubs"))
    messages = {
        "kafka": lambda: kafka_messages(_hub_stream(spark, folder, kafka)),
        "eventhubs": lambda: eventhubs_messages(_bodies_stream(spark, folder, eventhubs)),
    }
    await_queries(ingest_hubs({hub: messages[hub]() for hub in hubs}, layout, trigger=AVAILABLE_NOW))
    names = bronze_names(names)
    register_shared_bronze(spark, layout, names)
    keep = ("source", "partition", "position", "hub_time", "alert")
    rows = bronze_table_rows(spark.table(names[TURBINE_TABLE]), spark.table(names[WEATHER_TABLE]), keep=keep)
    return rows.select("source", "partition", "position", "hub_time", *BRONZE_COLUMNS, "alert")


def _hub_rows_sql(name: str, hub: str, payload: str, position: str, hub_time: str, alert: str) -> str:
    return f"""SELECT * FROM (WITH {parsed_cte(hub, payload)}
SELECT '{name}' AS source, CAST(partition AS VARCHAR) AS partition, {position} AS position, {hub_time} AS hub_time,
       CASE WHEN r_temperature IS NOT NULL THEN 'weather_raw' ELSE 'turbine_raw' END AS "table",
       r_date AS date, r_timestamp AS "timestamp", r_deviceId AS deviceId,
       CASE WHEN r_temperature IS NULL THEN r_rpm END AS rpm, CASE WHEN r_temperature IS NULL THEN r_angle END AS angle,
       r_temperature AS temperature, CASE WHEN r_temperature IS NOT NULL THEN r_humidity END AS humidity,
       CASE WHEN r_temperature IS NOT NULL THEN r_windspeed END AS windspeed,
       CASE WHEN r_temperature IS NOT NULL THEN r_winddirection END AS winddirection, {alert} AS alert
FROM parsed)"""


TWO_HUB_BRONZE_INGEST_SQL = f"""{_hub_rows_sql("kafka", "hub_records", "value", '"offset"', '"timestamp"',
                                                f"decode({last_header_value('headers', ALERT_KEYS)})")}
UNION ALL
{_hub_rows_sql("eventhubs", "hub_bodies", "body", "sequenceNumber", "enqueuedTime",
               last_header_value("properties", ALERT_KEYS))}"""


def device_latest_state(spark: SparkSession, folder: str, root: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Every device's last report and latest known signals, kept as streaming state.

    With a ``root`` the state goes on from that folder's checkpoint, so a
    later run only reads what has arrived since.
    """
    return stream_snapshot(latest_state(_hub_stream(spark, folder, source)), mode="complete", folder=root)


DEVICE_LATEST_STATE_SQL = f"""WITH {ELEMENTS_CTE},
parsed AS (SELECT *, {reading_fields('j')} FROM els),
seen AS (SELECT *, row(r_timestamp, hub_time, topic, partition, "offset", position) AS seen_at FROM parsed
         WHERE r_deviceId IS NOT NULL AND r_timestamp IS NOT NULL)
SELECT r_deviceId AS deviceId, max(r_timestamp) AS last_seen,
       {", ".join(f"max_by(r_{s}, seen_at) FILTER (WHERE r_{s} IS NOT NULL) AS {s}" for s in STATE_SIGNALS)}
FROM seen GROUP BY 1"""


def landing_then_split(spark: SparkSession, folder: str, root: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Land raw envelopes in iot_raw by arrival day, then build bronze from iot_raw.

    The broker is read once; the second stream reads the landing table
    through its sink log.  Returns iot_raw; the bronze tables sit beside it.
    """
    layout = StoreLayout(root or run_folder(spark, "landing"))
    await_queries([raw_landing(_hub_stream(spark, folder, source), layout, trigger=AVAILABLE_NOW)])
    run_bronze_ingest(landing_stream(spark, layout).drop("arrival_date"), layout)
    return spark.read.schema(LANDING_SCHEMA).parquet(layout.table(LANDING_TABLE)).select(*LANDING_SCHEMA.fieldNames())


LANDING_THEN_SPLIT_SQL = """SELECT key, value, topic, partition, "offset", timestamp, timestampType, headers,
       CAST(timestamp AS DATE) AS arrival_date FROM hub_records"""


def batched_message_ingest(spark: SparkSession, folder: str, root: str | None = None,
                           source: DataFrame | None = None) -> DataFrame:
    """Unpack batched payloads into one reading per element, then route them.

    Each reading keeps its record (partition, offset) and array position, and
    the bronze tables store those beside their own columns.
    """
    layout = StoreLayout(root or run_folder(spark, "batched"))
    elements = explode_batch(_hub_stream(spark, folder, source), keep=("partition", "offset"))
    readings = with_computed(elements.withColumnRenamed("reading", "text"), "reading", parse_reading("text")).select(
        "partition", "offset", "position", *reading_columns()
    )
    keys = ("partition", "offset", "position")
    queries = split_stream(readings, layout, trigger=AVAILABLE_NOW, extra_columns=keys)
    await_queries(queries)
    stored = {
        route: spark.read.schema(StructType(schema.fields + list(PROVENANCE.fields))).parquet(layout.table(route))
        for route, schema in BRONZE_SCHEMAS.items()
    }
    rows = bronze_table_rows(stored[TURBINE_TABLE], stored[WEATHER_TABLE], keep=keys)
    return rows.select(*keys, *BRONZE_COLUMNS)


PROVENANCE = StructType(
    [StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("position", IntegerType())]
)


BATCHED_MESSAGE_INGEST_SQL = f"""WITH {ELEMENTS_CTE},
parsed AS (SELECT *, {reading_fields('j')} FROM els)
SELECT partition, "offset", position,
       CASE WHEN r_temperature IS NOT NULL THEN 'weather_raw' ELSE 'turbine_raw' END AS "table",
       r_date AS date, r_timestamp AS timestamp, r_deviceId AS deviceId,
       CASE WHEN r_temperature IS NULL THEN r_rpm END AS rpm, CASE WHEN r_temperature IS NULL THEN r_angle END AS angle,
       r_temperature AS temperature, CASE WHEN r_temperature IS NOT NULL THEN r_humidity END AS humidity,
       CASE WHEN r_temperature IS NOT NULL THEN r_windspeed END AS windspeed,
       CASE WHEN r_temperature IS NOT NULL THEN r_winddirection END AS winddirection
FROM parsed"""


def key_value_signal_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each hub reading as one row per signal of its matched device type.

    Types come from the registry; unmatched records give no rows.  The rows
    are appended to a key-value table with its own checkpoint.
    """
    types = load_device_types(table(spark, folder, "device_types"))
    layout = StoreLayout(root or run_folder(spark, "key-value"))
    hub = _hub_stream(spark, folder).withColumn("payload", decode_payload("value"))
    matched = match_device_type(hub, types, "payload")
    schema = registered_reading_schema(types)
    readings = with_computed(matched, "reading", parse_reading("payload", schema)).select("device_type", "reading.*")
    kv = typed_signals_key_value(readings, types)
    query = partitioned_sink(kv, layout.table("signals_kv"), layout.checkpoint("signals_kv"), trigger=AVAILABLE_NOW,
                             partition_by=())
    await_queries([query])
    return spark.read.schema(kv.schema).parquet(layout.table("signals_kv"))


def silver_dedup_stream(spark: SparkSession, folder: str, root: str | None = None,
                        watermark: str | None = None) -> DataFrame:
    """A silver table keeping each distinct reading once.

    Device resends and repeated captures collapse: readings equal in every
    parsed field are one row, whatever their offset or hub time.  Without a
    watermark the stream remembers every reading it has seen (exact, state
    grows with the data); with one, duplicates are dropped within the delay.
    """
    layout = StoreLayout(root or run_folder(spark, "silver"))
    readings = flatten_reading(_hub_stream(spark, folder)).where(
        F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
    )
    if watermark is None:
        silver = readings.dropDuplicates(READING_FIELDS)
    else:
        silver = readings.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(READING_FIELDS)
    query = partitioned_sink(silver, layout.table("silver_readings"), layout.checkpoint("silver_readings"),
                             trigger=AVAILABLE_NOW, rebalance=False)
    await_queries([query])
    return spark.read.schema(silver.schema).parquet(layout.table("silver_readings")).select(*READING_FIELDS, "date")


SILVER_DEDUP_STREAM_SQL = f"""WITH {parsed_cte()}
SELECT DISTINCT r_timestamp AS timestamp, r_deviceId AS deviceId, r_temperature AS temperature, r_humidity AS humidity,
       r_windspeed AS windspeed, r_winddirection AS winddirection, r_rpm AS rpm, r_angle AS angle, r_date AS date
FROM parsed WHERE r_deviceId IS NOT NULL AND r_timestamp IS NOT NULL"""


def kafka_envelopes(spark: SparkSession, folder: str, source: DataFrame | None = None) -> DataFrame:
    """The subscription's records, unchanged, in the fixed Kafka envelope."""
    return stream_snapshot(_hub_stream(spark, folder, source), mode="append")


KAFKA_ENVELOPES_SQL = """SELECT key, value, topic, partition, "offset", timestamp, timestampType, headers FROM hub_records"""


def eventhubs_envelopes(spark: SparkSession, folder: str, source: DataFrame | None = None) -> DataFrame:
    """Event Hubs messages normalised to the common envelope (payload in value)."""
    return stream_snapshot(normalise_eventhubs(_bodies_stream(spark, folder, source)), mode="append")


EVENTHUBS_ENVELOPES_SQL = """SELECT body AS value, enqueuedTime AS timestamp, partition, sequenceNumber, properties,
       systemProperties FROM hub_bodies"""


def eventhubs_body_view(spark: SparkSession, folder: str) -> DataFrame:
    """Event Hubs messages with the body shown as text beside the envelope."""
    view = _bodies_stream(spark, folder).select(
        decode_payload("body").alias("body"), "partition", "sequenceNumber", "enqueuedTime", "properties"
    )
    return stream_snapshot(view, mode="append")


EVENTHUBS_BODY_VIEW_SQL = """SELECT decode(body) AS body, partition, sequenceNumber, enqueuedTime, properties FROM hub_bodies"""


def date_partitioned_append(spark: SparkSession, folder: str, path: str | None = None,
                            checkpoint: str | None = None, fmt: str = "parquet",
                            trigger: dict[str, Any] | None = None) -> DataFrame:
    """Append the weather table, streamed, to a date-partitioned location.

    Returns the location read back once the stream has processed all input.
    """
    use_utc(spark)
    root = run_folder(spark, "append")
    target = path or f"{root}/table"
    ck = checkpoint or f"{root}/checkpoint"
    stream = table_stream(spark, folder, "weather_landed", WEATHER_SCHEMA)
    query = partitioned_sink(stream, target, ck, fmt, trigger or AVAILABLE_NOW)
    await_queries([query])
    return spark.read.format(fmt).schema(WEATHER_SCHEMA).load(target).select(*WEATHER_SCHEMA.fieldNames())


def strict_routing_with_rejects(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Route each record by the registered type its payload matches.

    Matched readings go to their type's target table, partitioned by date;
    records matching no type (null, empty, malformed, arrays, unknown
    shapes) go to a rejects table with their raw value, partition, offset
    and record time.  All tables are written by one job, as one dataset
    partitioned by table and date, so every record lands in exactly one
    place, atomically, and the capture is read once.  Returns the routing
    decision per record, read back from what was written.
    """
    from anemo.streaming.routing import route_by_type

    types = load_device_types(table(spark, folder, "device_types"))
    location = f"{root or run_folder(spark, 'strict-routing')}/routed"
    routed = route_by_type(table(spark, folder, "hub_records"), types)
    # Rows of one table and date meet in few tasks, busy dates in several, so files follow the size of the data.
    routed = routed.hint("rebalance", F.col("target_table"), F.col("date"))
    routed.write.mode("errorifexists").partitionBy("target_table", "date").parquet(location)
    stored = spark.read.parquet(location)
    return stored.select("partition", "offset", "type_name", F.col("target_table").cast("string"))


STRICT_ROUTING_WITH_REJECTS_SQL = """WITH src AS (SELECT partition, "offset", decode(value) AS txt, row_number() OVER () AS rid FROM hub_records),
obj AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(try_cast(txt AS JSON)) = 'OBJECT'
                      THEN json_keys(try_cast(txt AS JSON)) END AS keys FROM src),
m AS (SELECT rid, arg_min(d.type_name, d.priority) AS type_name, arg_min(d.target_table, d.priority) AS target_table
      FROM obj JOIN device_types d ON obj.keys IS NOT NULL AND list_has_all(obj.keys, d.required_keys) GROUP BY rid)
SELECT partition, "offset", m.type_name, coalesce(m.target_table, 'rejects') AS target_table FROM obj LEFT JOIN m USING (rid)"""


# Key-value rows restated in DuckDB; values are numbers as text, so compare
# them as numbers (each engine spells doubles its own way).
KEY_VALUE_ROWS_SQL = f"""WITH src AS (SELECT decode(value) AS txt, row_number() OVER () AS rid FROM hub_records),
obj AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(try_cast(txt AS JSON)) = 'OBJECT'
                      THEN try_cast(txt AS JSON) END AS j FROM src),
m AS (SELECT rid, arg_min(d.type_name, d.priority) AS type_name
      FROM obj JOIN device_types d ON j IS NOT NULL AND list_has_all(json_keys(j), d.required_keys) GROUP BY rid),
parsed AS (SELECT obj.*, m.type_name, {reading_fields('j')} FROM obj JOIN m USING (rid)),
kv AS (SELECT type_name, r_deviceId, r_timestamp, s.key, s.value
       FROM parsed, LATERAL (VALUES ('rpm', CAST(r_rpm AS VARCHAR)), ('angle', CAST(r_angle AS VARCHAR)),
                                    ('temperature', CAST(r_temperature AS VARCHAR)),
                                    ('humidity', CAST(r_humidity AS VARCHAR)),
                                    ('windspeed', CAST(r_windspeed AS VARCHAR)),
                                    ('winddirection', r_winddirection)) s(key, value)
       WHERE s.value IS NOT NULL
         AND ((type_name = 'turbine_v1' AND s.key IN ('rpm', 'angle'))
           OR (type_name = 'atmospheric_v1' AND s.key IN ('temperature', 'humidity', 'windspeed', 'winddirection'))))
SELECT type_name AS deviceType, r_deviceId AS deviceId, r_timestamp AS timestamp, key, value FROM kv"""


def device_silence_alerts(spark: SparkSession, folder: str, threshold: str = "30 minutes",
                          delay: str = "10 minutes") -> DataFrame:
    """Devices reported silent: no reading for longer than the threshold, in event time.

    Runs the silence detector over the hub stream; returns the alerts it
    raised once all available input was processed.
    """
    from anemo.streaming.heartbeat import silence_alerts

    readings = flatten_reading(_hub_stream(spark, folder))
    # Readings merge into sessions before the shuffle, however many one device sends.
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return stream_snapshot(silence_alerts(readings, threshold, delay), mode="append", order_by=["silent_at", "deviceId"])
    finally:
        spark.conf.set(setting, before)


DEVICE_SILENCE_ALERTS_SQL = f"""WITH {parsed_cte()},
r AS (SELECT DISTINCT r_deviceId AS deviceId, r_timestamp AS ts FROM parsed WHERE r_deviceId IS NOT NULL AND r_timestamp IS NOT NULL),
wm AS (SELECT max(ts) - INTERVAL 10 MINUTE AS w FROM r),
n AS (SELECT *, lead(ts) OVER (PARTITION BY deviceId ORDER BY ts) AS following FROM r)
SELECT deviceId, ts AS last_seen, ts + INTERVAL 30 MINUTE AS silent_at FROM n, wm
WHERE (following IS NULL OR following > ts + INTERVAL 30 MINUTE) AND ts + INTERVAL 30 MINUTE <= w"""
