"""Hubs with different interfaces, brought to one message form and one pair of tables.

A further message service joins by a function that brings its envelope to the
common form.  Each hub is a stream of its own with its own checkpoint, so it
can be added, stopped or left out without touching the others.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType, TimestampType

from anemo.functions.headers import ALERT_KEYS, last_header
from anemo.operators.readings import bronze_rows, flatten_reading
from anemo.schemas import TURBINE_SCHEMA, TURBINE_TABLE, WEATHER_SCHEMA, WEATHER_TABLE
from anemo.sources.tables import recover_partitions, register_table
from anemo.streaming.ingest import StoreLayout
from anemo.streaming.shared_tables import WRITER_COLUMNS, shared_schema, shared_sink

MESSAGE_FIELDS = [
    StructField("partition", StringType()), StructField("position", LongType()),
    StructField("hub_time", TimestampType()), StructField("alert", StringType()),
]
MESSAGE_COLUMNS = [f.name for f in MESSAGE_FIELDS]
READINGS_FOLDER = "readings"


def _alert(df: DataFrame, properties: str) -> Column:
    """Text of the last alert property, from a key-value list or a map."""
    entries = F.map_entries(properties) if isinstance(df.schema[properties].dataType, MapType) else F.col(properties)
    return last_header(entries, ALERT_KEYS)["value"].cast("string")


def kafka_messages(envelopes: DataFrame) -> DataFrame:
    """Records of the Kafka interface in the common form."""
    return envelopes.select(
        F.col("partition").cast("string").alias("partition"), F.col("offset").alias("position"),
        F.col("timestamp").alias("hub_time"), _alert(envelopes, "headers").alias("alert"), "value",
    )


def eventhubs_messages(envelopes: DataFrame) -> DataFrame:
    """Messages of the Event Hubs interface in the common form; properties may be a map or a list."""
    return envelopes.select(
        F.col("partition").cast("string").alias("partition"), F.col("sequenceNumber").alias("position"),
        F.col("enqueuedTime").alias("hub_time"), _alert(envelopes, "properties").alias("alert"), F.col("body").alias("value"),
    )


def ingest_hubs(messages: dict[str, DataFrame], layout: StoreLayout, fmt: str = "parquet",
                trigger: dict[str, Any] | None = None) -> dict[str, StreamingQuery]:
    """Parse and route each hub's messages into the shared bronze tables.

    ``messages`` maps a hub's name to its stream in the common form.  Both
    tables are stored by one pass over each hub.
    """
    return {
        name: shared_sink(
            bronze_rows(flatten_reading(stream, keep=MESSAGE_COLUMNS), keep=MESSAGE_COLUMNS),
            layout.table(READINGS_FOLDER), layout.checkpoint(name), name, fmt, ("table", "date"), trigger,
        )
        for name, stream in messages.items()
    }


def shared_bronze_schema(name: str) -> StructType:
    """The message columns, the bronze table's own columns and the writer's."""
    own = {TURBINE_TABLE: TURBINE_SCHEMA, WEATHER_TABLE: WEATHER_SCHEMA}[name]
    return shared_schema(StructType([*MESSAGE_FIELDS, *own.fields]))


def register_shared_bronze(spark: SparkSession, layout: StoreLayout, names: dict[str, str], fmt: str = "parquet",
                           deadline_seconds: float = 120.0) -> None:
    """Register the shared tables under the given catalog names and take up new partitions."""
    for table, name in names.items():
        location = f"{layout.table(READINGS_FOLDER)}/table={table}"
        register_table(spark, name, location, fmt, deadline_seconds, shared_bronze_schema(table), ("date", *WRITER_COLUMNS))
        recover_partitions(spark, name)
