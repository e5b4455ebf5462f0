"""Schemas of hub envelopes, readings and bronze tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared reading schema: one wide schema covers every device type and a
# signal a device does not send parses to null.
READING_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("winddirection", T.StringType()),
        T.StructField("rpm", T.DoubleType()),
        T.StructField("angle", T.DoubleType()),
    ]
)
READING_FIELDS = [f.name for f in READING_SCHEMA.fields]

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)
PROPERTY_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

# The fixed record schema of Spark's Kafka source with includeHeaders=true.
KAFKA_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("headers", HEADER_TYPE),
    ]
)
KAFKA_COLUMNS = [f.name for f in KAFKA_ENVELOPE.fields]

# The Event Hubs source schema, with its two maps kept as key-value lists.
EVENTHUBS_ENVELOPE = T.StructType(
    [
        T.StructField("body", T.BinaryType()),
        T.StructField("partition", T.StringType()),
        T.StructField("offset", T.StringType()),
        T.StructField("sequenceNumber", T.LongType()),
        T.StructField("enqueuedTime", T.TimestampType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("partitionKey", T.StringType()),
        T.StructField("properties", PROPERTY_TYPE),
        T.StructField("systemProperties", PROPERTY_TYPE),
    ]
)

# Bronze table layouts, in stored column order.
TURBINE_COLUMNS = ["date", "timestamp", "deviceId", "rpm", "angle"]
WEATHER_COLUMNS = ["date", "deviceId", "timestamp", "temperature", "humidity", "windspeed", "winddirection"]
TURBINE_SIGNALS = ["rpm", "angle"]
WEATHER_SIGNALS = ["temperature", "humidity", "windspeed", "winddirection"]
WEATHER_NUMERIC_SIGNALS = ["temperature", "humidity", "windspeed"]

TURBINE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("rpm", T.DoubleType()),
        T.StructField("angle", T.DoubleType()),
    ]
)
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("deviceId", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("winddirection", T.StringType()),
    ]
)

# Both bronze tables side by side: the routed table name, then the union of
# their columns, with the other table's signals null.
BRONZE_COLUMNS = [
    "table", "date", "timestamp", "deviceId", "rpm", "angle",
    "temperature", "humidity", "windspeed", "winddirection",
]

TURBINE_TABLE = "turbine_raw"
WEATHER_TABLE = "weather_raw"
REJECTS_TABLE = "rejects"
