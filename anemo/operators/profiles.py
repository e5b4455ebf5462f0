"""Profiles of hub traffic: headers, batching, partitions, keys, throughput."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.functions.jsonshape import (
    array_length,
    as_variant,
    duplicate_keys_allowed,
    is_number_type,
    object_fields,
    object_keys,
)
from anemo.functions.payload import decode_payload, parse_reading, reading_time
from anemo.operators.computed import with_computed
from anemo.operators.devices import DeviceType, matched_type
from anemo.operators.readings import reading_schema

# The hub rejects messages larger than 256 KB.
HUB_MESSAGE_LIMIT_BYTES = 262144


def header_positions(hub: DataFrame) -> DataFrame:
    """How often each header key sits at each zero-based position."""
    pos = hub.select(F.posexplode("headers").alias("position", "h"))
    return pos.groupBy(F.col("h.key").alias("header_key"), "position").agg(F.count(F.lit(1)).alias("occurrences"))


def batch_sizes(hub: DataFrame, limit_bytes: int = HUB_MESSAGE_LIMIT_BYTES) -> DataFrame:
    """Per device key: messages, batched messages and readings, largest payload."""
    n = array_length(decode_payload("value"))
    size = F.length("value")
    return hub.groupBy(F.col("key").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(n).alias("batched_messages"),
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("batched_readings"),
        F.max(size).cast("long").alias("max_value_bytes"),
        F.count(F.when(size > limit_bytes, 1)).alias("oversize_messages"),
    )


def partition_skew(hub: DataFrame) -> DataFrame:
    """Load per hub partition and the key that dominates it.

    Counts per (partition, key) combine map-side first, so the second step
    sees one row per key and partition however hot a key is.  Ties for the
    top key go to the smallest key in unsigned byte order.
    """
    per_key = hub.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key").alias("k"))))
    out = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_key_records"),
        F.count("key").alias("distinct_keys"),
        top.alias("top"),
    )
    return out.select(
        "partition", "records", "null_key_records", "distinct_keys",
        F.col("top.k").cast("string").alias("top_key"), (-F.col("top.neg")).alias("top_key_records"),
    )


def throughput_per_minute(hub: DataFrame) -> DataFrame:
    """Records, payload bytes and distinct device keys per minute of hub time."""
    minute = F.window("timestamp", "1 minute").start
    return hub.groupBy(minute.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.coalesce(F.length("value"), F.lit(0))), F.lit(0)).cast("long").alias("payload_bytes"),
        F.count_distinct("key").alias("devices"),
    )


def payload_keys(hub: DataFrame) -> DataFrame:
    """Per JSON-object payload: its parsed deviceId and each distinct top-level key."""
    text = decode_payload("value")
    device = parse_reading(text, reading_schema(["deviceId"]))["deviceId"]
    found = with_computed(hub.select("value"), "found", F.struct(object_keys(text).alias("keys"), device.alias("deviceId")))
    return found.where(F.col("found.keys").isNotNull()).select(
        F.col("found.deviceId").alias("deviceId"), F.explode(F.array_distinct("found.keys")).alias("json_key")
    )


def schema_discovery(hub: DataFrame) -> DataFrame:
    """Payloads carrying each top-level JSON key, per device."""
    return payload_keys(hub).groupBy("deviceId", "json_key").agg(F.count(F.lit(1)).alias("messages"))


def unregistered_keys(hub: DataFrame, declared: Sequence[str]) -> DataFrame:
    """Top-level keys no device type declares: records and devices per key."""
    keys = payload_keys(hub).where(~F.col("json_key").isin(*declared))
    return keys.groupBy("json_key").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("deviceId").alias("devices")
    )


# Types a schema can declare for a field; of equally frequent ones the first is chosen.
FIELD_TYPES = ("string", "double", "timestamp", "boolean")


def declared_type(value: Column) -> Column:
    """The type a schema must declare to hold a JSON value; null for JSON null."""
    kind = F.schema_of_variant(value)
    is_time = reading_time(F.try_variant_get(value, "$", "string")).isNotNull()
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(is_number_type(kind), "double").when(kind == "BOOLEAN", "boolean")
        .when((kind == "STRING") & is_time, "timestamp").otherwise("string")
    )


def reading_schemas(hub: DataFrame, types: Sequence[DeviceType]) -> DataFrame:
    """The type that each field of each device type needs, by majority of the captured values.

    Every payload that is a JSON object votes once per field it carries.
    Votes are counted per device type, field and value type, combined before
    the shuffle.  ``nulls`` counts JSON nulls, which fit every type, and
    ``misfits`` the values that the chosen type would lose.
    """
    with duplicate_keys_allowed(hub.sparkSession):
        fields = with_computed(hub.select("value"), "fields", object_fields(as_variant(decode_payload("value"))))
    device_type = matched_type(F.map_keys("fields"), types).alias("device_type")
    values = fields.where(F.col("fields").isNotNull()).select(device_type, F.explode("fields").alias("json_key", "v"))
    votes = with_computed(values, "type", declared_type(F.col("v"))).groupBy("device_type", "json_key").agg(
        F.count(F.lit(1)).alias("messages"), F.count("type").alias("_typed"),
        *[F.count(F.when(F.col("type") == t, 1)).alias(t) for t in FIELD_TYPES],
    )
    most = F.greatest(*FIELD_TYPES)
    chosen = F.coalesce(*[F.when((F.col(t) == most) & (most > 0), t) for t in FIELD_TYPES])
    return votes.select(
        "device_type", "json_key", chosen.alias("field_type"), "messages",
        (F.col("messages") - F.col("_typed")).alias("nulls"), (F.col("_typed") - most).alias("misfits"),
    )
