"""Strict routing: each record to the table of the device type it matches.

The routed rows of every type, and the rejects, share one schema: record
identity, the matched type and table, the date, and the union of all types'
signals (a type's table holds only its own signals; the others are null).
Written partitioned by table and date, each ``target_table=<name>`` folder
is that table, readable on its own with the table's columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.functions.payload import decode_payload, parse_reading, partition_date
from anemo.operators.computed import with_computed
from anemo.operators.devices import DeviceType, match_device_type, registered_reading_schema, table_columns
from anemo.schemas import REJECTS_TABLE


def union_signals(types: Sequence[DeviceType]) -> list[tuple[str, str]]:
    """Every signal of every type, once, in first-declared order."""
    seen: dict[str, str] = {}
    for t in types:
        for name, dtype in t.signals:
            if name in seen and seen[name] != dtype:
                raise ValueError(f"signal {name} is declared as both {seen[name]} and {dtype}")
            seen.setdefault(name, dtype)
    return list(seen.items())


def route_by_type(hub: DataFrame, types: Sequence[DeviceType]) -> DataFrame:
    """Each record with its type, target table, date and parsed signals.

    Unmatched records get a null type, target table 'rejects' and keep their
    raw value; matched records carry their reading and no raw value.
    """
    signals = union_signals(types)
    text = decode_payload("value")
    matched = match_device_type(hub.withColumn("payload", text), types, "payload")
    parsed = with_computed(matched, "_r", parse_reading("payload", registered_reading_schema(types)))
    is_match = F.col("device_type").isNotNull()
    signal_cols = []
    for name, _ in signals:
        owner = F.lit(False)
        for t in types:
            if name in t.signal_names:
                owner = owner | (F.col("device_type") == t.type_name)
        signal_cols.append(F.when(is_match & owner, F.col(f"_r.{name}")).alias(name))
    return parsed.select(
        "partition", "offset", F.col("timestamp").alias("hub_time"),
        F.when(~is_match, F.col("value")).alias("value"),
        F.col("device_type").alias("type_name"),
        F.coalesce(F.col("target_table"), F.lit(REJECTS_TABLE)).alias("target_table"),
        F.when(is_match, partition_date(F.col("_r.timestamp"))).alias("date"),
        F.when(is_match, F.col("_r.timestamp")).alias("timestamp"),
        F.when(is_match, F.col("_r.deviceId")).alias("deviceId"),
        *signal_cols,
    )


def routed_table(spark: SparkSession, location: str, t: DeviceType | None) -> DataFrame:
    """One table of a routed dataset: a type's readings, or the rejects."""
    name = REJECTS_TABLE if t is None else t.target_table
    rows = spark.read.parquet(f"{location.rstrip('/')}/target_table={name}")
    if t is None:
        return rows.select("partition", "offset", F.col("hub_time").alias("timestamp"), "value")
    return rows.select(*table_columns(t))
