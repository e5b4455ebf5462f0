"""Registered device types: matching payloads to schemas, key-value rows.

A device type is data: a name, the JSON keys a payload must hold, its typed
signals in output order, its bronze table and a priority (lower is tried
first).  The registry is a small table read once per job; its size is bounded
by the number of device schemas, not by the number of devices or messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anemo.functions.jsonshape import object_keys
from anemo.functions.times import as_col


@dataclass(frozen=True)
class DeviceType:
    type_name: str
    required_keys: tuple[str, ...]
    signals: tuple[tuple[str, str], ...]
    target_table: str
    priority: int

    @property
    def signal_names(self) -> list[str]:
        return [name for name, _ in self.signals]


# The two device types of the fleet, as registered.
TURBINE_V1 = DeviceType(
    "turbine_v1", ("timestamp", "deviceId", "rpm", "angle"),
    (("rpm", "double"), ("angle", "double")), "turbine_raw", 1,
)
ATMOSPHERIC_V1 = DeviceType(
    "atmospheric_v1", ("timestamp", "deviceId", "temperature", "humidity", "windspeed", "winddirection"),
    (("temperature", "double"), ("humidity", "double"), ("windspeed", "double"), ("winddirection", "string")),
    "weather_raw", 2,
)
DEFAULT_DEVICE_TYPES = (TURBINE_V1, ATMOSPHERIC_V1)


def load_device_types(registry: DataFrame) -> list[DeviceType]:
    """Read the device-type registry, ordered by priority then name."""
    rows = registry.select("type_name", "required_keys", "signals", "target_table", "priority").collect()
    types = [
        DeviceType(
            r["type_name"],
            tuple(r["required_keys"] or ()),
            tuple((s["name"], s["data_type"]) for s in (r["signals"] or ())),
            r["target_table"],
            int(r["priority"]),
        )
        for r in rows
    ]
    return sorted(types, key=lambda t: (t.priority, t.type_name))


def matched_type(keys: Column, types: Sequence[DeviceType], attribute: str = "type_name") -> Column:
    """The first type (by priority) whose required keys all occur in ``keys``.

    ``keys`` is the array of a payload's top-level keys (null for anything
    that is not a JSON object, which then matches nothing).
    """
    result = None
    for t in sorted(types, key=lambda t: (t.priority, t.type_name)):
        required = F.array(*[F.lit(k) for k in t.required_keys]) if t.required_keys else F.array().cast("array<string>")
        holds_all = keys.isNotNull() & F.forall(required, lambda k: F.array_contains(keys, k))
        value = F.lit(getattr(t, attribute))
        result = F.when(holds_all, value) if result is None else result.when(holds_all, value)
    return result if result is not None else F.lit(None).cast("string")


def match_device_type(df: DataFrame, types: Sequence[DeviceType], text: Column | str = "payload") -> DataFrame:
    """Add ``device_type`` and ``target_table`` from the payload's keys."""
    from anemo.operators.computed import with_computed

    keys = object_keys(as_col(text))
    return with_computed(df, "_keys", keys).withColumns(
        {
            "device_type": matched_type(F.col("_keys"), types, "type_name"),
            "target_table": matched_type(F.col("_keys"), types, "target_table"),
        }
    ).drop("_keys")


def signal_pairs(signals: Sequence[str]) -> Column:
    """Non-null signals of a row as an array of (key, value-as-text) structs."""
    pairs = F.array(*[F.struct(F.lit(s).alias("key"), F.col(s).cast("string").alias("value")) for s in signals])
    return F.filter(pairs, lambda p: p["value"].isNotNull())


def signals_key_value(df: DataFrame, device_type: str, signals: Sequence[str]) -> DataFrame:
    """Unpivot readings of one type: a row per non-null signal, value as text.

    Values are cast to text first, because one value column must hold both
    numbers and text; a row whose signals are all null yields nothing.
    """
    return df.select(
        F.lit(device_type).alias("deviceType"), "deviceId", "timestamp",
        F.explode(signal_pairs(signals)).alias("kv"),
    ).select("deviceType", "deviceId", "timestamp", F.col("kv.key").alias("key"), F.col("kv.value").alias("value"))


def typed_signals_key_value(df: DataFrame, types: Sequence[DeviceType], type_col: str = "device_type") -> DataFrame:
    """Unpivot readings labelled with a device type, using that type's signals.

    Rows whose type is null give no rows.
    """
    pairs = None
    for t in types:
        cond = F.col(type_col) == F.lit(t.type_name)
        arr = signal_pairs(t.signal_names)
        pairs = F.when(cond, arr) if pairs is None else pairs.when(cond, arr)
    if pairs is None:
        pairs = F.array().cast("array<struct<key:string,value:string>>")
    return df.where(F.col(type_col).isNotNull()).select(
        F.col(type_col).alias("deviceType"), "deviceId", "timestamp", F.explode(pairs).alias("kv"),
    ).select("deviceType", "deviceId", "timestamp", F.col("kv.key").alias("key"), F.col("kv.value").alias("value"))


def declared_keys(types: Sequence[DeviceType]) -> list[str]:
    """Every key some type requires or declares as a signal."""
    keys: set[str] = set()
    for t in types:
        keys.update(t.required_keys)
        keys.update(t.signal_names)
    return sorted(keys)


def registered_reading_schema(types: Sequence[DeviceType]) -> StructType:
    """One parse schema for all types: time, id and every declared signal.

    A signal that types declare differently is read as text.
    """
    signals: dict[str, str] = {}
    for name, kind in (signal for t in types for signal in t.signals):
        signals[name] = kind if signals.get(name, kind) == kind else "string"
    schema = StructType().add("timestamp", "timestamp").add("deviceId", "string")
    for name, kind in signals.items():
        schema = schema.add(name, kind)
    return schema


def table_columns(t: DeviceType) -> list[str]:
    """Stored column order of a type's bronze table.

    The weather table keeps its historical order (date, deviceId, timestamp,
    signals); every other table stores date, timestamp, deviceId, signals.
    """
    if t.target_table == "weather_raw":
        return ["date", "deviceId", "timestamp", *t.signal_names]
    return ["date", "timestamp", "deviceId", *t.signal_names]
