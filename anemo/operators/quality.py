"""Payload quality and duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.functions.headers import header_enqueued_time
from anemo.functions.jsonshape import as_variant, duplicate_keys_allowed, field_type, is_number_type, variant_kind
from anemo.functions.payload import decode_payload, reading_time
from anemo.functions.times import utc_date
from anemo.operators.computed import with_computed

NUMERIC_SIGNALS = ("temperature", "humidity", "windspeed", "rpm", "angle")

PAYLOAD_CLASSES = ("null", "empty", "array", "malformed", "no_device", "no_time", "type_error", "ok")


def payload_class(payload: Column | str = "value", parsed: Column | None = None,
                  kind: Column | None = None) -> Column:
    """The first problem class that applies to a payload, or 'ok'.

    null, empty, array (a valid JSON array), malformed (anything but a valid
    JSON object), no_device (no string 'deviceId'), no_time (no readable
    'timestamp' text), type_error (a numeric signal holding something other
    than a number or null), else ok.  ``parsed`` is the payload already
    parsed as a variant; pass a column so the text is parsed only once.
    """
    raw = F.col(payload) if isinstance(payload, str) else payload
    v = parsed if parsed is not None else as_variant(decode_payload(raw))
    kind = kind if kind is not None else variant_kind(v)
    ts_type = field_type(v, "timestamp")
    ts_text = F.variant_get(v, "$.timestamp", "string")
    time_ok = (ts_type == "STRING") & reading_time(ts_text).isNotNull()
    bad_signal = None
    for s in NUMERIC_SIGNALS:
        t = field_type(v, s)
        bad = t.isNotNull() & (t != "VOID") & ~is_number_type(t)
        bad_signal = bad if bad_signal is None else (bad_signal | bad)
    return (
        F.when(raw.isNull(), "null")
        .when(F.length(raw) == 0, "empty")
        .when(kind == "ARRAY", "array")
        .when(v.isNull() | (kind != "OBJECT"), "malformed")
        .when(F.coalesce(field_type(v, "deviceId") != "STRING", F.lit(True)), "no_device")
        .when(~F.coalesce(time_ok, F.lit(False)), "no_time")
        .when(bad_signal, "type_error")
        .otherwise("ok")
    )


def classify_payloads(hub: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp", "value")) -> DataFrame:
    """Each record with its payload class; the payload is parsed once."""
    with duplicate_keys_allowed(hub.sparkSession):
        parsed = with_computed(hub, "_v", as_variant(decode_payload("value")))
    parsed = with_computed(parsed, "_kind", variant_kind(F.col("_v")))
    return with_computed(parsed, "class", payload_class("value", F.col("_v"), F.col("_kind"))).select(*keep, "class")


def redelivered_records(hub: DataFrame) -> DataFrame:
    """Record identities (topic, partition, offset) captured more than once."""
    return hub.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def resent_payloads(hub: DataFrame) -> DataFrame:
    """Identical payload bytes from one key stored at more than one offset.

    Copies of one record (same partition and offset) count once.  The counting
    runs on a SHA-256 digest of the payload, so the large payloads are not
    shuffled to find the resends.  Each group then fetches its payload from
    its first record only, however often the payload was sent.
    """
    sent = hub.where(F.col("value").isNotNull() & (F.length("value") > 0)).withColumn(
        "_digest", F.sha2("value", 256)
    )
    identities = sent.groupBy("key", "_digest", "partition", "offset").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    resent = identities.groupBy("key", "_digest").agg(
        F.count(F.lit(1)).alias("sends"),
        F.min("first").alias("first_offset_time"),
        F.max("last").alias("last_offset_time"),
        F.min(F.struct("partition", "offset")).alias("at"),
    ).where(F.col("sends") >= 2)
    r = resent.select("*", "at.*").alias("r")
    s = sent.select("key", "_digest", "partition", "offset", "value").alias("s")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("partition", "offset", "key", "_digest")]
    # A record captured twice matches twice.
    return s.join(r, same).groupBy("r.key", "r._digest").agg(
        F.any_value("value").alias("value"),
        *[F.any_value(c).alias(c) for c in ("sends", "first_offset_time", "last_offset_time")],
    ).drop("_digest")


def collapse_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination (nulls equal), with its copy count."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Readings whose hub day is later than their device day."""
    out = readings.select(
        "partition", "offset", "deviceId",
        F.col("date").alias("device_date"), utc_date("hub_time").alias("hub_date"),
    )
    return out.where(F.col("device_date").isNotNull() & (F.col("device_date") < F.col("hub_date"))).withColumn(
        "days_late", F.datediff("hub_date", "device_date")
    )


def enqueue_mismatches(hub: DataFrame) -> DataFrame:
    """Records whose header enqueue time is missing or differs from the record time."""
    out = hub.select("partition", "offset", "timestamp", header_enqueued_time("headers").alias("header_time"))
    differs = F.col("header_time").isNull() | (F.col("header_time") != F.col("timestamp"))
    diff = F.unix_millis("header_time") - F.unix_millis("timestamp")
    return out.where(differs).withColumn("diff_ms", diff)
