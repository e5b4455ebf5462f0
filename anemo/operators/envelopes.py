"""Serialise stored readings back into hub messages, for replay.

This is the inverse of decoding and parsing: the body is the JSON object a
device would send (whole-second UTC time, absent signals left out) and the
alert travels as a message property in the headers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.functions.times import utc_text
from anemo.operators.alerts import WEATHER_ALERT_LIMIT


def reading_body(signals: Sequence[str]) -> Column:
    """JSON text: timestamp, deviceId, then the signals; nulls are omitted."""
    body = F.struct(utc_text("timestamp").alias("timestamp"), F.col("deviceId"), *[F.col(s) for s in signals])
    return F.to_json(body, {"ignoreNullFields": "true"})


def alert_property(
    property_key: str | None, signal: str = "temperature", limit: float = WEATHER_ALERT_LIMIT
) -> tuple[Column, Column]:
    """The (key, value) of the alert property, or nulls when there is none."""
    if property_key is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    value = F.when(F.col(signal) > F.lit(limit), F.lit("true")).otherwise(F.lit("false"))
    return F.lit(property_key), value


def encode_readings(
    df: DataFrame, signals: Sequence[str], property_key: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Readings as envelope text: ``value``, ``property_key``, ``property_value``."""
    key, value = alert_property(property_key)
    return df.select(*keep, reading_body(signals).alias("value"), key.alias("property_key"), value.alias("property_value"))


def to_envelopes(encoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Binary envelopes ready for a broker: device key, body, headers."""
    header = F.struct(F.col("property_key").alias("key"), F.col("property_value").cast("binary").alias("value"))
    headers = F.when(F.col("property_key").isNotNull(), F.array(header)).otherwise(
        F.array().cast("array<struct<key:string,value:binary>>")
    )
    body = F.col("value")
    device = F.get_json_object(body, "$.deviceId")
    return encoded.select(
        *keep, device.cast("binary").alias("key"), body.cast("binary").alias("value"), headers.alias("headers")
    )


def envelope_text(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Envelopes shown as text: body, and the first header as the property."""
    first = F.try_element_at("headers", F.lit(1))
    return envelopes.select(
        *keep, F.col("value").cast("string").alias("value"),
        first["key"].alias("property_key"), first["value"].cast("string").alias("property_value"),
    )


def envelope_view(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Payload text, record time, headers and the decoded enqueue time as text.

    The enqueue time comes from the ``iothub-enqueuedtime`` header wherever it
    sits (the last one if repeated), as ``yyyy-MM-dd HH:mm:ss`` UTC.
    """
    from anemo.functions.headers import ENQUEUED_TIME_KEY, enqueued_time_text, last_header
    from anemo.functions.payload import decode_payload

    value = last_header("headers", ENQUEUED_TIME_KEY)["value"]
    return df.select(
        *keep, decode_payload("value").alias("value"), "timestamp", "headers",
        enqueued_time_text(value).alias("enqueuedtime"),
    )
