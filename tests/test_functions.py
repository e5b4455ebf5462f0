"""Column functions: payload parsing, headers, the enqueue-time decoder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from anemo.functions.payload import decode_payload, parse_reading
from anemo.operators.alerts import threshold_alert
from anemo.operators.readings import bronze_rows, flatten_reading, turbine_readings, weather_readings

HEADERS = "array<struct<key:string,value:binary>>"


def _one(spark, ddl, rows):
    return spark.createDataFrame(rows, ddl)


VECTORS = [
    (bytes.fromhex("830000018509955D14"), dt.datetime(2022, 12, 13, 3, 44, 21, 780000), "2022-12-13 03:44:21"),
    (bytes.fromhex("83FFFFFFFFFFFFFC18"), dt.datetime(1969, 12, 31, 23, 59, 59), "1969-12-31 23:59:59"),
    (bytes.fromhex("830000019CC599E640"), dt.datetime(2026, 3, 7, 0, 2, 3, 456000), "2026-03-07 00:02:03"),
    (None, None, None),
    (b"", None, None),
    (bytes.fromhex("8300000185"), None, None),
    (bytes.fromhex("810000018509955D14"), None, None),
    (bytes.fromhex("837FFFFFFFFFFFFFFF"), None, None),
    (bytes.fromhex("838000000000000000"), None, None),
    (bytes.fromhex("830000018509955D1400"), None, None),
]


# Made-up payloads covering each parse edge case.
EDGE = [
    (None, None, None, "turbine_raw"),
    ("", None, None, "turbine_raw"),
    ("oops", None, None, "turbine_raw"),
    ("{}", None, None, "turbine_raw"),
    ('{"deviceid":"a","x":1}', None, None, "turbine_raw"),
    ('{"deviceId":"w","temperature":"21.5"}', "w", None, "turbine_raw"),
    ('{"deviceId":"w","timestamp":"x"}', "w", None, "turbine_raw"),
    ('[{"deviceId":"a"},{"deviceId":"b"}]', None, None, "turbine_raw"),
    ('{"timestamp":"2026-03-01 04:28:07","devi', None, None, "turbine_raw"),
    ('{"deviceId":"t","temperature":30,"rpm":5,"timestamp":"2026-03-01T23:59:59.999Z"}', "t", 30.0, "weather_raw"),
    ('{"deviceId":"WindTurbine-1","rpm":32,"angle":1.5,"timestamp":"2026-03-02 00:00:00"}', "WindTurbine-1", None,
     "turbine_raw"),
]


def test_edge_payloads(spark):
    df = _one(spark, "value string", [(e[0],) for e in EDGE]).withColumn("value", F.col("value").cast("binary"))
    readings = flatten_reading(df)
    routed = bronze_rows(readings).collect()
    assert [r["deviceId"] for r in routed] == [e[1] for e in EDGE]
    assert [r["temperature"] for r in routed] == [e[2] for e in EDGE]
    assert [r["table"] for r in routed] == [e[3] for e in EDGE]
    both = routed[9]
    assert both["rpm"] is None and both["date"] == dt.date(2026, 3, 1)
    assert both["timestamp"] == dt.datetime(2026, 3, 1, 23, 59, 59, 999000)
    turbine = routed[10]
    assert turbine["rpm"] == 32.0 and turbine["angle"] == 1.5 and turbine["date"] == dt.date(2026, 3, 2)
    assert turbine_readings(readings).count() + weather_readings(readings).count() == len(EDGE)


def test_payload_is_never_base64_decoded(spark):
    text = "gwAAAYUJlV0U"
    df = _one(spark, "value binary", [(text.encode(),), (b"",), (None,), (" x ".encode(),)])
    assert [r[0] for r in df.select(decode_payload("value")).collect()] == [text, "", None, " x "]


def test_parse_is_case_sensitive_and_session_zone_free(spark):
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = _one(spark, "s string", [('{"deviceId":"a","DeviceId":"b","timestamp":"2026-03-01 00:00:00"}',)])
        r = df.select(parse_reading("s").alias("r")).select("r.*", F.unix_seconds("r.timestamp").alias("u")).first()
        assert r["deviceId"] == "a"
        assert r["u"] == 1772323200
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_threshold_alert_boundary(spark):
    df = _one(spark, "temperature double", [(30.0,), (30.0001,), (None,), (-5.0,)])
    assert [r[0] for r in threshold_alert(df).select("weatherAlert").collect()] == [False, True, None, False]
