"""Text that is not exactly one JSON value is malformed for every job alike.  All payloads are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from anemo.functions.jsonshape import array_length, as_variant, object_keys
from anemo.functions.payload import parse_reading
from anemo.operators.devices import DEFAULT_DEVICE_TYPES
from anemo.operators.fleet import firmware_history
from anemo.operators.profiles import reading_schemas, schema_discovery
from anemo.operators.quality import classify_payloads
from anemo.streaming.routing import route_by_type

READING = '{"timestamp": "2026-03-01 10:00:00", "deviceId": "T-1", "rpm": 5.0, "angle": 1.0, "fw": "2.1"}'
MALFORMED = [f"{READING}] x", f"{READING}]", f"{READING}}}", f"{READING}}} x", f"{READING} x", f"{READING},{READING}",
             f"{READING}, {{}}] x", "[1,2]] x", "[1,2]]", "{'a': 1}", '1, "value": 2', ""]


@pytest.fixture(scope="module")
def hub(spark):
    rows = [(t.encode(), 0, i) for i, t in enumerate([*MALFORMED, READING])]
    df = spark.createDataFrame(rows, "value binary, partition int, offset long")
    return df.withColumn("timestamp", F.lit("2026-03-01 10:00:01").cast("timestamp"))


def test_malformed_text_is_nothing(spark, hub):
    text = F.col("value").cast("string")
    found = hub.select(
        "offset", object_keys(text).alias("keys"), array_length(text).alias("n"), as_variant(text).isNotNull().alias("v"),
        parse_reading(text)["deviceId"].alias("device"),
    ).orderBy("offset").collect()
    assert [tuple(r)[1:] for r in found[:-1]] == [(None, None, False, None)] * len(MALFORMED)
    assert found[-1]["device"] == "T-1" and found[-1]["v"]


@pytest.mark.parametrize("time", ["10:11:12", "2026", "2026-03-01"])
def test_strict_routing_reads_times_as_the_ingest_does(spark, time):
    payload = READING.replace("2026-03-01 10:00:00", time).encode()
    hub = spark.createDataFrame([(payload, 0, 0)], "value binary, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp()
    )
    assert route_by_type(hub, DEFAULT_DEVICE_TYPES).select("timestamp", "date").first() == (None, None)
