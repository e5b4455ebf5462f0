"""Tables stored as folders of part files, several micro-batches, and malformed payloads."""

import pytest
from pyspark.sql import functions as F

from anemo.functions.jsonshape import object_keys
from anemo.functions.payload import parse_reading
from anemo.operators.devices import load_device_types, registered_reading_schema
from anemo.plans import hub_reports, ingest_jobs, stream_jobs
from anemo.schemas import KAFKA_ENVELOPE
from anemo.session import run_folder, use_utc
from anemo.sources.files import table_stream
from anemo.streaming.ingest import StoreLayout, bronze_ingest

TABLES = ("hub_records", "hub_bodies", "turbine_landed", "weather_landed", "device_types")


@pytest.fixture(scope="module")
def one_file(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def three_parts(spark, one_file, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parts")
    for name in TABLES:
        spark.read.parquet(f"{one_file}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    ingest_jobs.kafka_bronze_ingest, ingest_jobs.eventhubs_envelopes, ingest_jobs.date_partitioned_append,
    stream_jobs.live_turbine_counts, stream_jobs.bronze_table_stream,
])
def test_streams_read_folders_like_files(spark, one_file, three_parts, job):
    wanted = job(spark, one_file)
    got = job(spark, three_parts)
    assert wanted.count() and got.count() == wanted.count()
    assert got.select(F.sum(F.xxhash64(*got.columns).cast("decimal(38,0)"))).first() == wanted.select(
        F.sum(F.xxhash64(*wanted.columns).cast("decimal(38,0)"))
    ).first()


def test_ingest_returns_every_micro_batch(spark, three_parts):
    use_utc(spark)
    layout = StoreLayout(run_folder(spark, "batches"))
    hub = table_stream(spark, three_parts, "hub_records", KAFKA_ENVELOPE, max_files_per_trigger=1)
    queries = bronze_ingest(hub, layout, trigger={"availableNow": True})
    rows = ingest_jobs.register_and_read(spark, layout, 120, queries)
    assert all(q.lastProgress["batchId"] >= 2 for q in queries.values())
    assert rows.count() == spark.read.parquet(f"{three_parts}/hub_records.parquet").count()


GOOD = '{"timestamp": "2026-03-01 10:11:12", "deviceId": "d", "temperature": 1.5}'


# Deliberately malformed payloads, made up for this test.
@pytest.mark.parametrize("text", [
    GOOD + " trailing", GOOD + GOOD, f"{GOOD},{GOOD}", GOOD.replace('"', "'"), GOOD.replace("1.5", "NaN"), GOOD[:-1], "[1]", "7", "",
])
def test_malformed_text_gives_no_fields(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_reading("t").alias("r"), object_keys("t").alias("k")).select("r.*", "k").first()
    assert set(row) == {None}


@pytest.mark.parametrize("time", ["10:11:12", "2026", "2026-03-01", "2026-03-01T10:11:12", "2026-13-01 10:11:12"])
def test_unreadable_times_are_null(spark, time):
    df = spark.createDataFrame([(GOOD.replace("2026-03-01 10:11:12", time).replace("1.5", '"NaN"'),)], "t string")
    row = df.select(parse_reading("t").alias("r")).first().r
    assert (row.timestamp, row.deviceId, row.temperature) == (None, "d", None)


def test_clean_capture_is_all_ok(spark, tmp_path):
    rows = [(None, GOOD.encode(), "t", 0, i, None, 0, None) for i in range(3)]
    spark.createDataFrame(rows, KAFKA_ENVELOPE).write.parquet(f"{tmp_path}/hub_records.parquet")
    assert [tuple(r) for r in hub_reports.corrupt_payload_report(spark, str(tmp_path)).collect()] == [("ok", 3)]


def test_new_device_types_need_no_code(spark, one_file, tmp_path):
    types = spark.read.parquet(f"{one_file}/device_types.parquet")
    more = spark.createDataFrame([("pump_v1", ["deviceId", "vibration"], [("vibration", "double")], "pump_raw", 0)], types.schema)
    types.unionAll(more).write.parquet(f"{tmp_path}/device_types.parquet")
    assert "vibration" in registered_reading_schema(load_device_types(types.unionAll(more))).fieldNames()
    rows = [(None, b'{"deviceId": "p", "vibration": 2.5}', "t", 0, 0, None, 0, None)]
    spark.createDataFrame(rows, KAFKA_ENVELOPE).write.parquet(f"{tmp_path}/hub_records.parquet")
    assert [tuple(r) for r in ingest_jobs.key_value_signal_stream(spark, str(tmp_path)).collect()] == [("pump_v1", "p", None, "vibration", "2.5")]
    routed = ingest_jobs.strict_routing_with_rejects(spark, str(tmp_path)).first()
    assert (routed.type_name, routed.target_table) == ("pump_v1", "pump_raw")
