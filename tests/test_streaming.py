"""Streams: restart without loss or duplicates, two hops equal one, tables."""

import pytest
from pyspark.sql import functions as F

from anemo.operators.readings import bronze_table_rows
from anemo.plans import ingest_jobs, stream_jobs
from anemo.schemas import KAFKA_ENVELOPE, TURBINE_SCHEMA, TURBINE_TABLE, WEATHER_TABLE
from anemo.session import run_folder
from anemo.sources.eventhubs import eventhubs_options, normalise_eventhubs
from anemo.sources.files import folder_stream, read_table
from anemo.sources.kafka import hub_connection_auth, kafka_options
from anemo.sources.tables import register_table, table_scan
from anemo.streaming.ingest import StoreLayout, bronze_ingest, register_bronze
from anemo.streaming.sinks import await_queries, stop_queries
from tests.compare import assert_same, duck


def _bronze(spark, layout):
    t = spark.read.schema(ingest_jobs.BRONZE_SCHEMAS[TURBINE_TABLE]).parquet(layout.table(TURBINE_TABLE))
    w = spark.read.schema(ingest_jobs.BRONZE_SCHEMAS[WEATHER_TABLE]).parquet(layout.table(WEATHER_TABLE))
    return bronze_table_rows(t.select(*TURBINE_SCHEMA.fieldNames()),
                             w.select(*ingest_jobs.BRONZE_SCHEMAS[WEATHER_TABLE].fieldNames()))


def test_restart_resumes_without_loss_or_duplicates(spark, odd):
    root = run_folder(spark, "restart-test")
    staging, layout = f"{root}/in", StoreLayout(f"{root}/store")
    hub = read_table(spark, odd, "hub_records")
    # Three deliveries by hub partition; the last one holds every late reading.
    late = F.to_date("timestamp") > F.to_date(F.get_json_object(F.col("value").cast("string"), "$.timestamp"))
    chunks = [hub.where(~late & (F.col("partition") < 16)), hub.where(~late & (F.col("partition") >= 16)),
              hub.where(late | late.isNull())]

    def start(trigger):
        return bronze_ingest(folder_stream(spark, staging, KAFKA_ENVELOPE), layout, trigger=trigger)

    for i, chunk in enumerate(chunks):
        chunk.write.mode("append").parquet(staging)
        if i == 1:
            stop_queries(start({"processingTime": "1 second"}))
        await_queries(start({"availableNow": True}))
    assert_same(_bronze(spark, layout), duck(odd), ingest_jobs.KAFKA_BRONZE_INGEST_SQL)
    # Late readings sit in the partitions of their own device day.
    dates = {r[0] for r in spark.read.parquet(layout.table(TURBINE_TABLE)).select("date").distinct().collect()}
    assert any(d is not None and d.year == 2000 for d in dates)


def test_landing_then_split_equals_one_hop(spark, odd):
    root = run_folder(spark, "landing-test")
    landed = ingest_jobs.landing_then_split(spark, odd, root=root)
    assert landed.count() == read_table(spark, odd, "hub_records").count()
    assert landed.where(F.col("arrival_date") != F.to_date("timestamp")).count() == 0
    assert_same(_bronze(spark, StoreLayout(root)), duck(odd), ingest_jobs.KAFKA_BRONZE_INGEST_SQL)
    names = register_bronze(spark, StoreLayout(root), {TURBINE_TABLE: "landing_turbine_raw",
                                                       WEATHER_TABLE: "landing_weather_raw"}, deadline_seconds=10)
    total = sum(table_scan(spark, n).count() for n in names.values())
    assert total == read_table(spark, odd, "hub_records").count()


def test_table_stream_reads_appends_once(spark, odd):
    root = run_folder(spark, "table-stream-test")
    src = read_table(spark, odd, "turbine_landed")
    first, second = src.where(F.col("rpm") > 10), src.where(~(F.col("rpm") > 10) | F.col("rpm").isNull())
    first.write.parquet(f"{root}/table")
    name = register_table(spark, "turbine_stream_test", f"{root}/table", schema=TURBINE_SCHEMA)
    ck = f"{root}/ck"
    out = f"{root}/out"

    def run():
        q = (spark.readStream.table(name).writeStream.format("parquet").option("checkpointLocation", ck)
             .trigger(availableNow=True).start(out))
        await_queries([q])

    run()
    second.write.mode("append").parquet(f"{root}/table")
    run()
    back = spark.read.schema(TURBINE_SCHEMA).parquet(out).select(*TURBINE_SCHEMA.fieldNames())
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_register_table_idempotent_with_deadline(spark, odd):
    root = run_folder(spark, "register-test")
    read_table(spark, odd, "turbine_landed").write.partitionBy("date").parquet(f"{root}/a")
    register_table(spark, "reg_test_a", f"{root}/a")
    register_table(spark, "reg_test_a", f"{root}/a")
    assert table_scan(spark, "reg_test_a").count() == read_table(spark, odd, "turbine_landed").count()
    read_table(spark, odd, "turbine_landed").write.parquet(f"{root}/b")
    with pytest.raises(ValueError):
        register_table(spark, "reg_test_a", f"{root}/b")
    with pytest.raises(TimeoutError):
        register_table(spark, "reg_test_c", f"{root}/never", deadline_seconds=1.0)


def test_table_scan_sees_later_commits(spark, odd):
    root = run_folder(spark, "scan-test")
    src = read_table(spark, odd, "weather_landed")
    src.limit(10).write.partitionBy("date").parquet(f"{root}/w")
    register_table(spark, "scan_test_w", f"{root}/w")
    assert table_scan(spark, "scan_test_w").count() == 10
    src.write.mode("append").partitionBy("date").parquet(f"{root}/w")
    assert table_scan(spark, "scan_test_w").count() == 10 + src.count()


def test_snapshot_limit_and_order(spark, odd):
    full = stream_jobs.turbine_count_snapshot(spark, odd)
    ids = [r["deviceId"] for r in full.collect()]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    top = stream_jobs.turbine_count_snapshot(spark, odd, max_rows=3)
    assert [r["deviceId"] for r in top.collect()] == ids[:3]


def test_watermarked_windows_are_a_subset_of_unbounded(spark, odd):
    closed = stream_jobs.watermarked_window_counts(spark, odd)
    everything = stream_jobs.live_window_counts(spark, odd)
    assert closed.count() > 0
    assert closed.exceptAll(everything).count() == 0


def test_connector_options_take_caller_credentials():
    # Made-up connection string for the test.
    secret = "Endpoint=sb://example.invalid/;SharedAccessKeyName=test;SharedAccessKey=not-a-key"
    auth = hub_connection_auth(secret)
    opts = kafka_options("example.invalid:9093", "telemetry", auth, min_partitions=64)
    assert opts["subscribe"] == "telemetry" and opts["includeHeaders"] == "true"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert "kafkashaded" not in opts["kafka.sasl.jaas.config"] and secret in opts["kafka.sasl.jaas.config"]
    assert opts["minPartitions"] == "64" and "kafka.group.id" not in opts
    assert secret not in repr(auth)
    eh = eventhubs_options(secret, "ingest")
    assert eh["eventhubs.consumerGroup"] == "ingest"


def test_eventhubs_normalisation(spark, odd):
    bodies = read_table(spark, odd, "hub_bodies")
    norm = normalise_eventhubs(bodies)
    assert norm.columns == ["value", "timestamp", "partition", "sequenceNumber", "properties", "systemProperties"]
    assert norm.count() == bodies.count()
    as_map = lambda c: F.map_from_entries(F.array_distinct(F.col(c))).alias(c)
    unique = bodies.where("size(array_distinct(transform(systemProperties, p -> p.key))) = size(systemProperties)")
    maps = unique.withColumns({c: as_map(c) for c in ("properties", "systemProperties")})
    assert normalise_eventhubs(maps).schema["properties"].dataType.simpleString() == "array<struct<key:string,value:string>>"
    assert sorted(map(str, normalise_eventhubs(maps).collect())) == sorted(map(str, normalise_eventhubs(unique).collect()))


def stream_snapshot_rows(df, root):
    from anemo.streaming.snapshot import stream_snapshot

    return stream_snapshot(df, mode="append", folder=f"{root}/snap", order_by=["window_start"]).collect()


@pytest.mark.parametrize("batched", [False, True])
def test_silence_alerts_fire_once_per_silence(spark, batched):
    import datetime as dt

    from anemo.streaming.heartbeat import silence_alerts
    from anemo.streaming.snapshot import stream_snapshot

    root = run_folder(spark, "silence-test")
    h = lambda hh, mm=0: dt.datetime(2026, 3, 1, hh, mm)
    # Device c pauses for exactly the threshold, which is no silence.
    batches = [[("a", h(10)), ("b", h(10)), ("c", h(10))], [("c", h(10, 30))], [("b", h(11))], [("a", h(11, 5))], [("b", h(12))]]
    for i, batch in enumerate(batches if batched else [sum(batches, [])]):
        spark.createDataFrame(batch, "deviceId string, timestamp timestamp").coalesce(1).write.parquet(f"{root}/in/{i}")
    stream = spark.readStream.schema("deviceId string, timestamp timestamp").option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{root}/in")
    alerts = stream_snapshot(silence_alerts(stream, "30 minutes", "10 minutes"), mode="append",
                             folder=f"{root}/snap", order_by=["silent_at", "deviceId"])
    assert [tuple(r) for r in alerts.collect()] == [
        ("a", h(10), h(10, 30)), ("b", h(10), h(10, 30)), ("c", h(10, 30), h(11)), ("b", h(11), h(11, 30)), ("a", h(11, 5), h(11, 35)),
    ]
