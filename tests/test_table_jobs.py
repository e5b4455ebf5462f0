"""Repair, migration and shared tables: reruns, restarts and several writers."""

import pytest
from pyspark.sql import functions as F

from anemo.operators.reconciliation import multiset_difference
from anemo.plans import ingest_jobs, table_jobs
from anemo.schemas import EVENTHUBS_ENVELOPE, KAFKA_ENVELOPE, TURBINE_COLUMNS, TURBINE_SCHEMA
from anemo.session import run_folder, run_suffix
from anemo.sources.eventhubs import eventhubs_options
from anemo.sources.files import folder_stream, read_table, table_stream
from anemo.sources.tables import table_scan
from anemo.sources.tables import table_stream as catalog_stream
from anemo.streaming.shared_tables import shared_sink
from anemo.streaming.sinks import await_queries
from anemo.streaming.snapshot import stream_snapshot


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_backfill_reruns_and_ranges_commute(spark, odd):
    one, other = (f"repaired_{run_suffix()}" for _ in range(2))
    ranges = [("2026-03-10", "2026-03-12"), ("2026-03-12", "2026-03-15")]
    for first, last in [*ranges, ranges[1]]:
        table_jobs.bronze_backfill(spark, odd, first, last, one)
    for first, last in reversed(ranges):
        table_jobs.bronze_backfill(spark, odd, first, last, other)
    assert same_rows(spark.table(one), spark.table(other))


def test_backfill_empties_a_day_without_readings(spark, odd):
    repaired = table_jobs.bronze_backfill(spark, odd, "2000-01-01", "2000-01-02")
    hub_days = ingest_jobs.kafka_bronze_ingest(spark, odd).where("table = 'turbine_raw' and year(date) = 2000")
    assert repaired.where("year(date) = 2000").count() == hub_days.count()
    stored = read_table(spark, odd, "turbine_landed").where("date is null or year(date) > 2000")
    assert same_rows(stored, repaired.where("date is null or year(date) > 2000"))


def test_multiset_difference_counts_copies(spark):
    schema = "a int, b string"
    expected = spark.createDataFrame([(1, "x")] * 3 + [(2, None)] + [(4, "z")], schema)
    stored = spark.createDataFrame([(1, "x")] + [(2, None)] * 2 + [(3, "y"), (4, "z")], schema)
    found = {tuple(r) for r in multiset_difference(expected, stored).collect()}
    assert found == {(1, "x", 2, 0), (2, None, 0, 1), (3, "y", 0, 1)}


def test_reconciliation_stores_the_differences(spark, odd):
    location = f"{run_folder(spark, 'differences')}/d"
    rows = table_jobs.ingest_reconciliation(spark, odd, location).collect()
    assert all(r["hub_readings"] - r["missing"] == r["stored_readings"] - r["surplus"] for r in rows)
    stored = spark.read.parquet(location).agg(F.sum("missing"), F.sum("surplus")).first()
    assert tuple(stored) == (sum(r["missing"] for r in rows), sum(r["surplus"] for r in rows))


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_migrated_tables_take_reruns_and_streams(spark, odd, fmt):
    root, suffix = run_folder(spark, "migration-test"), run_suffix()
    names = {"turbine_raw": f"turbine_{suffix}", "weather_raw": f"weather_{suffix}"}
    stored = read_table(spark, odd, "turbine_landed")
    for _ in range(2):
        rows = table_jobs.bronze_format_migration(spark, odd, fmt, root, names)
    assert same_rows(stored, rows.where("table = 'turbine_raw'"))
    streamed = stream_snapshot(catalog_stream(spark, names["turbine_raw"]), mode="append")
    assert same_rows(stored, streamed)
    stream = table_stream(spark, odd, "turbine_landed", TURBINE_SCHEMA)
    for _ in range(2):
        await_queries([shared_sink(stream, f"{root}/turbine_raw", f"{root}/ingest", "ingest", fmt, trigger={"availableNow": True})])
    doubled = table_scan(spark, names["turbine_raw"]).select(*TURBINE_COLUMNS)
    assert same_rows(stored.unionByName(stored), doubled)


def test_hubs_join_and_restart_without_touching_each_other(spark, odd):
    """Kafka records come in two deliveries, Event Hubs joins for the second; a third run finds nothing new."""
    root, suffix = run_folder(spark, "hubs-test"), run_suffix()
    names = {"turbine_raw": f"turbine_{suffix}", "weather_raw": f"weather_{suffix}"}
    hub = read_table(spark, odd, "hub_records")
    cut = hub.select(F.percentile_approx("timestamp", 0.5)).first()[0]
    first = F.col("timestamp") < F.lit(cut)
    hub.where(first).write.parquet(f"{root}/incoming")
    run = lambda hubs: ingest_jobs.two_hub_bronze_ingest(
        spark, odd, root, kafka=folder_stream(spark, f"{root}/incoming", KAFKA_ENVELOPE), hubs=hubs, names=names
    )
    run(["kafka"])
    hub.where(~first).write.mode("append").parquet(f"{root}/incoming")
    run(["kafka", "eventhubs"])
    assert same_rows(ingest_jobs.two_hub_bronze_ingest(spark, odd), run(["kafka", "eventhubs"]))


def test_event_hub_properties_may_be_a_map(spark, odd):
    bodies = table_stream(spark, odd, "hub_bodies", EVENTHUBS_ENVELOPE)
    keyed = F.map_from_entries(F.filter("properties", lambda p: p["key"].isNotNull()))
    as_maps = bodies.withColumn("properties", keyed)
    run = lambda stream: ingest_jobs.two_hub_bronze_ingest(spark, odd, eventhubs=stream, hubs=["eventhubs"])
    assert same_rows(run(bodies), run(as_maps))


def test_device_state_goes_on_from_its_checkpoint(spark, odd):
    """The later half of the records arrives first, with repeats; the state ends as if all had come at once."""
    root = run_folder(spark, "state-test")
    hub = read_table(spark, odd, "hub_records")
    early = F.col("timestamp") < F.lit(hub.select(F.percentile_approx("timestamp", 0.5)).first()[0])
    for part in (hub.where(~early), hub):
        part.write.mode("append").parquet(f"{root}/incoming")
        source = folder_stream(spark, f"{root}/incoming", KAFKA_ENVELOPE)
        state = ingest_jobs.device_latest_state(spark, odd, f"{root}/state", source)
    assert same_rows(ingest_jobs.device_latest_state(spark, odd), state)


def test_hub_name_joins_a_namespace_connection_string():
    namespace = "Endpoint=sb://example/;SharedAccessKeyName=reader;SharedAccessKey=made-up"  # Made up for the test.
    options = eventhubs_options(namespace, "dashboards", hub="telemetry", encrypt=str.upper)
    assert options["eventhubs.connectionString"] == f"{namespace};EntityPath=telemetry".upper()
    with pytest.raises(ValueError):
        eventhubs_options(f"{namespace};EntityPath=a", hub="b")
