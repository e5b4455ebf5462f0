"""Plan shape: pruning, pushdown, and no Python evaluation in the hot path."""

import contextlib
import io

from anemo.operators.layout import write_by_date
from anemo.plans import bronze_reports, hub_reports
from anemo.schemas import TURBINE_SCHEMA
from anemo.session import run_folder
from anemo.sources.files import date_range_scan, read_table


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_range_scan_prunes_partitions(spark, odd):
    path = f"{run_folder(spark, 'prune-test')}/t"
    write_by_date(read_table(spark, odd, "turbine_landed"), path, mode="overwrite")
    df = date_range_scan(spark, path, "2026-03-10", "2026-03-12", TURBINE_SCHEMA)
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(date" in text
    dates = {r[0] for r in df.select("date").distinct().collect()}
    assert {str(d) for d in dates} == {"2026-03-10", "2026-03-11", "2026-03-12"}


def test_hub_jobs_stay_in_the_jvm(spark, sf001):
    jobs = [
        hub_reports.turbine_message_counts, hub_reports.hub_latency_report, hub_reports.header_view,
        hub_reports.device_schema_matches, hub_reports.batch_readings, hub_reports.alert_feed,
        hub_reports.watermark_late_records, bronze_reports.device_outage_gaps,
    ]
    for job in jobs:
        text = plan_text(job(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_projection_reaches_the_scan(spark, sf001):
    text = plan_text(hub_reports.decoded_payloads(spark, sf001))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in text


def test_filter_pushed_to_the_scan(spark, sf001):
    df = read_table(spark, sf001, "weather_landed").where("temperature > 30")
    assert "PushedFilters: [IsNotNull(temperature), GreaterThan(temperature,30.0)]" in plan_text(df)


def test_command_line_runs_a_job(spark, sf001, capsys):
    from anemo.__main__ import main
    from anemo.plans.catalog import jobs

    assert "turbine_message_counts" in jobs() and "kafka_bronze_ingest" in jobs()
    assert main(["--list"]) == 0
    out = f"{run_folder(spark, 'cli-test')}/counts"
    assert main(["turbine_message_counts", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == hub_reports.turbine_message_counts(spark, sf001).count()
