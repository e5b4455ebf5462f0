"""Operators checked against brute force, round trips and held-out data."""

import datetime as dt
import glob
import json
import math
import os
import random

from pyspark.sql import functions as F

from anemo.operators.anomaly import fit_signal_model, long_signals, score_signals
from anemo.operators.devices import DEFAULT_DEVICE_TYPES, match_device_type, signals_key_value
from anemo.operators.gaps import outage_gaps
from anemo.operators.layout import compact_table, write_by_date
from anemo.operators.ordering import running_max_before, watermark_lateness
from anemo.plans import bronze_reports, hub_reports
from anemo.schemas import READING_SCHEMA, TURBINE_SCHEMA, WEATHER_SCHEMA
from anemo.session import run_folder
from anemo.sources.files import read_table
from tests.compare import duck


def test_explode_batch_matches_python(spark, odd):
    want = []
    for r in read_table(spark, odd, "hub_records").select("partition", "offset", "value").collect():
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8")
        try:
            parsed = json.loads(text) if text is not None else None
        except ValueError:
            parsed = None
        if isinstance(parsed, list):
            want.extend(((r["partition"], r["offset"], i), ("json", json.dumps(e, sort_keys=True)))
                        for i, e in enumerate(parsed))
        else:
            want.append(((r["partition"], r["offset"], 0), ("text", text)))
    kinds = {k: v[0] for k, v in want}
    got = []
    for r in hub_reports.batch_readings(spark, odd).collect():
        k = (r["partition"], r["offset"], r["position"])
        if kinds.get(k) == "json":
            got.append((k, ("json", json.dumps(json.loads(r["reading"]), sort_keys=True))))
        else:
            got.append((k, ("text", r["reading"])))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_key_value_example(spark):
    turbine = spark.createDataFrame(
        [(dt.datetime(2022, 12, 20, 2, 54, 50), "WindTurbine-3", 8.307488809654679, 6.269052708447845)],
        "timestamp timestamp, deviceId string, rpm double, angle double",
    )
    weather = spark.createDataFrame(
        [(dt.datetime(2022, 12, 20, 3, 0, 1), "WeatherCapture", 30.73272921062668, 68.64895850446567,
          6.864895850446567, "SW", )],
        "timestamp timestamp, deviceId string, temperature double, humidity double, windspeed double, winddirection string",
    )
    rows = signals_key_value(turbine, "turbine_v1", ["rpm", "angle"]).unionByName(
        signals_key_value(weather, "atmospheric_v1", ["temperature", "humidity", "windspeed", "winddirection"])
    ).collect()
    assert [(r["deviceType"], r["key"], r["value"]) for r in rows] == [
        ("turbine_v1", "rpm", "8.307488809654679"),
        ("turbine_v1", "angle", "6.269052708447845"),
        ("atmospheric_v1", "temperature", "30.73272921062668"),
        ("atmospheric_v1", "humidity", "68.64895850446567"),
        ("atmospheric_v1", "windspeed", "6.864895850446567"),
        ("atmospheric_v1", "winddirection", "SW"),
    ]


def test_bronze_key_value_numeric(spark, odd):
    got = bronze_reports.bronze_signals_key_value(spark, odd).collect()
    sql = bronze_reports.BRONZE_SIGNALS_KEY_VALUE_SQL
    want = duck(odd).execute(sql).fetchall()

    def canon(dtype, dev, ts, k, v):
        if k != "winddirection":
            v = float(v)
        if isinstance(ts, dt.datetime) and ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (dtype, dev or "", str(ts), k, repr(v))

    assert sorted(canon(*r) for r in got) == sorted(canon(*r) for r in want)


def test_match_device_type_priority(spark):
    # Made-up payloads: a payload holding both types' keys takes the lower priority.
    rows = [
        ('{"timestamp":"t","deviceId":"d","rpm":1,"angle":2}',),
        ('{"timestamp":"t","deviceId":"d","rpm":1,"angle":2,"temperature":1,"humidity":1,"windspeed":1,"winddirection":"N"}',),
        ('{"timestamp":"t","deviceId":"d","temperature":1,"humidity":1,"windspeed":1,"winddirection":"N"}',),
        ('{"timestamp":"t","deviceid":"d","rpm":1,"angle":2}',),
        ('[{"timestamp":"t","deviceId":"d","rpm":1,"angle":2}]',),
        (None,), ("",), ("42",),
    ]
    df = match_device_type(spark.createDataFrame(rows, "payload string"), DEFAULT_DEVICE_TYPES, "payload")
    assert [r["device_type"] for r in df.collect()] == [
        "turbine_v1", "turbine_v1", "atmospheric_v1", None, None, None, None, None
    ]


def test_replay_round_trip(spark, odd):
    replay = bronze_reports.replay_to_envelopes(spark, odd)
    parsed = replay.withColumn("r", F.from_json("value", READING_SCHEMA, {"timeZone": "UTC"}))
    back = parsed.select("source", "r.deviceId", "r.timestamp", "r.rpm", "r.angle", "r.temperature", "r.humidity",
                         "r.windspeed", "r.winddirection", "property_key", "property_value").collect()
    turbine = read_table(spark, odd, "turbine_landed").collect()
    weather = read_table(spark, odd, "weather_landed").collect()

    def trunc(ts):
        return None if ts is None else ts.replace(microsecond=0)

    want = sorted(
        [("turbine_landed", r["deviceId"], trunc(r["timestamp"]), r["rpm"], r["angle"], None, None, None, None, None,
          None) for r in turbine]
        + [("weather_landed", r["deviceId"], trunc(r["timestamp"]), None, None, r["temperature"], r["humidity"],
            r["windspeed"], r["winddirection"], "weatherAlert", "true" if r["temperature"] > 30 else "false")
           for r in weather],
        key=repr,
    )
    assert sorted([tuple(r) for r in back], key=repr) == want
    first = replay.where(F.col("source") == "weather_landed").first()["value"]
    assert list(json.loads(first).keys())[:2] == ["timestamp", "deviceId"]


def test_latency_percentiles_rank_error(spark, odd):
    got = {r["deviceId"]: r for r in hub_reports.latency_percentiles(spark, odd).collect()}
    lat = duck(odd).execute(
        "WITH " + hub_reports._LATENCY_CTE + " SELECT deviceId, latency_ms FROM latency WHERE latency_ms IS NOT NULL"
    ).fetchall()
    by_dev = {}
    for dev, v in lat:
        by_dev.setdefault(dev, []).append(v)
    assert set(got) == set(by_dev)
    for dev, values in by_dev.items():
        values.sort()
        n = len(values)
        assert got[dev]["messages"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = got[dev][col]
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (dev, col)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (dev, col)


def test_approx_distinct_within_bound(spark, odd):
    got = {r["hub_date"]: r for r in hub_reports.approx_distinct_devices_daily(spark, odd).collect()}
    want = duck(odd).execute(
        "SELECT CAST(timestamp AS DATE), count(*), count(DISTINCT key) FROM hub_records GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for day, records, devices in want:
        assert got[day]["records"] == records
        assert abs(got[day]["devices"] - devices) <= 0.05 * devices


def test_running_max_matches_brute_force(spark):
    rnd = random.Random(7)
    order = list(range(3000))
    rnd.shuffle(order)
    rows = [(o, rnd.choice([None, rnd.randint(0, 1000)])) for o in order]
    df = spark.createDataFrame(rows, "o int, v int")
    got = {r["o"]: r["max_before"] for r in running_max_before(df, "v", ["o"], slices=7).collect()}
    best, want = None, {}
    for o, v in sorted(rows):
        want[o] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


def test_watermark_lateness_small(spark):
    t0 = dt.datetime(2026, 3, 1)
    minute = dt.timedelta(minutes=1)
    rows = [
        (t0 + 0 * minute, 0, 1, t0 + 0 * minute),
        (t0 + 1 * minute, 0, 2, t0 + 30 * minute),
        (t0 + 2 * minute, 0, 3, t0 + 25 * minute),
        (t0 + 3 * minute, 0, 4, t0 + 10 * minute),
        (t0 + 4 * minute, 0, 5, None),
        (t0 + 5 * minute, 0, 6, t0 + 19 * minute),
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, device_time timestamp")
    late = watermark_lateness(df, "device_time", ("timestamp", "partition", "offset"), "10 minutes", slices=3)
    got = sorted((r["offset"], r["watermark"], r["behind_ms"]) for r in late.collect())
    assert got == [(4, t0 + 20 * minute, 600000), (6, t0 + 20 * minute, 60000)]


def test_outage_gaps_across_buckets(spark):
    t0 = dt.datetime(2026, 3, 1)
    h = dt.timedelta(hours=1)
    times = [t0, t0 + 0.5 * h, t0 + 2 * h, t0 + 2 * h, t0 + 5 * h + dt.timedelta(seconds=1), t0 + 6 * h]
    rows = [("a", t) for t in times] + [("b", t0), (None, t0), ("a", None), ("b", t0 + h)]
    df = spark.createDataFrame(rows, "deviceId string, timestamp timestamp")
    got = sorted(tuple(r) for r in outage_gaps(df, threshold_seconds=3600, bucket_seconds=1800).collect())
    assert got == [
        ("a", t0 + 0.5 * h, t0 + 2 * h, 5400),
        ("a", t0 + 2 * h, t0 + 5 * h + dt.timedelta(seconds=1), 10801),
    ]


def _files_per_date(path):
    counts = {}
    for f in glob.glob(os.path.join(path, "date=*", "*.parquet")):
        d = os.path.basename(os.path.dirname(f))
        counts[d] = counts.get(d, 0) + 1
    return counts


def test_write_by_date_file_bound(spark, odd):
    src = read_table(spark, odd, "weather_landed")
    per_date = {("date=" + (str(r["date"]) if r["date"] else "__HIVE_DEFAULT_PARTITION__")): r["count"]
                for r in src.groupBy("date").count().collect()}
    path = f"{run_folder(spark, 'layout-test')}/w"
    write_by_date(src, path, "date", max_records=37, mode="overwrite")
    files = _files_per_date(path)
    assert set(files) == set(per_date)
    for d, n in per_date.items():
        assert files[d] <= math.ceil(n / 37), d
    back = spark.read.schema(WEATHER_SCHEMA).parquet(path).select(*WEATHER_SCHEMA.fieldNames())
    assert back.exceptAll(src.select(*WEATHER_SCHEMA.fieldNames())).count() == 0
    assert src.select(*WEATHER_SCHEMA.fieldNames()).exceptAll(back.select(*WEATHER_SCHEMA.fieldNames())).count() == 0


def test_compaction_replaces_only_selected_dates(spark, odd):
    src = read_table(spark, odd, "turbine_landed")
    path = f"{run_folder(spark, 'compact-test')}/t"
    compact_table(src, path, max_records=50)
    before = _files_per_date(path)
    picked = [dt.date(2026, 3, 10), None]
    compact_table(src, path, dates=picked, max_records=1000)
    after = _files_per_date(path)
    assert after["date=2026-03-10"] == 1 and after["date=__HIVE_DEFAULT_PARTITION__"] == 1
    untouched = {k for k in before if k not in ("date=2026-03-10", "date=__HIVE_DEFAULT_PARTITION__")}
    assert all(after[k] == before[k] for k in untouched)
    back = spark.read.schema(TURBINE_SCHEMA).parquet(path).select(*TURBINE_SCHEMA.fieldNames())
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_anomaly_model_flags_held_out_spikes(spark, odd):
    turbine = read_table(spark, odd, "turbine_landed").where(F.col("rpm").isNotNull())
    train = long_signals(turbine.where(F.col("date") < "2026-03-20"), "turbine_v1", ["rpm", "angle"])
    model = fit_signal_model(train)
    held = turbine.where(F.col("date") >= "2026-03-20").where(F.col("deviceId").isNotNull())
    # Made-up spikes: copies of held-out readings with an impossible rotor speed.
    spikes = held.limit(40).withColumn("rpm", F.lit(5000.0)).withColumn("angle", F.lit(None).cast("double"))
    normal = long_signals(held, "turbine_v1", ["rpm"])
    bad = long_signals(spikes, "turbine_v1", ["rpm"])
    scored_bad = score_signals(bad, model).collect()
    scored_normal = score_signals(normal, model)
    assert all(r["is_anomaly"] for r in scored_bad)
    false_rate = scored_normal.where("is_anomaly").count() / max(scored_normal.count(), 1)
    assert false_rate < 0.02


def test_anomaly_job_scores_only_newer_readings(spark, odd):
    scored = bronze_reports.signal_anomaly_model(spark, odd, train_until="2026-03-20")
    assert scored.where("to_date(timestamp) <= '2026-03-19'").count() < scored.count() / 10
    assert scored.where("device_weight < 0 or device_weight >= 1 or score is null").count() == 0
    assert 0 < bronze_reports.signal_anomaly_model(spark, odd).count() < read_table(spark, odd, "weather_landed").count() * 3


def test_date_partitions_hold_few_files(spark, data_root):
    import glob

    root = run_folder(spark, "files-test")
    folder = f"{data_root}/sf0.01"
    rows = bronze_reports.dedup_turbine_readings(spark, folder, path=root)
    dates = rows.select("date").distinct().count()
    assert len(glob.glob(f"{root.removeprefix('file:')}/*/*.parquet")) <= dates + 4


def test_strict_routing_tables_cover_every_record(spark, odd):
    from anemo.operators.devices import load_device_types
    from anemo.plans import ingest_jobs
    from anemo.streaming.routing import routed_table

    root = run_folder(spark, "routing-test")
    decision = ingest_jobs.strict_routing_with_rejects(spark, odd, root=root)
    types = load_device_types(read_table(spark, odd, "device_types"))
    location = f"{root}/routed"
    parts = {t.target_table: routed_table(spark, location, t) for t in types}
    rejects = routed_table(spark, location, None)
    total = read_table(spark, odd, "hub_records").count()
    assert decision.count() == total
    assert sum(p.count() for p in parts.values()) + rejects.count() == total
    assert parts["turbine_raw"].columns == ["date", "timestamp", "deviceId", "rpm", "angle"]
    assert parts["weather_raw"].columns == ["date", "deviceId", "timestamp", "temperature", "humidity", "windspeed",
                                            "winddirection"]
    assert rejects.columns == ["partition", "offset", "timestamp", "value"]
    by_table = {r["target_table"]: r["count"] for r in decision.groupBy("target_table").count().collect()}
    assert by_table["rejects"] == rejects.count()


def test_key_value_stream_numeric(spark, odd):
    from anemo.plans import ingest_jobs

    got = ingest_jobs.key_value_signal_stream(spark, odd).collect()
    want = duck(odd).execute(ingest_jobs.KEY_VALUE_ROWS_SQL).fetchall()

    def canon(dtype, dev, ts, k, v):
        if k != "winddirection":
            v = float(v)
        if isinstance(ts, dt.datetime) and ts.tzinfo is not None:
            ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (dtype, dev or "", str(ts), k, repr(v))

    assert len(got) == len(want)
    assert sorted(canon(*r) for r in got) == sorted(canon(*r) for r in want)


def test_idle_periods_stitch_across_buckets(spark):
    from anemo.operators.gaps import idle_periods

    rnd = random.Random(11)
    t0 = dt.datetime(2026, 3, 1)
    rows, clock = [], {}
    for _ in range(3000):
        dev = rnd.choice(["a", "b", "c", None])
        clock[dev] = clock.get(dev, 0) + rnd.choice([1, 2, 5, 30, 200])
        rpm = rnd.choice([0.0, 0.0, 0.0, 3.5, None])
        rows.append((dev, t0 + dt.timedelta(seconds=clock[dev]), rpm))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    df = spark.createDataFrame(rows, "deviceId string, timestamp timestamp, rpm double")
    got = sorted(tuple(r) for r in idle_periods(df, bucket_seconds=60).collect())

    want = []
    for dev in ("a", "b", "c"):
        pts = {}
        for d, ts, rpm in rows:
            if d == dev and rpm is not None:
                pts.setdefault(ts, []).append(rpm)
        run = None
        for ts in sorted(pts):
            idle = all(v == 0 for v in pts[ts])
            if idle:
                run = [ts, ts, 1] if run is None else [run[0], ts, run[2] + 1]
            elif run is not None:
                want.append((dev, run[0], run[1], run[2]))
                run = None
        if run is not None:
            want.append((dev, run[0], run[1], run[2]))
    assert got == sorted(want)


def test_write_by_date_from_a_shuffled_input(spark, odd):
    src = read_table(spark, odd, "weather_landed")
    shuffled = src.repartition(5)
    path = f"{run_folder(spark, 'layout-shuffled')}/w"
    write_by_date(shuffled, path, "date", max_records=23, mode="overwrite", stable_input=False)
    back = spark.read.schema(WEATHER_SCHEMA).parquet(path).select(*WEATHER_SCHEMA.fieldNames())
    cols = WEATHER_SCHEMA.fieldNames()
    assert back.exceptAll(src.select(*cols)).count() == 0 and src.select(*cols).exceptAll(back).count() == 0
    per_date = {("date=" + (str(r["date"]) if r["date"] else "__HIVE_DEFAULT_PARTITION__")): r["count"]
                for r in src.groupBy("date").count().collect()}
    files = _files_per_date(path)
    assert all(files[d] <= math.ceil(n / 23) for d, n in per_date.items())


def test_payload_classes_on_made_up_payloads(spark):
    from anemo.operators.quality import classify_payloads

    # Made-up payloads, one per class; a repeated key is still a JSON object.
    rows = [
        (None, "null"), ("", "empty"), ('[{"deviceId":"a"}]', "array"), ("oops", "malformed"), ("42", "malformed"),
        ('{"timestamp":"2026-03-01 00:00:00","devi', "malformed"),
        ('{"deviceid":"a","timestamp":"2026-03-01 00:00:00"}', "no_device"),
        ('{"deviceId":7,"timestamp":"2026-03-01 00:00:00"}', "no_device"),
        ('{"deviceId":"a"}', "no_time"), ('{"deviceId":"a","timestamp":"yesterday"}', "no_time"),
        ('{"deviceId":"a","timestamp":"2026-03-01T00:00:00.5Z","rpm":"5"}', "type_error"),
        ('{"deviceId":"a","timestamp":"2026-03-01 00:00:00","rpm":null,"angle":3}', "ok"),
        ('{"deviceId":"a","deviceId":"b","timestamp":"2026-03-01 00:00:00"}', "ok"),
    ]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "offset long, v string").select(
        F.lit(0).alias("partition"), "offset", F.lit(None).cast("timestamp").alias("timestamp"),
        F.col("v").cast("binary").alias("value"),
    )
    got = [r["class"] for r in classify_payloads(df).orderBy("offset").collect()]
    assert got == [r[1] for r in rows]
