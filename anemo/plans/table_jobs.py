"""Jobs that repair, reconcile and move the stored bronze tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anemo.operators.layout import write_by_date
from anemo.operators.readings import bronze_rows, bronze_table_rows, flatten_reading, turbine_readings
from anemo.operators.reconciliation import difference_summary, multiset_difference
from anemo.plans.common import table
from anemo.plans.oracle import parsed_cte
from anemo.schemas import BRONZE_COLUMNS, TURBINE_COLUMNS, TURBINE_SCHEMA, TURBINE_TABLE, WEATHER_SCHEMA, WEATHER_TABLE
from anemo.session import run_folder, run_suffix
from anemo.sources.tables import recover_partitions, register_table, replace_partitions, table_scan
from anemo.streaming.shared_tables import WRITER_COLUMNS, append_batch, shared_schema


def _days(first: str, last: str) -> list[str]:
    start, end = date.fromisoformat(first), date.fromisoformat(last)
    return [str(start + timedelta(days=n)) for n in range((end - start).days + 1)]


def bronze_backfill(spark: SparkSession, folder: str, first: str = "2026-03-10", last: str = "2026-03-12",
                    name: str | None = None) -> DataFrame:
    """The turbine table with the days ``first`` to ``last`` rebuilt from the hub capture.

    The repaired table is stored by date and registered as ``name``.  If it
    exists, only the days in the range are replaced; else the stored table's
    other days are laid out first.  New days are written to a folder of their
    own and then switched in, so readers see whole days and a failed run
    changes nothing.
    """
    in_range = F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    root = run_folder(spark, "backfill")
    name = name or f"turbine_repaired_{run_suffix()}"
    hub = table(spark, folder, "hub_records")
    if not spark.catalog.tableExists(name):
        others = table(spark, folder, "turbine_landed").where(F.col("date").isNull() | ~in_range)
        write_by_date(others, f"{root}/stored", mode="errorifexists")
        register_table(spark, name, f"{root}/stored", schema=TURBINE_SCHEMA, partition_by=("date",))
        recover_partitions(spark, name)
    rebuilt = turbine_readings(flatten_reading(hub)).where(in_range)
    rebuilt.hint("rebalance", F.col("date")).write.partitionBy("date").parquet(f"{root}/rebuilt")
    replace_partitions(spark, name, f"{root}/rebuilt", _days(first, last))
    return spark.table(name).select(*TURBINE_COLUMNS)


BRONZE_BACKFILL_SQL = f"""WITH {parsed_cte()}
SELECT date, timestamp, deviceId, rpm, angle FROM turbine_landed
WHERE date IS NULL OR date NOT BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'
UNION ALL
SELECT r_date, r_timestamp, r_deviceId, r_rpm, r_angle FROM parsed
WHERE r_temperature IS NULL AND r_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'"""


def ingest_reconciliation(spark: SparkSession, folder: str, differences: str | None = None) -> DataFrame:
    """Per bronze table and day: readings of the hub, stored ones, and how many are missing or surplus.

    The readings that differ are stored at ``differences`` with their number
    of copies, partitioned by table, to be repaired or looked into.
    """
    hub = bronze_rows(flatten_reading(table(spark, folder, "hub_records")))
    stored = bronze_table_rows(table(spark, folder, "turbine_landed"), table(spark, folder, "weather_landed"))
    location = differences or f"{run_folder(spark, 'reconciliation')}/differences"
    found = multiset_difference(hub.select(*BRONZE_COLUMNS), stored)
    found.write.partitionBy("table").parquet(location)
    read_back = spark.read.schema(found.schema).parquet(location)
    return difference_summary(read_back, stored, ["table", "date"])


_BRONZE_ROW = """CASE WHEN r_temperature IS NULL THEN r_rpm END AS rpm, CASE WHEN r_temperature IS NULL THEN r_angle END AS angle,
       r_temperature AS temperature, CASE WHEN r_temperature IS NOT NULL THEN r_humidity END AS humidity,
       CASE WHEN r_temperature IS NOT NULL THEN r_windspeed END AS windspeed,
       CASE WHEN r_temperature IS NOT NULL THEN r_winddirection END AS winddirection"""
INGEST_RECONCILIATION_SQL = f"""WITH {parsed_cte()},
readings AS (
  SELECT CASE WHEN r_temperature IS NULL THEN 'turbine_raw' ELSE 'weather_raw' END AS "table", r_date AS date,
         r_timestamp AS timestamp, r_deviceId AS deviceId, {_BRONZE_ROW}, 1 AS h, 0 AS s FROM parsed
  UNION ALL BY NAME
  SELECT 'turbine_raw' AS "table", *, 0 AS h, 1 AS s FROM turbine_landed
  UNION ALL BY NAME
  SELECT 'weather_raw' AS "table", *, 0 AS h, 1 AS s FROM weather_landed),
copies AS (SELECT "table", date, sum(h) AS h, sum(s) AS s FROM readings
           GROUP BY "table", date, timestamp, deviceId, rpm, angle, temperature, humidity, windspeed, winddirection)
SELECT "table", date, sum(h) AS hub_readings, sum(s) AS stored_readings, sum(greatest(h - s, 0)) AS missing,
       sum(greatest(s - h, 0)) AS surplus FROM copies GROUP BY 1, 2"""


def bronze_format_migration(spark: SparkSession, folder: str, fmt: str = "orc", root: str | None = None,
                            names: dict[str, str] | None = None) -> DataFrame:
    """Both bronze tables stored and registered in another format; returns their rows read back by name.

    The new tables are shared ones: the migrated rows are one writer's single
    batch, which a rerun with the same ``root`` replaces, and ingest streams
    append to them as further writers (``shared_sink``).  ``names`` gives the
    catalog name of turbine_raw and of weather_raw.
    """
    root = root or run_folder(spark, "migration")
    suffix = run_suffix()
    names = names or {t: f"{t}_{fmt}_{suffix}" for t in (TURBINE_TABLE, WEATHER_TABLE)}
    moved = {}
    for target, source, schema in ((TURBINE_TABLE, "turbine_landed", TURBINE_SCHEMA), (WEATHER_TABLE, "weather_landed", WEATHER_SCHEMA)):
        location = f"{root}/{target}"
        append_batch(table(spark, folder, source).select(*schema.fieldNames()), location, "migration", 0, fmt)
        register_table(spark, names[target], location, fmt, schema=shared_schema(schema), partition_by=("date", *WRITER_COLUMNS))
        moved[target] = table_scan(spark, names[target])
    return bronze_table_rows(moved[TURBINE_TABLE], moved[WEATHER_TABLE])


BRONZE_FORMAT_MIGRATION_SQL = """SELECT 'turbine_raw' AS "table", date, timestamp, deviceId, rpm, angle,
       NULL AS temperature, NULL AS humidity, NULL AS windspeed, NULL AS winddirection FROM turbine_landed
UNION ALL
SELECT 'weather_raw', date, timestamp, deviceId, NULL, NULL, temperature, humidity, windspeed, winddirection FROM weather_landed"""
