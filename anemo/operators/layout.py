"""File layout for partitioned writes: few large files per partition.

Every row gets a file number within its partition value so that a value with
n rows is written as ceil(n / max_records) files of at most max_records rows,
and each file is written by its own task.  Numbering needs no sort across
the cluster: rows are sorted by partition value inside each input partition,
a small table of (value, input partition) counts gives each chunk its start,
and the row's position inside its chunk comes from a monotonically
increasing id.  The input must be a deterministic scan, so that a recomputed
task numbers its rows the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plan_files(df: DataFrame, by: str = "date", max_records: int = 1_000_000) -> DataFrame:
    """Add ``_file``: the file number of each row within its ``by`` value."""
    if max_records < 1:
        raise ValueError("max_records must be at least 1")
    local = df.sortWithinPartitions(by).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    chunks = local.groupBy(F.col(by).alias("_by"), "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("_by").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = local.join(
        chunks.select("_by", F.col("_pid").alias("_cpid"), "_start", "_first"),
        F.col(by).eqNullSafe(F.col("_by")) & (F.col("_pid") == F.col("_cpid")),
    )
    index = F.col("_start") + (F.col("_mid") - F.col("_first"))
    return joined.withColumn("_file", F.floor(index / F.lit(max_records)).cast("long")).drop(
        "_by", "_cpid", "_pid", "_mid", "_start", "_first"
    )


def write_by_date(
    df: DataFrame, path: str, by: str = "date", max_records: int = 1_000_000, mode: str = "append",
    fmt: str = "parquet", dynamic_overwrite: bool = False, stable_input: bool = True,
) -> None:
    """Write ``df`` partitioned by ``by``, ceil(n / max_records) files per value.

    File numbering reads the input twice and relies on both reads seeing the
    same rows in the same input partitions, which holds for a file scan.
    Pass ``stable_input=False`` for any other input (a shuffle, a union of
    streams): it is then checkpointed first to the shared checkpoint folder.
    """
    if not stable_input:
        from anemo.session import checkpoint_root

        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    columns = df.columns
    planned = plan_files(df, by, max_records).repartition(F.col(by), F.col("_file")).select(*columns)
    writer = planned.write.format(fmt).mode(mode).partitionBy(by).option("maxRecordsPerFile", max_records)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def select_dates(df: DataFrame, dates=None, by: str = "date") -> DataFrame:
    """Rows whose ``by`` value is one of ``dates`` (None in the list selects nulls).

    ``dates=None`` selects every row, null dates included.
    """
    if dates is None:
        return df
    values = [d for d in dates if d is not None]
    cond = F.col(by).isin(*values) if values else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(by).isNull()
    return df.where(cond)


def compact_table(source: DataFrame, destination: str, dates=None, max_records: int = 1_000_000,
                  fmt: str = "parquet", by: str = "date", stable_input: bool = True) -> None:
    """Rewrite the selected dates of a table into few large files elsewhere.

    Readers of a stream sink trust its log and ignore files written beside
    it, so compaction always writes to a separate location.  Dynamic
    partition overwrite replaces only the selected dates on a rerun; the
    source is only read.
    """
    write_by_date(select_dates(source, dates, by), destination, by, max_records, mode="overwrite", fmt=fmt,
                  dynamic_overwrite=True, stable_input=stable_input)
