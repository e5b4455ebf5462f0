"""Tables stored as Parquet files, read as batches or as streams.

A file stream stands in for a broker where none is reachable: each new file
in the folder is new input, exactly once, tracked by the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any store that Spark reads is a folder."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(at).isDirectory()


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, dict[str, str]]:
    """Where a file stream finds one table, and the options that pick its files.

    A table stored as a folder of part files is streamed from there.  A
    stream cannot start from a lone file, which is picked out of its folder.
    """
    path = table_path(folder, name)
    return (path, {}) if is_folder(spark, path) else (folder.rstrip("/"), {"pathGlobFilter": f"{name}.parquet"})


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of one table in ``folder``.

    The schema is declared (or taken from the stored files' footers), never
    inferred from the data.
    """
    location, options = stream_location(spark, folder, name)
    reader = spark.readStream.schema(schema or read_table(spark, folder, name).schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def folder_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder.rstrip("/"))


def date_range_scan(spark: SparkSession, location: str, first, last, schema: StructType | None = None,
                    fmt: str = "parquet", by: str = "date") -> DataFrame:
    """Rows of a date-partitioned location whose date lies in [first, last].

    The filter is on the partition column, so only the directories of the
    requested dates are listed and read; null dates are excluded.
    """
    from pyspark.sql import functions as F

    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(location)
    return df.where(F.col(by).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
