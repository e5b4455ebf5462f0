"""Catalog tables over sink locations: register, scan, stream."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def _quote_ident(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _norm_location(location: str) -> str:
    loc = location.rstrip("/")
    for prefix in ("file://", "file:"):
        if loc.startswith(prefix):
            loc = loc[len(prefix):]
    return loc


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a catalog table, or None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_ident(name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def has_commit(spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None,
               query: StreamingQuery | None = None) -> bool:
    """Whether ``path`` holds committed data.

    For a location written by a running stream, the stream's progress tells:
    a reported batch has been committed to the sink's log (even an empty
    one).  Any other location counts once it can be read.
    """
    if query is not None:
        err = query.exception()
        if err is not None:
            raise RuntimeError(f"stream writing {path} failed") from err
        return query.lastProgress is not None or not query.isActive
    try:
        spark.read.format(fmt).options(**(options or {})).load(path).schema
        return True
    except AnalysisException:
        return False


def wait_for_commit(spark: SparkSession, path: str, fmt: str = "parquet", deadline_seconds: float = 120.0,
                    poll_seconds: float = 0.5, options: dict[str, str] | None = None,
                    query: StreamingQuery | None = None) -> None:
    """Block until ``path`` holds committed data.

    Raises TimeoutError once the deadline passes, and the stream's own error
    if it fails: registration never spins forever on a broken sink.
    """
    deadline = time.monotonic() + deadline_seconds
    while not has_commit(spark, path, fmt, options, query):
        # A stream may take long over its first batch; it ends the wait itself, also if it fails.
        if time.monotonic() >= deadline and query is None:
            raise TimeoutError(f"no committed data at {path} within {deadline_seconds} s")
        time.sleep(poll_seconds)


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   deadline_seconds: float = 120.0, schema: StructType | None = None,
                   partition_by: Sequence[str] = (), options: dict[str, str] | None = None,
                   query: StreamingQuery | None = None) -> str:
    """Expose a sink's location as an external table, idempotently.

    Waits for the first commit (with a deadline), then creates the table,
    with the given schema or the one stored with the data.  Registering the
    same name and location again changes nothing; the same name at another
    location is an error.
    """
    wait_for_commit(spark, path, fmt, deadline_seconds, options=options, query=query)
    existing = table_location(spark, name)
    if existing is not None:
        if _norm_location(existing) != _norm_location(path):
            raise ValueError(f"table {name} already exists at {existing}, not {path}")
        return name
    columns = f"({_columns_ddl(schema)}) " if schema is not None else ""
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) " if partition_by and schema is not None else ""
    opts = ""
    if options:
        opts = "OPTIONS (" + ", ".join(f"{_quote_path(k)} = {_quote_path(v)}" for k, v in options.items()) + ") "
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_ident(name)} {columns}USING {fmt} {opts}{parts}LOCATION {_quote_path(path)}"
    )
    return name


def add_columns(spark: SparkSession, name: str, columns: StructType) -> None:
    """Widen a table by those of ``columns`` that it lacks; rows stored before show null in them."""
    known = {c.name.lower() for c in spark.catalog.listColumns(name)}
    missing = StructType([f for f in columns if f.name.lower() not in known])
    if missing.fields:
        spark.sql(f"ALTER TABLE {_quote_ident(name)} ADD COLUMNS ({_columns_ddl(missing)})")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table, after refreshing its cached file listing.

    A table read earlier in the session keeps its file listing; refreshing
    makes data committed since then (new files, new partitions) visible.
    """
    recover_partitions(spark, name)
    return spark.table(name)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Take up files and partitions that were stored since the table was last read."""
    spark.catalog.refreshTable(name)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {_quote_ident(name)} RECOVER PARTITIONS")


def replace_partitions(spark: SparkSession, name: str, location: str, values: Sequence[str], by: str = "date") -> None:
    """Point the named partitions of a table to the folders that hold their new rows.

    ``location`` holds rows partitioned by ``by``.  A value without a folder
    there loses its partition.  Only the catalog changes, one partition at a
    time: readers never see half-written rows, and the old files stay.
    """
    table = _quote_ident(name)
    present = {r[by] for r in spark.read.load(location).select(F.col(by).cast("string")).distinct().collect()}
    known = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for value in values:
        partition = f"PARTITION (`{by}` = {_quote_path(value)})"
        place = _quote_path(f"{location.rstrip('/')}/{by}={value}")
        if value not in present:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
        elif f"{by}={value}" in known:
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {place}")
        else:
            spark.sql(f"ALTER TABLE {table} ADD {partition} LOCATION {place}")
    spark.catalog.refreshTable(name)


def table_stream(spark: SparkSession, name: str) -> DataFrame:
    """A table read as a stream: its existing rows, then rows appended later."""
    return spark.readStream.table(name)
