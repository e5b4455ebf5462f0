"""Shared plumbing for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anemo.session import use_utc
from anemo.sources.files import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, folder, name)
