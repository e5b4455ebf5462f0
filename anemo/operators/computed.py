"""Columns computed once per row.

Catalyst pushes a filter on a computed column down to the scan by inlining
the column's expression into the filter.  For an expensive expression (a
JSON parse) that means evaluating it twice, and evaluating the filter's copy
before any repartition that spreads the work.  Producing the value from a
generator over a one-element array keeps it in one place: filters on it stay
above it, and it is evaluated exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` holding ``expr``, evaluated once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
