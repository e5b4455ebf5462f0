"""Documents keep their own columns, whatever an operator calls its working columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keeping_columns(docs: DataFrame, needed: Sequence[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage that reads only the columns ``needed`` and returns documents with all they had.

    Every other column goes through the stage under a name of its own and
    gets its old name back afterwards.
    """
    names = {c: c if c in needed else f"own_column_{i}" for i, c in enumerate(docs.columns)}
    done = stage(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]))
    return done.select(*[F.col(n).alias(c) for c, n in names.items()])
