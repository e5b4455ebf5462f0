"""Run a stream over what is available now and keep its result as a table.

This stands in for an interactive live view: the query processes all input
available at start, stops, and its result is read back as an ordinary
DataFrame.  Complete-mode results are rewritten whole on every trigger, so a
replayed trigger simply rewrites them; append-mode results go through the
exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.session import run_folder
from anemo.streaming.sinks import await_queries


def stream_snapshot(
    df: DataFrame,
    mode: str = "complete",
    folder: str | None = None,
    order_by: Sequence[str] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Process all available input, stop, and return the query's result.

    Each run uses a fresh result and checkpoint folder unless one is given.
    Rows come back ordered by ``order_by`` (ascending, nulls first) and are
    limited only when ``max_rows`` is passed.
    """
    spark = df.sparkSession
    root = folder or run_folder(spark, "snapshot")
    result_path = f"{root}/result"
    checkpoint = f"{root}/checkpoint"
    if mode == "append":
        query = (
            df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(result_path)
        )
    else:

        def rewrite(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(result_path)

        query = (
            df.writeStream.outputMode(mode).foreachBatch(rewrite).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start()
        )
    await_queries([query])
    try:
        out = spark.read.schema(df.schema).parquet(result_path)
    except AnalysisException as error:
        # Without any input no batch ran, and nothing was written.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        out = spark.createDataFrame([], df.schema)
    if order_by:
        out = out.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    if max_rows is not None:
        out = out.limit(max_rows)
    return out
