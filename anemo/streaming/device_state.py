"""The current state of every device, kept by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.functions.payload import parse_reading
from anemo.operators.batches import explode_batch
from anemo.operators.computed import with_computed
from anemo.schemas import READING_FIELDS

STATE_SIGNALS = [f for f in READING_FIELDS if f not in ("timestamp", "deviceId")]


def latest_state(hub: DataFrame) -> DataFrame:
    """Per device: when it last reported and the latest known value of each signal.

    ``hub`` holds Kafka envelopes, as a stream or a table; batched payloads
    are unpacked.  A signal keeps its latest non-null value.  Values with one
    reading time are ordered by the record that brought them, so the result
    does not depend on the order of arrival.  The state is one row per device,
    and readings combine before the shuffle, however many one device sends.
    """
    arrival = ("timestamp", "topic", "partition", "offset")
    elements = explode_batch(hub, keep=arrival).withColumnRenamed("timestamp", "hub_time")
    readings = with_computed(elements, "r", parse_reading("reading")).where(
        F.col("r.deviceId").isNotNull() & F.col("r.timestamp").isNotNull()
    )
    order = [F.col("r.timestamp").alias("at"), "hub_time", "topic", "partition", "offset", "position"]
    latest = [
        F.max(F.when(F.col(f"r.{s}").isNotNull(), F.struct(*order, F.col(f"r.{s}").alias("value")))).alias(s)
        for s in STATE_SIGNALS
    ]
    states = readings.groupBy(F.col("r.deviceId").alias("deviceId")).agg(F.max("r.timestamp").alias("last_seen"), *latest)
    return states.select("deviceId", "last_seen", *[F.col(f"{s}.value").alias(s) for s in STATE_SIGNALS])
