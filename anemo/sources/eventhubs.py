"""Read a hub through its Event Hubs interface and normalise the envelope.

The Event Hubs connector names the payload ``body`` and the enqueue time
``enqueuedTime``; normalising to ``value`` and ``timestamp`` lets everything
downstream ignore which interface delivered a message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def eventhubs_options(
    connection_string: str, consumer_group: str | None = None, starting_position: str | None = None,
    extra: dict[str, str] | None = None, hub: str | None = None, encrypt: Callable[[str], str] | None = None,
) -> dict[str, str]:
    """Connector options; the connection string comes from the caller.

    ``hub`` names the hub if the connection string is that of a namespace.
    Connector versions that expect the connection string encrypted bring the
    function for it; pass it as ``encrypt``.
    """
    named = any(part.startswith("EntityPath=") for part in connection_string.split(";"))
    if hub and named:
        raise ValueError("the connection string already names a hub")
    full = f"{connection_string.rstrip(';')};EntityPath={hub}" if hub else connection_string
    opts = {"eventhubs.connectionString": encrypt(full) if encrypt else full}
    if consumer_group:
        opts["eventhubs.consumerGroup"] = consumer_group
    if starting_position:
        opts["eventhubs.startingPosition"] = starting_position
    opts.update(extra or {})
    return opts


def eventhubs_source(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream envelopes with a binary ``body`` (needs the Event Hubs connector)."""
    return spark.readStream.format("eventhubs").options(**options).load()


def normalise_eventhubs(df: DataFrame) -> DataFrame:
    """Event Hubs envelopes in the common form, payload in ``value``.

    The connector's property maps become key-value lists.  Nothing is parsed,
    dropped or deduplicated.
    """
    pairs = lambda c: F.map_entries(c).alias(c) if isinstance(df.schema[c].dataType, MapType) else F.col(c)
    return df.select(
        F.col("body").alias("value"),
        F.col("enqueuedTime").alias("timestamp"),
        "partition",
        "sequenceNumber",
        pairs("properties"),
        pairs("systemProperties"),
    )
