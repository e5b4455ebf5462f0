"""Subscribe to a hub topic through its Kafka-compatible endpoint.

The hub speaks Kafka over SASL_SSL with the PLAIN mechanism on port 9093; the
user name is the literal ``$ConnectionString`` and the password the hub's
connection string.  Credentials always come from the caller.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
HUB_KAFKA_PORT = 9093


@dataclass(frozen=True)
class SaslPlainAuth:
    """SASL PLAIN credentials; the password is never shown in reprs."""

    username: str
    password: str = field(repr=False)
    protocol: str = "SASL_SSL"
    mechanism: str = "PLAIN"
    login_module: str = PLAIN_LOGIN_MODULE

    def jaas_config(self) -> str:
        user = self.username.replace('"', '\\"')
        secret = self.password.replace('"', '\\"')
        return f'{self.login_module} required username="{user}" password="{secret}";'

    def options(self) -> dict[str, str]:
        return {
            "kafka.security.protocol": self.protocol,
            "kafka.sasl.mechanism": self.mechanism,
            "kafka.sasl.jaas.config": self.jaas_config(),
        }


def hub_connection_auth(connection_string: str) -> SaslPlainAuth:
    """Credentials for a hub's Kafka endpoint from its connection string."""
    return SaslPlainAuth("$ConnectionString", connection_string)


def hub_bootstrap_servers(namespace_host: str, port: int = HUB_KAFKA_PORT) -> str:
    return f"{namespace_host}:{port}"


def kafka_options(
    servers: str,
    topic: str,
    auth: SaslPlainAuth | None = None,
    starting_offsets: str | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for one-topic subscription with headers included.

    No consumer group is set: each query tracks its own offsets in its
    checkpoint.  ``min_partitions`` splits large topic partitions across
    more tasks, so parsing is not limited to one task per topic partition.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "includeHeaders": "true"}
    if auth is not None:
        opts.update(auth.options())
    if starting_offsets:
        opts["startingOffsets"] = starting_offsets
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra or {})
    return opts


def kafka_source(spark: SparkSession, servers: str, topic: str, auth: SaslPlainAuth | None = None, **kwargs) -> DataFrame:
    """A streaming DataFrame of the topic's records in the Kafka envelope.

    Needs the Kafka connector on the classpath; the schema is the source's
    fixed one (key, value, topic, partition, offset, timestamp,
    timestampType, headers).
    """
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, auth, **kwargs)).load()
