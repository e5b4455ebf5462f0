"""anemo: device-telemetry ingest and analytics on Apache Spark.

The package reads hub messages (Kafka or Event Hubs envelopes), decodes and
parses their JSON payloads, routes readings into date-partitioned bronze
tables, and answers operational questions about the fleet (counts, windows,
latency, duplicates, payload quality) with the DataFrame, SQL and Structured
Streaming APIs.

Layout:
    functions/  Column expressions (payload decoding, headers, JSON shape).
    operators/  DataFrame transforms that work on batches and streams alike.
    sources/    Broker sources, file stand-ins and catalog tables.
    streaming/  Sinks, the bronze ingest and stream snapshots.
    plans/      Named jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
