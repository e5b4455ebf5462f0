"""Column expressions: payload decoding, header lookup, JSON shape, time."""
from anemo.functions.payload import decode_payload, parse_reading, partition_date
from anemo.functions.times import epoch_millis, latency_ms

__all__ = [
    "decode_payload",
    "epoch_millis",
    "latency_ms",
    "parse_reading",
    "partition_date",
]
