"""Reading Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass batches on, and after each give back the memory that Arrow holds in reserve.

    A worker process serves task after task; without this it keeps what its
    largest batches once needed.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
