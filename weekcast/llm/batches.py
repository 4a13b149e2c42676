"""Small helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_bytes(name: str = "text") -> Column:
    """The column's UTF-8 bytes, with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)


def by_size(batches: Iterable[pa.RecordBatch], column: str,
            max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` in each piece.

    A single longer value makes a piece of its own; no row is lost.
    """
    for batch in batches:
        start = size = 0
        for row, value in enumerate(batch.column(column)):
            length = len(value.as_buffer()) if value.is_valid else 0
            if row > start and size + length > max_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if batch.num_rows > start:
            yield batch.slice(start)
