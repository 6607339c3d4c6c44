"""Rows in and out of Arrow batches, one at a time."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of ``batches`` as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 1_000) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of ``size``."""
    rows = iter(rows)
    while chunk := list(itertools.islice(rows, size)):
        columns = zip(zip(*chunk, strict=True), schema.types, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=schema)
