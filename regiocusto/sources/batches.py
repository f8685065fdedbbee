"""Arrow batches for the page and workbook parsers: one input at a time, output in small pieces."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

# Text that a task gathers before it hands rows back to Spark.
OUTPUT_CHARS = 4_000_000


def inputs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as tuples, each unpacked only when it is its turn."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def _size(value) -> int:
    if isinstance(value, str):
        return len(value)
    return sum(map(_size, value)) + 8 if isinstance(value, (list, tuple)) else 8


def outputs(rows: Iterable[tuple], schema: pa.Schema, most: int = OUTPUT_CHARS) -> Iterator[pa.RecordBatch]:
    """The rows as batches of about ``most`` characters; a longer row is a batch of its own."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += _size(row)
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
