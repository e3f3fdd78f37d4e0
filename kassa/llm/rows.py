"""Streaming rows through a partition in Python, in record batches of a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

BATCH_ROWS = 1000
BATCH_CHARS = 1 << 20


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each row of a partition, in order."""
    for batch in batches:
        yield from batch.to_pylist()


def batches_of(rows: Iterator[dict], schema: pa.Schema, chars: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of a thousand rows, or fewer once their ``text`` reaches ``chars`` characters."""
    waiting, held = [], 0
    for row in rows:
        waiting.append(row)
        held += len(row.get("text") or "")
        if held >= chars or len(waiting) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, held = [], 0
    yield pa.RecordBatch.from_pylist(waiting, schema)
