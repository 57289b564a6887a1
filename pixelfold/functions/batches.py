"""Arrow batches in slices of limited size.

Spark limits a batch by its number of rows, so its bytes depend on the data. Functions that turn rows into something larger
go through a batch slice by slice, and a task's memory doesn't grow with the rows that it is given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of a column that are handled at a time.
PORTION_BYTES = 8 << 20


def portions(batch: pa.RecordBatch, column: str = "text", most: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of ``column``, or list elements if it holds lists; a longer value is a
    slice of its own."""
    length = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop
