"""Arrow batches cut into slices of bounded text size, so that a Python worker holds few texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], text_column: int, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order; a slice ends with the row that fills ``slice_bytes`` of text, so a longer text ends one."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
        filled = np.cumsum(sizes, dtype=np.int64) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 2).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
