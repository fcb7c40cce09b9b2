"""Arrow helpers of tasks: lists in one row, and texts in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def list_column(values: pa.Array | np.ndarray) -> pa.Array:
    """One row that holds all ``values`` as a list."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def text_parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list]]:
    """``doc_id`` and ``text`` of all rows, in parts that end once their texts reach ``size``."""
    for batch in batches:
        start, held, texts = 0, 0, []
        for at, text in enumerate(batch.column("text")):
            texts.append(text.as_py())
            held += len(texts[-1] or "")
            if held >= size or at == len(batch) - 1:
                yield batch.column("doc_id")[start : at + 1], texts
                start, held, texts = at + 1, 0, []
