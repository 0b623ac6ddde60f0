"""Helpers for processing text columns with NumPy in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    ArrowUDFType,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
)

# Processing a block uses tens of bytes of memory per byte of text.
BLOCK_BYTES = 2**21


def sanitize_text(text_column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_column).cast("string")), lit(""))


def block_slices(texts: pa.Array) -> list[slice]:
    """Return slices of roughly `BLOCK_BYTES` each, without splitting any individual text."""
    block_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BLOCK_BYTES
    )
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return [*map(slice, starts, [*starts[1:], len(texts)])]


def map_text_blocks(
    func: Callable[[Iterator], Iterator[pa.Array]],
    return_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply `func` to each task's iterator of text blocks as an Arrow UDF.

    A block is an array of non-null texts, or a tuple of arrays if `extra_cols` are given.
    """

    def iter_blocks(batches: Iterator) -> Iterator:
        for batch in batches:
            for rows in block_slices(batch[0] if isinstance(batch, tuple) else batch):
                yield (
                    tuple(c[rows] for c in batch)
                    if isinstance(batch, tuple)
                    else batch[rows]
                )

    udf = arrow_udf(
        lambda batches: func(iter_blocks(batches)),
        return_type,
        ArrowUDFType.SCALAR_ITER,
    )
    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for every reference.
    return udf.asNondeterministic()(text, *extra_cols)
