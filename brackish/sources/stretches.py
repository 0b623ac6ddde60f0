"""Executor-side logic for `text_files`: assemble each chunk of lines into records."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_KEY = ["file_path", "split", "stretch"]

# For each initial quote state: whether the chunk ends inside quotes, and how many records it starts.
_CHUNK_SUMMARY_TYPE = pa.struct(
    {
        "from_outside": pa.bool_(),
        "from_inside": pa.bool_(),
        "size_outside": pa.int64(),
        "size_inside": pa.int64(),
    }
)
FRAGMENT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "split": pa.int64(),
        "stretch": pa.int64(),
        "piece": pa.int32(),
        "text": pa.string(),
        "place": pa.int32(),
        "leading": pa.bool_(),
        "partial": pa.bool_(),
        "doubtful": pa.bool_(),
        "summary": _CHUNK_SUMMARY_TYPE,
    }
)


def cut_lines(
    batches: Iterator[pa.RecordBatch], crlf: bool, stretch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Parse a partition's lines into fragments, speculating that each chunk starts outside quotes."""
    for chunk_index, lines in enumerate(_iter_chunks(batches, stretch_bytes)):
        chunk = lines.append_column("stretch", pa.repeat(chunk_index, len(lines)))
        yield from split_chunk(chunk, crlf).to_batches()


def split_chunk(
    lines: pa.Table, crlf: bool, starts_inside: bool = False, size: int | None = None
) -> pa.Table:
    """Group lines into fragments: records, empty lines and `partial` records at chunk boundaries.

    `place` is a fragment's offset from the last record that starts in the chunk, or null for an
    empty line. Once both initial quote states end a record on the same line, they produce identical
    fragments and offsets from there on. Only fragments up to that point are marked `doubtful`. When
    re-parsing just those lines, pass the number of records that start in the full chunk as `size`.
    """
    opens_quote, stays_quoted = (
        lines[name].to_numpy() for name in ("from_outside", "from_inside")
    )
    is_non_empty = ~pc.is_in(
        lines["value"], pa.array(["", "\r"] if crlf else [""])
    ).to_numpy()
    quote_states = [
        _ends_inside_quotes(opens_quote, stays_quoted, initial)
        for initial in (False, True)
    ]
    starts_record = [
        is_non_empty & ~np.append(initial, mask[:-1])
        for initial, mask in zip((False, True), quote_states)
    ]
    summary = (
        *(bool(mask[-1]) for mask in quote_states),
        *(int(mask.sum()) for mask in starts_record),
    )

    in_quotes = quote_states[starts_inside]
    alt_in_quotes = quote_states[not starts_inside]
    starts_record = starts_record[starts_inside]
    fragment_starts = np.flatnonzero(np.append(True, ~in_quotes[:-1]))
    offsets = np.append(fragment_starts, len(lines))
    is_partial = in_quotes[offsets[1:] - 1]
    is_partial[0] |= starts_inside
    record_numbers = np.cumsum(starts_record[fragment_starts])
    fragment_lines = pa.ListArray.from_arrays(offsets, lines["value"].combine_chunks())
    columns = [
        *(lines[name][: len(fragment_starts)] for name in CHUNK_KEY),
        np.arange(len(fragment_starts)),
        pc.binary_join(fragment_lines, "\n"),
        pa.array(
            record_numbers - (size or record_numbers[-1]),
            mask=~(starts_record[fragment_starts] | is_partial),
        ),
        record_numbers == 1,
        is_partial,
        np.append(True, alt_in_quotes[fragment_starts[1:] - 1]),
        pa.concat_arrays(
            [
                pa.array([summary], _CHUNK_SUMMARY_TYPE),
                pa.nulls(len(fragment_starts) - 1, _CHUNK_SUMMARY_TYPE),
            ]
        ),
    ]
    return pa.table(columns, FRAGMENT_SCHEMA.names).cast(FRAGMENT_SCHEMA)


def _ends_inside_quotes(
    opens_quote: np.ndarray, stays_quoted: np.ndarray, initial_state: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves, toggles or resets the state."""
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_reset = np.maximum.accumulate(
        (opens_quote == stays_quoted) * np.arange(1, len(opens_quote) + 1)
    )
    return (
        np.append(initial_state, opens_quote ^ toggle_parity)[last_reset]
        ^ toggle_parity
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], stretch_bytes: int
) -> Iterator[pa.Table]:
    """Yield chunks of about `stretch_bytes`, each holding consecutive lines from one file split."""
    buffer = []
    buffer_split_key = None
    buffer_bytes = 0
    for batch in filter(len, batches):
        key_changes = (
            pc.not_equal(batch[name][1:], batch[name][:-1]) for name in CHUNK_KEY[:2]
        )
        boundaries = (
            np.flatnonzero(pc.or_(*key_changes).to_numpy(zero_copy_only=False)) + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            split_key = [batch[name][start] for name in CHUNK_KEY[:2]]
            if buffer and (
                split_key != buffer_split_key or buffer_bytes >= stretch_bytes
            ):
                yield pa.Table.from_batches(buffer)
                buffer, buffer_bytes = [], 0
            buffer.append(batch[start:end])
            buffer_split_key = split_key
            buffer_bytes = buffer_bytes + buffer[-1].nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)
