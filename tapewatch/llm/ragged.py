"""Helpers for processing variable-length Arrow columns as flat NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column, which must not contain nulls."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8), lengths_to_offsets(
        pc.binary_length(column).to_numpy()
    )


def slices_by_size(texts: pa.Array, size: int) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes each, so that memory usage does not grow with the batch size."""
    starts = find_group_starts(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1] // size
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches. Groups must be of bounded size."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_start = find_group_starts(rows[key].to_numpy())[-1]
        if last_start:
            yield rows[:last_start]
        buffered = [rows[last_start:]]
    yield from buffered
