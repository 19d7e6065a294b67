"""Minimizers: each byte window's anchor is its substring with the smallest hash (Roberts et al., 2004).

Identical windows have the same anchor regardless of position, and adjacent windows usually share an anchor.
"""

from typing import NamedTuple

import numpy as np

from tapewatch.llm.ragged import find_group_starts

# Periodic text repeats the same anchor indefinitely, so runs are split at roughly this many windows.
MAX_RUN_WINDOWS = 256
# Number of windows hashed per chunk, sized so the arrays fit in the CPU cache.
_CHUNK_SIZE = 2**15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a text that share an anchor, with the anchor's occurrence count per run."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> AnchorRuns:
    """Group all windows of the concatenated texts into anchor runs. Each text must be at least one window long."""
    change_points, hashes = _find_anchor_changes(data, window_size, anchor_size)
    boundaries = np.sort(np.concatenate([change_points, offsets[:-1]]))
    text_ids = offsets.searchsorted(boundaries, side="right") - 1
    lengths = (
        np.minimum(
            np.append(boundaries[1:], len(data)),
            offsets[text_ids + 1] - window_size + 1,
        )
        - boundaries
    )
    boundaries = boundaries[lengths > 0]
    text_ids = text_ids[lengths > 0]
    lengths = lengths[lengths > 0]
    starts = boundaries - offsets[text_ids]
    anchors = hashes[change_points.searchsorted(boundaries, side="right") - 1].view(
        np.int64
    )
    first_idx = find_group_starts(text_ids, anchors)
    offset_in_run = starts - np.repeat(
        starts[first_idx], np.diff(first_idx, append=len(starts))
    )
    first_idx = find_group_starts(text_ids, anchors, offset_in_run // MAX_RUN_WINDOWS)
    occurrences = np.diff(first_idx, append=len(starts))
    return AnchorRuns(
        text_ids[first_idx],
        starts[first_idx],
        np.add.reduceat(lengths, first_idx),
        anchors[first_idx],
        occurrences,
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor position changes, and the hashes of the new anchors."""
    position_mask = np.uint64(2 ** (_CHUNK_SIZE + window_size).bit_length() - 1)
    change_points, anchors, last_position = [], [], -1
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_SIZE):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1], anchor_size
        )
        rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, window_size - anchor_size + 1):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        positions = (rolling_min & position_mask).view(np.int64)
        changed_idx = np.flatnonzero(
            np.diff(positions, prepend=last_position - chunk_start)
        )
        change_points.append(chunk_start + changed_idx)
        anchors.append(hashes[positions[changed_idx]])
        last_position = chunk_start + positions[-1]
    return np.concatenate(change_points), np.concatenate(anchors)


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    word_size = min(size, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = np.ndarray(len(data) - word_size + 1, "<u8", padded, strides=(1,)) << 8 * (
        8 - word_size
    )
    for step in _doubling_steps(word_size, size):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> 29) + hashes[step:]
    return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER


def _doubling_steps(size: int, target_size: int) -> list[int]:
    """Return the offsets for merging ranges pairwise until they grow from ``size`` to ``target_size``."""
    step = min(size, target_size - size)
    return [step, *_doubling_steps(size + step, target_size)] if step else []
