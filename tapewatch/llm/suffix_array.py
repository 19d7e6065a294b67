"""Suffix arrays by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003), on blocks of a few megabytes."""

import numpy as np

from tapewatch.llm.ragged import find_group_starts, lengths_to_offsets, concat_ranges


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. The order of the
    remaining L-type suffixes is induced from them. The data is treated as zero-padded past its end.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    run_starts = find_group_starts(data)
    run_is_s_type = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    is_s_type = np.repeat(run_is_s_type, np.diff(run_starts, append=len(data)))
    s_suffixes = _radix_sort_suffixes(
        _pack_uint64_words(data, depth), np.flatnonzero(is_s_type), depth
    )
    return _induced_sort(data, s_suffixes, is_s_type)


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at ``depth``; 0 for the first."""
    words = _pack_uint64_words(data, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    matching = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        difference = (
            words[suffixes[matching] + offset] ^ words[suffixes[matching - 1] + offset]
        )
        lcp[matching] += 8 - byte_limits.searchsorted(difference, side="right")
        matching = matching[difference == 0]
    return np.minimum(lcp, depth)


def _pack_uint64_words(data: np.ndarray, depth: int) -> np.ndarray:
    """Pack the eight bytes at each offset into a big-endian uint64, which preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    return np.ndarray(len(data) + depth, ">u8", padded, strides=(1,)).astype(np.uint64)


def _radix_sort_suffixes(
    words: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes with an MSD radix sort. Each pass breaks remaining ties using the next few bytes."""
    tied = np.arange(len(suffixes))
    keys = words[suffixes]
    offset = 8
    while len(tied):
        order = keys.argsort()
        suffixes[tied], keys = suffixes[tied[order]], keys[order]
        if offset >= depth:
            break
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[is_tied]
        group_ids = np.cumsum(is_group_start[:-1][is_tied], dtype=np.uint64)
        width = (64 - max(len(tied), 1).bit_length()) // 8
        keys = group_ids << 8 * width | words[suffixes[tied] + offset] >> 64 - 8 * width
        offset += width
    return suffixes


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, is_s_type: np.ndarray
) -> np.ndarray:
    """Scan first-byte buckets in ascending order, inserting each suffix's L-type predecessor at its bucket head."""
    bounds = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    heads = bounds[:-1].copy()
    tails = bounds[1:] - s_counts
    suffixes = np.empty(len(data), np.int64)
    suffixes[concat_ranges(tails, s_counts)] = s_suffixes
    follows_l_type = np.append(False, ~is_s_type)

    def induce_predecessors(successors: np.ndarray) -> None:
        l_suffixes = successors[follows_l_type[successors]] - 1
        if len(l_suffixes):
            first_bytes = data[l_suffixes]
            counts = np.bincount(first_bytes, minlength=256)
            suffixes[concat_ranges(heads, counts)] = l_suffixes[
                first_bytes.argsort(kind="stable")
            ]
            heads[:] += counts

    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bounds)):
        cursor = bounds[byte]
        while cursor < heads[byte]:
            start, cursor = cursor, heads[byte]
            induce_predecessors(suffixes[start:cursor])
        induce_predecessors(suffixes[tails[byte] : bounds[byte + 1]])
    return suffixes
