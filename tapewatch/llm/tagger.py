"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), implemented in NumPy.

The input and forget gates are coupled (Greff et al., 2017). This bounds the cell state, so a network
trained on short examples generalises to the longer windows used at inference. Arrays are laid out as
(step, direction, unit, window), so every operation is vectorised across windows.
"""

from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tapewatch.llm.ragged import find_group_starts, lengths_to_offsets

EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12
# Each window scores WINDOW_CORE_SIZE characters, with WINDOW_MARGIN characters of overlapping context on each side.
WINDOW_CORE_SIZE = 320
WINDOW_MARGIN = 32
# Number of characters on each side of a window's core to search for a hint match.
HINT_RADIUS = 64
_WINDOW_BATCH_SIZE = 1024
# One symbol per ASCII character, except that all digits share one. Non-ASCII characters map to the last symbol.
SYMBOL_COUNT = 128
_CHAR_TO_SYMBOL = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(SYMBOL_COUNT)],
    np.uint8,
)
_PADDING = ord(" ")


class Span(NamedTuple):
    """A labelled character range. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Weights(NamedTuple):
    """Model parameters. The gate inputs are [hidden state, 1, character embedding]; emissions use the first two."""

    embeddings: np.ndarray
    gates: np.ndarray
    emissions: np.ndarray
    transitions: np.ndarray


class LstmStep(NamedTuple):
    """LSTM inputs, activations and states for both directions at one time step."""

    inputs: np.ndarray
    forget: np.ndarray
    output: np.ndarray
    candidate: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


class _Windows:
    """Windows over a batch of texts. ``chosen`` lists the (row, start) of each window near a hint match."""

    def __init__(self, texts: Sequence[str], hint: str):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        windows = [
            (row, start)
            for row, length in enumerate(self.lengths)
            for start in range(0, length, WINDOW_CORE_SIZE)
        ]
        self._first_of_row = lengths_to_offsets(
            (self.lengths + WINDOW_CORE_SIZE - 1) // WINDOW_CORE_SIZE
        )
        self._is_chosen = np.empty(len(windows), bool)
        for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = windows[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            contexts = [
                texts[row][
                    max(start - HINT_RADIUS, 0) : start + WINDOW_CORE_SIZE + HINT_RADIUS
                ]
                for row, start in batch
            ]
            self._is_chosen[batch_start : batch_start + len(batch)] = (
                pc.match_substring_regex(contexts, hint)
            )
        self.chosen = list(compress(windows, self._is_chosen))

    def cover(self, row: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return whether each position is in a chosen window's core. Out-of-range positions are clamped to the text."""
        return self._is_chosen[
            self._first_of_row[row]
            + position.clip(0, self.lengths[row] - 1) // WINDOW_CORE_SIZE
        ]


class Tagger(NamedTuple):
    """A trained tagger. Tag 0 marks text outside any span and tag n is ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    weights: Weights

    def spans(self, texts: Sequence[str], hint: str = "") -> list[list[Span]]:
        """Predict the spans in each text, independently of the other texts in the batch.

        The network scores overlapping windows. Their cores are concatenated and a single best path
        is decoded for each text, so a span may cross any number of windows.

        ``hint`` is an unanchored RE2 pattern whose matches are at most ``HINT_RADIUS`` characters long.
        Windows far from any match are not scored. Every run of adjacent spans that contains a match
        is found exactly as it would be without a hint; other runs may be omitted.
        """
        spans_by_row, retry_rows = self._tag(texts, _Windows(texts, hint))
        if retry_rows:
            for row, spans in zip(
                retry_rows, self.spans([texts[row] for row in retry_rows])
            ):
                spans_by_row[row] = spans
        return spans_by_row

    def _tag(
        self, texts: Sequence[str], windows: _Windows
    ) -> tuple[list[list[Span]], list[int]]:
        """Return the spans in the chosen windows and the rows that must be retried with all windows."""
        spans_by_row: list[list[Span]] = [[] for _ in texts]
        retry_rows = set()
        for row, position, scores in self._doubtful_characters(texts, windows):
            segment_offsets = find_group_starts(
                row, position - np.arange(len(position))
            )
            tags = viterbi_decode(scores, segment_offsets, self.weights.transitions)

            # A segment next to an unscored window may be truncated. Only long ones can contain a hint match and need a retry.
            rows = row[segment_offsets]
            starts = position[segment_offsets]
            sizes = np.diff(segment_offsets, append=len(position))
            is_truncated = ~(
                windows.cover(rows, starts - 1) & windows.cover(rows, starts + sizes)
            )
            tags[is_truncated.repeat(sizes)] = 0
            retry_rows.update(rows[is_truncated & (sizes > HINT_RADIUS)].tolist())

            run_offsets = find_group_starts(
                row, position - np.arange(len(position)), tags
            )
            for offset, length in zip(
                run_offsets, np.diff(run_offsets, append=len(tags)).tolist()
            ):
                if tags[offset]:
                    start = int(position[offset])
                    spans_by_row[row[offset]].append(
                        Span(self.kinds[tags[offset] - 1], start, start + length)
                    )
        return spans_by_row, sorted(retry_rows)

    def _doubtful_characters(
        self, texts: Sequence[str], windows: _Windows
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row, position and scores of characters that may be in a span, in batches of complete texts.

        A character is pruned if tag 0 leads by more than any transitions could offset, since every best
        path then assigns it tag 0.
        """
        transitions = self.weights.transitions
        max_transition_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        lengths, pending = windows.lengths, []
        for batch_start in range(0, len(windows.chosen), _WINDOW_BATCH_SIZE):
            batch = windows.chosen[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            symbols = encode(
                [_extract_window(texts[row], start) for row, start in batch],
                WINDOW_CORE_SIZE + 2 * WINDOW_MARGIN,
            )
            scores = emission_scores(
                self.weights, run_bilstm(self.weights, symbols), symbols.shape
            )[WINDOW_MARGIN:-WINDOW_MARGIN]
            rows, starts = np.array(batch).T
            is_candidate = (scores[:, 1:] + max_transition_gain[1:, None]).max(
                axis=1
            ) >= scores[:, 0]
            window, step = np.nonzero(
                (
                    is_candidate
                    & (np.arange(WINDOW_CORE_SIZE)[:, None] < lengths[rows] - starts)
                ).T
            )
            pending.append(
                (rows[window], starts[window] + step, scores[step, :, window])
            )
            row, position, scores = map(np.concatenate, zip(*pending))
            is_last_batch = batch_start + len(batch) == len(windows.chosen)
            flush_count = len(row) if is_last_batch else row.searchsorted(rows[-1])
            yield row[:flush_count], position[:flush_count], scores[:flush_count]
            pending = [
                (row[flush_count:], position[flush_count:], scores[flush_count:])
            ]


def _extract_window(text: str, start: int) -> str:
    return (
        chr(_PADDING) * max(WINDOW_MARGIN - start, 0)
        + text[max(start - WINDOW_MARGIN, 0) : start + WINDOW_CORE_SIZE + WINDOW_MARGIN]
    )


def encode(texts: Sequence[str], length: int) -> np.ndarray:
    """Encode texts of at most ``length`` characters as a padded array of symbol IDs, indexed by (step, text)."""
    joined = "".join(text.ljust(length, chr(_PADDING)) for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return np.ascontiguousarray(
        _CHAR_TO_SYMBOL.take(code_points, mode="clip").reshape(len(texts), length).T
    )


def run_bilstm(weights: Weights, symbols: np.ndarray) -> Iterator[LstmStep]:
    """Run the forward and backward LSTMs together, yielding their values at each time step."""
    size, batch_size = HIDDEN_SIZE, symbols.shape[1]
    # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call computes all gate activations.
    gates = weights.gates * np.repeat(np.float32([0.5, 0.5, 1]), size)[:, None]
    hidden = cell = np.zeros((2, size, batch_size), np.float32)
    for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
        inputs = np.empty((2, gates.shape[2], batch_size), np.float32)
        inputs[:, :size], inputs[:, size] = hidden, 1
        inputs[:, size + 1 :] = weights.embeddings.take(step_symbols, axis=0).transpose(
            0, 2, 1
        )
        activations = gates @ inputs
        np.tanh(activations, out=activations)
        activations[:, : 2 * size] += 1
        activations[:, : 2 * size] *= 0.5
        forget = activations[:, :size]
        output = activations[:, size : 2 * size]
        candidate = activations[:, 2 * size :]
        cell = cell - candidate
        cell *= forget
        cell += candidate
        hidden = np.tanh(cell)
        hidden *= output
        yield LstmStep(inputs, forget, output, candidate, cell, hidden)


def emission_scores(
    weights: Weights, steps: Iterator[LstmStep], shape: tuple[int, int]
) -> np.ndarray:
    """Compute emission scores, indexed by (step, tag, window), for a symbol array of the given shape."""
    scores = np.empty((shape[0], weights.emissions.shape[1], shape[1]), np.float32)
    scores[:] = weights.emissions[:, :, HIDDEN_SIZE:].sum(axis=0)
    readout = np.ascontiguousarray(weights.emissions[:, :, :HIDDEN_SIZE])
    for position, step in enumerate(steps):
        forward_scores, backward_scores = readout @ step.hidden
        scores[position] += forward_scores
        scores[-1 - position] += backward_scores
    return scores


def viterbi_decode(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode a batch of concatenated segments, assuming tag 0 before and after each one."""
    lengths = np.diff(starts, append=len(scores))
    order = np.argsort(-lengths)
    starts, ends = starts[order], (starts + lengths - 1)[order]
    active_counts = len(starts) - lengths_to_offsets(np.bincount(lengths))[1:-1]
    best_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.uint8)
    best_scores[starts] += transitions[0]
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        path_scores = best_scores[positions - 1][:, :, None] + transitions
        backpointers[positions] = path_scores.argmax(axis=1)
        best_scores[positions] += path_scores.max(axis=1)
    tags = np.zeros(len(scores), np.uint8)
    tags[ends] = (best_scores[ends] + transitions[:, 0]).argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags
