"""Tests for the PII tagger against brute force and held-out spans. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow.compute as pc
import pytest

from tapewatch.llm import queries, tagger, tagger_training
from tapewatch.llm.personal_patterns import find_pattern_spans


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][d] if position % 2 else d
        for position, d in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    patterns = REFERENCE_PATTERNS.items()
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in patterns
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"0123456789..@@ -+(_aé",
        "12.",
        "0007.",
        "256",
        "4111 1111 ",
        "x.y",
        "+49 30 ",
    ]
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=30))
        assert find_pattern_spans(text) == reference_spans(text)
    assert find_pattern_spans(f"{'a' * 10**6} @ {'7' * 10**6}.1.1.1") == []


def path_score(emissions, tags, transitions):
    return sum(row[tag] for row, tag in zip(emissions, tags)) + sum(
        transitions[tag_pair] for tag_pair in itertools.pairwise(tags)
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(15, 3))
    transitions = rng.normal(size=(3, 3))
    starts = np.array([0, 1, 7, 10])
    expected = []
    for sequence in np.split(emissions, starts[1:]):
        paths = itertools.product(range(3), repeat=len(sequence))
        expected += max(
            paths,
            key=lambda path: path_score(
                np.pad(sequence, [(1, 1), (0, 0)]), (0, *path, 0), transitions
            ),
        )
    assert tagger.viterbi_decode(emissions, starts, transitions).tolist() == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = tagger_training.init_weights(3, rng)._replace(
        transitions=np.float32(rng.normal(size=(3, 3)))
    )
    symbols = tagger.encode(["a1@.", "7 b-"], 4)
    tags = rng.integers(3, size=(4, 2))

    def compute_loss(weights):
        total = 0.0
        batch_emissions = np.float64(
            tagger.emission_scores(
                weights, tagger.run_bilstm(weights, symbols), symbols.shape
            )
        )
        for emissions, gold_path in zip(batch_emissions.transpose(2, 0, 1), tags.T):
            for transitions in (np.float64(weights.transitions), np.zeros((3, 3))):
                all_path_scores = [
                    path_score(emissions, path, transitions)
                    for path in itertools.product(range(3), repeat=4)
                ]
                total += np.logaddexp.reduce(all_path_scores) - path_score(
                    emissions, gold_path, transitions
                )
        return total

    for name, gradient in (
        tagger_training.compute_gradients(weights, symbols, tags)._asdict().items()
    ):
        delta = np.float32(0.002 * rng.normal(size=gradient.shape))
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=0.01
        )


def make_word_tagger():
    """Build a tagger that labels every non-space character, so each predicted span is one word."""
    hidden_size = tagger.HIDDEN_SIZE
    weights = tagger.Weights(
        *map(np.zeros_like, tagger_training.init_weights(2, np.random.default_rng(0)))
    )
    weights.embeddings[:, 0] = np.where(
        np.arange(tagger.SYMBOL_COUNT) == ord(" "), -1, 1
    )
    (
        weights.gates[:, :hidden_size, hidden_size],
        weights.gates[:, 2 * hidden_size :, hidden_size + 1],
    ) = (-20, 5)
    weights.emissions[:, 1, :hidden_size] = 1
    return tagger.Tagger(("word",), weights)


@pytest.mark.parametrize("length", [1, 63, 64, 65, 1000])
def test_spans_containing_a_trigger_are_not_truncated_at_window_boundaries(length):
    words = ["@" + "a" * length, "a" * length + "@"]
    texts = [
        f"{' ' * shift}{'word ' * 130}{word}{' word' * 130}"
        for word in words
        for shift in range(tagger.WINDOW_CORE_SIZE)
    ]
    for text, spans in zip(texts, make_word_tagger().spans(texts, "@"), strict=True):
        words_by_span = {
            ("word", *match.span()): match[0] for match in re.finditer("[^ ]+", text)
        }
        assert (
            {span for span, word in words_by_span.items() if "@" in word}
            <= set(spans)
            <= words_by_span.keys()
        )
