"""Train the character tagger on labelled spans using backpropagation through time."""

from collections.abc import Iterable, Sequence

import numpy as np

from tapewatch.llm.tagger import (
    EMBEDDING_SIZE,
    HIDDEN_SIZE,
    SYMBOL_COUNT,
    Span,
    LstmStep,
    Tagger,
    Weights,
    emission_scores,
    encode,
    run_bilstm,
)

EXAMPLE_LENGTH = 72
Example = tuple[str, Sequence[Span]]


def train_tagger(
    examples: Iterable[Example],
    kinds: Sequence[str],
    steps: int = 600,
    batch_size: int = 48,
    seed: int = 0,
) -> Tagger:
    """Fit a tagger to texts and their spans with Adam. Training is deterministic for the same examples and seed."""
    rng = np.random.default_rng(seed)
    symbols, tags = _encode_examples(examples, kinds)
    weights = init_weights(len(kinds) + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(symbols.shape[1], size=batch_size)
        grads = compute_gradients(
            weights, symbols[:, batch_indices], tags[:, batch_indices]
        )
        clip_scale = 1 / max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        learning_rate = (
            0.04
            * min(1.0, 2.05 - 2 * step / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        # Small transition weights allow most characters to be pruned, which keeps decoding cheap.
        weights.transitions.clip(-1.5, 0, out=weights.transitions)
    return Tagger(tuple(kinds), weights)


def init_weights(tag_count: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights, with similar letter embeddings and forget-gate biases for varied timescales."""
    embeddings = rng.normal(0, 1, (SYMBOL_COUNT, EMBEDDING_SIZE))
    letters = [
        code
        for code in range(SYMBOL_COUNT)
        if chr(code).isalpha() or code == SYMBOL_COUNT - 1
    ]
    embeddings[letters] *= 0.1
    gates = rng.normal(0, 0.25, (2, 3 * HIDDEN_SIZE, HIDDEN_SIZE + 1 + EMBEDDING_SIZE))
    gates[:, :HIDDEN_SIZE, HIDDEN_SIZE] = np.linspace(0, 3, HIDDEN_SIZE)
    emissions = rng.normal(0, 0.25, (2, tag_count, HIDDEN_SIZE + 1))
    return Weights(
        *map(
            np.float32, (embeddings, gates, emissions, np.zeros((tag_count, tag_count)))
        )
    )


def compute_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> Weights:
    """Compute gradients of the loss, which is the CRF negative log-likelihood plus per-character cross-entropy."""
    steps = list(run_bilstm(weights, symbols))
    scores = emission_scores(weights, iter(steps), symbols.shape)
    cache = LstmStep(*map(np.array, zip(*steps)))
    grad_scores, grad_transitions = _loss_gradients(scores, tags, weights.transitions)

    grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_readout = (grad_scores @ cache.hidden.swapaxes(2, 3)).sum(axis=0)
    grad_emissions = np.concatenate(
        [grad_readout, grad_scores.sum(axis=(0, 3))[:, :, None]], axis=2
    )
    grad_preactivations = _backprop_through_time(
        weights,
        cache,
        weights.emissions[:, :, :HIDDEN_SIZE].swapaxes(1, 2) @ grad_scores,
    )
    grad_gates = (grad_preactivations @ cache.inputs.swapaxes(2, 3)).sum(axis=0)

    grad_embedded = (
        weights.gates[:, :, HIDDEN_SIZE + 1 :].swapaxes(1, 2) @ grad_preactivations
    )
    grad_embedded = (grad_embedded[:, 0] + grad_embedded[::-1, 1]).swapaxes(0, 1)
    grad_embeddings = np.column_stack(
        [
            np.bincount(symbols.ravel(), grad_unit.ravel(), SYMBOL_COUNT)
            for grad_unit in grad_embedded
        ]
    )
    return Weights(grad_embeddings, grad_gates, grad_emissions, grad_transitions)


def _loss_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts using the scaled forward-backward algorithm."""
    observed = np.float32(tags[:, None] == np.arange(len(transitions))[:, None])
    emission_probs = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    emission_probs /= emission_probs.sum(axis=1, keepdims=True)
    alpha = emission_probs.copy()
    beta = emission_probs.copy()
    for step in range(1, len(scores)):
        alpha[step] *= exp_transitions.T @ alpha[step - 1]
        alpha[step] /= alpha[step].sum(axis=0)
        beta[-1 - step] *= exp_transitions @ beta[-step]
        beta[-1 - step] /= beta[-1 - step].sum(axis=0)
    expected = beta.copy()
    expected[1:] *= exp_transitions.T @ alpha[:-1]
    totals = expected.sum(axis=1, keepdims=True)
    expected_transitions = exp_transitions * (
        alpha[:-1] @ (beta / totals)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    observed_transitions = (observed[:-1] @ observed[1:].swapaxes(1, 2)).sum(axis=0)
    return (
        expected / totals + emission_probs - 2 * observed,
        expected_transitions - observed_transitions,
    )


def _backprop_through_time(
    weights: Weights, cache: LstmStep, grad_hidden_states: np.ndarray
) -> np.ndarray:
    """Compute gate pre-activation gradients from the hidden-state gradients of the emission layer."""
    tanh_cell = np.tanh(cache.cell)
    cell_derivative = cache.output * (1 - tanh_cell**2)
    forget_derivative = (cache.cell - cache.candidate) * (1 - cache.forget)
    output_derivative = cache.hidden * (1 - cache.output)
    candidate_derivative = (1 - cache.forget) * (1 - cache.candidate**2)
    grad_preactivations = np.concatenate(
        [forget_derivative, output_derivative, candidate_derivative], axis=2
    )
    recurrent_weights = np.ascontiguousarray(
        weights.gates[:, :, :HIDDEN_SIZE].swapaxes(1, 2)
    )
    grad_hidden_next = grad_cell_next = 0
    for step in reversed(range(len(grad_hidden_states))):
        grad_hidden = grad_hidden_states[step] + grad_hidden_next
        grad_cell = grad_hidden * cell_derivative[step] + grad_cell_next
        grad_preactivations[step] *= np.concatenate(
            [grad_cell, grad_hidden, grad_cell], axis=1
        )
        grad_hidden_next = recurrent_weights @ grad_preactivations[step]
        grad_cell_next = grad_cell * cache.forget[step]
    return grad_preactivations


def _encode_examples(
    examples: Iterable[Example], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode examples as symbol and tag arrays, indexed by (step, chunk). Long examples are split into chunks."""
    chunks, tags = [], []
    for text, spans in examples:
        starts = range(0, len(text), EXAMPLE_LENGTH)
        example_tags = np.zeros(len(starts) * EXAMPLE_LENGTH, np.uint8)
        for kind, start, end in spans:
            example_tags[start:end] = kinds.index(kind) + 1
        chunks += [text[start : start + EXAMPLE_LENGTH] for start in starts]
        tags.append(example_tags)
    if not chunks:
        raise ValueError("there is no text to train on")
    return (
        encode(chunks, EXAMPLE_LENGTH),
        np.concatenate(tags).reshape(-1, EXAMPLE_LENGTH).T,
    )
