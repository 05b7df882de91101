"""A bidirectional GRU that predicts a label distribution for every byte of a text.

Texts are split into segments and processed in large batches, so each time step is a few array operations.
Gates use hard sigmoid and candidate states use softsign, which are much cheaper than exponentials.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwise.llm.tasks import text

SEGMENT_LENGTH = 64

_PAD = 256
_BATCH_SIZE = 1024
_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = slice(None), slice(None, None, -1)


class Network(NamedTuple):
    """Network weights or their gradients. All fields except ``bias`` have direction as their first axis."""

    inputs: np.ndarray  # shape: (direction, gate, symbol, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label, 1)


def init_network(n_labels: int, units: int, rng: np.random.Generator) -> Network:
    """Initialize random weights with gates centered on 0.5. Padding zeroes the update gate, preserving the state."""
    inputs = rng.normal(0, 0.1, (2, 3, _PAD + 1, units))
    inputs[:, _UPDATE] += np.linspace(0.15, 0.85, units)
    inputs[:, _RESET] += 0.5
    inputs[:, _CANDIDATE] *= 5
    inputs[:, _UPDATE, _PAD] = -1e4
    other_weights = rng.normal(0, 0.1, (2, 3, units, units)), rng.normal(
        0, 0.3, (2, n_labels, units)
    )
    return Network(
        *(
            param.astype(np.float32)
            for param in (inputs, *other_weights, np.zeros((n_labels, 1)))
        )
    )


def _forward_pass(
    inputs: np.ndarray, recurrent: np.ndarray, symbols: np.ndarray, tape: list | None
) -> np.ndarray:
    """Return the hidden states for ``symbols[step, batch]``, saving activations to ``tape`` for backpropagation."""
    states = np.empty((*symbols.shape, inputs.shape[-1]), inputs.dtype)
    state = np.zeros_like(states[0])
    zeros = np.zeros_like(state)
    ones = np.ones_like(state)
    for step, symbol in enumerate(symbols):
        activations = inputs.take(symbol, axis=1)
        hidden_proj = state @ recurrent
        gates = activations[:_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        np.minimum(np.maximum(gates, zeros, out=gates), ones, out=gates)
        update, reset, candidate = activations
        candidate += reset * hidden_proj[_CANDIDATE]
        candidate /= 1 + np.abs(candidate)
        if tape is not None:
            tape.append((state, activations, hidden_proj[_CANDIDATE]))
        state = np.add(state, update * (candidate - state), out=states[step])
    return states


def predict_positions(
    network: Network, symbols: np.ndarray, tapes=(None, None)
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return probabilities indexed ``[step, label, batch]`` and both directions' hidden states in text order."""
    states = [
        _forward_pass(
            network.inputs[direction],
            network.recurrent[direction],
            symbols[order],
            tapes[direction],
        )[order]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    logits = (
        network.outputs[0] @ states[0].mT
        + network.outputs[1] @ states[1].mT
        + network.bias
    )
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits, out=logits)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True), states


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy loss using backpropagation through time."""
    tapes = [], []
    grad_logits, states = predict_positions(network, symbols, tapes)
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    grad_logits *= (symbols != _PAD)[:, None, :] / np.count_nonzero(symbols != _PAD)
    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
    units = network.inputs.shape[-1]
    for direction, order in enumerate(_DIRECTIONS):
        grads.outputs[direction] = (grad_logits @ states[direction]).sum(axis=0)
        grad_output = (grad_logits.mT @ network.outputs[direction])[order]
        grad_input, grads.recurrent[direction] = _backward_pass(
            network.recurrent[direction], tapes[direction], grad_output
        )
        flat_indices = (symbols[order][:, :, None] * units + np.arange(units)).ravel()
        for gate in range(3):
            np.add.at(
                grads.inputs[direction, gate].ravel(),
                flat_indices,
                grad_input[:, gate].ravel(),
            )
    return grads


def _backward_pass(
    recurrent: np.ndarray, tape: list, grad_output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one direction's gradients with respect to each step's input and the recurrent weights."""
    prev_states, activations, hidden_proj = map(np.stack, zip(*tape))
    update, reset, candidate = activations.swapaxes(0, 1)
    grad_candidate = update * (1 - np.abs(candidate)) ** 2
    grad_input = np.stack(
        [candidate - prev_states, grad_candidate * hidden_proj, grad_candidate], axis=1
    )
    grad_input[:, :_CANDIDATE] *= (activations[:, :_CANDIDATE] > 0) & (
        activations[:, :_CANDIDATE] < 1
    )
    grad_hidden_proj = grad_input.copy()
    grad_hidden_proj[:, _CANDIDATE] *= reset
    grad_state = np.zeros_like(prev_states[0])
    recurrent_transposed = recurrent.mT.copy()
    for step in reversed(range(len(tape))):
        grad_state += grad_output[step]
        grad_input[step] *= grad_state
        grad_hidden_proj[step] *= grad_state
        grad_state = grad_state * (1 - update[step]) + (
            grad_hidden_proj[step] @ recurrent_transposed
        ).sum(axis=0)
    return grad_input, (prev_states.mT[:, None] @ grad_hidden_proj).sum(axis=0)


def train(
    texts: pa.Array, labels: np.ndarray, units: int, steps: int, seed: int
) -> Network:
    """Train a network with Adam on random segments. Texts must be non-empty and labels zero-based."""
    batch_size = 64
    learning_rate = 0.03
    beta1 = 0.9
    beta2 = 0.99
    rng = np.random.default_rng(seed)
    network = init_network(int(labels.max()) + 1, units, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    data, offsets = _encode_texts(texts)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=batch_size)
        ends = offsets[batch_indices + 1]
        starts = rng.integers(
            offsets[batch_indices],
            np.maximum(ends - SEGMENT_LENGTH // 4, offsets[batch_indices] + 1),
        )
        grads = compute_gradients(
            network, _build_padded_segments(data, starts, ends), labels[batch_indices]
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad * grad - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def pooled_probabilities(network: Network, texts: pa.Array) -> np.ndarray:
    """Return each text's label probabilities, mean-pooled over its bytes. Empty texts get zeros."""
    data, offsets = _encode_texts(texts)
    lengths = np.diff(offsets)
    n_segments = -(-lengths // SEGMENT_LENGTH)
    rows = text.parent_indices(n_segments)
    starts = offsets[rows] + SEGMENT_LENGTH * text.concat_ranges(0, n_segments)
    sums = np.zeros((len(texts), len(network.bias)))
    for batch_offset in range(0, len(rows), _BATCH_SIZE):
        batch = slice(batch_offset, batch_offset + _BATCH_SIZE)
        symbols = _build_padded_segments(data, starts[batch], offsets[rows[batch] + 1])
        probabilities, _ = predict_positions(network, symbols)
        np.add.at(
            sums,
            rows[batch],
            (probabilities * (symbols != _PAD)[:, None, :]).sum(axis=0).T,
        )
    return np.minimum(sums / np.maximum(lengths, 1)[:, None], 1)


def predict_labels(
    network: Network, texts: pa.Array, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top label below ``n_labels`` and its pooled probability. Ties go to the lowest label."""
    labels = np.zeros(len(texts), np.int32)
    scores = np.zeros(len(texts))
    for chunk in text.chunk_slices(texts, 8 * text.CHUNK_BYTES):
        pooled = pooled_probabilities(network, texts[chunk])[:, :n_labels]
        labels[chunk], scores[chunk] = pooled.argmax(axis=1), pooled.max(axis=1)
    return labels, scores


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text.text_bytes(texts)
    return np.frombuffer(data.lower(), np.uint8), offsets


def _build_padded_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one byte segment per start offset, indexed ``[step, batch]`` and padded past the end of the text."""
    positions = starts + np.arange(SEGMENT_LENGTH)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.intp(_PAD))
