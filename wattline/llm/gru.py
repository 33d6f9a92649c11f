"""A byte-level bidirectional GRU (Cho et al., 2014) that predicts a label for every position.

Batches are ``[position, sequence]`` arrays of bytes, padded with ``PAD``. Gates use a hard sigmoid (clipping to 0..1),
which is several times cheaper than the logistic function and lets padding set the update gate to exactly zero.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PAD = 256
_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class GRUNetwork(NamedTuple):
    """Model weights. Bytes are one-hot encoded, so the input weights are a lookup table that includes the gate biases."""

    inputs: np.ndarray  # [direction, gate, byte, unit]
    recurrent: np.ndarray  # [direction, gate, unit, unit]
    outputs: np.ndarray  # [direction, label, unit]
    bias: np.ndarray  # [label, 1]


def init_network(
    num_labels: int, hidden_size: int, rng: np.random.Generator
) -> GRUNetwork:
    """Initialise small random weights, with the update gates biased towards retaining the hidden state."""
    input_weights = rng.normal(0, 0.05, (2, 3, PAD + 1, hidden_size))
    input_weights[:, _UPDATE] += 0.25
    input_weights[:, _RESET] += 0.75
    input_weights[:, _UPDATE, PAD] = -1e6
    recurrent_weights = rng.normal(0, 0.05, (2, 3, hidden_size, hidden_size))
    output_weights = rng.normal(0, 0.3, (2, num_labels, hidden_size))
    return GRUNetwork(
        *(
            weights.astype(np.float32)
            for weights in (
                input_weights,
                recurrent_weights,
                output_weights,
                np.zeros((num_labels, 1)),
            )
        )
    )


def predict_probabilities(network: GRUNetwork, byte_ids: np.ndarray) -> np.ndarray:
    """Return label probabilities indexed by ``[label, position, sequence]``."""
    return _softmax(
        network,
        [
            _forward_pass(network, direction, byte_ids[order])[1:][order]
            for direction, order in enumerate(_DIRECTIONS)
        ],
    )


def loss_and_gradient(
    network: GRUNetwork, byte_ids: np.ndarray, labels: np.ndarray
) -> tuple[float, GRUNetwork]:
    """Return the mean cross-entropy of non-padding positions against their sequence's label, and its gradient."""
    caches: list[list] = [[], []]
    states = [
        _forward_pass(network, direction, byte_ids[order], caches[direction])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    errors = _softmax(
        network,
        [states[direction][1:][order] for direction, order in enumerate(_DIRECTIONS)],
    )
    loss_weights = (byte_ids != PAD) / errors.dtype.type(
        np.count_nonzero(byte_ids != PAD)
    )
    target_index = (labels, slice(None), np.arange(len(labels)))
    loss = -(np.log(errors[target_index].T + 1e-12) * loss_weights).sum()
    errors[target_index] -= 1
    errors *= loss_weights
    gradient = GRUNetwork(*map(np.zeros_like, network))
    gradient.bias[:, 0] = errors.sum(axis=(1, 2))
    for direction, order in enumerate(_DIRECTIONS):
        gradient.outputs[direction] = np.tensordot(
            errors[:, order], states[direction][1:], 2
        )
        grad_output = np.tensordot(errors[:, order], network.outputs[direction], (0, 0))
        gradient.inputs[direction], gradient.recurrent[direction] = (
            _backprop_through_time(
                network.recurrent[direction],
                byte_ids[order],
                states[direction],
                caches[direction],
                grad_output,
            )
        )
    return float(loss), gradient


def train(
    network: GRUNetwork,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train ``network`` in place using Adam, with gradient norm clipping and linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, gradient = loss_and_gradient(network, *next_batch())
        clip_divisor = max(1.0, sum(float((grad**2).sum()) for grad in gradient) ** 0.5)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward_pass(
    network: GRUNetwork, direction: int, byte_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return one direction's hidden states as ``[position + 1, sequence, unit]``, filling ``cache`` for backprop."""
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    states = np.empty(
        (len(byte_ids) + 1, byte_ids.shape[1], input_weights.shape[-1]),
        input_weights.dtype,
    )
    states[0] = 0
    gate_min = np.zeros_like(states[0])
    gate_max = np.ones_like(states[0])
    for position, step_bytes in enumerate(byte_ids):
        state = states[position]
        input_proj = input_weights.take(step_bytes, axis=1)
        hidden_proj = state @ recurrent_weights
        gates = input_proj[:_CANDIDATE]
        candidate = input_proj[_CANDIDATE]
        gates += hidden_proj[:_CANDIDATE]
        np.minimum(np.maximum(gates, gate_min, out=gates), gate_max, out=gates)
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.add(state, gates[_UPDATE] * (candidate - state), out=states[position + 1])
        if cache is not None:
            cache.append((gates, candidate, hidden_proj[_CANDIDATE]))
    return states


def _softmax(network: GRUNetwork, states: list[np.ndarray]) -> np.ndarray:
    scores, backward_scores = (
        weights @ hidden.transpose(0, 2, 1)
        for weights, hidden in zip(network.outputs, states)
    )
    scores += backward_scores
    scores += network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores.transpose(1, 0, 2)


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    byte_ids: np.ndarray,
    states: np.ndarray,
    cache: list,
    grad_output: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate from the last position to the first and return the input and recurrent weight gradients."""
    hidden_size = states.shape[-1]
    grad_input_proj = np.empty((3, *grad_output.shape), states.dtype)
    grad_recurrent = np.zeros_like(recurrent_weights)
    grad_state = np.zeros_like(states[0])
    for position in reversed(range(len(byte_ids))):
        (gates, candidate, hidden_proj), state, grad_step = (
            cache[position],
            states[position],
            grad_input_proj[:, position],
        )
        grad_state += grad_output[position]
        grad_step[_CANDIDATE] = grad_state * gates[_UPDATE] * (1 - candidate**2)
        grad_step[_UPDATE] = grad_state * (candidate - state)
        grad_step[_RESET] = grad_step[_CANDIDATE] * hidden_proj
        grad_step[:_CANDIDATE] *= (gates > 0) & (gates < 1)
        grad_hidden_proj = grad_step.copy()
        grad_hidden_proj[_CANDIDATE] *= gates[_RESET]
        grad_recurrent += state.T @ grad_hidden_proj
        grad_state = grad_state * (1 - gates[_UPDATE]) + (
            grad_hidden_proj @ recurrent_weights.transpose(0, 2, 1)
        ).sum(axis=0)
    flat_indices = (
        byte_ids[..., None].astype(np.int64) * hidden_size + np.arange(hidden_size)
    ).ravel()
    grad_inputs = [
        np.bincount(flat_indices, grad_gate.ravel(), (PAD + 1) * hidden_size)
        for grad_gate in grad_input_proj
    ]
    return np.reshape(grad_inputs, (3, PAD + 1, hidden_size)), grad_recurrent
