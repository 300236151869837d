"""Bidirectional GRU that predicts label probabilities for each byte of a text.

The cell follows Cho et al. (2014), with the reset gate applied after the recurrent matrix product. Token arrays have
shape (time steps, text windows), so each step is vectorized over a batch of windows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
RESET, UPDATE, CANDIDATE = range(3)
# Pre-activation that saturates the update gate, so padding leaves the hidden state unchanged.
SHUT = 60.0


class DirectionWeights(NamedTuple):
    """Weights for one direction of the GRU."""

    inputs: np.ndarray  # shape: (gates, vocabulary, hidden units)
    recurrent: np.ndarray  # shape: (gates, hidden units, hidden units)
    readout: np.ndarray  # shape: (labels, hidden units)


class Step(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    state: np.ndarray


Network = tuple[DirectionWeights, DirectionWeights]


def init_network(
    n_labels: int, hidden_size: int, rng: np.random.Generator, dtype=np.float32
) -> Network:
    """Randomly initialize the weights for the forward and backward directions."""

    def init_direction() -> DirectionWeights:
        inputs = rng.normal(0, 0.1, (3, PADDING + 1, hidden_size))
        inputs[UPDATE] += np.linspace(-2, 3, hidden_size)
        inputs[UPDATE, PADDING] = SHUT
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (3, hidden_size, hidden_size)
        )
        return DirectionWeights(
            *(
                w.astype(dtype)
                for w in (
                    inputs,
                    recurrent,
                    rng.normal(0, 0.1, (n_labels, hidden_size)),
                )
            )
        )

    return init_direction(), init_direction()


def predict_step_probabilities(
    network: Network, tokens: np.ndarray, context: int = 0
) -> np.ndarray:
    """Return probabilities with shape (steps, labels, windows).

    The first and last ``context`` steps only warm up the hidden state and are excluded from the output.
    """
    n_steps = len(tokens) - 2 * context
    logits = np.zeros(
        (n_steps, len(network[0].readout), tokens.shape[1]), network[0].readout.dtype
    )
    for weights, direction in zip(network, (1, -1), strict=True):
        for t, step in enumerate(
            _read(weights, tokens[::direction][: context + n_steps]), -context
        ):
            if t >= 0:
                logits[::direction][t] += weights.readout @ step.state.T
    return _softmax(logits)


def compute_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean per-byte cross-entropy, using each window's label as the target for its bytes."""
    activations = [
        list(_read(weights, tokens[::direction]))
        for weights, direction in zip(network, (1, -1), strict=True)
    ]
    forward_logits, backward_logits = (
        np.stack([weights.readout @ step.state.T for step in steps])
        for weights, steps in zip(network, activations, strict=True)
    )
    grad_logits = _softmax(forward_logits + backward_logits[::-1])
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    is_byte = tokens != PADDING
    grad_logits *= is_byte[:, None, :] / max(1, is_byte.sum())
    return tuple(
        _backprop_through_time(
            weights, tokens[::direction], steps, grad_logits[::direction]
        )
        for weights, steps, direction in zip(network, activations, (1, -1), strict=True)
    )


def train(
    network: Network,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    lr: float,
) -> None:
    """Train in place with Adam and learning rate decay on (tokens, labels) batches from ``sample_batch``."""
    params = [array for direction in network for array in direction]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        grads = [
            array
            for direction in compute_gradients(network, *sample_batch())
            for array in direction
        ]
        clip_scale = 1 / max(
            1.0, float(np.sqrt(sum(np.vdot(grad, grad) for grad in grads)))
        )
        step_size = (
            lr
            * min(1, 2 * (1 - (step - 1) / n_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)


def _read(weights: DirectionWeights, tokens: np.ndarray) -> Iterator[Step]:
    state = np.zeros(
        (tokens.shape[1], weights.recurrent.shape[1]), weights.recurrent.dtype
    )
    for step_tokens in tokens:
        gates = weights.inputs.take(step_tokens, axis=1)
        hidden_proj = state @ weights.recurrent
        sigmoid_gates = gates[:CANDIDATE]
        candidate = gates[CANDIDATE]
        sigmoid_gates += hidden_proj[:CANDIDATE]
        # (1 + tanh(x)) / 2 equals sigmoid(2x) and is cheaper than computing it with exp.
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[RESET] * hidden_proj[CANDIDATE]
        np.tanh(candidate, out=candidate)
        prev_state, state = state, state - candidate
        state *= gates[UPDATE]
        state += candidate
        yield Step(prev_state, gates, hidden_proj[CANDIDATE], state)


def _backprop_through_time(
    weights: DirectionWeights,
    tokens: np.ndarray,
    steps: list[Step],
    grad_logits: np.ndarray,
) -> DirectionWeights:
    grad_recurrent = np.zeros_like(weights.recurrent)
    grad_readout = np.zeros_like(weights.readout)
    grad_input_proj = np.empty(
        (3, *tokens.shape, len(grad_recurrent[0])), grad_recurrent.dtype
    )
    recurrent_transposed = weights.recurrent.transpose(0, 2, 1).copy()
    grad_state = 0
    for t in reversed(range(len(steps))):
        prev_state, (reset, update, candidate), hidden_proj, state = steps[t]
        grad_readout += grad_logits[t] @ state
        grad_state = grad_state + grad_logits[t].T @ weights.readout
        grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
        grad_reset = grad_candidate * hidden_proj * 2 * reset * (1 - reset)
        grad_update = grad_state * (prev_state - candidate) * 2 * update * (1 - update)
        grad_input_proj[:, t] = grad_reset, grad_update, grad_candidate
        grad_hidden_proj = np.stack([grad_reset, grad_update, grad_candidate * reset])
        grad_recurrent += prev_state.T @ grad_hidden_proj
        grad_state = grad_state * update + (
            grad_hidden_proj @ recurrent_transposed
        ).sum(axis=0)
    grad_inputs = np.zeros_like(weights.inputs)
    unique_tokens = np.unique(tokens)
    one_hot = (unique_tokens[:, None] == tokens.ravel()).astype(grad_inputs.dtype)
    grad_inputs[:, unique_tokens] = one_hot @ grad_input_proj.reshape(
        3, tokens.size, -1
    )
    return DirectionWeights(grad_inputs, grad_recurrent, grad_readout)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
