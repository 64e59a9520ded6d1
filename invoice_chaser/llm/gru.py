"""Training and inference for a bidirectional GRU that labels every byte of a window.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014),
with softsign in place of sigmoid and tanh, whose exponentials would dominate the runtime.
Windows are byte matrices of shape (time steps, windows). Weights are indexed by direction first,
then by gate: reset, update, candidate.
"""

from typing import NamedTuple

import numpy as np

WINDOWS_PER_STEP = 128

# Time-axis slices for the forward and backward directions.
DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """The network weights, or the loss gradients with respect to them."""

    byte_inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


def init_network(hidden: int, n_labels: int, rng: np.random.Generator) -> Network:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    scale = hidden**-0.5
    network = Network(
        sample_normal(0.1, 2, 3, 256, hidden),
        sample_normal(scale / 2, 2, 3, hidden, hidden),
        sample_normal(scale, 2, n_labels, hidden),
        np.zeros((n_labels, 1, 1), np.float32),
    )
    # Bias the update gates toward retaining state, so gradients span many time steps early in training.
    network.byte_inputs[:, 1] += 1
    return network


def probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return the probability of each label at each position, indexed by label, time step and window."""
    states = [
        _compute_hidden_states(network, direction, windows[order])
        for direction, order in enumerate(DIRECTIONS)
    ]
    return _apply_output_layer(network, states)


def compute_gradient(
    network: Network, windows: np.ndarray, loss_weights: np.ndarray, labels: np.ndarray
) -> Network:
    """Return the gradient of the cross-entropy loss for each window's label, weighted and summed over positions."""
    caches = ([], [])
    states = [
        _compute_hidden_states(network, direction, windows[order], caches[direction])
        for direction, order in enumerate(DIRECTIONS)
    ]
    grad_logits = _apply_output_layer(network, states)
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits *= loss_weights

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:] = grad_logits.sum(axis=(1, 2), keepdims=True)
    for direction, order in enumerate(DIRECTIONS):
        grads.readout[direction] = np.tensordot(
            grad_logits[:, order], states[direction][1:], 2
        )
        grad_states = np.tensordot(
            grad_logits[:, order], network.readout[direction], (0, 0)
        )
        grad_inputs, grads.recurrent[direction] = _backprop_through_time(
            network.recurrent[direction],
            states[direction],
            caches[direction],
            grad_states,
        )
        hidden = grad_states.shape[-1]
        flat_indices = (
            windows[order, :, None].astype(np.intp) * hidden + np.arange(hidden)
        ).ravel()
        for gate, grad_gate in enumerate(grad_inputs):
            grads.byte_inputs[direction, gate] = np.bincount(
                flat_indices, grad_gate.ravel(), 256 * hidden
            ).reshape(256, hidden)
    return grads


def train(
    windows: np.ndarray,
    valid_mask: np.ndarray,
    labels: np.ndarray,
    *,
    hidden: int,
    steps: int,
    seed: int
) -> Network:
    """Train a network with Adam on random mini-batches of windows. Padding is masked out of the loss."""
    peak_lr, beta1, beta2 = 0.04, 0.9, 0.99
    rng = np.random.default_rng(seed)
    network = init_network(hidden, labels.max() + 1, rng)
    first_moments, second_moments = (
        Network(*map(np.zeros_like, network)) for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=WINDOWS_PER_STEP)
        loss_weights = (valid_mask[:, batch] / valid_mask[:, batch].sum()).astype(
            np.float32
        )
        grads = compute_gradient(
            network, windows[:, batch], loss_weights, labels[batch]
        )
        clip_scale = 1 / max(
            1.0, sum(float(np.vdot(grad, grad)) for grad in grads) ** 0.5
        )
        lr = (
            peak_lr
            * (1 - (step - 1) / steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += (1 - beta1) * (clip_scale * grad - first_moment)
            second_moment += (1 - beta2) * ((clip_scale * grad) ** 2 - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network


def _compute_hidden_states(
    network: Network, direction: int, windows: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return one direction's initial hidden state and its state after each byte.

    If `cache` is given, append the activations that `_backprop_through_time` needs.
    """
    byte_inputs = network.byte_inputs[direction]
    recurrent = network.recurrent[direction]
    states = np.zeros(
        (len(windows) + 1, windows.shape[1], len(recurrent[0])), recurrent.dtype
    )
    for prev_state, next_state, byte_values in zip(
        states[:-1], states[1:], windows, strict=True
    ):
        activations = byte_inputs.take(byte_values, axis=1)
        hidden_proj = prev_state @ recurrent
        gates, (reset, update, candidate) = activations[:2], activations
        gates += hidden_proj[:2]
        _softsign_in_place(gates)
        gates += 1
        gates *= 0.5
        candidate += reset * hidden_proj[2]
        _softsign_in_place(candidate)
        np.subtract(prev_state, candidate, out=next_state)
        next_state *= update
        next_state += candidate
        if cache is not None:
            cache.append((reset, update, candidate, hidden_proj[2]))
    return states


def _softsign_in_place(values: np.ndarray) -> None:
    """Apply softsign, y = x / (1 + |x|), in place. Its derivative is (1 - |y|) squared."""
    divisors = np.abs(values)
    divisors += 1
    values /= divisors


def _apply_output_layer(network: Network, states: list[np.ndarray]) -> np.ndarray:
    forward, backward = (
        np.tensordot(network.readout[direction], states[direction][1:], (1, 2))
        for direction in range(2)
    )
    logits = forward + backward[:, ::-1]
    logits += network.bias
    logits -= logits.max(axis=0)
    probs = np.exp(logits, out=logits)
    probs /= probs.sum(axis=0)
    return probs


def _backprop_through_time(
    recurrent: np.ndarray, states: np.ndarray, cache: list, grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate the hidden state gradients to the gate inputs at every step and to the recurrent weights."""
    grad_inputs = np.empty((3, *grad_states.shape), grad_states.dtype)
    grad_recurrent = np.zeros_like(recurrent)
    grad_from_next = np.zeros_like(states[0])
    for t in reversed(range(len(cache))):
        reset, update, candidate, hidden_proj = cache[t]
        grad_hidden = grad_from_next + grad_states[t]
        grad_candidate = grad_hidden * (1 - update) * (1 - np.abs(candidate)) ** 2
        grad_reset = (
            grad_candidate * hidden_proj * 2 * np.minimum(reset, 1 - reset) ** 2
        )
        grad_update = (
            grad_hidden
            * (states[t] - candidate)
            * 2
            * np.minimum(update, 1 - update) ** 2
        )
        grad_inputs[:, t] = grad_reset, grad_update, grad_candidate
        grad_hidden_proj = np.stack([grad_reset, grad_update, grad_candidate * reset])
        grad_recurrent += states[t].T @ grad_hidden_proj
        grad_from_next = grad_hidden * update + (
            grad_hidden_proj @ recurrent.transpose(0, 2, 1)
        ).sum(axis=0)
    return grad_inputs, grad_recurrent
