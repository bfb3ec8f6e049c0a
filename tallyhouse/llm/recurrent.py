"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

Inputs are arrays of shape (steps, windows, features), with a mask of the non-padding steps.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

DIRECTIONS = {"ahead": slice(None), "back": slice(None, None, -1)}
# Gate indices along the first axis of each GRU weight.
UPDATE, RESET, CANDIDATE = range(3)


class DirectionCache(NamedTuple):
    """Activations of one direction, in processing order. ``states[0]`` is the zero initial state."""

    states: np.ndarray
    gates: list[np.ndarray]
    recalls: list[np.ndarray]


class ForwardCache(NamedTuple):
    """Forward pass output: one logit per window, plus the activations needed for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    runs: dict[str, DirectionCache]
    attention: np.ndarray
    votes: np.ndarray


def initialize_weights(
    input_size: int,
    hidden_size: int,
    rng: np.random.Generator,
    telling: Sequence[int] = (0,),
) -> Weights:
    """Return small random weights, with hidden unit 0 preset to track the ``telling`` features."""
    weights = {"bias": np.full(1, -3.0)}
    for direction in DIRECTIONS:
        weights[f"{direction}_input"] = rng.normal(0, 0.2, (3, input_size, hidden_size))
        weights[f"{direction}_state"] = rng.normal(
            0, 0.1, (3, hidden_size, hidden_size)
        )
        weights[f"{direction}_bias"] = np.zeros((3, 1, hidden_size))
        # Each hidden state is projected to an attention score and a per-step logit.
        weights[f"{direction}_output"] = rng.normal(0, 0.1, (hidden_size, 2))
        weights[f"{direction}_input"][CANDIDATE, telling, 0] = 1.0
        weights[f"{direction}_output"][0] = 4.0
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> ForwardCache:
    caches = {
        direction: _forward_direction(weights, direction, inputs[order])
        for direction, order in DIRECTIONS.items()
    }
    outputs = sum(
        (caches[direction].states[1:] @ weights[f"{direction}_output"])[order]
        for direction, order in DIRECTIONS.items()
    )
    attention_scores = np.where(mask, outputs[..., 0], -np.inf)
    step_logits = outputs[..., 1]
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so pooling its logits equals applying it to the pooled states.
    logits = (attention * step_logits).sum(axis=0) + weights["bias"]
    return ForwardCache(logits, inputs, caches, attention, step_logits)


def backward(
    weights: Weights, cache: ForwardCache, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``grad_logits`` and return the loss gradients for the weights and inputs."""
    grad_step_logits = cache.attention * grad_logits
    grad_scores = grad_step_logits * (cache.votes - (cache.logits - weights["bias"]))
    grad_outputs = np.stack([grad_scores, grad_step_logits], axis=-1)
    gradients = {"bias": grad_logits.sum(keepdims=True)}
    grad_inputs = np.zeros_like(cache.inputs)
    for direction, order in DIRECTIONS.items():
        dir_cache = cache.runs[direction]
        grad_states = grad_outputs[order] @ weights[f"{direction}_output"].T
        grad_gates, grad_state_proj = _backprop_through_time(
            weights[f"{direction}_state"], dir_cache, grad_states
        )
        gradients[f"{direction}_output"] = _flatten_steps(
            dir_cache.states[1:]
        ).T @ _flatten_steps(grad_outputs[order])
        gradients[f"{direction}_state"] = _flatten_steps(
            dir_cache.states[:-1]
        ).T @ _flatten_steps(grad_state_proj)
        gradients[f"{direction}_input"] = _flatten_steps(
            cache.inputs[order]
        ).T @ _flatten_steps(grad_gates)
        gradients[f"{direction}_bias"] = _flatten_steps(grad_gates).sum(
            axis=1, keepdims=True
        )
        grad_inputs_per_gate = _flatten_steps(grad_gates) @ weights[
            f"{direction}_input"
        ].swapaxes(1, 2)
        grad_inputs[order] += grad_inputs_per_gate.sum(axis=0).reshape(
            grad_inputs.shape
        )
    return gradients, grad_inputs


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *weight.shape)) for name, weight in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )


def _forward_direction(
    weights: Weights, direction: str, inputs: np.ndarray
) -> DirectionCache:
    input_weights, state_weights, bias = (
        weights[f"{direction}_{suffix}"] for suffix in ("input", "state", "bias")
    )
    num_steps, num_windows, _ = inputs.shape
    bias = np.repeat(bias, num_windows, axis=1)
    cache = DirectionCache(
        np.zeros((num_steps + 1, num_windows, state_weights.shape[-1]), inputs.dtype),
        [],
        [],
    )
    for step, state in enumerate(cache.states[:-1]):
        gates = inputs[step] @ input_weights
        state_proj = state @ state_weights
        gates += bias
        gates[:CANDIDATE] = sigmoid(gates[:CANDIDATE] + state_proj[:CANDIDATE])
        update, reset, candidate = gates
        np.tanh(candidate + reset * state_proj[CANDIDATE], out=candidate)
        np.add(candidate, update * (state - candidate), out=cache.states[step + 1])
        cache.gates.append(gates)
        cache.recalls.append(state_proj[CANDIDATE])
    return cache


def _backprop_through_time(
    state_weights: np.ndarray, cache: DirectionCache, grad_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients for each gate's input projection and previous-state projection."""
    grad_gates, grad_state_proj = np.empty(
        (2, 3, *grad_states.shape), grad_states.dtype
    )
    grad_from_next = 0.0
    for step in reversed(range(len(grad_states))):
        update, reset, candidate = cache.gates[step]
        grad_total = grad_states[step] + grad_from_next
        grad_candidate = grad_total * (1 - update) * (1 - candidate**2)
        grad_update = (
            grad_total * (cache.states[step] - candidate) * update * (1 - update)
        )
        grad_reset = grad_candidate * cache.recalls[step] * reset * (1 - reset)
        grad_gates[:, step] = grad_update, grad_reset, grad_candidate
        grad_state_proj[:, step] = grad_update, grad_reset, grad_candidate * reset
        grad_from_next = grad_total * update + (
            grad_state_proj[:, step] @ state_weights.swapaxes(1, 2)
        ).sum(axis=0)
    return grad_gates, grad_state_proj


def _flatten_steps(values: np.ndarray) -> np.ndarray:
    """Flatten the step and window axes into one."""
    return values.reshape(*values.shape[:-3], -1, values.shape[-1])
