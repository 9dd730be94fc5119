"""A NumPy bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per sequence.

Arrays have shape (step, feature, sequence), and both directions run as one batched matrix multiplication.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from jobatlas.llm.classifying import sigmoid


class Network(NamedTuple):
    """Model weights. GRU weights are per direction, with rows for the reset gate, update gate and candidate state."""

    feed: np.ndarray
    carry: np.ndarray
    bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        shapes = [
            (2, 3 * hidden_size, input_size),
            (2, 3 * hidden_size, hidden_size),
            (2, 3 * hidden_size, 1),
            2 * hidden_size,
            2 * hidden_size,
            1,
        ]
        return cls._make(
            rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes
        )

    @property
    def hidden(self) -> int:
        return self.carry.shape[2]

    def logits(self, inputs: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        """Return one logit per sequence, attending only to the steps where `attention_mask` is true."""
        states = self._states(inputs, tape=None)
        return (self._attend(states, attention_mask) * (self.output @ states)).sum(
            axis=0
        ) + self.output_bias

    def gradients(
        self, inputs: np.ndarray, attention_mask: np.ndarray, labels: np.ndarray
    ) -> tuple[Network, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the weights and the inputs."""
        tape = []
        states = self._states(inputs, tape)
        weights = self._attend(states, attention_mask)
        values = self.output @ states
        pooled = (weights * values).sum(axis=0)
        d_logit = ((sigmoid(pooled + self.output_bias) - labels) / len(labels)).astype(
            states.dtype
        )
        d_values = weights * d_logit
        d_scores = d_values * (values - pooled)
        d_states = (
            self.output[:, None] * d_values[:, None]
            + self.attention[:, None] * d_scores[:, None]
        )

        hidden_size = self.hidden
        d_input_weights, d_hidden_weights, d_bias = map(
            np.zeros_like, (self.feed, self.carry, self.bias)
        )
        d_inputs, d_state = np.zeros_like(inputs), 0
        for step in reversed(range(len(inputs))):
            step_input, prev_state, reset, update, hidden_proj, candidate = tape[step]
            d_state = d_state + np.stack(
                [d_states[step, :hidden_size], d_states[~step, hidden_size:]]
            )
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_gates = [
                d_candidate * hidden_proj * reset * (1 - reset),
                d_state * (candidate - prev_state) * update * (1 - update),
            ]
            d_input_proj = np.concatenate([*d_gates, d_candidate], 1)
            d_hidden_proj = np.concatenate([*d_gates, d_candidate * reset], 1)
            d_input_weights += d_input_proj @ step_input.mT
            d_hidden_weights += d_hidden_proj @ prev_state.mT
            d_bias += d_input_proj.sum(axis=2, keepdims=True)
            d_forward, d_backward = self.feed.mT @ d_input_proj
            d_inputs[step] += d_forward
            d_inputs[~step] += d_backward
            d_state = d_state * (1 - update) + self.carry.mT @ d_hidden_proj
        d_attention, d_output = (
            np.einsum("tfs,ts->f", states, grad) for grad in (d_scores, d_values)
        )
        return (
            Network(
                d_input_weights,
                d_hidden_weights,
                d_bias,
                d_attention,
                d_output,
                d_logit.sum(keepdims=True),
            ),
            d_inputs,
        )

    def _states(self, inputs: np.ndarray, tape: list | None) -> np.ndarray:
        """Return both directions' hidden states at every step, saving activations for `gradients` to `tape` if given."""
        n_steps, _, batch_size = inputs.shape
        hidden_size = self.hidden
        states = np.empty((n_steps, 2 * hidden_size, batch_size), inputs.dtype)
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        for step in range(n_steps):
            step_input = np.stack([inputs[step], inputs[~step]])
            input_proj = self.feed @ step_input
            hidden_proj = self.carry @ state
            input_proj += self.bias
            reset, update = np.split(
                sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]),
                2,
                axis=1,
            )
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            if tape is not None:
                tape.append(
                    (
                        step_input,
                        state,
                        reset,
                        update,
                        hidden_proj[:, -hidden_size:],
                        candidate,
                    )
                )
            state = state + update * (candidate - state)
            states[step, :hidden_size], states[~step, hidden_size:] = state
        return states

    def _attend(self, states: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
        scores = np.where(attention_mask, self.attention @ states, -np.inf)
        weights = np.exp(scores - scores.max(axis=0))
        return weights / weights.sum(axis=0)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the network's weights in place."""

    def __init__(self, network: Network):
        self._network = network
        self._moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        self._steps = 0

    def step(self, gradients: Network, learning_rate: float) -> None:
        self._steps += 1
        for weights, gradient, (mean, mean_sq) in zip(
            self._network, gradients, self._moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient * gradient - mean_sq)
            weights -= (
                learning_rate
                * (mean / (1 - 0.9**self._steps))
                / (np.sqrt(mean_sq / (1 - 0.99**self._steps)) + 1e-6)
            )
