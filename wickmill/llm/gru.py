"""A bidirectional GRU (Cho et al., 2014) with attention pooling, implemented in NumPy.

Sequences have the same length and are processed as a batch. Both directions are computed in the same matrix
multiplications, so their weights are stacked along a leading axis of size two.
"""

import numpy as np

Weights = dict[str, np.ndarray]
_MASKED_LOGIT = -1e4


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights.

    The rows of ``input``, ``state`` and ``bias`` are ordered as reset gates, update gates, then candidate states.
    """
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "bias": (2, 3 * hidden_size, 1),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
        "offset": (1,),
    }
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


class ForwardPass:
    """Compute ``logits`` for ``inputs`` of shape (step, sequence, feature), attending only where ``mask`` is true."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        hidden_size = weights["state"].shape[-1]
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._tape = []
        self._states = np.empty(
            (len(inputs), 2 * hidden_size, inputs.shape[1]), inputs.dtype
        )
        state = np.zeros((2, hidden_size, inputs.shape[1]), inputs.dtype)
        for step, features in enumerate(self._inputs):
            input_proj = weights["input"] @ features.mT
            state_proj = weights["state"] @ state
            input_proj += weights["bias"]
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent_term = state_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
            if for_training:
                self._tape.append((state, reset, update, recurrent_term, candidate))
            state = state + update * (candidate - state)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )
        scores, self._votes = (
            np.stack([weights["attention"], weights["output"]]) @ self._states
        ).swapaxes(0, 1)
        scores = np.where(mask, scores, _MASKED_LOGIT)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient ``d_logits`` through time and return the weight and input gradients."""
        weights = self._weights
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._votes - self._pooled)
        grads = {
            name: np.zeros_like(weights[name]) for name in ("input", "state", "bias")
        } | {
            "attention": np.einsum("tfs,ts->f", self._states, d_scores),
            "output": np.einsum("tfs,ts->f", self._states, d_step_logits),
            "offset": d_logits.sum(keepdims=True),
        }
        d_states = (
            weights["attention"][:, None] * d_scores[:, None]
            + weights["output"][:, None] * d_step_logits[:, None]
        )
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_states = np.stack([d_forward, d_backward[::-1]], axis=1)
        d_inputs = np.empty_like(self._inputs)
        d_state = 0
        for step, (state, reset, update, recurrent_term, candidate) in reversed(
            list(enumerate(self._tape))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (candidate - state) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ self._inputs[step]
            grads["state"] += d_state_proj @ state.mT
            grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_inputs[step] = d_input_proj.mT @ weights["input"]
            d_state = d_state * (1 - update) + weights["state"].mT @ d_state_proj
        return grads, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
