"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays put the time axis first and the batch axis last, so each gate is contiguous in memory. Both
directions are computed together along an axis of size two; the second reads the window in reverse.
"""

from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """The model weights, or their gradients, which have the same shapes.

    The gates have no separate bias. Instead, one input feature is 1 for tokens and 0 for padding,
    so the reverse direction's hidden state stays zero over the padding.
    """

    entering: np.ndarray
    """Input-to-hidden weights for the update gate, reset gate and candidate state, per direction."""
    recurrent: np.ndarray
    """Hidden-to-hidden weights for the update gate, reset gate and candidate state."""
    heads: np.ndarray
    """Output weights that map the hidden state to a token's attention score and logit."""
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        input_size: int,
        hidden_size: int,
        max_timescale: int,
        rng: np.random.Generator,
    ) -> "Network":
        """Initialise small random weights, assuming the last input feature is the token mask.

        Update gates use chrono initialisation (Tallec and Ollivier, 2018), with timescales from 1
        to ``max_timescale`` tokens, to capture long-range dependencies from the start of training.
        """
        shapes = (
            (2, 3 * hidden_size, input_size),
            (2, 3 * hidden_size, hidden_size),
            (2, 2, hidden_size),
        )
        weights = (
            rng.normal(0, shape[-1] ** -0.5, shape).astype("f4") for shape in shapes
        )
        net = cls(*weights, np.zeros(1, "f4"))
        net.entering[:, :hidden_size, -1] = -np.linspace(
            0, np.log(max_timescale), hidden_size
        )
        return net


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over a batch of windows; ``logits`` holds one value per window.

    ``inputs`` has shape (time, batch, features), and ``mask`` is true for real tokens. Windows
    must be right-padded with zeros and contain at least one token.
    """

    def __init__(
        self, net: Network, inputs: np.ndarray, mask: np.ndarray, learning: bool
    ):
        hidden_size = net.recurrent.shape[-1]
        self._net = net
        self._inputs = inputs
        self._steps = []
        state = np.zeros((2, hidden_size, inputs.shape[1]), inputs.dtype)
        outputs = np.empty((len(inputs), 2, 2, inputs.shape[1]), inputs.dtype)
        for t in range(len(inputs)):
            x_proj = net.entering @ inputs[[t, ~t]].mT
            h_proj = net.recurrent @ state
            gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            h_cand_proj = h_proj[:, 2 * hidden_size :]
            candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * h_cand_proj)
            prev_state = state
            state = state + update * (candidate - state)
            outputs[t] = net.heads @ state
            if learning:
                self._steps.append(
                    (prev_state, state, update, reset, h_cand_proj, candidate)
                )

        # The output layer is linear, so pooling token logits is equivalent to pooling hidden states.
        scores, self._votes = (outputs[:, 0] + outputs[::-1, 1]).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        weights = np.exp(scores - scores.max(axis=0))
        self._attention = weights / weights.sum(axis=0)
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + net.bias

    def backward(self, d_logits: np.ndarray) -> tuple[Network, np.ndarray]:
        """Backpropagate through time and return the weight and input gradients."""
        net, inputs = self._net, self._inputs
        d_token_logits = self._attention * d_logits
        d_outputs = np.stack(
            [d_token_logits * (self._votes - self._pooled), d_token_logits], axis=1
        )
        d_weight_ih, d_weight_hh, d_heads = map(np.zeros_like, net[:3])
        d_inputs, d_state = np.zeros_like(inputs), 0
        for t in reversed(range(len(inputs))):
            prev_state, state, update, reset, h_cand_proj, candidate = self._steps[t]
            d_output = d_outputs[[t, ~t]]
            d_heads += d_output @ state.mT
            d_state = d_state + net.heads.mT @ d_output

            d_state_gated = d_state * update
            d_update = d_state_gated * (candidate - prev_state) * (1 - update)
            d_candidate = d_state_gated * (1 - candidate**2)
            d_h_cand_proj = d_candidate * reset
            d_reset = d_h_cand_proj * h_cand_proj * (1 - reset)
            d_x_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_h_proj = np.concatenate([d_update, d_reset, d_h_cand_proj], axis=1)

            d_weight_ih += d_x_proj @ inputs[[t, ~t]]
            d_weight_hh += d_h_proj @ prev_state.mT
            d_x_forward, d_x_reverse = d_x_proj.mT @ net.entering
            d_inputs[t] += d_x_forward
            d_inputs[~t] += d_x_reverse
            d_state = d_state - d_state_gated + net.recurrent.mT @ d_h_proj
        return (
            Network(d_weight_ih, d_weight_hh, d_heads, d_logits.sum(keepdims=True)),
            d_inputs,
        )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with gradients clipped to a global norm of 1."""

    def __init__(self, net: Network):
        self._net, self._steps = net, 0
        self._moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in net
        ]

    def step(self, grads: Network, learning_rate: float) -> None:
        """Update the network's weights in place."""
        self._steps += 1
        clip_divisor = max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        )
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weights, grad, (first_moment, second_moment) in zip(
            self._net, grads, self._moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(grad / clip_divisor) - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
