"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to bags rather than to individual instances. The model encodes each instance, computes gated attention
weights within each bag, and classifies the attention-weighted mean of the instance embeddings.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pricetrail.llm.arrays import lengths_to_offsets, concat_ranges, sigmoid

_BATCH_BAGS = 64
_FIRST_RATE, _MOMENTUM, _MEMORY = 0.02, 0.9, 0.999


@dataclass(frozen=True)
class Bags:
    """A batch of bags. `features` has one row per instance, ordered by bag, and `sizes` holds the positive bag sizes."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        """Select the bags at the given indices."""
        return Bags(
            self.features[
                concat_ranges(
                    lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
                )
            ],
            self.sizes[indices],
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-instance values to one value per bag."""
        return ufunc.reduceat(values, lengths_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each bag's value to its instances."""
        return np.repeat(values, self.sizes, axis=0)


class Activations(NamedTuple):
    """Forward-pass activations. The first four fields have one row per instance, and the last two have one per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


class GatedAttention(NamedTuple):
    """Parameters of the gated attention model."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, n_hidden: int = 32, n_gates: int = 16
    ) -> GatedAttention:
        """Initialize a model that predicts a probability of 0.5 for every bag."""
        rng = np.random.default_rng(0)
        encoder = rng.normal(0, 0.1, (n_features, n_hidden))
        content, gate = rng.normal(0, n_hidden**-0.5, (2, n_hidden, n_gates))
        return cls(
            encoder,
            np.zeros(n_hidden),
            content,
            gate,
            np.zeros(n_gates),
            np.zeros(n_hidden),
            np.zeros(1),
        )

    @classmethod
    def fit(
        cls,
        bags: Bags,
        labels: np.ndarray,
        weights: np.ndarray,
        steps: int = 800,
        weight_decay: float = 1e-3,
    ) -> GatedAttention:
        """Minimize the L2-regularized log loss with Adam, sampling bags in proportion to their `weights`."""
        model = cls.untrained(bags.features.shape[1])
        rng = np.random.default_rng(0)
        moments = [np.zeros((2, *param.shape)) for param in model]
        for step, batch_idx in enumerate(
            rng.choice(len(labels), (steps, _BATCH_BAGS), p=weights / weights.sum()), 1
        ):
            step_size = (
                _FIRST_RATE
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - _MEMORY**step)
                / (1 - _MOMENTUM**step)
            )
            grads = model.gradients(bags.take(batch_idx), labels[batch_idx])
            for param, grad, (first_moment, second_moment) in zip(
                model, grads, moments
            ):
                grad = grad + weight_decay * param
                first_moment += (1 - _MOMENTUM) * (grad - first_moment)
                second_moment += (1 - _MEMORY) * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def forward(self, bags: Bags) -> Activations:
        """Run a forward pass and return the activations, including each bag's predicted probability."""
        encoded = np.tanh(bags.features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        scores = (content * gate) @ self.attention
        exp_scores = np.exp(scores - bags.spread(bags.reduce(np.maximum, scores)))
        attention = exp_scores / bags.spread(bags.reduce(np.add, exp_scores))
        pooled = bags.reduce(np.add, attention[:, None] * encoded)
        return Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ self.output + self.output_bias),
        )

    def gradients(self, bags: Bags, labels: np.ndarray) -> GatedAttention:
        """Compute the gradient of the mean log loss with respect to each parameter."""
        encoded, content, gate, attention, pooled, probability = self.forward(bags)
        d_logit = (probability - labels) / len(labels)
        weighted_d_logit = attention * bags.spread(d_logit)
        d_scores = weighted_d_logit * (
            encoded @ self.output - bags.spread(pooled @ self.output)
        )
        d_gated = np.outer(d_scores, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(weighted_d_logit, self.output)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_encoded *= 1 - encoded**2
        return GatedAttention(
            encoder=bags.features.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_scores @ (content * gate),
            output=d_logit @ pooled,
            output_bias=d_logit.sum(keepdims=True),
        )
