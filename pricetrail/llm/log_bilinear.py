"""A log-bilinear language model trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are scaled by per-position diagonal matrices and summed to give a predicted embedding. A token's
logit is the dot product of that prediction with its output embedding, plus a bias and its log unigram probability, so
an untrained model equals the unigram model. The softmax is factored into a class and a token within that class, so
exact normalisation takes two small matrix products instead of one over the whole vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricetrail.llm.arrays import (
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
    find_run_starts,
    sigmoid,
)

_NOISE_SAMPLES = 8
# Number of same-class tokens that share noise samples, so the noise terms can be computed as matrix products.
_GROUP = 32
_LEARNING_RATE = 0.1
_FIRST_SQUARES = 2.0


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model parameters. The output layer has one row per token, followed by one row per class.

    Attributes:
        state: Two rows: the flattened parameters and their sums of squared gradients. Averaging states averages models.
        n_inputs: The input vocabulary size.
        context: The number of preceding tokens used for each prediction.
        dimension: The embedding dimension.
        bounds: Output row offsets: the start of each class's tokens, the start of the class rows, then the row count.
        shares: Each output row's unigram probability, normalised within its softmax.
    """

    state: np.ndarray
    n_inputs: int
    context: int
    dimension: int
    bounds: np.ndarray
    shares: np.ndarray

    @classmethod
    def untrained(
        cls, masses: np.ndarray, n_inputs: int, context_size: int, embedding_dim: int
    ) -> LogBilinear:
        """Initialise a model from positive unigram masses. Classes are balanced by their sum of sqrt(mass)."""
        sqrt_masses = np.sqrt(masses)
        starts = find_run_starts(
            (
                (np.cumsum(sqrt_masses) - sqrt_masses)
                / sqrt_masses.sum()
                * np.sqrt(len(masses) / 2)
            ).astype(int)
        )
        class_masses = np.add.reduceat(masses, starts)
        within_class_probs = masses / np.repeat(
            class_masses, np.diff(starts, append=len(masses))
        )
        priors = np.concatenate([within_class_probs, class_masses / masses.sum()])
        state = np.zeros(
            (2, (n_inputs + context_size + len(priors)) * embedding_dim + len(priors)),
            np.float32,
        )
        model = cls(
            state,
            n_inputs,
            context_size,
            embedding_dim,
            np.append(starts, [len(masses), len(priors)]),
            priors,
        )
        inputs, position_weights, _, _ = model._parts(state[0])
        inputs[:] = np.random.default_rng(0).normal(0, 0.05, inputs.shape)
        position_weights[:] = 1
        state[1] = _FIRST_SQUARES
        return model

    def with_state(self, state: np.ndarray) -> LogBilinear:
        """Return a model of the same shape with a copy of `state`."""
        state_copy = state.astype(np.float32).reshape(2, -1)
        return type(self)(
            state_copy,
            self.n_inputs,
            self.context,
            self.dimension,
            self.bounds,
            self.shares,
        )

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's normalised probability. `contexts` has one row per context position."""
        inputs, position_weights, outputs, biases = self._parts(self.state[0])
        logit_offsets = (biases + np.log(self.shares)).astype(np.float32)[:, None]
        scaled_inputs = inputs * position_weights[:, None]

        def log_softmax(
            predicted: np.ndarray, output_rows: slice, targets: np.ndarray | int
        ) -> np.ndarray:
            logits = outputs[output_rows] @ predicted.T
            logits += logit_offsets[output_rows]
            logits -= logits.max(axis=0)
            target_logits = logits[targets, np.arange(len(predicted))]
            return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

        log_probs = np.zeros(len(tokens))
        class_rows = slice(*self.bounds[-2:])
        order, sizes = self._by_class(tokens)
        for class_id, token_indices in enumerate(
            np.split(order, np.cumsum(sizes)[:-1])
        ):
            token_rows = slice(*self.bounds[class_id : class_id + 2])
            for batch in np.array_split(token_indices, len(token_indices) // 1024 + 1):
                predicted = sum(
                    table.take(input_ids[batch], axis=0)
                    for table, input_ids in zip(scaled_inputs, contexts)
                )
                within_class_log_probs = log_softmax(
                    predicted, token_rows, tokens[batch] - token_rows.start
                )
                log_probs[batch] = (
                    log_softmax(predicted, class_rows, class_id)
                    + within_class_log_probs
                )
        return log_probs

    def learn(
        self, contexts: np.ndarray, tokens: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Take one AdaGrad step on the NCE objective, contrasting the tokens and their classes with unigram noise."""
        inputs, position_weights, outputs, biases = self._parts(self.state[0])
        gradient = np.zeros_like(self.state[0])
        grad_inputs, grad_positions, grad_outputs, grad_biases = self._parts(gradient)
        # The unigram term in the logit cancels the noise probability, leaving only the log of the sample count.
        nce_biases = biases - np.float32(np.log(_NOISE_SAMPLES))

        classes, token_indices, mask = self._groups(tokens)
        contexts = contexts.take(token_indices, axis=1)
        predicted = sum(
            (inputs * scale).take(input_ids, axis=0)
            for scale, input_ids in zip(position_weights, contexts)
        )
        grad_predicted = np.zeros_like(predicted)
        class_rows = np.broadcast_to(
            (self.bounds[-2] + classes)[:, None], token_indices.shape
        )
        for targets, softmax_ids in (
            (tokens[token_indices], classes),
            (class_rows, np.full(len(classes), len(self.bounds) - 2)),
        ):
            noise = self._draw(softmax_ids, rng)
            target_vectors = outputs.take(targets, axis=0)
            noise_vectors = outputs.take(noise, axis=0)
            grad_target_logits = mask * sigmoid(
                -np.einsum("gnd,gnd->gn", predicted, target_vectors)
                - nce_biases[targets]
            )
            grad_noise_logits = -mask[:, None] * sigmoid(
                noise_vectors @ predicted.mT + nce_biases[noise][..., None]
            )
            grad_predicted += (
                grad_target_logits[..., None] * target_vectors
                + grad_noise_logits.mT @ noise_vectors
            )
            grad_outputs += _scatter_add_rows(
                targets, grad_target_logits[..., None] * predicted, len(outputs)
            )
            grad_outputs += _scatter_add_rows(
                noise, grad_noise_logits @ predicted, len(outputs)
            )
            np.add.at(grad_biases, targets.ravel(), grad_target_logits.ravel())
            np.add.at(
                grad_biases,
                noise.ravel(),
                np.einsum("gkn->gk", grad_noise_logits).ravel(),
            )
        for position, input_ids in enumerate(contexts):
            grad_scaled = _scatter_add_rows(input_ids, grad_predicted, len(inputs))
            grad_positions[position] = np.einsum("vd,vd->d", grad_scaled, inputs)
            grad_inputs += grad_scaled * position_weights[position]

        self.state[1] += gradient**2
        self.state[0] += _LEARNING_RATE * gradient / np.sqrt(self.state[1])

    def _parts(self, flat: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split a flat array into views of the input embeddings, position weights, output embeddings and biases."""
        vectors = flat[: -len(self.shares)].reshape(-1, self.dimension)
        biases = flat[-len(self.shares) :]
        return *np.split(vectors, [self.n_inputs, self.n_inputs + self.context]), biases

    def _by_class(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the tokens by class, and the token count per class."""
        classes = lengths_to_group_ids(np.diff(self.bounds[:-1])).astype(np.int16)[
            tokens
        ]
        return np.argsort(classes, kind="stable"), np.bincount(
            classes, minlength=len(self.bounds) - 2
        )

    def _groups(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Batch tokens into same-class groups. Return each group's class, token indices and mask (0 for padding)."""
        order, sizes = self._by_class(tokens)
        n_groups = -(-sizes // _GROUP)
        slots = concat_ranges(_GROUP * lengths_to_offsets(n_groups)[:-1], sizes)
        token_indices = np.full((n_groups.sum(), _GROUP), -1)
        token_indices.ravel()[slots] = order
        return (
            lengths_to_group_ids(n_groups),
            token_indices,
            (token_indices >= 0).astype(np.float32),
        )

    def _draw(self, softmax_ids: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample noise rows per softmax. Each one's priors sum to 1, so softmax n spans [n, n + 1] of the cumulative sum."""
        quantiles = (
            np.arange(_NOISE_SAMPLES) + rng.random((len(softmax_ids), _NOISE_SAMPLES))
        ) / _NOISE_SAMPLES
        samples = np.searchsorted(
            np.cumsum(self.shares), softmax_ids[:, None] + quantiles
        )
        return np.clip(
            samples,
            self.bounds[softmax_ids, None],
            self.bounds[softmax_ids + 1, None] - 1,
        )


def _scatter_add_rows(rows: np.ndarray, vectors: np.ndarray, n_rows: int) -> np.ndarray:
    """Scatter-add vectors into the given rows of a zero matrix. Uses flat indices, for which NumPy has a fast path."""
    sums = np.zeros((n_rows, vectors.shape[-1]), np.float32)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(rows, axis=0)
    np.add.at(sums.ravel(), flat_indices.ravel(), vectors.ravel())
    return sums
