"""Log-bilinear language model (Mnih and Hinton, 2007), trained following Mnih and Teh (2012).

The model predicts an embedding from the preceding tokens and scores each token by its dot product
with that embedding. Scores are offsets from a fixed prior, which also serves as the noise
distribution for noise-contrastive estimation (NCE).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class LogBilinearModel:
    """Model architecture. Parameters are one flat array so they can be averaged across tasks."""

    prior: np.ndarray
    context: int = 3
    dimensions: int = 32

    def initial(self) -> np.ndarray:
        """Return initial parameters, with which the model predicts the prior."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        input_embeddings, context_weights, _, _ = self._parts(parameters)
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        context_weights[:] = np.eye(self.dimensions)
        return parameters

    def examples(
        self, sequences: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sequences, each left-padded with start tokens, and target positions."""
        padding = np.full(self.context, len(self.prior), np.uint16)
        tokens = np.concatenate(
            [part for sequence in sequences for part in (padding, sequence)]
        )
        return tokens, np.flatnonzero(tokens < len(self.prior))

    def fit(
        self,
        parameters: np.ndarray,
        sequences: Sequence[np.ndarray],
        rng: np.random.Generator,
        learning_rate: float,
        batch_size: int,
        noise_samples: int,
    ) -> np.ndarray:
        """Run one epoch of Adam on the NCE loss, decaying the learning rate linearly to zero."""
        parameters = parameters.copy()
        tokens, positions = self.examples(sequences)
        rng.shuffle(positions)
        prior_cdf = np.cumsum(self.prior)[:-1]
        first_moment, second_moment = np.zeros((2, len(parameters)), np.float32)
        num_steps = math.ceil(len(positions) / batch_size)
        for step in range(1, num_steps + 1):
            # Systematic sampling, shared across the batch, has much lower variance than independent draws.
            noise_ids = prior_cdf.searchsorted(
                (np.arange(noise_samples) + rng.random()) / noise_samples
            )
            batch = positions[(step - 1) * batch_size : step * batch_size]
            gradient = self.gradient(parameters, tokens, batch, noise_ids)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * (1 - (step - 1) / num_steps)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
        return parameters

    def gradient(
        self,
        parameters: np.ndarray,
        tokens: np.ndarray,
        positions: np.ndarray,
        noise_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the mean NCE loss for the tokens at `positions` against `noise_ids`."""
        input_embeddings, context_weights, output_embeddings, biases = self._parts(
            parameters
        )
        contexts = self._histories(tokens, positions)
        targets = tokens[positions].astype(np.intp)
        predicted = self._predict(input_embeddings @ context_weights, contexts)
        target_vectors = output_embeddings[targets]
        noise_vectors = output_embeddings[noise_ids]
        log_k = math.log(len(noise_ids))
        target_error = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_vectors)
                + biases[targets]
                - log_k
            )
            - 1
        )
        noise_error = _sigmoid(
            predicted @ noise_vectors.T + (biases[noise_ids] - log_k)
        )
        grad_predicted = (
            target_error[:, None] * target_vectors + noise_error @ noise_vectors
        )

        gradient = np.empty_like(parameters)
        grad_inputs, grad_context_weights, grad_outputs, grad_biases = self._parts(
            gradient
        )
        grad_projected = np.stack(
            [
                _sum_by_group(ids, grad_predicted, len(input_embeddings))
                for ids in contexts
            ]
        )
        grad_inputs[:] = (grad_projected @ context_weights.transpose(0, 2, 1)).sum(
            axis=0
        )
        grad_context_weights[:] = input_embeddings.T @ grad_projected
        output_ids = np.concatenate([targets, noise_ids])
        grad_per_sample = np.concatenate(
            [target_error[:, None] * predicted, noise_error.T @ predicted]
        )
        grad_outputs[:] = _sum_by_group(
            output_ids, grad_per_sample, len(output_embeddings)
        )
        errors = np.concatenate([target_error, noise_error.sum(axis=0)])
        grad_biases[:] = np.bincount(output_ids, errors, len(biases))
        return gradient / np.float32(len(positions))

    def log_probabilities(
        self, parameters: np.ndarray, sequences: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the natural log probability of each token, normalised with a full softmax."""
        input_embeddings, context_weights, output_embeddings, biases = self._parts(
            parameters
        )
        projected = input_embeddings @ context_weights
        offsets = (biases + np.log(self.prior)).astype(np.float32)
        tokens, positions = self.examples(sequences)
        log_probs = np.empty(len(positions))
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = positions[start : start + _SCORING_BATCH_SIZE]
            logits = (
                output_embeddings
                @ self._predict(projected, self._histories(tokens, batch)).T
            )
            logits += offsets[:, None]
            logits -= logits.max(axis=0)
            target_logits = logits[tokens[batch], np.arange(len(batch))]
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            log_probs[start : start + len(batch)] = target_logits - np.log(sum_exp)
        return log_probs

    def _histories(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return tokens[positions - np.arange(1, self.context + 1)[:, None]].astype(
            np.intp
        )

    def _predict(self, projected: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        return sum(table.take(ids, axis=0) for table, ids in zip(projected, contexts))

    def _shapes(self) -> list[tuple[int, ...]]:
        """Return the shapes of the input embeddings, context weights, output embeddings and biases.

        The input embeddings have an extra row for the start token, and there is one weight matrix
        per context position.
        """
        vocab_size, dim = len(self.prior), self.dimensions
        return [
            (vocab_size + 1, dim),
            (self.context, dim, dim),
            (vocab_size, dim),
            (vocab_size,),
        ]

    def _parts(self, flat_array: np.ndarray) -> list[np.ndarray]:
        views, offset = [], 0
        for shape in self._shapes():
            views.append(flat_array[offset : offset + math.prod(shape)].reshape(shape))
            offset += math.prod(shape)
        return views


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    dim = values.shape[1]
    flat_indices = (group_ids[:, None] * dim + np.arange(dim)).ravel()
    return (
        np.bincount(flat_indices, values.ravel(), num_groups * dim)
        .reshape(num_groups, dim)
        .astype(np.float32)
    )
