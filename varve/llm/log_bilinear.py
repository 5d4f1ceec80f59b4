"""A log-bilinear language model (Mnih and Hinton, 2007), trained with noise-contrastive estimation (NCE).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific matrix. A token's
logit is its log frequency plus the dot product of that vector with the token's output embedding. The softmax is
class-factored (Baltescu and Blunsom, 2015): the model predicts a group and then a member of that group, so exact
normalisation takes two small softmaxes instead of one over the whole vocabulary.
"""

import numpy as np

from varve.llm.ragged import RaggedArray, sizes_to_bounds, concat_ranges
from varve.llm.training import sigmoid

_GROUP_SIZE = 128
_NOISE_SAMPLES = 8
_TOKENS_SHARING_NOISE = 32
_SAFE_EXPONENT = 60
# Small enough for a batch's logits to fit in the CPU cache.
_TOKENS_PER_MATMUL = 768


class LogBilinear:
    """Log-bilinear model, initialised to the unigram model of ``counts``, which should be positive and descending.

    ``parameters`` stacks all weights as rows of one matrix: context embeddings, the start token, position matrices,
    group embeddings and member embeddings. The last component of a predicted vector is fixed at 1 for the bias term.
    """

    def __init__(
        self, counts: np.ndarray, context: int, dimensions: int, seed: int = 0
    ) -> None:
        self.context = context
        self._start = len(counts)
        group_ids = np.arange(len(counts)) // _GROUP_SIZE
        group_counts = np.bincount(group_ids, counts)
        self._positions = slice(self._start + 1, self._start + 1 + context * dimensions)
        self._groups = _GroupedSoftmax(
            group_counts, np.zeros(len(group_counts), np.int64), self._positions.stop
        )
        self._members = _GroupedSoftmax(counts, group_ids, self._groups.rows.stop)
        self.parameters = np.zeros((self._members.rows.stop, dimensions), np.float32)
        self.parameters[: self._start + 1] = np.random.default_rng(seed).normal(
            0, 0.1, (self._start + 1, dimensions)
        )
        self.parameters[self._positions] = np.vstack(
            [np.eye(dimensions) / (i + 1) for i in range(context)]
        )

    def contexts(self, sequences: RaggedArray) -> np.ndarray:
        """Return each token's context window, most recent token first, padded with the start token."""
        positions = concat_ranges(0, sequences.sizes)
        lags = range(1, self.context + 1)
        lagged_ids = [
            np.where(positions >= lag, np.roll(sequences.values, lag), self._start)
            for lag in lags
        ]
        return np.column_stack(lagged_ids)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the normalised natural-log probability of each target token given its context."""
        log_probs = np.empty(len(targets))
        group_ids = (targets // _GROUP_SIZE).astype(np.int16)
        by_group = RaggedArray(
            np.argsort(group_ids, kind="stable"),
            sizes_to_bounds(np.bincount(group_ids)),
        )
        group_weights = self._groups.scorers(self.parameters)
        member_weights = self._members.scorers(self.parameters)
        for group in np.flatnonzero(by_group.sizes):
            indices = by_group.row(group)
            weights = member_weights[group * _GROUP_SIZE : (group + 1) * _GROUP_SIZE]
            for batch in np.array_split(
                indices, -(-len(indices) // _TOKENS_PER_MATMUL)
            ):
                predicted = self._predict(contexts.take(batch, axis=0))[1].T
                member_log_probs = _log_softmax_at(
                    weights @ predicted, targets[batch] % _GROUP_SIZE
                )
                log_probs[batch] = (
                    _log_softmax_at(group_weights @ predicted, group) + member_log_probs
                )
        return log_probs

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the gradient (ascent direction) of the NCE objective, with noise sampled by frequency."""
        grad = np.zeros_like(self.parameters)
        context_vectors, predicted = self._predict(contexts)
        predicted_grad = self._groups.contrast(
            self.parameters, predicted, targets // _GROUP_SIZE, rng, grad
        )
        predicted_grad += self._members.contrast(
            self.parameters, predicted, targets, rng, grad
        )
        predicted_grad[:, -1] = 0
        grad[self._positions] = context_vectors.T @ predicted_grad
        _scatter_add_rows(
            grad, contexts, predicted_grad @ self.parameters[self._positions].T
        )
        return grad

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_vectors = self.parameters.take(contexts, axis=0).reshape(
            len(contexts), -1
        )
        predicted = context_vectors @ self.parameters[self._positions]
        predicted[:, -1] = 1
        return context_vectors, predicted


class Adagrad:
    """Row-wise Adagrad optimizer: each row's learning rate decays with its accumulated squared gradients."""

    def __init__(self, num_rows: int, learning_rate: float) -> None:
        self.squares = np.ones(num_rows, np.float32)
        self._rate = learning_rate

    def step(self, parameters: np.ndarray, grad: np.ndarray) -> None:
        """Take one gradient ascent step. Modifies both ``parameters`` and ``grad`` in place."""
        self.squares += np.einsum("ij,ij->i", grad, grad) / grad.shape[1]
        grad *= (self._rate / np.sqrt(self.squares))[:, None]
        parameters += grad


class _GroupedSoftmax:
    """Softmax within contiguous groups of outcomes. Its weights are the parameter rows starting at ``first_row``."""

    def __init__(
        self, counts: np.ndarray, group_ids: np.ndarray, first_row: int
    ) -> None:
        self.rows = slice(first_row, first_row + len(counts))
        self._family_of = group_ids.astype(np.int16)
        priors = counts / np.bincount(group_ids, counts)[group_ids]
        self._log_shares = np.log(priors).astype(np.float32)
        self._cumulative_shares = np.cumsum(priors)

    def scorers(self, parameters: np.ndarray) -> np.ndarray:
        """Return the output embeddings with the log priors added to their biases."""
        vectors = parameters[self.rows].copy()
        vectors[:, -1] += self._log_shares
        return vectors

    def contrast(
        self,
        parameters: np.ndarray,
        predicted: np.ndarray,
        targets: np.ndarray,
        rng: np.random.Generator,
        grad: np.ndarray,
    ) -> np.ndarray:
        """Add the output embeddings' NCE gradient to ``grad`` and return the gradient of the predicted vectors.

        Noise is sampled from the priors, so the log priors cancel out of the logits. Tokens in the same group are
        packed into fixed-size blocks that share noise samples, which allows a batched matrix multiplication.
        Padding slots are zero and contribute no gradient.
        """
        vectors = parameters[self.rows]
        group_ids = self._family_of[targets]
        sizes = np.bincount(group_ids)
        block_counts = -(-sizes // _TOKENS_SHARING_NOISE)
        slots = np.empty(len(targets), np.int64)
        slots[np.argsort(group_ids, kind="stable")] = concat_ranges(
            sizes_to_bounds(block_counts)[:-1] * _TOKENS_SHARING_NOISE, sizes
        )
        blocks = np.zeros(
            (block_counts.sum(), _TOKENS_SHARING_NOISE, predicted.shape[1]), np.float32
        )
        blocks.reshape(-1, predicted.shape[1])[slots] = predicted

        draws = np.repeat(np.arange(len(sizes)), block_counts)[:, None] + rng.random(
            (len(blocks), _NOISE_SAMPLES)
        )
        noise_ids = np.searchsorted(self._cumulative_shares[:-1], draws)
        true_vectors = vectors.take(targets, axis=0)
        noise_vectors = vectors.take(noise_ids, axis=0)
        log_num_samples = np.float32(np.log(_NOISE_SAMPLES))
        true_error = sigmoid(
            log_num_samples - np.einsum("ij,ij->i", predicted, true_vectors)
        )[:, None]
        noise_error = sigmoid(blocks @ noise_vectors.mT - log_num_samples)

        _scatter_add_rows(grad[self.rows], targets, true_error * predicted)
        _scatter_add_rows(grad[self.rows], noise_ids, -(noise_error.mT @ blocks))
        return true_error * true_vectors - (noise_error @ noise_vectors).reshape(
            -1, predicted.shape[1]
        ).take(slots, axis=0)


def _log_softmax_at(logits: np.ndarray, rows: np.ndarray | int) -> np.ndarray:
    """Return each column's log-softmax at the given row. Overwrites ``logits``."""
    if max(logits.max(), -logits.min()) > _SAFE_EXPONENT:
        logits -= logits.max(axis=0)
    target_logits = logits[rows, np.arange(logits.shape[1])]
    return target_logits - np.log(
        np.ones(len(logits), np.float32) @ np.exp(logits, out=logits)
    )


def _scatter_add_rows(out: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``out[rows] += values``, accumulating over duplicate row indices.

    Pairs of floats are added as complex numbers, which halves the work. The views also restore numpy's built-in
    dtype instance: ``add.at`` is twenty times slower on the equal but distinct dtype of an unpickled array.
    """
    pairs = out.view(np.complex64)
    for column, addends in zip(
        pairs.T, values.view(np.complex64).reshape(rows.size, -1).T
    ):
        np.add.at(column, rows.reshape(-1), addends)
