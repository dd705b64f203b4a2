"""Executor-side training: one pass of mini-batch AdaGrad over a single shard of examples."""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from tonemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Steps scale with the square root of a token's shard count, up to this cap. Past it, shards are large enough not to need more.
_MAX_SHARDS_PER_TOKEN = 256


class Shard(NamedTuple):
    """Examples stored as flat arrays. `tokens` concatenates all examples' tokens as indices into the weights."""

    tokens: np.ndarray
    lengths: np.ndarray
    classes: np.ndarray
    folds: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        return cls(**np.load(io.BytesIO(data)))

    def shuffled(self, rng: np.random.Generator) -> Shard:
        order = rng.permutation(len(self.lengths))
        lengths = self.lengths[order]
        shifts = np.repeat(np.cumsum(self.lengths)[order] - np.cumsum(lengths), lengths)
        tokens = self.tokens[np.arange(len(shifts)) + shifts]
        return Shard(tokens, lengths, self.classes[order], self.folds[order])


class TokenState(NamedTuple):
    """A shard's per-token state. `weights` and `squares` (summed squared gradients) have shape (token, model, *).

    `idf` scales a token's counts, and `holders` is the number of shards containing the token.
    """

    weights: np.ndarray
    squares: np.ndarray
    idf: np.ndarray
    holders: np.ndarray


def _sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    width = values.shape[1] * values.shape[2]
    flat_indices = (group_ids[:, None] * width + np.arange(width)).ravel()
    return (
        np.bincount(flat_indices, values.ravel(), num_groups * width)
        .astype(float, copy=False)
        .reshape(num_groups, *values.shape[1:])
    )


def run_gradient_descent(
    shard: Shard,
    state: TokenState,
    lr_schedule: np.ndarray,
    skipped_folds: np.ndarray,
    size: int,
    weight_decay: float,
) -> np.ndarray:
    """Update `state` in place in mini-batches of `size` examples and return each model's total loss.

    `lr_schedule` (point, model) holds learning rates at evenly spaced points in the pass. Each model holds out its fold
    in `skipped_folds`. A token is updated as if every shard containing it had seen the same gradient, so averaging the
    shards makes as much progress as one pass over all their examples. Weight decay applies on each update of a token.
    """
    weights = state.weights
    grad_sq_sums = state.squares
    losses = np.zeros(weights.shape[1])
    offsets = np.concatenate([[0], np.cumsum(shard.lengths)])
    num_examples = len(shard.lengths)
    for start in range(0, num_examples, size):
        end = min(start + size, num_examples)
        rows = np.arange(end - start)
        classes = shard.classes[start:end]
        tokens = shard.tokens[offsets[start] : offsets[end]]
        token_rows = np.repeat(rows, shard.lengths[start:end])
        train_mask = shard.folds[start:end, None] != skipped_folds

        logits = _sum_by(token_rows, weights[tokens], len(rows))
        logits -= logits.max(axis=2, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=2, keepdims=True))
        losses -= (logits[rows, :, classes] * train_mask).sum(axis=0)
        errors = np.exp(logits)
        errors[rows, :, classes] -= 1

        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        idf = state.idf[unique_tokens, None, None]
        shard_counts = np.minimum(
            state.holders[unique_tokens, None, None], _MAX_SHARDS_PER_TOKEN
        )
        gradient = idf * _sum_by(
            inverse, (errors * train_mask[:, :, None])[token_rows], len(unique_tokens)
        )
        grad_sq = (gradient**2).sum(axis=2, keepdims=True)
        grad_sq_sums[unique_tokens] += shard_counts * grad_sq
        segment, remainder = divmod(start * (len(lr_schedule) - 1), num_examples)
        lr = (
            lr_schedule[segment]
            + (lr_schedule[segment + 1] - lr_schedule[segment])
            * remainder
            / num_examples
        )
        step = (
            (grad_sq > 0)
            * lr[:, None]
            * shard_counts
            / np.sqrt(1 + grad_sq_sums[unique_tokens])
        )
        weights[unique_tokens] = (weights[unique_tokens] - step * idf * gradient) / (
            1 + step * weight_decay
        )
    return losses
