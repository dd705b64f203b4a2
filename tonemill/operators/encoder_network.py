"""Executor-side fine-tuning: the forward and backward passes of a post-norm transformer encoder.

Each layer returns its output and a backward function that maps the output gradient to the input gradient.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, starmap
from operator import iadd

import numpy as np

from tonemill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

HEAD_WIDTH = 16

_EPSILON = 1e-5
_MAX_ATTENTION_ELEMENTS = 1 << 17

Tensors = dict[str, np.ndarray]
OutputWithBackward = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]


def bucket_by_length(
    sequences: Sequence[Sequence[int]],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (indices, ids, mask) for each bucket of similar-length sequences, to reduce padding overhead."""
    lengths = np.array([len(ids) for ids in sequences])
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        max_length = lengths[remaining[0]]
        indices, remaining = np.split(
            remaining, [max(_MAX_ATTENTION_ELEMENTS // max_length**2, 1)]
        )
        mask = np.arange(max_length) < lengths[indices, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate([sequences[index] for index in indices])
        yield indices, ids, mask


def softmax(values: np.ndarray) -> np.ndarray:
    exps = np.exp(values - values.max(axis=-1, keepdims=True))
    return exps / exps.sum(axis=-1, keepdims=True)


def _row_means(values: np.ndarray) -> np.ndarray:
    return np.add.reduce(values, axis=1, keepdims=True) / values.shape[1]


class _PackedBatch:
    """A packed batch layout: one row per non-padding token, in sequence order, plus a final row shared by all padding.

    `padded` maps each mask position to its packed row. Attention scores are stored flat, with one segment per token.
    Training amplifies rounding errors, so sums over rows and scores use the same order as in the padded batch.
    """

    def __init__(self, mask: np.ndarray):
        lengths = mask.sum(axis=1)
        self.padded = np.where(mask.ravel(), mask.cumsum() - 1, lengths.sum())
        # NumPy starts from a segment's first element (here a fill value) and adds the rest in blocks of eight.
        widths = 1 + np.minimum(lengths + -lengths % 8, mask.shape[1])
        self._widths = widths.repeat(lengths)
        self._starts = self._widths.cumsum() - self._widths
        self._shapes = np.column_stack([lengths, widths]).tolist()
        bounds = (
            pairwise([0, *sizes.cumsum().tolist()])
            for sizes in (lengths, lengths * widths)
        )
        self._rows, self._cells = (list(starmap(slice, pairs)) for pairs in bounds)

    def products(
        self, left: np.ndarray, right: np.ndarray, fill: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return per-head dot products within each sequence, as a flat buffer and a square view per sequence."""
        flat = np.full((len(left), self._cells[-1].stop), fill, left.dtype)
        matrices = []
        right = right.swapaxes(1, 2)
        for rows, flat_slice, (length, width) in zip(
            self._rows, self._cells, self._shapes
        ):
            matrix = flat[:, flat_slice].reshape(len(left), length, width)[
                :, :, 1 : length + 1
            ]
            matrices.append(np.matmul(left[:, rows], right[:, :, rows], matrix))
        return flat, matrices

    def per_line(self, ufunc: np.ufunc, flat: np.ndarray) -> np.ndarray:
        """Reduce each segment with `ufunc` and repeat the result across that segment."""
        return ufunc.reduceat(flat, self._starts, axis=1).repeat(self._widths, axis=1)

    def mix(
        self, matrices: Iterable[np.ndarray], values: np.ndarray, out: np.ndarray
    ) -> None:
        """Multiply each sequence's matrix by its rows of `values`, writing the result to its rows of `out`."""
        for rows, matrix in zip(self._rows, matrices):
            np.matmul(matrix, values[:, rows], out[:, rows])


class EncoderPass:
    """A forward pass that computes `logits` from non-padding tokens. `gradients` backpropagates to every tensor."""

    def __init__(self, tensors: Tensors, ids: np.ndarray, mask: np.ndarray):
        self._tensors = tensors
        self._packing = _PackedBatch(mask)
        self._found = {}
        self._steps = []
        self._looked_up = {
            "pieces": np.append(ids[mask], 0),
            "places": np.append(mask.nonzero()[1], 0),
        }
        x = np.add(
            *(
                tensors[name].take(rows, axis=0)
                for name, rows in self._looked_up.items()
            )
        )
        x = self._taken(self._norm("norm", x))
        for layer in range(sum(name.endswith(".query.weight") for name in tensors)):
            x = self._taken(self._attend(f"layer{layer}", x))
            x = self._taken(self._norm(f"layer{layer}.norm1", x))
            x = self._taken(self._feed_forward(f"layer{layer}", x))
            x = self._taken(self._norm(f"layer{layer}.norm2", x))
        self.logits = self._taken(
            self._dense("head", self._taken(self._pool(x, mask)), np.arange(len(mask)))
        )

    def gradients(self, grad_logits: np.ndarray) -> Tensors:
        grad = grad_logits
        for backward in reversed(self._steps):
            grad = backward(grad)
        for name, rows in self._looked_up.items():
            grad_emb = self._found[name] = np.zeros(
                self._tensors[name].shape, grad.dtype
            )
            np.add.at(
                grad_emb.ravel(),
                (rows[:, None] * grad.shape[1] + np.arange(grad.shape[1])).ravel(),
                grad.ravel(),
            )
        return dict(self._found)

    def _taken(self, step: OutputWithBackward) -> np.ndarray:
        self._steps.append(step[1])
        return step[0]

    def _dense(
        self, name: str, x: np.ndarray, row_indices: np.ndarray
    ) -> OutputWithBackward:
        """Apply a linear layer. The weight gradient is accumulated over `row_indices`, in that order."""
        weight = self._tensors[f"{name}.weight"]
        grads = self._found

        def backward(grad: np.ndarray) -> np.ndarray:
            grads[f"{name}.weight"] = x.take(row_indices, axis=0).T @ grad.take(
                row_indices, axis=0
            )
            grads[f"{name}.bias"] = np.einsum("ij->j", grad)
            return grad @ weight.T

        result = x @ weight
        result += self._tensors[f"{name}.bias"]
        return result, backward

    def _norm(self, name: str, x: np.ndarray) -> OutputWithBackward:
        weight, grads, x_hat = (
            self._tensors[f"{name}.weight"],
            self._found,
            x - _row_means(x),
        )
        std = np.sqrt(_row_means(x_hat * x_hat) + _EPSILON)
        x_hat /= std

        def backward(grad: np.ndarray) -> np.ndarray:
            grads[f"{name}.weight"], grads[f"{name}.bias"] = np.einsum(
                "ij->j", grad * x_hat
            ), np.einsum("ij->j", grad)
            grad = grad * weight
            projection = x_hat * _row_means(grad * x_hat)
            grad -= _row_means(grad)
            grad -= projection
            return np.divide(grad, std, out=grad)

        result = x_hat * weight
        result += self._tensors[f"{name}.bias"]
        return result, backward

    def _attend(self, layer: str, x: np.ndarray) -> OutputWithBackward:
        def split_heads(values: np.ndarray) -> np.ndarray:
            return values.reshape(len(x), -1, HEAD_WIDTH).swapaxes(0, 1)

        packing, context = self._packing, np.zeros_like(x)
        qkv, grad_fns = zip(
            *(
                self._dense(f"{layer}.{name}", x, packing.padded)
                for name in ("query", "key", "value")
            )
        )
        queries, keys, values = map(split_heads, qkv)
        attn_flat, attn_weights = packing.products(queries, keys, -np.inf)
        attn_flat *= HEAD_WIDTH**-0.5
        attn_flat -= packing.per_line(np.maximum, attn_flat)
        np.exp(attn_flat, out=attn_flat)
        attn_flat /= packing.per_line(np.add, attn_flat)
        packing.mix(attn_weights, values, split_heads(context))
        result, backward_out = self._dense(f"{layer}.out", context, packing.padded)

        def backward(grad: np.ndarray) -> np.ndarray:
            grad_context = split_heads(backward_out(grad))
            grad_qkv = np.zeros((len(grad_fns), *x.shape), x.dtype)
            grad_flat, grad_scores = packing.products(grad_context, values, 0)
            grad_flat -= packing.per_line(np.add, grad_flat * attn_flat)
            grad_flat *= attn_flat
            grad_flat *= HEAD_WIDTH**-0.5
            grad_queries, grad_keys, grad_values = map(split_heads, grad_qkv)
            packing.mix(grad_scores, keys, grad_queries)
            packing.mix(
                (matrix.swapaxes(1, 2) for matrix in grad_scores), queries, grad_keys
            )
            packing.mix(
                (matrix.swapaxes(1, 2) for matrix in attn_weights),
                grad_context,
                grad_values,
            )
            return grad + reduce(
                iadd,
                (grad_fn(grad_proj) for grad_fn, grad_proj in zip(grad_fns, grad_qkv)),
            )

        return x + result, backward

    def _feed_forward(self, layer: str, x: np.ndarray) -> OutputWithBackward:
        hidden, backward_up = self._dense(f"{layer}.up", x, self._packing.padded)
        result, backward_down = self._dense(
            f"{layer}.down", np.maximum(hidden, 0, out=hidden), self._packing.padded
        )
        return x + result, lambda grad: grad + backward_up(
            backward_down(grad) * (hidden > 0)
        )

    def _pool(self, x: np.ndarray, mask: np.ndarray) -> OutputWithBackward:
        lengths = mask.sum(axis=1)
        sequence_indices = np.append(mask.nonzero()[0], 0)
        weights = np.append(1 / lengths.repeat(lengths), 0).astype(x.dtype)[:, None]
        weighted = (
            (x * weights).take(self._packing.padded, axis=0).reshape(*mask.shape, -1)
        )
        return (
            np.einsum("bij->bj", weighted),
            lambda grad: grad.take(sequence_indices, axis=0) * weights,
        )


@dataclass
class AdamW:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). `steps` counts the updates applied to `tensors`.

    The entries of `tensors`, `means` and `squares` become views into one flat buffer per dict, updated in place.
    """

    tensors: Tensors
    means: Tensors
    squares: Tensors
    steps: int
    weight_decay: float

    def __post_init__(self):
        shapes, self._flat = {
            name: tensor.shape for name, tensor in self.tensors.items()
        }, []
        ends = np.cumsum([tensor.size for tensor in self.tensors.values()])
        for state in (self.tensors, self.means, self.squares):
            flat = np.concatenate(
                [np.broadcast_to(state[name], shape) for name, shape in shapes.items()],
                axis=None,
            )
            state |= {
                name: view.reshape(shapes[name])
                for name, view in zip(shapes, np.split(flat, ends))
            }
            self._flat.append(flat)
        self._scratch = np.empty((2, ends[-1]), self._flat[0].dtype)

    def step(self, gradients: Tensors, rate: float) -> None:
        self.steps += 1
        bias_correction = (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        (weights, exp_avg, exp_avg_sq), (grad, scratch) = self._flat, self._scratch
        np.concatenate([gradients[name].ravel() for name in self.tensors], out=grad)
        exp_avg *= 0.9
        exp_avg += np.multiply(grad, 0.1, out=scratch)
        exp_avg_sq *= 0.999
        exp_avg_sq += np.multiply(np.square(grad, out=scratch), 0.001, out=scratch)
        update = np.multiply(exp_avg, bias_correction, out=grad)
        update /= np.add(np.sqrt(exp_avg_sq, out=scratch), 1e-8, out=scratch)
        update += np.multiply(weights, self.weight_decay, out=scratch)
        weights -= np.multiply(update, rate, out=update)


def train_epoch(
    optimizer: AdamW,
    sequences: Sequence,
    labels: np.ndarray,
    rates: np.ndarray,
    batch_size: int,
) -> float:
    """Run one optimizer step per batch, in input order, and return the total cross-entropy loss.

    `rates` is the learning rate schedule, sampled at evenly spaced points in the epoch.
    """
    loss = 0.0
    for start in range(0, len(sequences), batch_size):
        batch = sequences[start : start + batch_size]
        bucket_grads = []
        for indices, ids, mask in bucket_by_length(batch):
            forward = EncoderPass(optimizer.tensors, ids, mask)
            probs = softmax(forward.logits)
            target_indices = (np.arange(len(indices)), labels[start + indices])
            loss -= float(np.log(probs[target_indices] + 1e-30).sum())
            probs[target_indices] -= 1
            bucket_grads.append(forward.gradients(probs / len(batch)))
        rate = np.interp(start / len(sequences), np.linspace(0, 1, len(rates)), rates)
        optimizer.step(
            reduce(
                lambda acc, x: {name: acc[name] + x[name] for name in acc}, bucket_grads
            ),
            float(rate),
        )
    return loss
