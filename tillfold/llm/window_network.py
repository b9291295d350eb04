"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one tanh layer. The output is factored as in Mikolov et al. (2011):
first a frequency class, then a group within that class. A frequent token has its own group; the rest
use a binary-tree hierarchical softmax within their group (Morin and Bengio, 2005). Probabilities are
exact, and each token costs two small softmaxes plus O(log(group size)) binary decisions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Clipping threshold: well above any trained logit, but low enough to avoid float overflow and underflow.
_MAX_LOGIT = 35
# Logits are converted to base 2 because exp2 is faster than exp.
_BITS_PER_NAT = math.log2(math.e)


class Layers(NamedTuple):
    """Layer views of a flat array. ``outputs`` has a row per group, then per class; its last column is the bias.

    ``splits`` has one such row per internal tree node, indexed by the first token of its right subtree.
    """

    embeddings: np.ndarray
    mixing: np.ndarray
    outputs: np.ndarray
    splits: np.ndarray


# Sparse gradients: for each layer, the rows used by a token sequence and their gradient.
Gradients = list[tuple[np.ndarray | slice, np.ndarray]]


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are stored in one flat array, which makes them easy to average.

    Token ids are assigned in descending order of ``counts``, and the next id is the padding token.
    """

    counts: np.ndarray
    radius: int = 2
    embedding_width: int = 8
    hidden_width: int = 16
    classes: int = 40
    groups: int = 4096

    @property
    def edge(self) -> int:
        """The id of the token that pads both ends of a text. It is never predicted."""
        return len(self.counts)

    def initial_weights(self) -> np.ndarray:
        """Initialise the inner layers randomly and the output biases to match the unigram distribution."""
        weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        embeddings, hidden_weights, output_weights, tree_weights = _unflatten_layers(
            weights, self._shapes
        )
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        group_counts = self._group_counts
        class_ids = self._class_of[:-1]
        class_counts = np.bincount(class_ids, group_counts)
        output_weights[:, -1] = np.log(
            np.append(
                group_counts / class_counts[class_ids],
                class_counts / class_counts.sum(),
            )
        )
        cum_counts = np.append(0, self.counts.cumsum())
        for level in self._forks(np.arange(self.edge)):
            low, mid, high = np.compress(level[1] > level[0], level, axis=1)
            tree_weights[mid, -1] = np.log(
                (cum_counts[high] - cum_counts[mid])
                / (cum_counts[mid] - cum_counts[low])
            )
        return weights

    def initial_squares(self) -> np.ndarray:
        """Initialise Adagrad's squared-gradient accumulators: one per weight, or per row in per-token layers."""
        return np.ones(
            sum(rows * columns for rows, columns in self._square_shapes), np.float32
        )

    def log_probabilities(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each token's log-probability given its context, excluding ``radius`` tokens at each end.

        Padding tokens get 0. If given, ``gradient`` must be zeroed and receives the gradient of the
        summed negative log-likelihood.
        """
        log_probs, grads = self._run(
            _unflatten_layers(weights, self._shapes), tokens, gradient is not None
        )
        if grads:
            for layer, (rows, grad) in zip(
                _unflatten_layers(gradient, self._shapes), grads
            ):
                layer[rows] = grad
        return log_probs

    def learn(
        self,
        weights: np.ndarray,
        accumulators: np.ndarray,
        tokens: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply one Adagrad step in place, updating only the rows used by ``tokens``."""
        layers = _unflatten_layers(weights, self._shapes)
        _, grads = self._run(layers, tokens, True)
        for layer, accumulator, (rows, grad) in zip(
            layers, _unflatten_layers(accumulators, self._square_shapes), grads
        ):
            if isinstance(rows, slice):
                accumulator += grad * grad
                layer -= learning_rate * grad / np.sqrt(accumulator)
            else:
                sum_squares = (
                    accumulator.take(rows)
                    + np.einsum("ij,ij->i", grad, grad) / grad.shape[1]
                )
                accumulator.ravel()[rows] = sum_squares
                grad *= _expand_row_factors(-learning_rate / np.sqrt(sum_squares), grad)
                grad += layer.take(rows, axis=0)
                _as_row_view(layer).put(rows, _as_row_view(grad))

    def _run(
        self, layers: Layers, tokens: np.ndarray, backward: bool
    ) -> tuple[np.ndarray, Gradients]:
        embeddings, hidden_weights, output_weights, tree_weights = layers
        # Sort by token id so that tokens sharing a class or a tree node are contiguous.
        sorted_keys = np.sort(tokens << 32 | np.arange(len(tokens)))
        token_ids = sorted_keys >> 32
        positions = sorted_keys & 2**32 - 1
        is_target = (
            (token_ids != self.edge)
            & (positions >= self.radius)
            & (positions < len(tokens) - self.radius)
        )
        targets = token_ids[is_target]
        window_starts = positions[is_target] - self.radius
        context = tokens.take(self._sides[:, None] + window_starts).T
        inputs = embeddings.take(context, axis=0).reshape(-1, len(hidden_weights))
        hidden = inputs @ hidden_weights
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1

        hidden_grad, output_grad = (
            (np.zeros_like(hidden), np.zeros_like(output_weights))
            if backward
            else (None, None)
        )
        group_ids = self._group_of.take(targets)
        class_offset = len(self._group_counts)
        class_rows = class_offset + self._class_of.take(group_ids)
        log_probs = _softmax(
            hidden,
            output_weights,
            class_rows,
            np.array([class_offset, len(output_weights)]),
            hidden_grad,
            output_grad,
        )
        log_probs += _softmax(
            hidden,
            output_weights,
            group_ids,
            self._class_starts,
            hidden_grad,
            output_grad,
        )
        tree_log_probs, tree_grad = self._descend(
            hidden, tree_weights, targets, hidden_grad
        )
        result = np.zeros(len(tokens) - 2 * self.radius)
        result[window_starts] = log_probs + tree_log_probs
        if not backward:
            return result, []
        hidden_grad *= 1 - hidden * hidden
        return result, [
            _sum_runs(
                self._by_place(hidden_grad, hidden_weights, window_starts, len(tokens)),
                positions,
                token_ids,
            ),
            (slice(None), inputs.T @ hidden_grad),
            (slice(None), output_grad),
            tree_grad,
        ]

    def _descend(
        self,
        hidden: np.ndarray,
        tree_weights: np.ndarray,
        targets: np.ndarray,
        hidden_grad: np.ndarray | None,
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray] | None]:
        """Compute each target's log-probability within its group. ``targets`` must be sorted.

        If ``hidden_grad`` is given, accumulate into it and also return the gradient of ``tree_weights``.
        """
        levels = list(self._forks(targets))
        if not levels:
            return np.zeros(len(targets)), (targets[:0], tree_weights[:0])
        lows, mids, _ = zip(*levels)
        level_sizes = [len(level) for level in mids]
        nodes = np.concatenate(mids)
        rows = np.concatenate(
            [np.arange(len(targets) - size, len(targets)) for size in level_sizes]
        )
        is_internal = nodes > np.concatenate(lows)
        node_inputs = np.concatenate([hidden[-size:] for size in level_sizes])
        node_weights = tree_weights.take(nodes, axis=0)
        signs = (targets.take(rows) < nodes) * np.float32(2) - 1
        odds_against = np.exp(
            signs
            * np.einsum("ij,ij->i", node_inputs, node_weights).clip(
                -_MAX_LOGIT, _MAX_LOGIT
            )
        )
        odds_against *= is_internal
        log_probs = -np.bincount(rows, np.log(1 + odds_against), len(targets))
        if hidden_grad is None:
            return log_probs, None
        logit_grad = _expand_row_factors(
            signs * odds_against / (1 + odds_against), node_weights
        )
        node_weights *= logit_grad
        for size, end in zip(level_sizes, accumulate(level_sizes)):
            hidden_grad[-size:] += node_weights[end - size : end]
        node_inputs *= logit_grad
        internal_indices = np.flatnonzero(is_internal)
        return log_probs, _sum_runs(
            node_inputs, internal_indices, nodes.take(internal_indices)
        )

    def _forks(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the (low, mid, high) id range of each token's subtree, one tree level at a time.

        ``tokens`` must be sorted. Each level covers the suffix starting at the first token to reach it,
        which wastes little work because rarer tokens are deeper. Tokens already at a leaf have low == mid.
        """
        group_ids = self._group_of.take(tokens)
        low = self._group_starts.take(group_ids)
        high = self._group_starts.take(group_ids + 1)
        while len(tokens):
            mid = low + high >> 1
            first = (mid > low).argmax()
            if mid[first] == low[first]:
                return
            tokens = tokens[first:]
            low = low[first:]
            mid = mid[first:]
            high = high[first:]
            yield low, mid, high
            is_right = tokens >= mid
            low = np.where(is_right, mid, low)
            high = np.where(is_right, high, mid)

    def _by_place(
        self,
        hidden_grad: np.ndarray,
        hidden_weights: np.ndarray,
        window_starts: np.ndarray,
        seq_len: int,
    ) -> np.ndarray:
        """Backpropagate the window gradients to the input embeddings, summed per token position."""
        window_grad = np.zeros(
            (seq_len - 2 * self.radius, self.hidden_width), hidden_grad.dtype
        )
        _as_row_view(window_grad).put(window_starts, _as_row_view(hidden_grad))
        input_grad = np.zeros((seq_len, self.embedding_width), hidden_grad.dtype)
        for offset, weights in zip(
            self._sides,
            hidden_weights.reshape(len(self._sides), self.embedding_width, -1),
        ):
            input_grad[
                offset : offset + len(window_grad)
            ] += window_grad @ np.ascontiguousarray(weights.T)
        return input_grad

    @cached_property
    def _sides(self) -> np.ndarray:
        return np.delete(np.arange(2 * self.radius + 1), self.radius)

    @cached_property
    def _group_of(self) -> np.ndarray:
        """The group id of each token, from equal-mass binning of counts, plus a group for padding."""
        return _equal_mass_bins(self.counts, self.groups).astype(np.int32)

    @cached_property
    def _group_starts(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self._group_of, prepend=-1))

    @cached_property
    def _group_counts(self) -> np.ndarray:
        return np.bincount(self._group_of[:-1], self.counts)

    @cached_property
    def _class_of(self) -> np.ndarray:
        """The class id of each group, from equal-mass binning of sqrt(count), plus a class for padding."""
        return _equal_mass_bins(np.sqrt(self._group_counts), self.classes)

    @cached_property
    def _class_starts(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self._class_of, prepend=-1))

    @cached_property
    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.edge + 1, self.embedding_width),
            (2 * self.radius * self.embedding_width, self.hidden_width),
            (len(self._group_counts) + int(self._class_of[-1]), self.hidden_width),
            (self.edge, self.hidden_width),
        ]

    @cached_property
    def _square_shapes(self) -> list[tuple[int, int]]:
        return [(self.edge + 1, 1), *self._shapes[1:3], (self.edge, 1)]


def _unflatten_layers(flat: np.ndarray, shapes: list[tuple[int, int]]) -> Layers:
    bounds = pairwise(
        accumulate((rows * columns for rows, columns in shapes), initial=0)
    )
    return Layers(
        *(flat[start:end].reshape(shape) for (start, end), shape in zip(bounds, shapes))
    )


def _equal_mass_bins(masses: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign elements to contiguous bins of roughly equal mass, and append a sentinel bin id."""
    bins = (num_bins * (masses.cumsum() - masses) / masses.sum()).astype(int)
    return np.unique(np.append(bins, num_bins), return_inverse=True)[1]


def _softmax(
    hidden: np.ndarray,
    output_weights: np.ndarray,
    targets: np.ndarray,
    bounds: np.ndarray,
    hidden_grad: np.ndarray | None,
    output_grad: np.ndarray | None,
) -> np.ndarray:
    """Compute each target's log-softmax within its segment of ``bounds``. ``targets`` must be sorted.

    If ``hidden_grad`` is given, accumulate into it and write those segments' gradients to ``output_grad``.
    """
    starts = targets.searchsorted(bounds)
    heights = starts[1:] - starts[:-1]
    widths = bounds[1:] - bounds[:-1]
    target_indices = (
        widths.repeat(heights).cumsum() + targets - bounds[1:].repeat(heights)
    )
    offset = int(bounds[0])
    base2_weights = (output_weights[offset : bounds[-1]] * _BITS_PER_NAT).T.copy()
    # All segments share one flat buffer, so only the matrix multiplications run per segment.
    scores = np.empty(heights @ widths, hidden.dtype)
    blocks = []
    cursor = 0
    for (row_start, row_end), (col_start, col_end) in zip(
        pairwise(starts.tolist()), pairwise(bounds.tolist())
    ):
        if row_end > row_start:
            rows = slice(row_start, row_end)
            cols = slice(col_start, col_end)
            block = scores[
                cursor : cursor + (row_end - row_start) * (col_end - col_start)
            ].reshape(-1, col_end - col_start)
            np.matmul(
                hidden[rows],
                base2_weights[:, col_start - offset : col_end - offset],
                block,
            )
            blocks.append((rows, cols, block))
            cursor += block.size
    np.exp2(
        scores.clip(
            -_MAX_LOGIT * _BITS_PER_NAT, _MAX_LOGIT * _BITS_PER_NAT, out=scores
        ),
        out=scores,
    )
    target_scores = scores.take(target_indices)
    row_sums = np.empty_like(hidden[:, 0])
    ones = np.ones_like(output_weights[:, 0])
    for rows, cols, block in blocks:
        block.dot(ones[cols], row_sums[rows])
    if hidden_grad is not None:
        scores[target_indices] = target_scores - row_sums
        inverse_sums = _expand_row_factors(1 / row_sums, hidden)
        grad = np.empty_like(hidden)
        scaled_hidden = hidden * inverse_sums
        for rows, cols, block in blocks:
            block.dot(output_weights[cols], grad[rows])
            block.T.dot(scaled_hidden[rows], output_grad[cols])
        grad *= inverse_sums
        hidden_grad += grad
    return np.log(target_scores / row_sums)


def _sum_runs(
    matrix: np.ndarray, rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` and the sum of the selected ``rows`` per key. Equal keys must be adjacent."""
    is_first = np.append(True, keys[1:] != keys[:-1])
    run_starts = np.flatnonzero(is_first)
    duplicate_indices = np.flatnonzero(~is_first)
    sums, remaining_rows = (
        matrix.take(rows.take(indices), axis=0)
        for indices in (run_starts, duplicate_indices)
    )
    run_ids = duplicate_indices - np.arange(1, len(duplicate_indices) + 1)
    width = matrix.shape[1]
    np.add.at(
        sums.ravel(),
        (run_ids[:, None] * width + np.arange(width)).ravel(),
        remaining_rows.ravel(),
    )
    return keys.take(run_starts), sums


def _expand_row_factors(factors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Expand per-row factors to the shape of ``matrix``. NumPy broadcasting is slower for rows this short."""
    return factors.repeat(matrix.shape[1]).reshape(matrix.shape)


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, which NumPy copies much faster than short numeric rows."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")
