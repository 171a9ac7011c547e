"""A small causal self-attention language model, with its gradients, for use inside Spark tasks.

A single attention head runs over a window of embeddings, with a residual connection from the current token. The
next token is predicted by a hierarchical softmax over a Huffman tree, so each token costs a few dozen logits
instead of one per vocabulary id.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from heliofleet.llm.arrays import lengths_to_offsets, offsets_to_parent_indices, ranges

BRANCHING_FACTOR = 16
SUM_CHUNK_SIZE = 8
# Logits are clipped to this bound, so softmax can skip the usual max subtraction.
LOGIT_LIMIT = 40


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Each window predicts ``stride`` tokens and overlaps the previous one by ``overlap`` tokens."""

    width: int = 16
    stride: int = 12
    overlap: int = 4

    @property
    def window(self) -> int:
        """The number of input tokens per window."""
        return self.overlap + self.stride


class TreeLevel(NamedTuple):
    """One Huffman tree level: the ``node`` and ``branch`` of each token, valid from rank ``first`` onward."""

    first: int
    node: np.ndarray
    branch: np.ndarray


class AttentionModel:
    """A language model over ids ``0 .. len(counts) - 1``, where the last id marks the start and end of a text.

    At initialization it approximates the unigram model of ``counts``. All parameters are stored as rows of
    ``weights``, and ``squares`` holds each row's sum of squared gradients for AdaGrad.
    """

    def __init__(
        self,
        counts: np.ndarray,
        architecture: Architecture = Architecture(),
        seed: int = 0,
    ):
        self.architecture = architecture
        self.n_ids = len(counts)
        self.ranks, self.levels, log_priors = _build_huffman_tree(counts + 0.5)
        width = architecture.width
        sizes = [
            self.n_ids,
            log_priors.size,
            width // 2,
            width // 2,
            -(-architecture.window // width),
        ]
        self._firsts = lengths_to_offsets(np.array(sizes))
        self.weights = np.zeros((sum(sizes), width), np.float32)
        self.squares = np.ones(sum(sizes), np.float32)
        embeddings, nodes, query_proj, output_proj, _ = self._parts()
        rng = np.random.default_rng(seed)
        for param in (embeddings, query_proj, output_proj):
            param[:] = rng.normal(0, width**-0.5, param.shape)
        nodes[:, :, -1] = log_priors

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into overlapping windows in which every id and end-of-text marker is a target exactly once.

        Returns a row of ``window + 1`` ranks per window, and the row offsets of each text.
        """
        stride = self.architecture.stride
        prefix_len = self.architecture.overlap + 1
        lengths = np.diff(offsets)
        row_offsets = lengths_to_offsets(lengths // stride + 1)
        starts = row_offsets * stride + np.arange(len(row_offsets)) * prefix_len
        padded = np.full(starts[-1], self.n_ids, self.ranks.dtype)
        for start, text in zip(
            starts.tolist(), np.split(self.ranks.take(ids), offsets[1:-1])
        ):
            padded[start : start + prefix_len + len(text) + 1] = self.ranks[-1]
            padded[start + prefix_len : start + prefix_len + len(text)] = text
        return (
            sliding_window_view(padded, prefix_len + stride)[
                np.arange(row_offsets[-1]) * stride
                + offsets_to_parent_indices(row_offsets) * prefix_len
            ],
            row_offsets,
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, with 0 for padding."""
        order, targets = self._sorted_targets(windows)
        hidden = self._attend(windows)[-1].take(order, axis=0)
        sorted_log_probs = np.zeros(len(order), hidden.dtype)
        for start, _, exp_logits, target_indices in self._descend(hidden, targets):
            sorted_log_probs[start:] += np.log(
                exp_logits.ravel().take(target_indices) / exp_logits.sum(axis=0)
            )
        log_probs = np.zeros((len(windows), self.architecture.stride), hidden.dtype)
        log_probs.ravel()[order] = sorted_log_probs
        return log_probs

    def learn(self, windows: np.ndarray, learning_rate: float) -> None:
        """Apply one sparse AdaGrad update to the weight rows used by these windows."""
        rows, gradient = self.gradient(windows)
        squares = self.squares[rows] + np.einsum("ij,ij->i", gradient, gradient)
        self.squares[rows] = squares
        self.weights[rows] = (
            self.weights.take(rows, axis=0)
            - gradient * (learning_rate / np.sqrt(squares))[:, None]
        )

    def gradient(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the negative log-likelihood as distinct ``weights`` row indices and values."""
        _, nodes, query_proj, output_proj, position_bias = self._parts()
        width = self.architecture.width
        overlap = self.architecture.overlap
        order, targets = self._sorted_targets(windows)
        residual, queries, keys, values, attention, context, hidden = self._attend(
            windows
        )
        hidden = hidden.take(order, axis=0)

        d_sorted = np.zeros((len(order) + 1, width), hidden.dtype)
        d_nodes = {}
        for start, node_slices, d_logits, target_indices in self._descend(
            hidden, targets
        ):
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits.ravel()[target_indices] -= 1
            inputs = hidden[start:]
            d_inputs = d_sorted[start:]
            for node, span in node_slices:
                d_nodes[node] = d_logits[:, span] @ inputs[span]
                d_inputs[span] += d_logits[:, span].T @ nodes[node]
        inverse_order = np.full(len(residual), len(order))
        inverse_order[order] = np.arange(len(order))
        d_hidden = d_sorted.take(inverse_order, axis=0)
        d_hidden[:, -1] = 0

        d_context = (d_hidden @ output_proj.T).reshape(queries.shape)
        d_scores = d_context @ values.mT
        d_scores -= _row_sums(d_context * context.reshape(queries.shape))
        d_scores *= attention
        d_queries = (d_scores @ keys).reshape(context.shape)
        d_token_rows = np.empty((windows[:, 1:].size + 1, width), keys.dtype)
        d_token_rows[-1], d_tokens = 0, d_token_rows[:-1].reshape(
            len(windows), -1, width
        )
        np.matmul(d_scores.mT, queries, out=d_tokens[:, :, : width // 2])
        np.matmul(attention.mT, d_context, out=d_tokens[:, :, width // 2 :])
        d_residual = d_queries @ query_proj
        d_residual += d_hidden
        d_tokens[:, overlap:] += d_residual.reshape(len(windows), -1, width)
        d_position_bias = np.bincount(
            np.abs(self._distances()).ravel(),
            d_scores.sum(axis=0).ravel(),
            position_bias.size,
        )

        embedding_rows, d_embeddings = _sum_by_key(
            np.minimum(windows[:, :-1].ravel(), self.n_ids - 1), d_token_rows
        )
        branch_rows = (
            self._firsts[1]
            + BRANCHING_FACTOR * np.array(list(d_nodes))[:, None]
            + np.arange(BRANCHING_FACTOR)
        )
        rows = np.concatenate(
            [
                embedding_rows,
                branch_rows.ravel(),
                np.arange(self._firsts[2], len(self.weights)),
            ]
        )
        d_head = [
            d_queries.T @ residual,
            context.T @ d_hidden,
            d_position_bias.reshape(-1, width),
        ]
        return rows, np.concatenate(
            [d_embeddings, *d_nodes.values(), *d_head], dtype=self.weights.dtype
        )

    def _parts(self) -> tuple[np.ndarray, ...]:
        embeddings, nodes, query_proj, output_proj, position_bias = (
            self.weights[a:b] for a, b in pairwise(self._firsts)
        )
        return (
            embeddings,
            nodes.reshape(-1, BRANCHING_FACTOR, nodes.shape[1]),
            query_proj,
            output_proj,
            position_bias.ravel(),
        )

    def _distances(self) -> np.ndarray:
        """Return the distance from each query position back to each key position; negative for future tokens."""
        positions = np.arange(self.architecture.window)
        return positions[self.architecture.overlap :, None] - positions

    def _attend(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass. Keys and values are the halves of each learned embedding, so need no projection."""
        embeddings, _, query_proj, output_proj, position_bias = self._parts()
        tokens = embeddings.take(windows[:, :-1], axis=0, mode="clip")
        keys, values = np.split(tokens, 2, axis=2)
        residual = tokens[:, self.architecture.overlap :].reshape(
            -1, self.architecture.width
        )
        queries = (residual @ query_proj.T).reshape(
            len(windows), self.architecture.stride, -1
        )
        distances = self._distances()
        attention = _clipped_exp(queries @ keys.mT)
        attention *= np.exp(position_bias[distances]) * (distances >= 0)
        attention *= 1 / _row_sums(attention)
        context = (attention @ values).reshape(len(residual), -1)
        hidden = context @ output_proj
        hidden += residual
        hidden[:, -1] = 1
        return residual, queries, keys, values, attention, context, hidden

    def _sorted_targets(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the non-padding targets by rank, which makes the targets under any tree node contiguous."""
        targets = windows[:, -self.architecture.stride :].ravel()
        order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets < self.n_ids)
        ]
        return order, targets[order]

    def _descend(self, hidden: np.ndarray, targets: np.ndarray):
        """Yield, per level: the first target's index, each node's slice, exp(logits), and flat true-branch indices."""
        nodes = self._parts()[1]
        positions = np.arange(len(targets))
        starts = _find_run_starts(targets)
        ranks = targets[starts]
        counts = np.diff(starts, append=len(targets))
        for level in self.levels:
            in_level = ranks >= level.first
            if not in_level.any():
                return
            ranks = ranks[in_level]
            counts = counts[in_level]
            starts = starts[in_level]
            node_starts = _find_run_starts(level.node[ranks])
            inputs = hidden[starts[0] :].T
            bounds = [*(starts[node_starts] - starts[0]).tolist(), inputs.shape[1]]
            node_slices = list(
                zip(
                    level.node[ranks[node_starts]].tolist(),
                    map(slice, bounds, bounds[1:]),
                )
            )
            logits = np.empty((BRANCHING_FACTOR, bounds[-1]), hidden.dtype)
            for node, span in node_slices:
                np.matmul(nodes[node], inputs[:, span], out=logits[:, span])
            yield starts[0], node_slices, _clipped_exp(logits), np.repeat(
                level.branch[ranks] * bounds[-1], counts
            ) + positions[: bounds[-1]]


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(logits, -LOGIT_LIMIT, LOGIT_LIMIT, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum the last axis by multiplying with ones, which is several times faster than reducing such a short axis."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of each key's rows.

    Short rows are slow to reduce, so each group is padded to whole chunks, which are added as long vectors.
    ``rows`` must end in an extra row of zeros, which has no key and serves as the padding.
    """
    counts = np.bincount(keys)
    distinct_keys = np.flatnonzero(counts)
    chunk_offsets = lengths_to_offsets(-(-counts[distinct_keys] // SUM_CHUNK_SIZE))
    row_indices = np.full(chunk_offsets[-1] * SUM_CHUNK_SIZE, len(keys))
    row_indices[ranges(chunk_offsets[:-1] * SUM_CHUNK_SIZE, counts[distinct_keys])] = (
        np.argsort(keys, kind="stable")
    )
    chunk_sums = rows.take(row_indices[::SUM_CHUNK_SIZE], axis=0)
    for i in range(1, SUM_CHUNK_SIZE):
        chunk_sums += rows.take(row_indices[i::SUM_CHUNK_SIZE], axis=0)
    return distinct_keys, np.add.reduceat(chunk_sums, chunk_offsets[:-1])


def _build_huffman_tree(
    weights: np.ndarray,
) -> tuple[np.ndarray, list[TreeLevel], np.ndarray]:
    """Build a canonical Huffman tree and return each id's leaf rank, the levels, and each branch's log prior."""
    n_ids = len(weights)
    weights = np.append(weights, np.full(-(n_ids - 1) % (BRANCHING_FACTOR - 1), 1e-9))
    heap = sorted(zip(weights.tolist(), range(len(weights))))
    parents = {}
    while len(heap) > 1:
        children = [heapq.heappop(heap) for _ in range(BRANCHING_FACTOR)]
        node = len(weights) + len(parents) // BRANCHING_FACTOR
        parents |= {child: node for _, child in children}
        heapq.heappush(heap, (sum(weight for weight, _ in children), node))
    depths = np.zeros(len(parents) + 1, np.int64)
    for child in reversed(range(len(parents))):
        depths[child] = depths[parents[child]] + 1

    leaves = np.lexsort((-weights, depths[: len(weights)]))
    depths, weights = depths[leaves], weights[leaves]
    codes = lengths_to_offsets(BRANCHING_FACTOR ** (depths[-1] - depths))[:-1]
    levels = []
    branch_weights = np.zeros((len(parents) // BRANCHING_FACTOR, BRANCHING_FACTOR))
    for depth in range(depths[-1]):
        first = np.searchsorted(depths, depth, "right")
        prefixes, branch = np.divmod(
            codes // BRANCHING_FACTOR ** (depths[-1] - depth - 1), BRANCHING_FACTOR
        )
        node = prefixes - prefixes[first] + (levels[-1].node[-1] + 1 if levels else 0)
        np.add.at(branch_weights, (node[first:], branch[first:]), weights[first:])
        levels.append(TreeLevel(first, node, branch))
    ranks = np.argsort(leaves)[:n_ids].astype(np.min_scalar_type(n_ids))
    return (
        ranks,
        levels,
        np.log(branch_weights / branch_weights.sum(axis=1, keepdims=True)),
    )
