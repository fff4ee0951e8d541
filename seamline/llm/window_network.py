"""A small NumPy neural network that predicts a masked symbol from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a hierarchical
softmax: a symbol's probability is the product of the branch probabilities on its path in a Huffman tree.
The probabilities sum to one over all symbols, and each takes about ten dot products regardless of vocabulary size.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from seamline.llm.ragged import Ragged, lengths_to_offsets, ranges, runs

# Floor on symbol frequencies when building the Huffman tree, which bounds its depth.
MIN_SYMBOL_FREQUENCY = 2.0**-22

# The log odds against a branch are clipped to this value to keep the odds finite.
MAX_LOG_ODDS = 20

# Number of symbols scored per batch, small enough for the intermediate arrays to fit in the CPU cache.
STEP = 2048


@dataclass(frozen=True)
class Network:
    """A context-window model with a hierarchical softmax output.

    ``turns`` holds each symbol's Huffman path. A branch is encoded as twice the node index, plus one for the
    first child. The embedding after the last symbol's represents the padding at either end of a text.
    """

    radius: int
    width: int
    turns: Ragged
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, radius: int, width: int, seed: int
    ) -> Network:
        """Initialize a network that predicts the unigram distribution of ``counts``, regardless of context."""
        paths, biases = _build_huffman_tree(
            np.maximum(counts / max(counts.sum(), 1), MIN_SYMBOL_FREQUENCY)
        )
        network = cls(
            radius,
            width,
            paths,
            np.zeros((2 * len(counts) + 2 * radius * width, width), np.float32),
        )
        embeddings, weights, nodes = network._layers()
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        weights[:] = rng.normal(0, len(weights) ** -0.5, weights.shape)
        nodes[:, 0] = biases
        return network

    @property
    def n_symbols(self) -> int:
        return len(self.turns)

    def windows(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols with padding around each text, and the position of every symbol in that array."""
        padded, starts = texts.padded(self.radius, self.n_symbols)
        return padded, ranges(starts, texts.lengths)

    def log_probabilities(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the symbol at each position, given its context.

        Positions are grouped by symbol so that each group shares one matrix product.
        """
        *_, nodes = self._layers()
        opposite_branch_weights = np.stack([nodes, -nodes], axis=1).reshape(
            -1, self.width
        )
        sort_order = np.argsort(padded[positions], kind="stable")
        result = np.empty(len(positions))
        for batch_start in range(0, len(positions), STEP):
            batch_indices = sort_order[batch_start : batch_start + STEP]
            batch_positions = positions.take(batch_indices)
            *_, hidden = self._hidden(padded, batch_positions)
            symbols, lengths = runs(padded.take(batch_positions))
            losses = [
                _negative_log_likelihood(
                    opposite_branch_weights[self.turns[symbol]] @ hidden[start:stop].T
                )
                for symbol, (start, stop) in zip(
                    symbols.tolist(), pairwise(lengths_to_offsets(lengths).tolist())
                )
            ]
            result[batch_indices] = -np.concatenate(losses)
        return result

    def with_parameters(self, parameters: np.ndarray) -> Network:
        return replace(self, parameters=parameters)

    def learn(
        self,
        padded: np.ndarray,
        positions: np.ndarray,
        learning_rate: float,
        squared_grads: np.ndarray,
    ) -> None:
        """Apply one Adagrad step in place. ``squared_grads`` accumulates the squared gradients per parameter row."""
        _, weights, all_nodes = self._layers()
        context, inputs, hidden = self._hidden(padded, positions)
        paths = self.turns.take(padded[positions])
        nodes = all_nodes.take(paths.values >> 1, axis=0)
        repeated_hidden = hidden.repeat(paths.lengths, axis=0)
        first_child_probs = 1 / (
            1 + np.exp(np.minimum(-_rowwise_dot(nodes, repeated_hidden), MAX_LOG_ODDS))
        )
        errors = ((paths.values & 1).astype(np.float32) - first_child_probs)[:, None]
        hidden_grads = np.add.reduceat(errors * nodes, paths.offsets[:-1]) * (
            np.abs(hidden) < 1
        )
        weights_offset = self.n_symbols + 1
        nodes_offset = self.n_symbols + 1 + len(weights)
        for rows, gradients in (
            _sum_gradients_by_row(
                context.ravel(), (hidden_grads @ weights.T).reshape(-1, self.width)
            ),
            (weights_offset + np.arange(len(weights)), inputs.T @ hidden_grads),
            _sum_gradients_by_row(
                nodes_offset + (paths.values >> 1), errors * repeated_hidden
            ),
        ):
            squared_grads[rows] += _rowwise_dot(gradients, gradients)
            self.parameters[rows] += (
                gradients * (learning_rate / np.sqrt(squared_grads[rows]))[:, None]
            )

    def _layers(self) -> tuple[np.ndarray, ...]:
        """Return views of the embeddings, the hidden layer weights and the tree node weights."""
        weights_offset = self.n_symbols + 1
        nodes_offset = weights_offset + 2 * self.radius * self.width
        return (
            self.parameters[:weights_offset],
            self.parameters[weights_offset:nodes_offset],
            self.parameters[nodes_offset:],
        )

    def _hidden(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the context symbols, their embeddings and the hidden activations. Unit 0 is a bias unit fixed at 1."""
        embeddings, weights, _ = self._layers()
        context = np.empty((len(positions), 2 * self.radius), np.intp)
        for column, offset in enumerate(
            [*range(-self.radius, 0), *range(1, self.radius + 1)]
        ):
            context[:, column] = padded.take(positions + offset)
        inputs = embeddings.take(context.ravel(), axis=0).reshape(len(positions), -1)
        hidden = np.clip(inputs @ weights, -1, 1)
        hidden[:, 0] = 1
        return context, inputs, hidden


def _negative_log_likelihood(log_odds_against: np.ndarray) -> np.ndarray:
    """Return the negative log-likelihood of each column's path, given the log odds against each of its branches."""
    return np.log(1 + np.exp(np.minimum(log_odds_against, MAX_LOG_ODDS))).sum(axis=0)


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the summed gradients of each."""
    slots = np.empty(int(rows.max()) + 1, np.intp)
    positions = np.arange(len(rows))
    slots[rows] = positions
    distinct_rows = rows[slots[rows] == positions]
    width = gradients.shape[1]
    slots[distinct_rows] = width * np.arange(len(distinct_rows))
    totals = np.zeros(width * len(distinct_rows), np.float32)
    np.add.at(totals, (slots[rows, None] + np.arange(width)).ravel(), gradients.ravel())
    return distinct_rows, totals.reshape(-1, width)


def _build_huffman_tree(frequencies: np.ndarray) -> tuple[Ragged, list[float]]:
    """Build a Huffman tree and return each symbol's path and each node's log odds of taking its first child."""
    heap = [
        (freq, symbol, [symbol]) for symbol, freq in enumerate(frequencies.tolist())
    ]
    heapq.heapify(heap)
    paths, biases = [[] for _ in heap], []
    while len(heap) > 1:
        (first_freq, tiebreaker, first), (second_freq, _, second) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        for is_first, symbols in enumerate([second, first]):
            for symbol in symbols:
                paths[symbol].append(2 * len(biases) + is_first)
        biases.append(np.log(first_freq / second_freq))
        heapq.heappush(heap, (first_freq + second_freq, tiebreaker, first + second))
    return Ragged.of(np.concatenate(paths), np.array(list(map(len, paths)))), biases
