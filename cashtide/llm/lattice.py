"""Subword segmentation lattice and the forward-backward algorithm over it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cashtide.llm.batches import utf8_buffers


@dataclass(frozen=True)
class PieceTrie:
    """Byte trie of subword pieces. Node 0 is the root, and edge ``i`` leads to node ``i + 1``."""

    edges: np.ndarray
    """Sorted edge keys, encoded as ``parent_node * 256 + byte``."""
    pieces: np.ndarray
    """Id of the piece that each edge completes, or -1 if it completes none."""

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> PieceTrie:
        """Build a trie from distinct, non-empty pieces."""
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(sorted_prefixes)}
        return cls(
            np.array(
                [
                    node_ids[prefix[:-1]] * 256 + prefix[-1]
                    for prefix in sorted_prefixes[1:]
                ]
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in sorted_prefixes[1:]]),
        )


class Lattice:
    """Lattice of all piece occurrences in a batch of words, each prefixed with a space.

    The states are the byte boundaries of each word. The forward and backward passes are vectorised
    across words and advance one boundary at a time.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data, offsets = utf8_buffers(pc.binary_replace_slice(words, 0, 0, " "))
        word_indices = np.repeat(np.arange(len(words)), np.diff(offsets))
        edges = pa.array(trie.edges)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), dtype=int)
        length = 0
        arcs = []
        while len(starts):
            edge_keys = pa.array(nodes * 256 + data[starts + length])
            edge_ids = (
                pc.index_in(edge_keys, edges).fill_null(-1).to_numpy().astype(int)
            )
            starts = starts[edge_ids >= 0]
            edge_ids = edge_ids[edge_ids >= 0]
            length = length + 1
            is_terminal = trie.pieces[edge_ids] >= 0
            arcs.append(
                [
                    starts[is_terminal],
                    starts[is_terminal] + length,
                    trie.pieces[edge_ids[is_terminal]],
                ]
            )
            in_bounds = starts + length < offsets[word_indices[starts] + 1]
            starts = starts[in_bounds]
            nodes = edge_ids[in_bounds] + 1
        starts, ends, self._pieces = np.concatenate(arcs, axis=1)
        self._words = word_indices[starts]
        self._sources, self._targets = starts + self._words, ends + self._words
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all of its segmentations."""
        return self._forward(log_probabilities[self._pieces])[self._last]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation by its posterior."""
        weights = log_probabilities[self._pieces]
        forward = self._forward(weights)
        backward = self._sweep(self._targets, self._sources, self._last, weights)
        arc_log_probs = forward[self._sources] + weights + backward[self._targets]
        posteriors = np.exp(arc_log_probs - forward[self._last][self._words])
        arc_counts = posteriors * word_counts[self._words]
        return np.bincount(self._pieces, arc_counts, len(log_probabilities))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(self._sources, self._targets, self._first, weights)

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        start_states: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return each state's log-sum-exp over all paths from its word's start state."""
        log_totals = np.full(self._last[-1] + 1, -np.inf)
        log_totals[start_states] = 0
        distances = np.abs(sources - start_states[self._words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        start = 0
        # Arcs leaving states at the same distance have distinct targets, so updates cannot collide.
        for end in np.cumsum(np.bincount(distances)).tolist():
            next_states = targets[start:end]
            path_scores = log_totals[sources[start:end]] + weights[start:end]
            log_totals[next_states] = np.logaddexp(log_totals[next_states], path_scores)
            start = end
        return log_totals
