"""Per-task accumulation of pairwise moments for the correlation matrix."""

from __future__ import annotations

import numpy as np


class PairwiseMoments:
    """Moments of every column pair, over the rows where neither value is missing.

    Entry ``[i, j]`` of ``mean`` and ``squares`` describes column ``i`` over the rows where column
    ``j`` is also present. Sums are centred and batches are merged with the update of Chan, Golub and
    LeVeque (1983), which avoids catastrophic cancellation and gives constants exactly zero variance.
    """

    def __init__(self, num_columns: int) -> None:
        self.n = np.zeros((num_columns, num_columns), dtype=np.int64)
        self.mean = np.zeros((num_columns, num_columns))
        self.squares = np.zeros((num_columns, num_columns))
        self.products = np.zeros((num_columns, num_columns))

    def add(self, batch: np.ndarray) -> None:
        """Update the moments with a matrix of rows, treating NaN as missing."""
        valid_mask = ~np.isnan(batch)
        packed_mask = np.ascontiguousarray(np.packbits(valid_mask, axis=1))
        patterns = packed_mask.view(f"V{packed_mask.shape[1]}").ravel()
        _, first_indices, pattern_ids = np.unique(
            patterns, return_index=True, return_inverse=True
        )
        for pattern_id, first_index in enumerate(first_indices):
            self._add_alike(batch[pattern_ids == pattern_id], valid_mask[first_index])

    def _add_alike(self, batch: np.ndarray, valid_mask: np.ndarray) -> None:
        """Add rows that share a missing-value pattern, using a single matrix product."""
        batch = np.where(valid_mask, batch, 0.0)
        shifted = batch - batch[0]
        offset = shifted.mean(axis=0)
        centred = shifted - offset
        products = centred.T @ centred

        pair_mask = np.outer(valid_mask, valid_mask)
        batch_counts = pair_mask * len(batch)
        weight = batch_counts / np.maximum(self.n + batch_counts, 1)
        delta = (batch[0] + offset)[:, None] - self.mean
        self.squares += (
            pair_mask * np.diag(products)[:, None] + delta * delta * self.n * weight
        )
        self.products += products + delta * delta.T * self.n * weight
        self.mean += delta * weight
        self.n += batch_counts
