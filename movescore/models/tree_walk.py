"""Vectorised traversal of all trees for a batch of rows. Runs on the executors."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from movescore.schemas import FEATURES

# Pickle this module by value so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a chunk's traversal state to fit in the CPU cache.
ROWS_PER_CHUNK = 500


class TreeTraverser:
    """Traverses a node table stored as arrays. Input batches must contain `network` and the feature columns."""

    def __init__(self, nodes: pd.DataFrame, outputs: Sequence[str]):
        nodes = nodes.sort_values(["network", "tree_no", "node_id"], ignore_index=True)
        self._keys = nodes[["network", "node_id"]]
        self._outputs = nodes[list(outputs)]
        get_node_indices = pd.MultiIndex.from_frame(self._keys).get_indexer
        self._left, self._right = (
            get_node_indices(pd.MultiIndex.from_frame(nodes[["network", child]]))
            for child in ("left_id", "right_id")
        )
        self._axis = pd.Index(FEATURES).get_indexer(nodes["split_feature"])
        self._split_value = nodes["split_value"].to_numpy()
        self._roots = {
            network: roots.index.to_numpy()
            for network, roots in nodes[nodes["is_root"]].groupby("network")
        }

    def scores(self, batch: pd.DataFrame) -> pd.DataFrame:
        """Sum each output along each row's decision paths and average over the trees; NaN if `network` is null."""
        scores = np.full((len(batch), self._outputs.shape[1]), np.nan)
        outputs = self._outputs.to_numpy().T
        for chunk, values, roots in self._chunks(batch):
            row_idx, node_idx = self._visits(values, roots)
            scores[chunk] = np.column_stack(
                [np.bincount(row_idx, output[node_idx]) for output in outputs]
            ) / len(roots)
        return pd.DataFrame(scores, columns=self._outputs.columns)

    def node_sums(
        self, batches: Iterator[pd.DataFrame], amounts: Sequence[str]
    ) -> Iterator[pd.DataFrame]:
        """Sum the integer columns `amounts` over the rows that reach each node, across all batches."""
        sums = {column: np.zeros(len(self._keys), dtype=np.int64) for column in amounts}
        for batch in batches:
            for chunk, values, roots in self._chunks(batch):
                row_idx, node_idx = self._visits(values, roots)
                for column, node_totals in sums.items():
                    np.add.at(
                        node_totals, node_idx, batch[column].to_numpy()[chunk][row_idx]
                    )
        yield self._keys.assign(**sums)

    def _chunks(
        self, batch: pd.DataFrame
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, feature values and tree roots for each chunk of a network's rows."""
        values = batch[list(FEATURES)].to_numpy(dtype=float)
        for network, row_idx in batch.groupby("network").indices.items():
            for chunk in np.split(
                row_idx, range(ROWS_PER_CHUNK, len(row_idx), ROWS_PER_CHUNK)
            ):
                yield chunk, values[chunk], self._roots[network]

    def _visits(self, values: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return a 2 x N index array pairing each input row with every node on its decision paths."""
        row_idx = np.tile(np.arange(len(values)), len(roots))
        node_idx = np.repeat(roots, len(values))
        levels = []
        while len(row_idx):
            levels.append((row_idx, node_idx))
            is_split = self._axis[node_idx] >= 0
            row_idx = row_idx[is_split]
            node_idx = node_idx[is_split]
            goes_left = (
                values[row_idx, self._axis[node_idx]] <= self._split_value[node_idx]
            )
            node_idx = np.where(goes_left, self._left[node_idx], self._right[node_idx])
        return np.concatenate(levels, axis=1)
