"""Map each forest node to the grid cells it covers. The cost depends only on model size."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd

from movescore.schemas import FEATURES


class NodeBoxes:
    """Bounding boxes for one forest's nodes, as a half-open bin range [`low`, `high`) per feature."""

    def __init__(self, nodes: pd.DataFrame):
        self.nodes = nodes = nodes.sort_values(
            ["tree_no", "node_id"], ignore_index=True
        )
        get_node_indices = pd.Index(nodes["node_id"]).get_indexer
        self._left = get_node_indices(nodes["left_id"])
        self._right = get_node_indices(nodes["right_id"])
        self._axis = pd.Index(FEATURES).get_indexer(nodes["split_feature"])

        self.edges = []
        first_right_bin = np.zeros(len(nodes), dtype=np.int64)
        for axis in range(len(FEATURES)):
            edges, edge_indices = np.unique(
                nodes["split_value"][self._axis == axis], return_inverse=True
            )
            self.edges.append(edges.tolist())
            first_right_bin[self._axis == axis] = edge_indices + 1
        self._shape = tuple(len(edges) + 1 for edges in self.edges)

        self._low = np.zeros((len(nodes), len(FEATURES)), dtype=np.int64)
        self._high = self._low + self._shape
        for parents in self._splits_by_depth():
            left = self._left[parents]
            right = self._right[parents]
            axis = self._axis[parents]
            self._low[left] = self._low[right] = self._low[parents]
            self._high[left] = self._high[right] = self._high[parents]
            split_bin = first_right_bin[parents].clip(
                self._low[parents, axis], self._high[parents, axis]
            )
            self._high[left, axis] = self._low[right, axis] = split_bin

    def tabulate(self, columns: Sequence[str]) -> np.ndarray:
        """Sum each column along each cell's decision paths and average over the trees."""
        path_sums = self.nodes[list(columns)].to_numpy(dtype=float, copy=True)
        for parents in self._splits_by_depth():
            path_sums[self._left[parents]] += path_sums[parents]
            path_sums[self._right[parents]] += path_sums[parents]
        is_leaf = self._axis < 0
        grid = np.zeros((*self._shape, len(columns)))
        for low, high, path_sum in zip(
            self._low[is_leaf].tolist(),
            self._high[is_leaf].tolist(),
            path_sums[is_leaf],
        ):
            box = grid[tuple(map(slice, low, high))]
            box += path_sum
        return grid.reshape(-1, len(columns)).T / self.nodes["is_root"].sum()

    def sum_cells(self, cell_indices: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        """Sum each column of the per-cell `amounts` over each node's box, using a summed-area table."""
        cells = np.zeros((amounts.shape[1], np.prod(self._shape)), dtype=np.int64)
        cells[:, cell_indices] = amounts.T
        table = np.pad(
            cells.reshape(-1, *self._shape), [(0, 0)] + [(1, 0)] * len(FEATURES)
        )
        for axis in range(1, table.ndim):
            table = table.cumsum(axis)
        corners = product((False, True), repeat=len(FEATURES))
        return sum(
            (-1) ** sum(is_low) * table[:, *np.where(is_low, self._low, self._high).T]
            for is_low in corners
        )

    def _splits_by_depth(self) -> list[np.ndarray]:
        levels = []
        level = np.flatnonzero(self.nodes["is_root"])
        while len(splits := level[self._axis[level] >= 0]):
            levels.append(splits)
            level = np.concatenate([self._left[splits], self._right[splits]])
        return levels
