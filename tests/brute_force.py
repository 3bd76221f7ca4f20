"""Single-machine reference implementations used to verify the distributed metrics."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return dict(groups)


def compute_pairwise_concordance(
    rows: Sequence[dict], score_col: str = "probability"
) -> np.ndarray:
    """Compare every positive-negative pair: 1 if the positive (executed) row scores higher, 0.5 on a tie, else 0."""
    positives, negatives = (
        np.array([row[score_col] for row in rows if row["isexecuted"] == label])
        for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives) + 1) / 2


def auc(rows: Sequence[dict], score_col: str = "probability") -> float | None:
    concordance = compute_pairwise_concordance(rows, score_col)
    return concordance.mean() if concordance.size else None


def delong_standard_error(rows: Sequence[dict]) -> float:
    concordance = compute_pairwise_concordance(rows)
    return np.sqrt(
        sum(
            concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
    )


def fit_isotonic(
    row_counts: Sequence[int], positive_counts: Sequence[int]
) -> list[float]:
    """Fit isotonic regression with the max-min formula: max over start <= i of min over end >= i of the range mean."""
    cum_rows, cum_positives = (
        np.concatenate([[0], np.cumsum(counts)])
        for counts in (row_counts, positive_counts)
    )
    return [
        max(
            (
                (cum_positives[i + 1 :] - cum_positives[start])
                / (cum_rows[i + 1 :] - cum_rows[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(row_counts))
    ]


class ReferenceForestScorer:
    """Scores a row by traversing the trees in a node table."""

    def __init__(self, nodes: Sequence[dict]):
        self.nodes = {node["node_id"]: node for node in nodes}
        self.roots = group_rows((node for node in nodes if node["is_root"]), "network")

    def visited(self, row: dict) -> Iterator[dict]:
        for node in self.roots[row["network"]]:
            yield node
            while node["split_feature"] != "leaf":
                node = self.nodes[
                    node[
                        (
                            "left_id"
                            if row[node["split_feature"]] <= node["split_value"]
                            else "right_id"
                        )
                    ]
                ]
                yield node

    def probability(self, row: dict) -> float:
        leaves = [node for node in self.visited(row) if node["split_feature"] == "leaf"]
        return sum(
            leaf["weight_1"] / (leaf["weight_0"] + leaf["weight_1"]) for leaf in leaves
        ) / len(leaves)
