"""Score rows with forests stored as a table of tree nodes.

A forest only compares features with its split values, so those values divide the feature space into
a grid with a constant prediction in each cell. Forests with a small grid are precomputed into a lookup
table, so scoring a row takes three binary searches and a lookup inside the JVM. This covers all forests
fitted by Spark ML. Forests with many distinct split values are sent to the executors and traversed
there. Neither strategy shuffles the input rows. Forests too large to send to the executors are never
collected to the driver and are traversed with joins instead.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial, reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    expr,
    pandas_udf,
    posexplode,
    struct,
    when,
)

from movescore.functions.values import is_finite
from movescore.models.node_boxes import NodeBoxes
from movescore.models.tree_walk import TreeTraverser
from movescore.operators.binning import CELL, FeatureGrid
from movescore.operators.skew import BROADCAST_VALUES, join_lookup, join_salted
from movescore.runtime import materialize
from movescore.schemas import FEATURES, FOREST_NODES, LEAF

MAX_COLLECTED_NODES = 1_000_000

POSITIVE_RATE_SQL = "weight_1 / (weight_0 + weight_1)"

_POINT_COLUMNS = ("network", *FEATURES)


def load_forests(
    nodes: DataFrame,
    value_cols: Sequence[str] = (),
    most_nodes: int = MAX_COLLECTED_NODES,
) -> Forests:
    """Load forests from a node table, choosing the fastest scoring strategy their size allows.

    `value_cols` lists additional double columns in `nodes` to include in the scoring output. Each is
    summed along a row's root-to-leaf path and averaged over the trees.
    """
    leaf_probability = expr(
        f"IF(split_feature = '{LEAF}', {POSITIVE_RATE_SQL}, 0D) AS probability"
    )
    nodes = nodes.select(*FOREST_NODES.names, leaf_probability, *value_cols)
    output_cols = ["probability", *value_cols]
    node_count = nodes.count()
    if not 0 < node_count <= most_nodes:
        return JoinBasedForests(nodes, output_cols, node_count)
    nodes_pdf = nodes.toArrow().to_pandas()
    forests = LookupTableForests(nodes, output_cols, nodes_pdf)
    return (
        forests
        if forests.lookup_values <= BROADCAST_VALUES
        else TraversalForests(nodes, output_cols, nodes_pdf)
    )


class Forests(ABC):
    """Base class for scoring with one forest per network. Rows take the left branch if feature <= split value."""

    def __init__(
        self, nodes: DataFrame, output_cols: Sequence[str], networks: Sequence[str]
    ):
        self.nodes = nodes
        self.outputs = output_cols
        self.networks = sorted(networks)

    def is_scorable(self) -> Column:
        """Return a predicate matching prepared rows that have finite features and a forest for their network."""
        return col("network").isin(self.networks) & is_finite(*FEATURES)

    def score_scorable(self, rows: DataFrame) -> DataFrame:
        """Filter to scorable rows and score them."""
        return self.score(rows.where(self.is_scorable()))

    def condense(self, rows: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate scorable rows that fall on the same side of every split into one row with the same score."""
        return rows.where(self.is_scorable()).groupBy(*_POINT_COLUMNS).agg(*agg_exprs)

    @abstractmethod
    def score(self, rows: DataFrame) -> DataFrame:
        """Add `probability`, the leaf positive rate (label 1) averaged over the trees; null for unscorable rows."""

    @abstractmethod
    def node_sums(self, rows: DataFrame, amounts: Sequence[str]) -> DataFrame:
        """Sum the integer columns in `amounts` over the rows that reach each node, by `network` and `node_id`."""


class LookupTableForests(Forests):
    """Forests scored with a precomputed lookup table. The caller must check that the node table and grid are small."""

    def __init__(
        self, nodes: DataFrame, output_cols: Sequence[str], nodes_pdf: pd.DataFrame
    ):
        self._boxes = {
            network: NodeBoxes(network_nodes)
            for network, network_nodes in nodes_pdf.groupby("network")
        }
        self._grid = FeatureGrid(
            ["network"],
            FEATURES,
            {(name,): boxes.edges for name, boxes in self._boxes.items()},
        )
        self.lookup_values = self._grid.cell_count * (len(output_cols) + 1)
        super().__init__(nodes, output_cols, list(self._boxes))

    @cached_property
    def _lookup(self) -> DataFrame:
        """Per-cell outputs. Passing them to Spark as per-network arrays is much faster than passing rows."""
        tables = [boxes.tabulate(self.outputs) for boxes in self._boxes.values()]
        arrays = pa.table(
            [list(self._grid.first_cells.values()), *map(list, zip(*tables))],
            [CELL, *self.outputs],
        )
        return (
            self.nodes.sparkSession.createDataFrame(arrays)
            .select(
                CELL, posexplode(arrays_zip(*self.outputs)).alias("place", "scores")
            )
            .selectExpr(f"{CELL} + place AS {CELL}", "scores.*")
        )

    def score(self, rows: DataFrame) -> DataFrame:
        return join_lookup(
            self._grid.locate(rows), self._lookup, [CELL], self.lookup_values
        ).drop(CELL)

    def condense(self, rows: DataFrame, *agg_exprs: Column) -> DataFrame:
        return self._grid.condense(rows.where(self.is_scorable()), *agg_exprs).drop(
            CELL
        )

    def node_sums(self, rows: DataFrame, amounts: Sequence[str]) -> DataFrame:
        """Compute per-node sums, pre-aggregating in Spark so that at most one row per grid cell is collected."""
        binned_df = self._grid.locate(rows.where(self.is_scorable()))
        cell_sums_df = binned_df.groupBy(
            "network", self._grid.place_in_group().alias("place")
        ).sum(*amounts)
        cell_sums_pdf = (
            cell_sums_df.toDF("network", "place", *amounts).toArrow().to_pandas()
        )
        tables = []
        for network, boxes in self._boxes.items():
            network_pdf = cell_sums_pdf[cell_sums_pdf["network"] == network]
            node_totals = boxes.sum_cells(
                network_pdf["place"].to_numpy(), network_pdf[list(amounts)].to_numpy()
            )
            column_names = ["network", "node_id", *amounts]
            tables.append(
                pa.table(
                    [boxes.nodes["network"], boxes.nodes["node_id"], *node_totals],
                    column_names,
                )
            )
        return rows.sparkSession.createDataFrame(pa.concat_tables(tables))


class TraversalForests(Forests):
    """Forests traversed on the executors, for any grid size. The caller must check that the node table is small."""

    def __init__(
        self, nodes: DataFrame, output_cols: Sequence[str], nodes_pdf: pd.DataFrame
    ):
        self._walk = TreeTraverser(nodes_pdf, output_cols)
        super().__init__(nodes, output_cols, nodes_pdf["network"].unique())

    def score(self, rows: DataFrame) -> DataFrame:
        traverser = self._walk

        @pandas_udf(", ".join(f"{col_name} double" for col_name in self.outputs))
        def score_batch(points_pdf: pd.DataFrame) -> pd.DataFrame:
            return traverser.scores(points_pdf)

        point_struct = struct(
            when(self.is_scorable(), col("network")).alias("network"), *FEATURES
        )
        return rows.withColumn("_scores", score_batch(point_struct)).select(
            *rows.columns, "_scores.*"
        )

    def node_sums(self, rows: DataFrame, amounts: Sequence[str]) -> DataFrame:
        sums = [F.sum(col_name).alias(col_name) for col_name in amounts]
        schema = ", ".join(
            [
                "network string",
                *(f"{col_name} bigint" for col_name in ("node_id", *amounts)),
            ]
        )
        partial_sums_df = self.condense(rows, *sums).mapInPandas(
            partial(self._walk.node_sums, amounts=amounts), schema
        )
        all_nodes_df = partial_sums_df.unionByName(
            self.nodes.select("network", "node_id"), allowMissingColumns=True
        )
        return all_nodes_df.groupBy("network", "node_id").agg(*sums).fillna(0)


class JoinBasedForests(Forests):
    """Forests of any size. Distinct feature vectors traverse all trees at once, with one join per tree level."""

    def __init__(self, nodes: DataFrame, output_cols: Sequence[str], node_count: int):
        self._node_values = node_count * len(nodes.columns)
        super().__init__(
            nodes,
            output_cols,
            [row.network for row in nodes.select("network").distinct().collect()],
        )

    def score(self, rows: DataFrame) -> DataFrame:
        points_df = rows.where(self.is_scorable()).select(*_POINT_COLUMNS).distinct()
        means = (
            (F.sum(col_name) / count_if("is_root")).alias(col_name)
            for col_name in self.outputs
        )
        return join_salted(
            rows,
            self._visits(points_df).groupBy(*_POINT_COLUMNS).agg(*means),
            _POINT_COLUMNS,
        )

    def node_sums(self, rows: DataFrame, amounts: Sequence[str]) -> DataFrame:
        sums = [F.sum(col_name).alias(col_name) for col_name in amounts]
        visits_df = self._visits(self.condense(rows, *sums)).unionByName(
            self.nodes, allowMissingColumns=True
        )
        return visits_df.groupBy("network", "node_id").agg(*sums).fillna(0)

    def _visits(self, points_df: DataFrame) -> DataFrame:
        """Join each point to every node on its root-to-leaf path in each tree."""
        roots_df = self.nodes.where("is_root").select("network", "node_id")
        frontier_df = join_lookup(
            points_df, roots_df, ["network"], 2 * roots_df.count()
        )
        when_clauses = " ".join(
            f"WHEN '{feature}' THEN {feature}" for feature in FEATURES
        )
        child_id = expr(
            f"IF(CASE split_feature {when_clauses} END <= split_value, left_id, right_id) AS node_id"
        )
        levels = []
        while not levels or not frontier_df.isEmpty():
            levels.append(
                materialize(
                    join_lookup(
                        frontier_df,
                        self.nodes,
                        ["network", "node_id"],
                        self._node_values,
                    )
                )
            )
            frontier_df = (
                levels[-1]
                .where(col("split_feature") != LEAF)
                .select(*points_df.columns, child_id)
            )
        return reduce(DataFrame.unionByName, levels)
