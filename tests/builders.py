"""Build small input tables row by row. All values are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from movescore.sources.datasets import TABLE_SCHEMAS


def make_timestamp(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp at the given offset from 2025-01-01 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days, **timedelta_kwargs)


def move(rec_id: int, network: str = "npw", **changes) -> dict:
    return {
        "rec_id": rec_id,
        "network": network,
        "materialid_batchoutput": "M1",
        "batch": "B1",
        "sourcedc": "DC1",
        "destinationdc": "DC2",
        "report_run_date": "2024-03-01",
        "arrivaldate": date(2024, 3, 6),
        "dispatchdate": "2024-03-04",
        "productiondate": date(2024, 1, 1),
        "expirationdate": date(2024, 9, 1),
        "qtymovedinpum": 10.0,
        "movedvalue": 5.0,
        "daystosalvage": 20,
        "weekstosalvage": 2.9,
        "shelfliferemainingpercent": 70.0,
        "freshness": "Fresh",
        "distance": 100.0,
        "movedweight": 30.0,
        "productplanningunitspercase": 5,
        "qtymovedincases": 2.0,
        "salvagedate": date(2024, 3, 21),
        "isexecuted": "0",
    } | changes


def make_learnable_moves(
    num_rows: int, network: str = "npw", first_id: int = 0
) -> list[dict]:
    """Generate two years of moves whose execution probability falls with days to salvage, distance and lead time."""
    rng = random.Random(f"{network} {first_id}")
    moves = []
    for rec_id in range(first_id, first_id + num_rows):
        days_to_salvage = rng.randint(-5, 60)
        distance = rng.uniform(0, 1000)
        lead_days = rng.randint(0, 9)
        run_date = date(2023, 1, 1) + timedelta(rng.randrange(730))
        probability = 1 / (
            1
            + math.exp(
                (days_to_salvage - 10) / 5
                + (distance - 500) / 200
                + (lead_days - 4) / 2
            )
        )
        features = dict(
            daystosalvage=days_to_salvage,
            distance=distance,
            movedvalue=rng.uniform(-1, 9),
        )
        dates = dict(
            report_run_date=f"{run_date}",
            dispatchdate=f"{run_date + timedelta(lead_days)}",
        )
        moves.append(
            move(
                rec_id,
                network,
                **features,
                **dates,
                isexecuted=str(int(rng.random() < probability)),
            )
        )
    return moves


def make_deliveries(
    moves: Iterable[dict], delivered_at: datetime = make_timestamp()
) -> list[dict]:
    return [row | {"delivered_at": delivered_at} for row in moves]


def delivery(
    rec_id: int,
    delivered_at: datetime = make_timestamp(),
    network: str = "npw",
    **changes,
) -> dict:
    return move(rec_id, network, **changes) | {"delivered_at": delivered_at}


def make_outcome(
    outcome_id: int,
    rec_id: int | None,
    label: int | None,
    confirmed_at: datetime = make_timestamp(1),
) -> dict:
    return dict(
        outcome_id=outcome_id,
        rec_id=rec_id,
        isexecuted=label,
        confirmed_at=confirmed_at,
        received_at=make_timestamp(40),
    )


def score(rec_id: int, probability: float | None, label: int | None, **changes) -> dict:
    row = dict(
        rec_id=rec_id,
        network="npw",
        model_name="champion",
        scored_at=make_timestamp(),
        probability=probability,
    )
    return row | {"isexecuted": label} | changes


def forest_nodes(forests: dict[str, dict[int, tuple]]) -> list[dict]:
    """Build node rows from trees given as `(feature, split value, left, right)` with leaves `(weight_0, weight_1)`."""
    rows, node_ids = [], count(1000, -7)

    def add_subtree(tree: tuple, tree_key: dict, is_root: bool) -> dict:
        node = {"node_id": next(node_ids), **tree_key, "is_root": is_root}
        if len(tree) == 2:
            node |= dict(
                split_feature="leaf",
                split_value=0.0,
                left_id=node["node_id"],
                right_id=node["node_id"],
            )
            node |= dict(weight_0=tree[0], weight_1=tree[1])
        else:
            left, right = (add_subtree(child, tree_key, False) for child in tree[2:])
            node |= dict(
                split_feature=tree[0],
                split_value=tree[1],
                left_id=left["node_id"],
                right_id=right["node_id"],
            )
            node |= {
                weight: left[weight] + right[weight]
                for weight in ("weight_0", "weight_1")
            }
        rows.append(node)
        return node

    for network, trees in forests.items():
        for tree_no, tree in trees.items():
            add_subtree(tree, {"network": network, "tree_no": tree_no}, True)
    return rows


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_file(
    path: Path, table_name: str, rows: Iterable[dict], drop_cols: Iterable[str] = ()
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows).drop_columns(list(drop_cols)), path
    )
    return str(path)


def write_data_folder(output_dir: Path, **tables: Iterable[dict]) -> str:
    for table_name, rows in tables.items():
        write_file(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)
