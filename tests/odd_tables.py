"""Generators for small edge-case tables. The malformed strings and numbers are synthetic test data."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import (
    make_timestamp,
    forest_nodes,
    move,
    make_outcome,
    score,
    write_data_folder,
)

SPECIAL_CHAR_NETWORK = "../Kühl *%41"
NETWORKS = ["npw"] * 6 + [SPECIAL_CHAR_NETWORK] * 3 + ["", "no forest"]

FORESTS = {
    "npw": {
        2: (
            "distance",
            100.0,
            ("daystosalvage", 0.0, (0, 8), (1, 7)),
            ("value_of_move", 0.0, (4, 4), (7, 1)),
        ),
        9: (
            "daystosalvage",
            20.5,
            ("daystosalvage", 60.0, (1, 15), (5, 0)),
            ("distance", 250.0, (2, 2), (8, 0)),
        ),
        5: ("value_of_move", 50.0, (1, 3), (2, 2)),
    },
    SPECIAL_CHAR_NETWORK: {
        1: ("distance", 0.0, (1, 4), ("distance", 250.0, (3, 3), (0, 9)))
    },
    "": {1: (1, 9)},
    "unused": {1: ("distance", 1.0, (1, 1), (2, 2))},
}

BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "07/03/2024",
    "00000000",
    "+2024-01-01",
    "20245-01-01",
    "2024-03 10:00",
]
LABELS = (
    ["0"] * 8
    + ["1"] * 5
    + [None, " 1\t", "+0", "01", "2", "-1", "1.0", "Y", "", "１", "99999999999"]
)


def _random_date_string(rng: random.Random, day: date) -> str | None:
    variants = [f"{day}"] * 8 + [
        f" {day} ",
        f"{day}T23:30:00-11:00",
        f"{day} noon",
        f"{day:%Y-%m}",
        f"{day:%Y}",
    ]
    return rng.choice(variants if rng.random() < 0.93 else BAD_DATES)


def _random_number(rng: random.Random, typical_values: list[float]) -> float | None:
    return rng.choice(
        typical_values
        if rng.random() < 0.93
        else [None, math.nan, math.inf, -math.inf, -0.0]
    )


def _random_code(rng: random.Random, *codes: str) -> str | None:
    code = rng.choice(codes)
    return rng.choice([code] * 10 + [f" {code.lower()}  ", f"{code}\t", "", " ", None])


def _random_move(rng: random.Random, rec_id: int, start_dates: list[date]) -> dict:
    run_date = rng.choice(start_dates) + timedelta(rng.choice([0, 1, 2, 3, 5, 90, 91]))
    return move(
        rec_id,
        rng.choice(NETWORKS),
        materialid_batchoutput=_random_code(rng, "M1", "M1", "MÉ"),
        batch=_random_code(rng, "B1"),
        sourcedc=_random_code(rng, "DC1", "DC1", "UNKNOWN"),
        destinationdc=_random_code(rng, "DC2"),
        report_run_date=_random_date_string(rng, run_date),
        dispatchdate=_random_date_string(rng, run_date + timedelta(rng.randint(-2, 4))),
        qtymovedinpum=_random_number(rng, [10.0, 10.0, 0.0, -3.0, 250.0]),
        movedvalue=_random_number(rng, [5.0, 5.0, rng.uniform(0, 9)]),
        daystosalvage=rng.choice([-4, 0, 20, 20, 21, 9999, rng.randint(0, 90), None]),
        distance=_random_number(rng, [0.0, 100.0, 100.5, 250.0, 900.0]),
        freshness=rng.choice(["Fresh", "", None, 'said "ok",\nthen 冷凍 ' * 200]),
        movedweight=_random_number(rng, [30.0]),
        isexecuted=rng.choice(LABELS),
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a sample of rows, add skew by repeating the first row to fill a third of the table, and shuffle."""
    with_duplicates = rows + rng.sample(rows, len(rows) // 10)
    with_duplicates += [rows[0]] * (len(with_duplicates) // 2)
    return rng.sample(with_duplicates, len(with_duplicates))


def generate_history(rng: random.Random) -> list[dict]:
    start_dates = [
        date(2023, 10, 1),
        date(2023, 12, 30),
        date(2024, 5, 1),
        date(2024, 10, 2),
    ]
    rows = [
        move(1, isexecuted="1"),
        *(_random_move(rng, rec_id, start_dates) for rec_id in range(2, 600)),
    ]
    rows += [
        move(-(2**63), "one class"),
        move(2**63 - 1, "one class"),
        move(-5, "unlabelled", isexecuted=None),
    ]
    return _add_duplicates(rng, rows)


def generate_deliveries(rng: random.Random) -> list[dict]:
    timestamps = [
        make_timestamp(),
        make_timestamp(microseconds=-1),
        make_timestamp(hours=9),
        make_timestamp(2),
        make_timestamp(3, hours=23),
    ]
    rows = [
        move(1) | {"delivered_at": make_timestamp()},
        move(2, distance=0.0) | {"delivered_at": make_timestamp(4)},
    ]
    for rec_id in range(500, 700):
        for delivered_at in rng.sample(timestamps, rng.choice([1, 1, 2, 3])):
            rows.append(
                _random_move(rng, rec_id, [date(2024, 12, 29)])
                | {"delivered_at": delivered_at}
            )
    return _add_duplicates(rng, rows)


def generate_outcomes(rng: random.Random) -> list[dict]:
    timestamps = [
        make_timestamp(),
        make_timestamp(microseconds=-1),
        make_timestamp(2),
        make_timestamp(hours=336),
        make_timestamp(hours=336, microseconds=1),
        make_timestamp(17),
        make_timestamp(30),
    ]
    rows = [make_outcome(0, 1, 0)]
    for outcome_id in range(1, 400):
        rec_id = rng.choice([None, 10**9, *range(450, 700)])
        rows.append(
            make_outcome(
                outcome_id,
                rec_id,
                rng.choice([0, 0, 1, 1, 2, None]),
                rng.choice(timestamps),
            )
        )
    return _add_duplicates(rng, rows)


def score_log(rng: random.Random) -> list[dict]:
    rows = [
        score(1, 0.9, 1),
        score(-1, None, 1, network="nothing counts"),
        score(-2, 0.3, 0, network="one class"),
    ]
    rows += [
        score(-3, 1.0, 1, network="all executed"),
        score(-2, 0.7, 0, network="one class", model_name="challenger"),
    ]
    for rec_id in range(2, 400):
        network = rng.choice(NETWORKS)
        label = rng.choice([0, 0, 1])
        for model_name in rng.sample(
            ["champion", "challenger", "Champion"], rng.randint(1, 3)
        ):
            for scored_at in rng.sample(
                [
                    make_timestamp(),
                    make_timestamp(microseconds=-1),
                    make_timestamp(-45),
                    make_timestamp(6),
                    make_timestamp(7),
                ],
                rng.choice([1, 1, 2]),
            ):
                base_probability = (rng.random() + label * rng.random()) / 2
                probability = rng.choice(
                    [base_probability] * 9
                    + [0.0, 0.5, 0.8, 1.0, None, math.nan, -0.1, 1.5]
                )
                logged_label = rng.choice([label] * 12 + [1 - label, None, 2, -1])
                overrides = dict(
                    network=rng.choice([network] * 15 + ["npw"]),
                    model_name=model_name,
                    scored_at=scored_at,
                )
                rows.append(score(rec_id, probability, logged_label, **overrides))
    return _add_duplicates(rng, rows)


def published(rng: random.Random, deliveries: list[dict]) -> list[dict]:
    """Generate published rows for most deliveries, some with mismatched labels, invalid predictions or manual edits."""
    rows = []
    for row in deliveries:
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            parsed_dates = {
                name: _parse_date(row[name])
                for name in ("report_run_date", "dispatchdate")
            }
            label = rng.choice(
                [{"0": 0, "1": 1}.get(row["isexecuted"])] * 4 + [0, 1, None]
            )
            prediction = rng.choice([0.0, 1.0] * 6 + [None, 0.5, math.nan, -0.0])
            manual_edits = rng.choice(
                [{}] * 12
                + [{"batch": "b1"}, {"movedweight": 0.0}, {"network": "only published"}]
            )
            rows.append(
                row
                | parsed_dates
                | {"row_id": len(rows), "isexecuted": label, "prediction": prediction}
                | manual_edits
            )
    return _add_duplicates(rng, rows)


def _parse_date(text: str | None) -> date | None:
    try:
        return date.fromisoformat((text or "").strip()[:10])
    except ValueError:
        return None


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    return write_data_folder(
        folder,
        move_history=generate_history(rng),
        move_daily=(deliveries := generate_deliveries(rng)),
        move_outcomes=generate_outcomes(rng),
        score_log=score_log(rng),
        forest_nodes=forest_nodes(FORESTS),
        published_predictions=published(rng, deliveries),
    )
