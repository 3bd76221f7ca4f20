"""L2-regularised logistic regression per network, used as a baseline for the forests.

All networks are fitted together with Newton's method. One grouped aggregation computes every network's
loss, gradient and Hessian, so reaching the exact optimum takes about seven passes in total, whereas
separate gradient-based fits would take dozens per network.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr

from movescore.operators.features import is_usable
from movescore.operators.skew import join_lookup
from movescore.runtime import cached, create_local_dataframe
from movescore.schemas import FEATURES, LABEL

PENALTY = 0.005
MAX_ITERATIONS = 100
STEP_TOLERANCE = 1e-10
LOSS_TOLERANCE = 1e-12


class _NetworkStats(NamedTuple):
    """A network's row count, execution rate and feature standardisation parameters."""

    rows: int
    rate: float
    means: list[float]
    factors: list[float]


class _NewtonState(NamedTuple):
    """The intercept and coefficients, their loss and objective, and the next Newton step."""

    weights: np.ndarray
    log_loss: float
    objective: float
    step: np.ndarray


def fit_logistic(
    prepared: DataFrame, features: Sequence[str] = FEATURES, penalty: float = PENALTY
) -> DataFrame:
    """Fit each network that has both classes and return its intercept, standardised coefficients and mean log loss."""
    with cached(
        prepared.filter(is_usable(features)).select("network", LABEL, *features)
    ) as train_df:
        stats = _compute_network_stats(train_df, features)
        best_states = _minimise_loss(train_df, features, stats, penalty)
    coefficient_ddl = ", ".join(f"coef_{feature} double" for feature in features)
    return create_local_dataframe(
        prepared.sparkSession,
        [
            (network, stats[network].rows, *state.weights, state.log_loss)
            for network, state in best_states.items()
        ],
        f"network string, usable_rows bigint, intercept double, {coefficient_ddl}, log_loss double",
    )


def _compute_network_stats(
    df: DataFrame, features: Sequence[str]
) -> dict[str, _NetworkStats]:
    scale_factors = (
        expr(
            f"IF(min({x}) = max({x}), 0D, coalesce(try_divide(1D, stddev_samp({x})), 0D))"
        )
        for x in features
    )
    summary = df.groupBy("network").agg(
        count("*"), avg(LABEL), array(*map(avg, features)), array(*scale_factors)
    )
    stats = {network: _NetworkStats(*values) for network, *values in summary.collect()}
    return {
        network: network_stats
        for network, network_stats in stats.items()
        if 0 < network_stats.rate < 1
    }


def _minimise_loss(
    df: DataFrame,
    features: Sequence[str],
    stats: Mapping[str, _NetworkStats],
    penalty: float,
) -> dict[str, _NewtonState]:
    """Run Newton's method from the intercept-only model, halving any step that increases the objective."""
    weights = {
        name: np.array([np.log(s.rate / (1 - s.rate))] + [0.0] * len(features))
        for name, s in stats.items()
    }
    best_states: dict[str, _NewtonState] = {}
    for _ in range(MAX_ITERATIONS):
        if not weights:
            return best_states
        for network, candidate in _evaluate_weights(
            df, features, stats, weights, penalty
        ).items():
            if (
                network in best_states
                and candidate.objective
                > best_states[network].objective + LOSS_TOLERANCE
            ):
                candidate = best_states[network]._replace(
                    step=best_states[network].step / 2
                )
            best_states[network] = candidate
        weights = {
            name: s.weights - s.step
            for name, s in best_states.items()
            if np.abs(s.step).max() > STEP_TOLERANCE
        }
    raise RuntimeError(f"The logistic models of {sorted(weights)} did not converge")


def _evaluate_weights(
    df: DataFrame,
    features: Sequence[str],
    stats: Mapping[str, _NetworkStats],
    weights: Mapping[str, np.ndarray],
    penalty: float,
) -> dict[str, _NewtonState]:
    """Compute losses and Newton steps in one pass. Weights are joined as a table so passes reuse the generated code."""
    params_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, stats[name].means, stats[name].factors, beta.tolist())
            for name, beta in weights.items()
        ],
        "network string, means array<double>, factors array<double>, weights array<double>",
    )
    standardised = [
        "1D AS z0",
        *(
            f"({x} - means[{i}]) * factors[{i}] AS z{i + 1}"
            for i, x in enumerate(features)
        ),
    ]
    terms = range(len(standardised))
    upper_indices = np.triu_indices(len(standardised))
    margin_sql = " + ".join(f"weights[{i}] * z{i}" for i in terms)
    gradient_sql = ", ".join(
        f"sum((chance - {LABEL}) * z{i}) / count(*)" for i in terms
    )
    hessian_sql = ", ".join(
        f"sum(chance * (1 - chance) * z{i} * z{j}) / count(*)"
        for i, j in zip(*upper_indices)
    )
    unconverged_df = df.filter(col("network").isin(list(weights)))
    summary = (
        join_lookup(
            unconverged_df, params_df, ["network"], 3 * len(terms) * len(weights)
        )
        .selectExpr(
            "network",
            LABEL,
            *standardised,
            f"{margin_sql} AS margin",
            "1 / (1 + exp(-margin)) AS chance",
        )
        .groupBy("network")
        .agg(
            expr(
                f"avg(greatest(margin, 0D) + log1p(exp(-abs(margin))) - {LABEL} * margin)"
            ),
            expr(f"array({gradient_sql})"),
            expr(f"array({hessian_sql})"),
        )
    )
    ridge = np.diag([0.0] + [2 * penalty] * len(features))
    states = {}
    for network, log_loss, gradient, hessian_upper in summary.collect():
        beta, hessian = weights[network], np.zeros_like(ridge)
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ beta)
        states[network] = _NewtonState(
            beta, log_loss, log_loss + beta @ ridge @ beta / 2, step
        )
    return states
