"""Deterministic random sampling based on a hash of each row's key.

Samples do not depend on row order or file layout, so reruns are reproducible and a task retried
after an executor loss produces the same values.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    ceil,
    coalesce,
    exp,
    floor,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

SEED = 42

_MANTISSA_BITS = 53
_POISSON_INVERSION_MAX_MEAN = 30
# The rejection samplers accept over 2/3 of trials, so the probability that all of these fail is negligible.
_TRIALS = 64


def random_bits(salt: str, *keys: str | Column, seed: int = SEED) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent samples."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def random_index(
    salt: str, num_choices: int | Column, *keys: str | Column, seed: int = SEED
) -> Column:
    """Sample an integer uniformly from [0, `num_choices`)."""
    return pmod(random_bits(salt, *keys, seed=seed), lit(num_choices))


def uniform(salt: str, *keys: str | Column, seed: int = SEED) -> Column:
    """Sample uniformly from [0, 1)."""
    return _bits_to_uniform(random_bits(salt, *keys, seed=seed))


def sample_fair_binomial(num_trials: Column, bits: Column) -> Column:
    """Sample from Binomial(`num_trials`, 0.5) by bit count for up to 64 trials, else by exact rejection sampling."""
    popcount = bit_count(
        call_function("shiftrightunsigned", bits, (64 - num_trials).cast("int"))
    )

    def log_weight(count: Column) -> Column:
        return _poisson_log_pmf(count, num_trials / 2) + _poisson_log_pmf(
            num_trials - count, num_trials / 2
        )

    # Constants from Hörmann's BTRS algorithm with p = 0.5.
    stddev = sqrt(num_trials) / 2
    width = 1.15 + 2.53 * stddev
    log_envelope = log_weight(floor((num_trials + 1) / 2)) + log(
        (2.83 + 5.1 / width) * stddev
    )
    btrs_sample = _rejection_sample(
        bits,
        num_trials / 2 + 0.5,
        width,
        0.0248 * width - 0.0823,
        lambda k: log_weight(k) - log_envelope,
    )
    return (
        when(num_trials == 0, 0).when(num_trials <= 64, popcount).otherwise(btrs_sample)
    )


def poisson(mean: Column, uniform_sample: Column) -> Column:
    """Convert a uniform sample to a Poisson count, which models how often rows are drawn with replacement.

    Uses inverse transform sampling for small means and rejection sampling for large ones. Both are exact.
    """

    def inversion_step(acc: Column, count: Column) -> Column:
        # `acc` is the remaining probability mass divided by the PMF at `count`. A result is encoded as -1 - count.
        return (
            when(acc < 0, acc)
            .when(acc < 1, -1.0 - count)
            .otherwise((acc - 1) * (count + 1) / mean)
        )

    capped_mean = least(mean, lit(_POISSON_INVERSION_MAX_MEAN))
    max_count = ceil(capped_mean + 6 * sqrt(capped_mean) + 4)
    inversion_sample = aggregate(
        sequence(lit(0), max_count),
        uniform_sample * exp(mean),
        inversion_step,
        lambda acc: when(acc < 0, floor(-1 - acc)).otherwise(max_count),
    )
    # Constants from Hörmann's PTRS algorithm.
    width = 0.931 + 2.53 * sqrt(mean)
    log_envelope = log(1.1239 + 1.1328 / (width - 3.4))
    tail = 0.02483 * width - 0.059
    ptrs_sample = _rejection_sample(
        uniform_sample,
        mean + 0.43,
        width,
        tail,
        lambda k: _poisson_log_pmf(k, mean) - log_envelope,
    )
    return when(mean <= _POISSON_INVERSION_MAX_MEAN, inversion_sample).otherwise(
        ptrs_sample
    )


def _bits_to_uniform(bits: Column) -> Column:
    return shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def _rejection_sample(
    row_seed: Column,
    centre: Column,
    width: Column,
    tail: Column,
    log_target: Callable[[Column], Column],
) -> Column:
    """Sample by transformed rejection (Hörmann, 1993), returning the first accepted candidate from the envelope."""

    def rejection_step(acc: Column, trial: Column) -> Column:
        u, v = (_bits_to_uniform(xxhash64(row_seed, trial, lit(i))) for i in range(2))
        margin = least(u, 1 - u) + 2.0**-_MANTISSA_BITS
        candidate = floor((2 * tail / margin + width) * (u - 0.5) + centre)
        is_accepted = log((1 - v) / (tail / margin**2 + width)) <= log_target(
            candidate.cast("double")
        )
        return coalesce(acc, when(is_accepted, candidate))

    return aggregate(
        sequence(lit(1), lit(_TRIALS)), lit(None).cast("long"), rejection_step
    )


def _poisson_log_pmf(count: Column, mean: Column) -> Column:
    """Compute the Poisson log PMF with a numerically stable Stirling series. Negative counts yield null."""
    deviance = count * log1p((count - mean) / mean) - (count - mean)
    series = log(math.tau * count) / 2 + 1 / (12 * count) - 1 / (360 * count**3)
    return when(count > 0, -deviance - series).when(count == 0, -mean)
