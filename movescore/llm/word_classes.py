"""In-memory exchange clustering (Kneser and Ney, 1993): sequential on a small dense matrix, or batched over units."""

import numpy as np

from movescore.llm.arrays import lengths_to_offsets

BOUNDARY_ID = 0
MOST_SWEEPS = 8


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[assignments]
    return membership.T @ bigrams @ membership


def exchange_classes(
    bigrams: np.ndarray, num_classes: int, most_sweeps: int = MOST_SWEEPS
) -> np.ndarray:
    """Assign a class to each unit, where `bigrams[v, w]` is the number of times unit w follows unit v.

    Each sweep moves every unit in turn to the class that maximizes the class bigram likelihood, until convergence or
    `most_sweeps` sweeps. Class 0 is reserved for unit 0, the boundary marker at the start and end of each text.
    """
    unit_counts = bigrams.sum(axis=1)
    units_by_frequency = 1 + np.argsort(-unit_counts[1:], kind="stable")
    assignments = np.zeros(len(unit_counts), np.int64)
    assignments[units_by_frequency] = 1 + np.arange(len(units_by_frequency)) % (
        num_classes - 1
    )
    pairs = count_class_bigrams(bigrams, assignments, num_classes)
    class_totals = pairs.sum(axis=1)

    for _ in range(most_sweeps):
        previous_assignments = assignments.copy()
        for unit in units_by_frequency[unit_counts[units_by_frequency] > 0]:
            old_class = assignments[unit]
            self_count = bigrams[unit, unit]
            next_counts, prev_counts = (
                np.bincount(assignments, counts, num_classes)
                for counts in (bigrams[unit], bigrams[:, unit])
            )
            next_counts[old_class] -= self_count
            prev_counts[old_class] -= self_count
            _update_pair_counts(
                pairs, old_class, -next_counts, -prev_counts, -self_count
            )
            class_totals[old_class] -= unit_counts[unit]

            unigram_deltas = _x_log_x(class_totals + unit_counts[unit]) - _x_log_x(
                class_totals
            )
            gains = (
                _pair_gains(pairs, next_counts, prev_counts, self_count)
                - 2 * unigram_deltas
            )
            best_class = 1 + gains[1:].argmax()
            assignments[unit] = new_class = (
                best_class if gains[best_class] > gains[old_class] else old_class
            )
            _update_pair_counts(pairs, new_class, next_counts, prev_counts, self_count)
            class_totals[new_class] += unit_counts[unit]
        if (assignments == previous_assignments).all():
            break
    return assignments


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood, given the class bigram counts."""
    return _x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum()


def find_best_classes(
    pairs: np.ndarray,
    assignments: np.ndarray,
    contexts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the nonzero class that maximizes the likelihood for each unit, holding all other units fixed.

    Each row of `contexts` holds a unit's successor counts by class, followed by its predecessor counts by class. Both
    exclude self-transitions, which are given in `self_counts`.
    """
    num_classes = len(pairs)
    all_units = np.arange(len(assignments))
    class_totals = pairs.sum(axis=1)
    next_counts = contexts[:, :num_classes]
    prev_counts = contexts[:, num_classes:]
    unit_counts = next_counts.sum(axis=1) + self_counts
    gains = _add_context_gains(
        -2 * _batch_x_log_x_deltas(class_totals, unit_counts),
        np.vstack([pairs.T, pairs]),
        contexts,
    )

    # Corrections: cell (new, new) grows from both sides, and (new, old) and (old, new) first lose the unit's counts.
    units, new = np.divmod(
        np.flatnonzero(
            (next_counts > 0) | (prev_counts > 0) | (self_counts > 0)[:, None]
        ),
        num_classes,
    )
    old = assignments[units]
    outgoing = next_counts[units, new]
    incoming = prev_counts[units, new]
    diagonal = pairs[new, new]
    combined = outgoing + incoming + self_counts[units]
    corrections = np.zeros(len(units))
    idx = np.flatnonzero(combined > np.maximum(outgoing, incoming))
    corrections[idx] = (
        _x_log_x_delta(diagonal[idx], combined[idx])
        - _x_log_x_delta(diagonal[idx], outgoing[idx])
        - _x_log_x_delta(diagonal[idx], incoming[idx])
    )
    removal_deltas = np.zeros(len(units))
    for cell_counts, removed, context_counts in (
        (pairs[new, old], incoming, next_counts),
        (pairs[old, new], outgoing, prev_counts),
    ):
        added = context_counts[all_units, assignments][units]
        idx = np.flatnonzero(removed > 0)
        removal_deltas[idx] += _x_log_x_delta(cell_counts[idx], -removed[idx])
        idx = idx[added[idx] > 0]
        corrections[idx] += _x_log_x_delta(
            cell_counts[idx] - removed[idx], added[idx]
        ) - _x_log_x_delta(cell_counts[idx], added[idx])
    gains[units, new] += corrections

    idx = np.flatnonzero(new == old)
    removal_deltas[idx] = _x_log_x_delta(diagonal[idx], -combined[idx])
    removal_totals = np.bincount(units, removal_deltas, len(assignments))
    gains[all_units, assignments] = current_gains = (
        2 * _x_log_x_delta(class_totals[assignments], -unit_counts) - removal_totals
    )
    best_classes = 1 + gains[:, 1:].argmax(axis=1)
    return np.where(
        gains[all_units, best_classes] > current_gains, best_classes, assignments
    )


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _batch_x_log_x_deltas(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the x log x deltas of all counts per increment. Increments are deduplicated: most are small and repeat."""
    unique_increments, inverse = np.unique(increments, return_inverse=True)
    return _x_log_x_delta(counts, unique_increments[:, None])[inverse]


def _add_context_gains(
    gains: np.ndarray, counts: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Add to each unit's gains the x log x delta from incrementing `counts[c]` by `contexts[unit, c]`, for all c.

    Most units have few contexts. Sorting by descending context count lets each iteration update a contiguous slice.
    """
    units, columns = np.divmod(np.flatnonzero(contexts > 0), len(counts))
    unique_keys, inverse = np.unique(
        contexts[units, columns].astype(np.int64) * len(counts) + columns,
        return_inverse=True,
    )
    increments, rows = np.divmod(unique_keys, len(counts))
    deltas = _x_log_x(counts[rows] + increments[:, None]) - _x_log_x(counts)[rows]
    lengths = np.bincount(units, minlength=len(gains))
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    sorted_gains = gains[order]
    for position, num_active in enumerate(
        len(gains) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        sorted_gains[:num_active] += deltas.take(
            inverse[starts[:num_active] + position], axis=0
        )
    return sorted_gains[np.argsort(order)]


def _update_pair_counts(
    pairs: np.ndarray,
    class_id: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> None:
    pairs[class_id] += next_counts
    pairs[:, class_id] += prev_counts
    pairs[class_id, class_id] += self_count


def _pair_gains(
    pairs: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return, for each class, the increase in the sum of x log x over all class pairs if the unit is assigned to it."""
    baseline = _x_log_x(pairs)
    deltas = (
        _x_log_x(pairs + next_counts)
        - baseline
        + _x_log_x(pairs.T + prev_counts)
        - baseline.T
    )
    np.fill_diagonal(
        deltas,
        _x_log_x(pairs.diagonal() + next_counts + prev_counts + self_count)
        - baseline.diagonal(),
    )
    return deltas.sum(axis=1)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
