"""Exchange clustering for class bigram models (Kneser and Ney, 1993; Martin et al., 1998)."""

from __future__ import annotations

import numpy as np

# A reassignment must improve the log likelihood by more than floating-point rounding error.
MIN_RELATIVE_GAIN = 1e-9


def exchange_clustering(
    bigrams: np.ndarray, num_classes: int, max_sweeps: int
) -> np.ndarray:
    """Assign each token a class, given ``bigrams[i, j]``, the count of token ``j`` after ``i``.

    Class 0 is reserved for token 0, the text boundary. Other tokens are initially assigned to the
    remaining classes round-robin in frequency order. Each sweep then greedily moves every token to
    the class that maximizes the likelihood, until convergence or ``max_sweeps`` is reached.
    """
    token_counts = bigrams.sum(axis=0)
    active_tokens = [
        token
        for token in np.argsort(-token_counts, kind="stable")
        if token and token_counts[token]
    ]
    assignments = np.minimum(np.arange(len(bigrams)), 1)
    assignments[active_tokens] = 1 + np.arange(len(active_tokens)) % (num_classes - 1)
    pair_counts = class_bigrams(bigrams, assignments, num_classes)
    for _ in range(max_sweeps):
        previous_assignments = assignments.copy()
        for token in active_tokens:
            _reassign_unit(token, bigrams, assignments, pair_counts)
        if (assignments == previous_assignments).all():
            break
    return assignments


def class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate token bigram counts into class bigram counts."""
    membership = np.eye(num_classes)[assignments]
    return membership.T @ bigrams @ membership


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Compute the class-dependent part of the log likelihood from class bigram counts."""
    return _x_log_x(pair_counts).sum() - 2 * _x_log_x(pair_counts.sum(axis=1)).sum()


def best_classes(
    pair_counts: np.ndarray,
    assignments: np.ndarray,
    following: np.ndarray,
    preceding: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood class of each token, holding all other ``assignments`` fixed.

    ``following`` and ``preceding`` count each token's neighbours by class, and ``self_loops``
    counts how often it follows itself. Tokens are never moved to class 0.
    """
    tokens = np.arange(len(assignments))
    token_counts = following.sum(axis=1, keepdims=True)
    is_current = np.eye(len(pair_counts))[assignments]
    self_loops = self_loops[:, None]
    following = following - is_current * self_loops
    preceding = preceding - is_current * self_loops
    diagonal_delta = following + preceding + self_loops
    class_counts = pair_counts.sum(axis=1) - is_current * token_counts
    diagonal = pair_counts.diagonal() - is_current * diagonal_delta
    gains = _x_log_x_delta(diagonal, diagonal_delta) - 2 * _x_log_x_delta(
        class_counts, token_counts
    )
    for counts, deltas, reverse_deltas in (
        (pair_counts, following, preceding),
        (pair_counts.T, preceding, following),
    ):
        _add_other_class_gains(gains, counts, assignments, deltas * (1 - is_current))
        rows = np.flatnonzero(deltas[tokens, assignments])
        base_counts = counts.T[assignments[rows]] - reverse_deltas[rows]
        gains[rows] += _x_log_x_delta(
            base_counts, deltas[rows, assignments[rows], None]
        ) * (1 - is_current[rows])
    candidates = 1 + gains[:, 1:].argmax(axis=1)
    is_better = (
        gains[tokens, candidates]
        > gains[tokens, assignments] + MIN_RELATIVE_GAIN * token_counts[:, 0]
    )
    return np.where(is_better, candidates, assignments)


def _add_other_class_gains(
    gains: np.ndarray,
    pair_counts: np.ndarray,
    assignments: np.ndarray,
    neighbour_counts: np.ndarray,
) -> None:
    """Update ``gains`` in place with the terms for neighbours outside each token's class."""
    rows, neighbour_classes = np.nonzero(neighbour_counts > 0)
    tokens = np.arange(len(assignments))
    counts = neighbour_counts[rows, neighbour_classes]
    # A token's current class already includes its counts, so subtract them first.
    current_gains = _x_log_x_delta(
        pair_counts[assignments[rows], neighbour_classes] - counts, counts
    )
    current_gains = gains[tokens, assignments] + np.bincount(
        rows, current_gains, len(assignments)
    )
    unique_keys, key_indices = np.unique(
        counts.astype(np.int64) * len(pair_counts) + neighbour_classes,
        return_inverse=True,
    )
    deltas, columns = np.divmod(unique_keys, len(pair_counts))
    gain_table = (
        _x_log_x(pair_counts.T[columns] + deltas[:, None])
        - _x_log_x(pair_counts.T)[columns]
    )
    gain_table[np.arange(len(columns)), columns] = 0
    # Sort tokens by descending number of neighbour classes so each step updates a single slice.
    row_lengths = np.bincount(rows, minlength=len(assignments))
    order = np.argsort(-row_lengths)
    row_offsets = (np.cumsum(row_lengths) - row_lengths)[order]
    sorted_gains = gains[order]
    for step in range(row_lengths.max(initial=0)):
        num_active = np.count_nonzero(row_lengths > step)
        sorted_gains[:num_active] += gain_table.take(
            key_indices.take(row_offsets[:num_active] + step), axis=0
        )
    gains[order] = sorted_gains
    gains[tokens, assignments] = current_gains


def _reassign_unit(
    token: int, bigrams: np.ndarray, assignments: np.ndarray, pair_counts: np.ndarray
) -> None:
    """Move a token to its best class, updating ``assignments`` and ``pair_counts`` in place."""
    current_class = assignments[token]
    self_loops = bigrams[token, token]
    following = np.bincount(assignments, bigrams[token], len(pair_counts))
    preceding = np.bincount(assignments, bigrams[:, token], len(pair_counts))
    token_count = following.sum()
    following[current_class] -= self_loops
    preceding[current_class] -= self_loops

    def update_counts(class_id: int, sign: int) -> None:
        pair_counts[class_id] += sign * following
        pair_counts[:, class_id] += sign * preceding
        pair_counts[class_id, class_id] += sign * self_loops

    update_counts(current_class, -1)
    baseline = _x_log_x(pair_counts)
    row_gains = _x_log_x(pair_counts + following) - baseline
    column_gains = _x_log_x(pair_counts + preceding[:, None]) - baseline
    diagonal = pair_counts.diagonal()
    class_counts = pair_counts.sum(axis=1) + preceding
    gains = (
        (row_gains.sum(axis=1) - row_gains.diagonal())
        + (column_gains.sum(axis=0) - column_gains.diagonal())
        + (
            _x_log_x(diagonal + following + preceding + self_loops)
            - baseline.diagonal()
        )
        - 2 * (_x_log_x(class_counts + token_count) - _x_log_x(class_counts))
    )
    best_class = 1 + gains[1:].argmax()
    if gains[best_class] > gains[current_class] + MIN_RELATIVE_GAIN * token_count:
        assignments[token] = best_class
    update_counts(assignments[token], 1)


def _x_log_x_delta(counts: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + deltas) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
