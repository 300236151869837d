"""Solve the cutting-stock problem for a histogram of item sizes using column generation (Gilmore and Gomory, 1961).

``demand[s - 1]`` is the number of items of size ``s``, and the bin capacity is ``len(demand)``. A pattern gives the
number of items of each size in one bin. Runtime depends only on the number of sizes, not on the number of items.
"""

from collections.abc import Iterable, Iterator

import numpy as np

COLUMNS_PER_PRICING = 256
# Every round yields a feasible solution, so hitting this limit can only add padding.
MAX_PRICING_ROUNDS = 20
MAX_NEWTON_STEPS, DUALITY_GAP = 60, 1e-7

Plan = list[tuple[np.ndarray, int]]


def solve_cutting_stock(demand: np.ndarray, tolerance: float = 1e-4) -> Plan:
    """Return (pattern, integer bin count) pairs that satisfy the demand exactly.

    The LP solution is rounded down, then rounded up where enough items remain, largest fractional part first.
    The residual demand, less than one bin per pattern, is packed greedily in decreasing size order.
    """
    if not demand.any():
        return []
    patterns, bins = solve_lp_relaxation(demand, tolerance)
    if (margin := 10 * DUALITY_GAP * bins.sum()) > 1:
        # At this scale the solver error can exceed one bin, so subtract a margin and re-solve the residual demand.
        safe_bins = np.maximum(0, bins - margin).astype(np.int64)
        residual_plan = solve_cutting_stock(
            np.maximum(0, demand - safe_bins @ patterns), tolerance
        )
        return _build_integer_plan(
            demand, [*zip(patterns, safe_bins.tolist(), strict=True), *residual_plan]
        )
    rounded_up = [
        (patterns[i], 1)
        for i in np.argsort(-(bins % 1), kind="stable")
        if bins[i] % 1 >= 0.5
    ]
    return _build_integer_plan(
        demand,
        [*zip(patterns, bins.astype(np.int64).tolist(), strict=True), *rounded_up],
    )


def solve_lp_relaxation(
    demand: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts within a relative ``tolerance``, plus 0.1 bins, of the optimum.

    The LP has one constraint per size with nonzero demand, and is seeded with single-size and greedy patterns.
    Knapsack pricing on the duals then adds improving patterns until the objective is close to the lower bound.
    The tolerance may not be met if ``MAX_PRICING_ROUNDS`` is reached first.
    """
    capacity = len(demand)
    rows = np.flatnonzero(demand)
    single_size = np.diag(capacity // np.arange(1, capacity + 1))[rows]
    new_patterns = np.array(
        [*single_size, *(pattern for pattern, _ in _build_integer_plan(demand, []))]
    )
    patterns = new_patterns[:0]
    lower_bound = demand[rows] @ (rows + 1.0) / capacity
    prices = np.zeros(capacity)
    for _ in range(MAX_PRICING_ROUNDS):
        patterns = np.concatenate([patterns, new_patterns])
        bins, prices[rows] = _solve_master_lp(
            patterns[:, rows].T.astype(float), demand[rows]
        )
        candidates = np.array(
            list(
                {
                    p.tobytes(): p
                    for p in generate_best_patterns(prices, COLUMNS_PER_PRICING)
                }.values()
            )
        )
        new_patterns = candidates[candidates @ prices > 1 + DUALITY_GAP]
        # Lower bound: the dual value of the demand divided by that of the best pattern (Farley, 1990).
        lower_bound = max(lower_bound, demand @ prices / (candidates[0] @ prices))
        if bins.sum() <= lower_bound * (1 + tolerance) + 0.1 or not len(new_patterns):
            break
    return patterns, bins


def _solve_master_lp(
    columns: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize ``sum(bins)`` subject to ``columns @ bins == demand``, and return the bin counts and dual prices.

    Uses a primal-dual interior-point method because these LPs are highly degenerate, which stalls the simplex method.
    Well-centered duals also generate better columns.
    """
    scaled_demand = demand / demand.mean()
    bins = np.ones(columns.shape[1])
    prices = np.zeros(len(demand))
    slack = np.ones(columns.shape[1])
    # Columns are sparse, so accumulate the normal matrix from the pairs of nonzero entries in each column.
    row_i, column_idx = np.nonzero(columns)
    entry_idx, row_j = np.nonzero((columns.T != 0)[column_idx])
    row_i = row_i[entry_idx]
    column_idx = column_idx[entry_idx]
    flat_indices = row_i * len(demand) + row_j
    products = columns[row_i, column_idx] * columns[row_j, column_idx]

    def get_step_size(values: np.ndarray, direction: np.ndarray) -> float:
        return 1 / max(1.0, (-direction / values).max() / 0.95)

    for _ in range(MAX_NEWTON_STEPS):
        residual = scaled_demand - columns @ bins
        gap = bins @ slack
        if max(gap, np.abs(residual).sum()) < DUALITY_GAP * bins.sum():
            break
        weights = bins / slack
        centering = 0.15 * gap / len(bins) / slack - bins
        normal_matrix = np.bincount(
            flat_indices, products * weights[column_idx]
        ).reshape(len(demand), -1)
        normal_matrix[np.diag_indices_from(normal_matrix)] *= 1 + 1e-13
        price_step = np.linalg.solve(normal_matrix, residual - columns @ centering)
        slack_step = -price_step @ columns
        bin_step = centering - weights * slack_step
        primal_alpha = get_step_size(bins, bin_step)
        dual_alpha = get_step_size(slack, slack_step)
        bins = bins + primal_alpha * bin_step
        prices = prices + dual_alpha * price_step
        slack = slack + dual_alpha * slack_step
    return bins * demand.mean(), prices


def _build_integer_plan(
    demand: np.ndarray, target_plan: Iterable[tuple[np.ndarray, int]]
) -> Plan:
    """Apply each pattern up to its target count as demand allows, then pack the remainder greedily, largest first."""
    remaining, plan = demand.astype(np.int64), []

    def apply_pattern(pattern: np.ndarray, max_count: int) -> None:
        present = pattern > 0
        if count := min(max_count, int((remaining[present] // pattern[present]).min())):
            remaining[:] -= count * pattern
            plan.append((pattern, count))

    for pattern, target_count in target_plan:
        apply_pattern(pattern, target_count)
    while remaining.any():
        apply_pattern(_build_greedy_pattern(remaining), int(remaining.max()))
    return plan


def generate_best_patterns(
    prices: np.ndarray, max_patterns: int
) -> Iterator[np.ndarray]:
    """Solve the unbounded knapsack and yield the optimal pattern, then the best patterns containing other sizes."""
    capacity = len(prices)
    item_values = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = [0]
    for free_capacity in range(1, capacity + 1):
        candidate_values = (
            best_value[:free_capacity] + item_values[free_capacity - 1 :: -1]
        )
        prev_capacity = int(candidate_values.argmax())
        best_value[free_capacity] = candidate_values[prev_capacity]
        last_size.append(free_capacity - prev_capacity)
    best_value_by_size = item_values + best_value[capacity - 1 :: -1]
    positive_indices = np.flatnonzero(item_values)
    for first_idx in positive_indices[
        np.argsort(-best_value_by_size[positive_indices], kind="stable")[:max_patterns]
    ]:
        pattern = np.zeros(capacity, np.int64)
        free_capacity = capacity
        size = first_idx + 1
        while size:
            pattern[size - 1] += item_values[size - 1] > 0
            free_capacity -= size
            size = last_size[free_capacity]
        yield pattern


def _build_greedy_pattern(remaining: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_capacity = len(remaining)
    for i in np.flatnonzero(remaining)[::-1].tolist():
        if i < free_capacity:
            pattern[i] = min(remaining[i], free_capacity // (i + 1))
            free_capacity -= pattern[i] * (i + 1)
    return pattern
