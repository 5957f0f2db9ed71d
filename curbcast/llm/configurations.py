"""Solve the bin packing configuration linear program (LP) over a histogram of lengths.

A configuration is one way to fill a sequence. The LP chooses how often to use each, so that the
demand for every length is met with the fewest sequences. Its size depends only on the capacity.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from itertools import chain

import numpy as np

# The piece lengths in one sequence, in descending order.
Configuration = tuple[int, ...]

# The LP has converged once it is within this fraction of its dual bound, or within half a sequence.
TOLERANCE = 0.001

# Learning rate: each step scales a price or an amount by a factor of at most exp(RATE).
RATE = 0.5

# Lower limit on prices and amounts, as a fraction of their range, so they can recover quickly.
_FLOOR = 1e-7

# Each greedy warm-start step covers at most the fraction STEP of a length's count. Near ties favour
# the least covered lengths, whose weight is higher by up to the fraction TIE_BREAK.
STEP = 0.5
TIE_BREAK = 0.001

# The longest pieces start with about this much extra weight, as they are the hardest to combine.
WARM_START_BIAS = 0.005

# Pricing first tries this many short lengths: those with the highest weights or pair values.
SHORTLIST_SIZE = 32


def plan_sequences(counts: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly ``counts[n]`` pieces of length n.

    The capacity is the last index of ``counts``.
    """
    greedy_plan = _to_integer_solution(_greedy_fractional_solution(counts), counts)
    warm_start = min(
        greedy_plan, best_fit_decreasing(Counter(), counts), key=Counter.total
    )
    solution, _ = solve_linear_program(counts, warm_start)
    return min(warm_start, _to_integer_solution(solution, counts), key=Counter.total)


def solve_linear_program(
    counts: np.ndarray, warm_start: Counter[Configuration]
) -> tuple[Counter[Configuration], float]:
    """Improve a solution until it is within ``TOLERANCE`` of a lower bound, and return both.

    Uses column generation: multiplicative weights updates the dual prices of the lengths and the
    amounts of the configurations, then a knapsack adds the highest-value configurations at the
    averaged prices. No sequence exceeds the maximum configuration value, so the total value of all
    pieces divided by that maximum is a lower bound on any solution.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    short_lengths = lengths[lengths <= capacity // 2].tolist()
    prices = (counts > 0) * np.arange(capacity + 1) / capacity
    best_solution = warm_start
    lower_bound = max(prices @ counts, counts[capacity // 2 + 1 :].sum())
    uniform_configs = [
        (n,) * min(capacity // n, int(counts[n])) for n in lengths.tolist()
    ]
    pool = dict.fromkeys(uniform_configs, 0) | warm_start
    num_steps = 100
    while best_solution.total() - lower_bound > max(TOLERANCE * lower_bound, 0.5):
        pool, prices[lengths], deficits = _run_multiplicative_weights(
            pool, prices[lengths], counts, num_steps
        )
        solution = Counter(pool)
        solution.update(
            {
                config: deficit / len(config)
                for config, deficit in zip(uniform_configs, deficits)
                if deficit > 0
            }
        )
        best_solution = min(best_solution, solution, key=Counter.total)

        best_config, *complements = _solve_for_capacities(
            prices, counts, short_lengths, np.append(capacity, capacity - lengths)
        )
        lower_bound = max(
            lower_bound, prices @ counts / prices[list(best_config)].sum()
        )
        pool.setdefault(best_config, 0)
        for length, complement in zip(lengths.tolist(), complements):
            extra_piece = [length] * int(complement.count(length) < counts[length])
            pool.setdefault(tuple(sorted([*complement, *extra_piece], reverse=True)), 0)
        num_steps = math.ceil(1.1 * num_steps)
    return best_solution, float(lower_bound)


def _run_multiplicative_weights(
    pool: dict[Configuration, float],
    prices: np.ndarray,
    counts: np.ndarray,
    num_steps: int,
) -> tuple[dict[Configuration, float], np.ndarray, np.ndarray]:
    """Return the amounts and prices averaged over ``num_steps``, and the resulting unmet demand.

    A length's price rises while its demand is unmet, and a configuration's amount rises while its
    value exceeds one sequence. Price updates extrapolate coverage one step to damp oscillation.
    """
    lengths = np.flatnonzero(counts)
    demand = counts[lengths].astype(float)
    entries = [
        (idx, *item)
        for idx, config in enumerate(pool)
        for item in Counter(config).items()
    ]
    col_idx, length, copies = np.array(entries).T.copy()
    row_idx = lengths.searchsorted(length)
    coefficients = copies / demand[row_idx]
    max_amounts = 1 / np.maximum.reduceat(
        coefficients, col_idx.searchsorted(np.arange(len(pool)))
    )

    def compute_coverage(amounts: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, coefficients * amounts[col_idx], len(lengths))

    def apply_update(
        values: np.ndarray, gains: np.ndarray, floor: np.ndarray | float
    ) -> np.ndarray:
        return np.maximum(values * np.exp(RATE * gains.clip(-1, 1)), floor)

    amounts, min_amounts = np.array(list(pool.values()), float), _FLOOR * max_amounts
    amounts = np.where(amounts > 0, amounts, max_amounts / num_steps)
    coverage, mean_amounts, mean_prices = compute_coverage(amounts), 0, 0
    for _ in range(num_steps):
        amounts = apply_update(
            amounts, np.bincount(col_idx, copies * prices[row_idx]) - 1, min_amounts
        )
        prev_coverage = coverage
        coverage = compute_coverage(amounts)
        prices = apply_update(prices, 1 - 2 * coverage + prev_coverage, _FLOOR)
        mean_amounts += amounts / num_steps
        mean_prices += prices / num_steps
    mean_amounts[mean_amounts < 100 * min_amounts] = 0
    active_pool = {
        config: amount for config, amount in zip(pool, mean_amounts.tolist()) if amount
    }
    return active_pool, mean_prices, demand * (1 - compute_coverage(mean_amounts))


def _to_integer_solution(
    solution: Counter[Configuration], counts: np.ndarray
) -> Counter[Configuration]:
    return best_fit_decreasing(*round_solution(solution, counts))


def _greedy_fractional_solution(counts: np.ndarray) -> Counter[Configuration]:
    """Build a greedy fractional solution, which works well when there are many short pieces.

    A piece's price is its length times its weight. Each step adds an amount of the highest-value
    configuration and lowers the weights of its lengths. Fully covered lengths are dropped.
    """
    weights = (counts > 0) * np.exp(np.linspace(0, WARM_START_BIAS, len(counts)))
    remaining = counts.astype(float)
    solution = Counter()
    while weights.any():
        config = _solve_pricing_problem(weights, np.ceil(remaining).astype(np.int64))
        lengths, copies = np.array(list(Counter(config).items())).T
        step_limits = np.minimum(
            np.maximum(STEP * counts[lengths], 1), remaining[lengths]
        )
        amount = (step_limits / copies).min()
        solution[config] += amount
        remaining[lengths] -= amount * copies
        weights[lengths] *= np.exp(-TIE_BREAK * amount * copies / counts[lengths])
        weights[lengths[remaining[lengths] <= 1e-9 * counts[lengths]]] = 0
    return solution


def _solve_pricing_problem(weights: np.ndarray, available: np.ndarray) -> Configuration:
    """Solve the knapsack on a growing shortlist until a sequence is full or no lengths remain."""
    capacity = len(weights) - 1
    short_lengths = np.flatnonzero(weights[: capacity // 2 + 1])
    prices = weights * np.arange(capacity + 1)
    shortlist_size = SHORTLIST_SIZE
    pair_values = (
        prices[short_lengths] + np.maximum.accumulate(prices)[capacity - short_lengths]
    )
    rankings = np.argsort(
        -np.column_stack([pair_values, weights[short_lengths]]), axis=0, kind="stable"
    )
    short_lengths = list(dict.fromkeys(short_lengths[rankings.ravel()].tolist()))
    while True:
        config = solve_knapsack(prices, available, short_lengths[:shortlist_size])
        if sum(config) == capacity or shortlist_size >= len(short_lengths):
            return config
        shortlist_size *= 8


def solve_knapsack(
    prices: np.ndarray, available: np.ndarray, lengths: list[int]
) -> Configuration:
    """Return the highest-value configuration of available ``lengths`` plus at most one other piece.

    Two pieces longer than half the capacity cannot fit together, so the result is globally
    optimal if ``lengths`` includes all the shorter lengths.
    """
    return _solve_for_capacities(prices, available, lengths, [len(prices) - 1])[0]


def _solve_for_capacities(
    prices: np.ndarray,
    available: np.ndarray,
    lengths: list[int],
    capacities: Sequence[int],
) -> list[Configuration]:
    """Solve the bounded knapsack problem for each of ``capacities``."""
    max_capacity = len(prices) - 1
    single_prices = prices.copy()
    single_prices[lengths] = 0
    best_values = np.maximum.accumulate(single_prices)
    decisions = []
    for length in lengths:
        remaining, copies = min(int(available[length]), max_capacity // length), 1
        while remaining:
            size = copies * length
            candidate_values = best_values[:-size] + copies * prices[length]
            decisions.append((length, copies, candidate_values > best_values[size:]))
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            remaining -= copies
            copies = min(2 * copies, remaining)

    def backtrack(capacity: int) -> Configuration:
        chosen = []
        for length, copies, taken in reversed(decisions):
            if capacity >= copies * length and taken[capacity - copies * length]:
                chosen += [length] * copies
                capacity -= copies * length
        if single_length := int(single_prices[: capacity + 1].argmax()):
            chosen.append(single_length)
        return tuple(sorted(chosen, reverse=True))

    return [backtrack(int(capacity)) for capacity in capacities]


def round_solution(
    solution: Counter[Configuration], counts: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Round amounts down, then up by largest remainder while enough pieces remain.

    Returns the integer plan and the counts of unassigned pieces.
    """
    plan, remaining = Counter(), counts.copy()
    rounded_down = [(config, int(amount)) for config, amount in solution.items()]
    by_remainder = sorted(solution, key=lambda config: -(solution[config] % 1))
    increments = [(config, 1) for config in by_remainder if solution[config] % 1]
    for config, requested in chain(rounded_down, increments):
        lengths, copies = np.array(list(Counter(config).items())).T
        if num_seqs := min(requested, int((remaining[lengths] // copies).min())):
            plan[config] += num_seqs
            remaining[lengths] -= num_seqs * copies
    return plan, remaining


def best_fit_decreasing(
    plan: Counter[Configuration], counts: np.ndarray
) -> Counter[Configuration]:
    """Add pieces to a plan, longest first, placing each in the fullest sequence it fits.

    Identical sequences are processed as a group, so the runtime does not grow with the counts.
    """
    capacity = len(counts) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, num_seqs)
        for lengths, num_seqs in plan.items()
    )
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(groups, (length,))
            free_space, lengths, num_seqs = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(num_seqs, remaining // copies)
            insort(
                groups,
                (
                    free_space - copies * length,
                    lengths + (length,) * copies,
                    num_filled,
                ),
            )
            if lengths and num_filled < num_seqs:
                insort(groups, (free_space, lengths, num_seqs - num_filled))
            remaining -= copies * num_filled
    packed = Counter()
    for _, lengths, num_seqs in groups:
        packed[tuple(sorted(lengths, reverse=True))] += num_seqs
    return packed
