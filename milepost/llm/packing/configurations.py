"""Bin packing over a length histogram, using the configuration linear program (LP).

A *configuration* is a multiset of lengths that fits in one sequence. The Gilmore-Gomory LP
chooses how often to use each so that all demand is covered with the fewest sequences. It is
solved approximately by multiplicative weights, following Garg and Könemann (1998): each
length has a dual price, a knapsack finds the highest-value configuration containing a given piece,
and using it discounts the prices of its lengths. Running time depends on the capacity, not on the
number of pieces.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]

# Approximate number of configurations priced per solve, split across the distinct lengths.
_SWEEP_BUDGET = 6000
_MAX_SWEEPS = 100
# Covering all demand for a length lowers its price by about this fraction times sqrt(n_sweeps).
_LEARNING_RATE = 0.02
# The knapsack table is reused for a whole sweep while prices fall and lengths run out. Discount it
# by this many sweeps of price decay to avoid reserving space for pieces that are already packed.
_PRICE_DECAY = 14
_EPSILON = 1e-12


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    tolerance: float = 1e-4,
    max_solves: int = 8,
) -> Counter[Configuration]:
    """Return the sequence count per configuration that packs exactly the pieces in `histogram`.

    The LP is repeatedly solved and rounded with updated prices, until a plan is within `tolerance`
    of the lower bound set by the total token count or two consecutive solves bring no improvement.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    lower_bound = -(-sum(length * n for length, n in histogram.items()) // capacity)
    # Initialize each price to the fraction of a sequence that the piece occupies.
    prices = np.arange(capacity + 1) / capacity * (demand > 0)
    plans = []
    for _ in range(max_solves):
        solution = solve_relaxation(demand, prices)
        plans.append(round_solution(solution, demand))
        totals = [plan.total() for plan in plans]
        if totals[-1] <= lower_bound * (1 + tolerance) or min(totals) in totals[:-2]:
            break
        prices = _update_prices(prices, solution, demand)
    return min(plans, key=Counter.total)


def solve_relaxation(
    demand: np.ndarray, prices: np.ndarray
) -> dict[Configuration, float]:
    """Return fractional configuration counts that cover `demand`.

    Both arrays are indexed by length, up to the capacity. Each sweep covers an equal fraction of
    the demand for every length.
    """
    n_sweeps = min(
        math.ceil(_SWEEP_BUDGET / max(np.count_nonzero(demand), 1)), _MAX_SWEEPS
    )
    rate = _LEARNING_RATE * math.sqrt(n_sweeps)
    prices = prices.copy()
    uncovered = demand.astype(float)
    solution = defaultdict(float)
    for sweeps_left in reversed(range(n_sweeps)):
        best_values = _solve_knapsack(prices) * math.exp(
            -_PRICE_DECAY * rate / n_sweeps
        )
        target_uncovered = demand * (sweeps_left / n_sweeps + _EPSILON)
        for length in np.flatnonzero(prices)[::-1].tolist():
            while uncovered[length] > target_uncovered[length]:
                counts = Counter(_complete_configuration(length, prices, best_values))
                amount = min(
                    min(demand[k] / n_sweeps, uncovered[k]) / n
                    for k, n in counts.items()
                )
                solution[tuple(sorted(counts.elements(), reverse=True))] += amount
                for k, n in counts.items():
                    uncovered[k] -= amount * n
                    discount = math.exp(-rate * amount * n / demand[k])
                    prices[k] *= discount if uncovered[k] > _EPSILON * demand[k] else 0
    return solution


def _update_prices(
    prices: np.ndarray, solution: Mapping[Configuration, float], demand: np.ndarray
) -> np.ndarray:
    """Rescale prices to move each used configuration's total toward 1, the cost of a sequence."""
    factors = np.zeros(len(prices))
    for configuration, amount in solution.items():
        lengths = list(configuration)
        np.add.at(factors, lengths, amount / prices[lengths].sum())
    return prices * factors / np.maximum(demand, 1)


def _solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the unbounded knapsack table: the maximum total price for each capacity."""
    best_values = np.zeros(len(prices))
    for length in np.flatnonzero(prices).tolist():
        size, price = length, prices[length]
        if price > best_values[length]:
            while size < len(best_values):
                np.maximum(
                    best_values[size:],
                    best_values[:-size] + price,
                    out=best_values[size:],
                )
                size, price = 2 * size, 2 * price
    return best_values


def _complete_configuration(
    first_length: int, prices: np.ndarray, best_values: np.ndarray
) -> list[int]:
    """Extend one piece to a configuration by backtracking the knapsack table at current prices."""
    lengths = [first_length]
    free_space = len(prices) - 1 - first_length
    while free_space:
        feasible_prices = prices[: free_space + 1]
        length = int(
            (
                (feasible_prices + best_values[free_space::-1]) * (feasible_prices > 0)
            ).argmax()
        )
        if not length:
            break
        lengths.append(length)
        free_space -= length
    return lengths


def round_solution(
    solution: Mapping[Configuration, float], demand: np.ndarray
) -> Counter:
    """Round the LP solution to integer counts that match `demand` exactly, longest pieces first.

    Counts of configurations with the same longest length are rounded with the error carried
    forward, and leftover pieces of that length start new sequences. Any remaining space is filled
    by best fit.
    """
    available = demand.copy()
    plan = Counter()
    by_longest = defaultdict(list)
    for configuration in sorted(
        solution, key=lambda lengths: (-sum(lengths), -solution[lengths])
    ):
        by_longest[configuration[0]].append(configuration)

    def add_sequences(lengths: Configuration, n_requested: int) -> int:
        n_added, counts = 0, Counter(lengths)
        while n_added < n_requested and all(
            available[k] >= n for k, n in counts.items()
        ):
            filled = _best_fit(counts, available)
            copies = int(
                min(
                    n_requested - n_added,
                    *(available[k] // n for k, n in filled.items()),
                )
            )
            plan[tuple(sorted(filled.elements(), reverse=True))] += copies
            available[list(filled)] -= copies * np.array(list(filled.values()))
            n_added += copies
        return n_added

    for longest in np.flatnonzero(demand)[::-1].tolist():
        carry = 0.0
        for configuration in by_longest[longest]:
            carry += solution[configuration]
            carry -= add_sequences(configuration, round(carry))
        add_sequences((longest,), available[longest])
    return plan


def _best_fit(counts: Counter[int], available: np.ndarray) -> Counter[int]:
    """Greedily fill a configuration with the longest available pieces that fit."""
    filled = counts.copy()
    max_length = free_space = len(available) - 1 - sum(counts.elements())
    while (feasible_lengths := np.flatnonzero(available[: max_length + 1])).size:
        length = int(feasible_lengths[-1])
        filled[length] += (
            n := int(min(available[length] - counts[length], free_space // length))
        )
        free_space -= length * n
        max_length = min(free_space, length - 1)
    return filled
