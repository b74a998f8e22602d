"""Compute a bin-packing plan for training sequences from the histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program (Gilmore and
Gomory) minimises the number of sequences needed to cover the histogram, allowing fractional configuration counts.
Its size depends on the sequence length rather than the number of pieces.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Configuration = tuple[int, ...]

# Initial and final dual step sizes. A length's log price rises by the rate per update if none of its pieces is covered.
# Low rates allow large changes in the primal amounts and high rates enforce the demand, so the rate grows over time.
_RATES = (1e-4, 1e-2)
_UPDATES_PER_PRICING = 200
_PRICINGS_PER_ROUNDING = 10


def _solve_knapsack(
    prices: np.ndarray, has_demand: np.ndarray
) -> tuple[np.ndarray, list[Configuration]]:
    """Solve the unbounded knapsack problem, returning the best total price and configuration for each capacity."""
    values, configs = np.zeros(len(prices)), [()]
    reversed_prices = prices[::-1].copy()
    for capacity in range(1, len(prices)):
        candidates = reversed_prices[-capacity - 1 : -1] + values[:capacity]
        remainder = int(candidates.argmax())
        values[capacity] = candidates[remainder]
        configs.append(
            (capacity - remainder, *configs[remainder])
            if has_demand[capacity - remainder]
            else configs[remainder]
        )
    return values, configs


def _iter_relaxations(
    demand: np.ndarray, num_pricings: int
) -> Iterator[tuple[dict[Configuration, float], float]]:
    """Yield successive fractional solutions for ``demand[length]`` pieces per length, each with a lower bound.

    Uses column generation. Each length has a dual price, which is scaled up while the length is under-covered and
    down while it is over-covered. A configuration's amount grows while its total price exceeds the cost of a
    sequence. Before each round of updates, one knapsack table finds the highest-priced configuration containing each
    length, and the profitable ones are added to the pool, which is initialised by best fit. The same table gives the
    lower bound on the optimum (Farley, 1990).
    """
    capacity, has_demand = len(demand) - 1, demand > 0
    prices = np.linspace(0, 1, capacity + 1) * has_demand
    lower_bound = 0.0
    pool = {config: float(count) for config, count in _best_fit(demand, {}).items()}
    for rate in np.geomspace(*_RATES, num_pricings):
        values, configs = _solve_knapsack(prices, has_demand)
        lower_bound = max(lower_bound, prices @ demand / values[-1])
        for length in np.flatnonzero(
            has_demand & (prices + values[::-1] >= 1 - 1e-9)
        ).tolist():
            pool.setdefault(
                tuple(sorted((length, *configs[capacity - length]), reverse=True)), 0.0
            )
        pool, prices = _update_prices(pool, prices, demand, rate)
        yield pool, lower_bound


def _update_prices(
    pool: Mapping[Configuration, float],
    prices: np.ndarray,
    demand: np.ndarray,
    rate: float,
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Run one round of primal-dual updates on a fixed pool and return the active configurations and new prices."""
    length_counts = [Counter(config) for config in pool]
    config_idx = np.repeat(
        np.arange(len(length_counts)), [len(counter) for counter in length_counts]
    )
    lengths, counts = np.array(
        [entry for counter in length_counts for entry in counter.items()]
    ).T.copy()
    dual_steps = rate / np.maximum(demand, 1)
    # Limit the step sizes to avoid overshooting even if all configurations that share a length move together.
    sensitivity = (
        dual_steps
        * np.maximum(prices, np.linspace(0, 1, len(prices)))
        * np.bincount(lengths, counts, len(prices))
    )
    primal_steps = 0.9 / np.bincount(config_idx, sensitivity[lengths] * counts)
    amounts = np.array(list(pool.values()))
    for _ in range(_UPDATES_PER_PRICING):
        profit = np.bincount(config_idx, prices[lengths] * counts) - 1
        new_amounts = np.maximum(amounts + primal_steps * profit, 0)
        extrapolated_coverage = np.bincount(
            lengths, (2 * new_amounts - amounts)[config_idx] * counts, len(prices)
        )
        amounts, prices = new_amounts, prices * np.exp(
            dual_steps * (demand - extrapolated_coverage)
        )
    return {
        config: amount for config, amount in zip(pool, amounts.tolist()) if amount > 0
    }, prices


def _best_fit(
    demand: np.ndarray, initial_plan: Mapping[Configuration, int]
) -> Counter[Configuration]:
    """Add pieces to ``initial_plan`` using best-fit decreasing. Identical sequences are processed as a group."""
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - sum(config), config, count)
        for config, count in initial_plan.items()
    )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            index = bisect.bisect_left(groups, (length,))
            free_space, config, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_sequence)
            bisect.insort(
                groups,
                (
                    free_space - per_sequence * length,
                    config + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if config and num_filled < count:
                bisect.insort(groups, (free_space, config, count - num_filled))
            remaining -= num_filled * per_sequence
    plan = Counter()
    for _, config, count in groups:
        plan[tuple(sorted(config, reverse=True))] += count
    return plan


def _round_plan(
    demand: np.ndarray, amounts: Mapping[Configuration, float], bias: float
) -> Counter[Configuration]:
    """Round each amount to ``floor(amount + bias)``, capped by remaining demand, and pack the rest by best fit."""
    remaining, rounded_plan = demand.copy(), {}
    for config in sorted(amounts, key=amounts.get, reverse=True):
        length_counts = Counter(config)
        count = min(
            int(amounts[config] + bias),
            *(int(remaining[length]) // n for length, n in length_counts.items()),
        )
        if count:
            rounded_plan[config] = count
            remaining[list(length_counts)] -= count * np.array(
                list(length_counts.values())
            )
    return _best_fit(remaining, rounded_plan)


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    *,
    tolerance: float = 1e-5,
    max_pricings: int = 150,
) -> Counter[Configuration]:
    """Return integer configuration counts that exactly cover ``histogram``, a mapping of length to piece count.

    Stops once a rounded plan is within ``tolerance`` of the lower bound, or after ``max_pricings`` pricing rounds.
    """
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    if not demand.any():
        return Counter()
    best = []
    for amounts, lower_bound in itertools.islice(
        _iter_relaxations(demand, max_pricings), 0, None, _PRICINGS_PER_ROUNDING
    ):
        best = [
            min(
                [
                    *(_round_plan(demand, amounts, bias) for bias in (0.01, 0.5, 0.9)),
                    *best,
                ],
                key=Counter.total,
            )
        ]
        if best[0].total() < lower_bound * (1 + tolerance) + 1:
            break
    return best[0]
