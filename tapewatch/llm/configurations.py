"""Bin packing over a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimises the fractional number
of bins whose configurations cover the demand for every length. It is solved with multiplicative
weights (Garg and Koenemann, 1998) and then rounded. Time and memory depend only on the bin capacity,
not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Each step covers at most 1 / STEPS_PER_LENGTH of a length's demand (or one bin, if that is more).
STEPS_PER_LENGTH = 4
# Total decrease in a length's log price once its demand is fully covered.
PRICE_DECAY = 0.02
TABLES_PER_SWEEP = 16
# Fraction of each configuration held back during rounding, so items of all lengths remain to fill gaps.
HOLDBACK_FRACTION = 0.03


def plan_bins(demand: np.ndarray) -> list[tuple[Configuration, int]]:
    """Return (configuration, bin count) pairs with exactly ``demand[n]`` slots for each length ``n``.

    The bin capacity is the last index of ``demand``.
    """
    cover = solve_fractional_cover(demand)
    # When the lengths allow full bins, it is better to repack the few underfilled configurations.
    full_bins = {
        configuration: num_bins
        for configuration, num_bins in cover.items()
        if sum(configuration) == len(demand) - 1
    }
    plans = [
        _complete_by_best_fit(*_round_fractional_cover(candidate, demand))
        for candidate in (cover, full_bins)
    ]
    return min(plans, key=lambda plan: sum(num_bins for _, num_bins in plan))


def solve_fractional_cover(demand: np.ndarray) -> dict[Configuration, float]:
    """Return a near-optimal LP solution that maps each configuration used to its fractional bin count.

    Each step adds bins of the highest-value configuration and decays the prices of its lengths,
    so later steps favour lengths with less of their demand covered.
    """
    lengths = np.arange(len(demand))
    uncovered = demand.astype(float)
    # Initialise prices to the lengths, with a slight premium on long items because they are harder to place.
    prices = np.where(
        demand > 0,
        lengths * (1 + PRICE_DECAY / STEPS_PER_LENGTH * lengths / len(demand)),
        -np.inf,
    )
    cover = Counter()
    while num_uncovered_lengths := np.count_nonzero(uncovered):
        # Prices decrease slowly and monotonically, so one table can be reused for several steps (Fleischer, 2000).
        knapsack_table = _build_knapsack_table(prices)
        for _ in range(max(num_uncovered_lengths // TABLES_PER_SWEEP, 4)):
            if not (
                length_counts := _find_best_configuration(
                    knapsack_table, prices, uncovered
                )
            ):
                break
            num_bins = min(
                min(uncovered[n] / k, max(1, demand[n] / k / STEPS_PER_LENGTH))
                for n, k in length_counts.items()
            )
            cover[tuple(sorted(length_counts.elements(), reverse=True))] += num_bins
            for length, copies in length_counts.items():
                uncovered[length] -= num_bins * copies
                prices[length] *= math.exp(
                    -PRICE_DECAY * num_bins * copies / demand[length]
                )
                if uncovered[length] < 1e-9 * demand[length]:
                    uncovered[length], prices[length] = 0, -np.inf
    return cover


def _build_knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Build the unbounded knapsack table, which holds the maximum total price for each capacity."""
    table = np.maximum.accumulate(np.maximum(prices, 0))
    for capacity in range(2, len(prices)):
        half = capacity // 2
        table[capacity] = max(
            table[capacity],
            (table[1 : half + 1] + table[capacity - half : capacity][::-1]).max(),
        )
    return table


def _find_best_configuration(
    knapsack_table: np.ndarray, prices: np.ndarray, uncovered: np.ndarray
) -> Counter:
    """Backtrack through the knapsack table at current prices, limiting each length to its uncovered demand."""
    length_counts, prices, free_space = Counter(), prices.copy(), len(prices) - 1
    while length := int(
        (prices[: free_space + 1] + knapsack_table[free_space::-1]).argmax()
    ):
        length_counts[length] += 1
        free_space -= length
        if length_counts[length] >= uncovered[length]:
            prices[length] = -np.inf
    return length_counts


def _round_fractional_cover(
    cover: dict[Configuration, float], demand: np.ndarray
) -> tuple[list[tuple[Configuration, int]], list[int]]:
    """Round bin counts down, carrying each remainder forward. Return the plan and the remaining demand."""
    plan, remaining, carry = [], demand.tolist(), 0.0
    for configuration, fractional_bins in sorted(cover.items(), reverse=True):
        length_counts = Counter(configuration)
        rounded_bins, carry = divmod(
            carry + (1 - HOLDBACK_FRACTION) * fractional_bins, 1
        )
        if num_bins := min(
            int(rounded_bins),
            *(remaining[length] // copies for length, copies in length_counts.items()),
        ):
            plan.append((configuration, num_bins))
            for length, copies in length_counts.items():
                remaining[length] -= num_bins * copies
    return plan, remaining


def _complete_by_best_fit(
    plan: list[tuple[Configuration, int]], remaining: list[int]
) -> list[tuple[Configuration, int]]:
    """Pack the items remaining after rounding using best-fit decreasing."""
    capacity = len(remaining) - 1
    bin_groups = sorted(
        (capacity - sum(configuration), configuration, num_bins)
        for configuration, num_bins in plan
    )
    bin_groups.append((capacity, (), sum(remaining)))
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space, configuration, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            copies = min(free_space // length, remaining[length])
            num_filled = min(num_bins, remaining[length] // copies)
            remaining[length] -= num_filled * copies
            insort(
                bin_groups,
                (
                    free_space - copies * length,
                    configuration + (length,) * copies,
                    num_filled,
                ),
            )
            if num_filled < num_bins:
                insort(bin_groups, (free_space, configuration, num_bins - num_filled))
    return [
        (configuration, num_bins)
        for _, configuration, num_bins in bin_groups
        if configuration
    ]
