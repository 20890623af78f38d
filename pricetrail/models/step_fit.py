"""Executor-side list price fitting: a Viterbi pass over one item's periods."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from pricetrail.distributed.shipping import runs_on_executors


@runs_on_executors
def fit_item(change_cost: int, counts: pa.Table) -> pa.Table:
    """Fit an item's list price per period from its `line_count` by `period` and `price` and its `period_lines`."""
    counts_by_period: dict[int, dict[float, int]] = defaultdict(dict)
    totals = {}
    columns = (
        counts[name].to_numpy().tolist()
        for name in ("period", "price", "line_count", "period_lines")
    )
    for period, price, line_count, total in zip(*columns):
        counts_by_period[period][price] = line_count
        totals[period] = total
    periods = sorted(counts_by_period)
    prices = fit_step_prices(
        [counts_by_period[period] for period in periods], change_cost
    )
    unmatched_counts = [
        totals[period] - counts_by_period[period].get(price, 0)
        for period, price in zip(periods, prices)
    ]
    return pa.table(
        {
            "item": pa.repeat(counts["item"][0], len(periods)),
            "period": pa.array(periods, pa.int32()),
            "list_price": prices,
            "other_lines": unmatched_counts,
        }
    )


@runs_on_executors
def span_leaders(counts: pa.Table) -> pa.Table:
    """Keep the rows of prices with the highest line count in some range of periods. Ties go to the lowest price."""
    counts = counts.sort_by([("price", "ascending"), ("period", "ascending")])
    (prices, price_idx), (periods, period_idx) = (
        np.unique(counts[name], return_inverse=True) for name in ("price", "period")
    )
    prefix_sums = np.concatenate([[0], np.cumsum(counts["line_count"].to_numpy())])
    # A score encodes a price's line count and rank. It is recorded for each range whose endpoints have that price.
    best_scores = np.zeros((len(periods), len(periods)), np.int64)
    start = end = np.arange(len(counts))
    has_next = np.append(price_idx[1:] == price_idx[:-1], False)
    while len(start):
        score = (prefix_sums[end + 1] - prefix_sums[start]) * len(prices) - price_idx[
            start
        ]
        np.maximum.at(best_scores, (period_idx[start], period_idx[end]), score)
        start = start[has_next[end]]
        end = end[has_next[end]] + 1
    best_scores = np.maximum.accumulate(
        np.maximum.accumulate(best_scores[::-1]), axis=1
    )
    return counts.filter(
        np.isin(price_idx, -best_scores[best_scores > 0] % len(prices))
    )


def fit_step_prices(
    periods: Sequence[Mapping[float, int]], change_cost: int
) -> list[float]:
    """Choose a price per period to maximize matched lines minus `change_cost` per change. Ties go to lower prices.

    In the backward pass, `regrets` holds the score lost by entering a period at each price instead of the best one.
    Prices whose regret exceeds `change_cost` are equivalent and are pruned.
    """
    stages = []
    regrets: dict[float, int] = {}
    default_regret = 0
    for counts in reversed(periods):
        base_score = -min(default_regret, change_cost)
        scores = {
            price: -regret for price, regret in regrets.items() if -regret > base_score
        }
        for price, line_count in counts.items():
            scores[price] = scores.get(price, base_score) + line_count
        best_score = max(scores.values())
        regrets, default_regret = {
            price: best_score - score for price, score in scores.items()
        }, best_score - base_score
        stages.append(
            (
                min(price for price, regret in regrets.items() if regret == 0),
                regrets,
                default_regret,
            )
        )

    path: list[float] = []
    for best_price, regrets, default_regret in reversed(stages):
        prev_price = path[-1] if path else best_price
        path.append(
            min(
                (regrets.get(prev_price, default_regret), prev_price),
                (change_cost, best_price),
            )[1]
        )
    return path
