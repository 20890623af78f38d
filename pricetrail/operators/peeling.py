"""Executor-side spike removal, applied to one block of price runs at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from pricetrail.distributed.shipping import runs_on_executors

# Sentinel pass number for runs that are never removed.
NEVER_REMOVED = 2**62

_MICROSECONDS_PER_HOUR = 3_600_000_000


@runs_on_executors
def lasting_runs(brief_hours: int, runs: pa.Table) -> pa.Table:
    """Remove spikes and merge adjacent runs with equal prices. `runs` must contain all runs of a single item."""
    runs = runs.sort_by("run_no")
    retained_runs = runs.filter(
        np.array(_compute_removal_passes(runs, brief_hours)) == NEVER_REMOVED
    )
    prices = retained_runs["price"].to_numpy()
    start_indices = np.flatnonzero(np.r_[True, prices[1:] != prices[:-1]])
    return pa.table(
        {
            "item": retained_runs["item"].take(start_indices),
            "run_no": np.arange(1, len(start_indices) + 1),
            "price": prices[start_indices],
            "first_sold_at": retained_runs["first_sold_at"].take(start_indices),
            "last_sold_at": retained_runs["last_sold_at"].take(
                np.r_[start_indices[1:], len(prices)] - 1
            ),
            "line_count": np.add.reduceat(
                retained_runs["line_count"].to_numpy(), start_indices
            ),
        }
    )


@runs_on_executors
def peel_block(brief_hours: int, runs: pa.Table) -> pa.Table:
    """Return a block's own runs with their removal pass and the last pass that runs outside the input cannot affect."""
    runs = runs.sort_by("run_no")
    own_indices = np.flatnonzero(runs["is_own"].to_numpy())
    removal_passes = _compute_removal_passes(runs, brief_hours)
    run_outcomes = list(zip(runs["price"].to_pylist(), removal_passes))
    last_exact_pass = NEVER_REMOVED
    if len(own_indices) and runs["run_no"][0].as_py() > 1:
        last_exact_pass = _count_exact_passes(run_outcomes[: own_indices[0]])
    if len(own_indices) and not runs["is_last"][-1].as_py():
        last_exact_pass = min(
            last_exact_pass, _count_exact_passes(run_outcomes[: own_indices[-1] : -1])
        )
    return (
        runs.drop_columns(["block", "is_own"])
        .append_column("removed_in", pa.array(removal_passes, pa.int64()))
        .append_column("sure_until", pa.repeat(last_exact_pass, len(runs)))
        .take(own_indices)
    )


def _compute_removal_passes(runs: pa.Table, brief_hours: int) -> list[int]:
    """Return each run's removal pass, in run order. A pass only rechecks runs near the previous pass's changes."""
    prices = runs["price"].to_pylist()
    line_counts = runs["line_count"].to_pylist()
    start_us, end_us = (
        runs[name].cast(pa.int64()).to_pylist()
        for name in ("first_sold_at", "last_sold_at")
    )
    num_runs = len(prices)
    threshold_us = brief_hours * _MICROSECONDS_PER_HOUR
    prev_idx = list(range(-1, num_runs))
    next_idx = list(range(1, num_runs + 1))
    removal_passes = [NEVER_REMOVED] * num_runs
    merged_into = {}

    def is_spike(idx: int) -> bool:
        is_candidate = (
            0 < idx < num_runs
            and next_idx[idx] < num_runs
            and removal_passes[idx] == NEVER_REMOVED
            and idx not in merged_into
        )
        return (
            is_candidate
            and end_us[idx] - start_us[idx] < threshold_us
            and line_counts[prev_idx[idx]]
            > line_counts[idx]
            <= line_counts[next_idx[idx]]
        )

    pass_no = 1
    spike_indices = [idx for idx in range(num_runs) if is_spike(idx)]
    while spike_indices:
        affected_indices = set()
        for idx in spike_indices:
            removal_passes[idx] = pass_no
            left, right = prev_idx[idx], next_idx[idx]
            if prices[left] == prices[right]:
                merged_into[right] = left
                line_counts[left] += line_counts[right]
                end_us[left] = end_us[right]
                right = next_idx[right]
            next_idx[left], prev_idx[right] = right, left
            affected_indices.update((prev_idx[left], left, right))
        pass_no = pass_no + 1
        spike_indices = [idx for idx in sorted(affected_indices) if is_spike(idx)]

    for idx in sorted(merged_into):
        removal_passes[idx] = removal_passes[merged_into[idx]]
    return removal_passes


def _count_exact_passes(overlap: Sequence[tuple[float, int]]) -> int:
    """Count the passes guaranteed exact by a block overlap of (price, removal pass), listed from its outer edge inward.

    The outermost run has a neighbour outside the input, so its outcome is uncertain. Each pass propagates this to two
    more of the remaining runs: one that may have merged with an uncertain run, and the one that is compared with it.
    """

    def skip_run(idx: int, pass_no: int) -> int:
        run_price = None
        for idx in range(idx, len(overlap)):
            price, removal_pass = overlap[idx]
            if removal_pass >= pass_no:
                if run_price not in (None, price):
                    return idx
                run_price = price
        return len(overlap)

    num_passes, num_uncertain = 0, 1
    while num_uncertain < len(overlap):
        num_passes += 1
        num_uncertain = skip_run(
            skip_run(num_uncertain, num_passes + 1), num_passes + 1
        )
    return num_passes
