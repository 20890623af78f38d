"""Executor-side discount discovery: search one item's day-by-hour grid for discount rules.

A rule covers an hour range, a set of weekdays and a date range. Each hour with sales contributes a log-likelihood
ratio, which is positive if the hour matches the discount and negative otherwise. A greedy search selects the candidate
with the most evidence, masks it, and repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricetrail.distributed.shipping import runs_on_executors

RULE_SCHEMA = pa.schema(
    {
        "item": pa.string(),
        "percent_off": pa.int32(),
        "first_slot": pa.int32(),
        "last_slot": pa.int32(),
        "weekdays": pa.string(),
        "first_day": pa.int32(),
        "last_day": pa.int32(),
        "still_running": pa.bool_(),
        "discount_hours": pa.int64(),
        "hit_share": pa.float64(),
    }
)

_WEEKDAYS = np.array(["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"])
_ALL_DAYS_MASK = np.ones(7, dtype=bool)

# Assume an hour matches a given discount 85% of the time when a rule applies, and 2% of the time otherwise.
_HIT_LOG_RATIO = np.log(0.85 / 0.02)
_MISS_LOG_RATIO = np.log(0.15 / 0.98)

# An unconstrained search requires strong evidence. A schedule known from other items only needs to recur.
_MIN_HITS, _MIN_WEEKS = 5, 3
MIN_KNOWN_HITS, _MIN_KNOWN_WEEKS = 2, 2
# Penalty for excluding weekdays, so that a few outlier sales do not fragment a daily rule.
_WEEKDAY_PENALTY = 5.0
# Cash rounding shifts a discount by up to this many percentage points.
PERCENT_TOLERANCE = 1
# Sentinel for hours already explained by a rule. They still count against other rules covering the same hours.
_EXPLAINED_SCORE = -100.0


class Schedule(NamedTuple):
    """A discount rule without its item and date range."""

    percent_off: int
    first_slot: int
    last_slot: int
    weekdays: str


class _RuleCandidate(NamedTuple):
    evidence: float
    days: slice
    slots: slice
    weekdays: np.ndarray


@runs_on_executors
def item_rules(hours: pa.Table) -> pa.Table:
    """Find an item's discount rules from its typical `percent_off` per `day_no` and hourly `slot`."""
    percents, counts = np.unique(hours["percent_off"].to_numpy(), return_counts=True)
    return _find_item_rules(
        hours,
        [
            (percent, None)
            for percent in percents[np.argsort(-counts, kind="stable")]
            if percent > 0
        ],
    )


@runs_on_executors
def known_rules(hours: pa.Table, schedules: pa.Table) -> pa.Table:
    """Like `item_rules`, but try only the given schedules, in descending order of `hits` and then `rules`."""
    ranked = schedules.sort_by(
        [(name, "descending") for name in ("hits", "rules", *Schedule._fields)]
    )
    known_schedules = (
        Schedule(**row) for row in ranked.select(Schedule._fields).to_pylist()
    )
    return _find_item_rules(
        hours, [(schedule.percent_off, schedule) for schedule in known_schedules]
    )


def _find_item_rules(
    hours: pa.Table, searches: list[tuple[float, Schedule | None]]
) -> pa.Table:
    days, day_idx = np.unique(hours["day_no"].to_numpy(), return_inverse=True)
    grid = np.full((len(days), 24), np.nan)
    grid[day_idx, hours["slot"].to_numpy()] = hours["percent_off"].to_numpy()
    rules = [
        rule for search in searches for rule in _extract_rules(grid, days, *search)
    ]
    return pa.Table.from_pylist(
        [{"item": hours["item"][0].as_py(), **rule} for rule in rules], RULE_SCHEMA
    )


def _extract_rules(
    grid: np.ndarray, days: np.ndarray, percent: float, schedule: Schedule | None
) -> Iterator[dict]:
    """Yield the rules for one discount percentage, masking the matched hours in `grid` in place."""
    week, weekday = np.divmod(days + 3, 7)
    min_hits, min_weeks = (
        (MIN_KNOWN_HITS, _MIN_KNOWN_WEEKS) if schedule else (_MIN_HITS, _MIN_WEEKS)
    )
    while (hits := np.abs(grid - percent) <= PERCENT_TOLERANCE).sum() >= min_hits:
        evidence = np.where(
            hits, _HIT_LOG_RATIO, np.where(np.isnan(grid), 0.0, _MISS_LOG_RATIO)
        )
        candidate = (
            _fit_known_schedule(evidence, weekday, schedule)
            if schedule
            else _find_best_candidate(evidence, weekday)
        )
        if candidate.evidence < min_hits * _HIT_LOG_RATIO - 1e-9:
            return
        schedule_mask = np.zeros(grid.shape, dtype=bool)
        schedule_mask[candidate.weekdays[weekday], candidate.slots] = True
        rule_mask = np.zeros(grid.shape, dtype=bool)
        rule_mask[candidate.days] = schedule_mask[candidate.days] & ~np.isnan(
            grid[candidate.days]
        )
        hit_days = np.flatnonzero((rule_mask & hits).any(axis=1))
        # If off-schedule hours are equally discounted, this is a period at a lower price, not a recurring discount.
        off_schedule_evidence = evidence[candidate.days][
            ~schedule_mask[candidate.days]
        ].sum()
        if len(set(week[hit_days])) >= min_weeks and (
            off_schedule_evidence <= 0 if schedule else off_schedule_evidence < 0
        ):
            yield {
                "percent_off": int(np.median(grid[rule_mask & hits])),
                "first_slot": candidate.slots.start,
                "last_slot": candidate.slots.stop - 1,
                "weekdays": ",".join(_WEEKDAYS[candidate.weekdays]),
                "first_day": int(days[hit_days[0]]),
                "last_day": int(days[hit_days[-1]]),
                "still_running": bool(
                    (schedule_mask & (evidence < 0))[hit_days[-1] + 1 :].sum() < 2
                ),
                "discount_hours": int((rule_mask & hits).sum()),
                "hit_share": float((rule_mask & hits).sum() / rule_mask.sum()),
            }
        grid[rule_mask & hits] = _EXPLAINED_SCORE


def _fit_known_schedule(
    evidence: np.ndarray, weekday: np.ndarray, schedule: Schedule
) -> _RuleCandidate:
    weekday_mask = np.isin(_WEEKDAYS, schedule.weekdays.split(","))
    return _find_best_spans(
        evidence,
        weekday,
        weekday_mask,
        np.array([schedule.first_slot]),
        np.array([schedule.last_slot]),
    )


def _find_best_candidate(evidence: np.ndarray, weekday: np.ndarray) -> _RuleCandidate:
    """Alternately optimize the date and hour ranges and the weekday mask, starting from two initial masks."""
    hit_counts, observed_counts = (
        np.bincount(weekday, mask.sum(axis=1), 7)
        for mask in (evidence > 0, evidence != 0)
    )
    hit_rate = hit_counts / observed_counts.clip(1)
    hit_slots = np.flatnonzero((evidence > 0).any(axis=0))
    first_slots, last_slots = (
        hit_slots[indices] for indices in np.triu_indices(len(hit_slots))
    )
    candidates = []
    for weekday_mask in (_ALL_DAYS_MASK, hit_rate >= hit_rate.max() / 2):
        while not any(
            np.array_equal(weekday_mask, previous.weekdays) for previous in candidates
        ):
            candidate = _find_best_spans(
                evidence, weekday, weekday_mask, first_slots, last_slots
            )
            candidates.append(
                candidate._replace(
                    evidence=candidate.evidence
                    - (0.0 if weekday_mask.all() else _WEEKDAY_PENALTY)
                )
            )
            weekday_mask = (
                np.bincount(
                    weekday[candidate.days],
                    evidence[candidate.days, candidate.slots].sum(axis=1),
                    7,
                )
                > 0
            )
    return max(candidates, key=lambda candidate: candidate.evidence)


def _find_best_spans(
    evidence: np.ndarray,
    weekday: np.ndarray,
    weekday_mask: np.ndarray,
    first_slots: np.ndarray,
    last_slots: np.ndarray,
) -> _RuleCandidate:
    """Find the best date range across all given hour ranges at once, using 2D prefix sums."""
    prefix_sums = np.pad(
        (evidence * weekday_mask[weekday, None]).cumsum(axis=0).cumsum(axis=1),
        ((1, 0), (1, 0)),
    )
    span_sums = prefix_sums[:, last_slots + 1] - prefix_sums[:, first_slots]
    gains = span_sums - np.minimum.accumulate(span_sums)
    stop, span_idx = np.unravel_index(gains.argmax(), gains.shape)
    start = span_sums[: stop + 1, span_idx].argmin()
    slots = slice(int(first_slots[span_idx]), int(last_slots[span_idx]) + 1)
    return _RuleCandidate(
        gains[stop, span_idx], slice(start, stop), slots, weekday_mask
    )
