"""Forecast the timing and size of each item's next menu price change.

Each item has few past changes, so estimates are pooled across items. A life table over all price spells, including
right-censored ones, gives the weekly hazard of a change by price age. The hazard and the typical change size are then
adjusted by each item's own history, with shrinkage toward the pooled estimates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import sale_date
from pricetrail.functions.literals import typed_literal
from pricetrail.models.evaluation import EvaluationResult
from pricetrail.models.price_spells import fit_price_spells
from pricetrail.operators.period import Calendar

# The life table has one hazard rate per age band; the last band is open-ended.
_BAND_WEEKS = 8
_NUM_BANDS = 14
# Prior strength: the number of changes at which an item or band has the same weight as the pooled estimate.
_PRIOR_CHANGES = 4
# Clip log steps so that a one-off change, such as a new bottle size, is not forecast to repeat.
_MAX_STEP = 0.25
_DORMANT_DAYS = 90


def forecast_with_backtest(
    reports: DataFrame, lines: DataFrame, horizon_weeks: int = 26
) -> EvaluationResult:
    """Run `forecast_repricings` from the last week of data and backtest `forecast_as_of` from `horizon_weeks` earlier.

    The metrics compare the predicted and actual share of items that changed. They also include the Brier score against
    a baseline that always predicts the actual share, and the mean absolute error of the change size against a
    no-change baseline.
    """
    spells = materialize(fit_price_spells(reports, lines))
    as_of = Calendar.of(spells, "until").last_day or date.max
    backtest_date = as_of - timedelta(weeks=horizon_weeks)
    active_spells = spells.filter(
        (F.col("since") <= backtest_date) & (F.col("until") > backtest_date)
    )
    has_changed = F.col("log_step").isNotNull().cast("int")
    actual_change = F.expm1("log_step")
    outcomes = (
        forecast_as_of(reports, lines, backtest_date, horizon_weeks)
        .filter("on_sale")
        .join(active_spells, "item")
    )
    metrics = outcomes.agg(
        F.count("*").alias("tested_items"),
        F.avg("change_chance").alias("predicted_share"),
        F.avg(has_changed).alias("changed_share"),
        F.avg(F.pow(F.col("change_chance") - has_changed, 2)).alias("brier_score"),
        F.var_pop(has_changed).alias("base_rate_brier_score"),
        F.avg(F.abs(F.col("expected_change") - actual_change)).alias("size_error"),
        F.avg(F.abs(actual_change)).alias("no_change_size_error"),
    )
    return EvaluationResult(
        forecast_repricings(spells, as_of, horizon_weeks), metrics.first().asDict()
    )


def forecast_as_of(
    reports: DataFrame, lines: DataFrame, monday: date, horizon_weeks: int = 26
) -> DataFrame:
    """Return a point-in-time forecast for the week of `monday`. Later data is excluded before any fitting."""
    cutoff = F.lit(monday + timedelta(days=6))
    capped_valid_to = F.when(F.col("valid_to") > cutoff, cutoff).otherwise(
        F.col("valid_to")
    )
    truncated_reports = reports.filter(F.col("valid_from") <= cutoff).withColumn(
        "valid_to", capped_valid_to
    )
    spells = fit_price_spells(truncated_reports, lines.filter(sale_date() <= cutoff))
    return forecast_repricings(materialize(spells), monday, horizon_weeks)


def forecast_repricings(
    spells: DataFrame, as_of: date, horizon_weeks: int = 26
) -> DataFrame:
    """Forecast each item from `fit_price_spells`. `as_of` is the Monday of the spells' last week or a later one.

    Returns:
        One row per `item`, with `current_price` and `price_since`; `on_sale`, false for dormant items; `past_changes`;
        `next_change_date`, the median predicted date, with `early_date` and `late_date` as the 25th and 75th
        percentiles; `change_chance`, the probability of a change within `horizon_weeks`; `expected_change`, as a
        fraction of the current price; and `expected_price`. All forecast columns are null for dormant items.
    """
    as_of_col = F.lit(as_of)
    spells = spells.withColumn("weeks", _weeks_between("since", "until"))
    median_step = spells.agg(F.percentile_approx("log_step", 0.5)).first()[0] or 0.0
    life_table = _LifeTable.of(spells)

    change_count = F.count("log_step")
    clipped_step_sum = F.sum(
        F.sign("log_step") * F.least(F.abs("log_step"), F.lit(_MAX_STEP))
    )
    item_stats = spells.groupBy("item").agg(
        F.max_by("price", "since").alias("current_price"),
        F.max("since").alias("price_since"),
        (F.datediff(as_of_col, F.max("until")) <= _DORMANT_DAYS).alias("on_sale"),
        change_count.alias("past_changes"),
        (
            (change_count + _PRIOR_CHANGES)
            / (F.sum(life_table.risk_by(F.col("weeks"))) + _PRIOR_CHANGES)
        ).alias("pace"),
        (
            (F.zeroifnull(clipped_step_sum) + _PRIOR_CHANGES * median_step)
            / (change_count + _PRIOR_CHANGES)
        ).alias("step"),
    )
    age = _weeks_between("price_since", as_of_col)
    hazard_ratio = F.col("pace")

    def change_date_quantile(probability: float) -> Column:
        return F.date_add(
            "price_since",
            7
            * life_table.age_at(
                life_table.risk_by(age) - math.log1p(-probability) / hazard_ratio
            ),
        )

    forecasts = {
        "next_change_date": change_date_quantile(0.5),
        "early_date": change_date_quantile(0.25),
        "late_date": change_date_quantile(0.75),
        "change_chance": -F.expm1(
            hazard_ratio
            * (life_table.risk_by(age) - life_table.risk_by(age + horizon_weeks))
        ),
        "expected_change": F.expm1("step"),
        "expected_price": F.col("current_price") * F.exp("step"),
    }
    active_forecasts = {
        name: F.when(F.col("on_sale"), forecast) for name, forecast in forecasts.items()
    }
    return item_stats.withColumns(active_forecasts).drop("pace", "step")


@dataclass(frozen=True)
class _LifeTable:
    """The cumulative hazard of a change at each age in weeks, and the weekly hazard beyond the table."""

    risks: list[float]
    tail_rate: float

    @classmethod
    def of(cls, spells: DataFrame) -> _LifeTable:
        """Estimate the table from spell durations in `weeks`, including right-censored spells."""
        band = F.least(
            F.floor(F.greatest(F.col("weeks") - 1, F.lit(0)) / _BAND_WEEKS),
            F.lit(_NUM_BANDS - 1),
        )
        changes = np.zeros(_NUM_BANDS)
        exposure = np.zeros(_NUM_BANDS)
        band_stats = (
            spells.groupBy(band)
            .agg(F.count("*"), F.count("log_step"), F.sum("weeks"))
            .collect()
        )
        for last_band, spell_count, change_count, total_weeks in band_stats:
            changes[last_band] = change_count
            exposure[:last_band] += spell_count * _BAND_WEEKS
            exposure[last_band] += total_weeks - spell_count * last_band * _BAND_WEEKS
        # Floor the rate at one change per century so forecast dates stay valid when no changes were observed.
        min_rate = 1 / 5200
        pooled_rate = max(changes.sum() / max(exposure.sum(), 1), min_rate)
        rates = (
            (changes + _PRIOR_CHANGES) / (exposure + _PRIOR_CHANGES / pooled_rate)
        ).clip(min_rate)
        return cls(
            [0.0, *np.repeat(rates, _BAND_WEEKS).cumsum().tolist()], float(rates[-1])
        )

    def risk_by(self, age: Column) -> Column:
        """Return the cumulative hazard at `age`."""
        capped_age = F.least(age, F.lit(len(self.risks) - 1))
        return (
            typed_literal(self.risks, "array<double>")[capped_age]
            + (age - capped_age) * self.tail_rate
        )

    def age_at(self, target_hazard: Column) -> Column:
        """Return the minimum age at which the cumulative hazard reaches `target_hazard`."""
        capped_age = F.size(
            F.filter(
                typed_literal(self.risks[:-1], "array<double>"),
                lambda hazard: hazard < target_hazard,
            )
        )
        return (
            capped_age
            + F.ceil(
                F.greatest(target_hazard - self.risks[-1], F.lit(0.0)) / self.tail_rate
            )
        ).cast("int")


def _weeks_between(start: Column | str, end: Column | str) -> Column:
    return (F.datediff(end, start) / 7).cast("int")
