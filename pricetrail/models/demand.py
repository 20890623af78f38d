"""Daily demand forecasts: each item's recent share of sale lines times the typical volume for that weekday."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.joins import LookupTable
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import explode_days
from pricetrail.functions.literals import typed_literal
from pricetrail.functions.windows import period_window, cumulative_frame
from pricetrail.models.evaluation import EvaluationResult
from pricetrail.operators.period import Calendar
from pricetrail.operators.ranking import count_lines_by_item

# Measured in open days, so weights do not decay during a closure of any length.
_HALF_LIFE_DAYS = 28
_TRAFFIC_WEEKS = 6
# Days above this multiple of their weekday's median are outliers (events or bad exports), progressively downweighted.
_BUSY = 3


def backtest_demand(lines: DataFrame, horizon_days: int = 28) -> EvaluationResult:
    """Forecast the last `horizon_days` of the data from earlier history and compare with actual sales.

    The metrics are the sum of squared log errors for the forecast and for a seasonal naive baseline, which repeats
    the last week before the horizon.
    """
    counts = materialize(
        count_lines_by_item(lines.filter(F.col("day_date").isNotNull()), "day_date")
    )
    last_day = Calendar.of(counts).last_day or date.max
    horizon = Calendar(last_day - timedelta(horizon_days - 1), last_day)
    actuals = counts.filter(horizon.holds(F.col("day_date")))
    predictions = materialize(
        forecast_demand(counts, horizon)
        .join(actuals, ["item", "day_date"], "left")
        .withColumn("actual_lines", F.zeroifnull("line_count"))
    )
    errors = predictions.agg(
        *(
            _error(f"{method}_lines").alias(f"{method}_error")
            for method in ("forecast", "last_week")
        )
    )
    return EvaluationResult(
        predictions.select("item", "day_date", "actual_lines", "forecast_lines"),
        errors.first().asDict(),
    )


def forecast_demand(counts: DataFrame, horizon: Calendar) -> DataFrame:
    """Return `forecast_lines` and `last_week_lines` for each day of `horizon` and each item with earlier sales.

    `counts` has `line_count` per `item` and `day_date`; rows on or after the start of the horizon are ignored.
    An item's share is relative to total lines since its first sale, so closed days introduce no bias and new items
    are not penalized for the days before they launched.
    """
    age = F.datediff(horizon.first, "day_date") - 1
    line_count = F.col("line_count")
    history = counts.filter(age >= 0)
    weekday_index = F.pmod(age, F.lit(7))
    day_weights = LookupTable(_compute_day_weights(history), ["day_date"])
    median_by_weekday = dict(
        day_weights.table.select(weekday_index, "usual").distinct().collect()
    )
    weekly_profile = typed_literal(
        [median_by_weekday.get(days_back, 0.0) for days_back in range(7)],
        "array<double>",
    )

    share = F.sum(line_count * F.col("weight")) / F.max("lines_since")
    last_week = F.array(
        *(
            F.sum(F.when(age == days_back, line_count).otherwise(0))
            for days_back in range(7)
        )
    )
    return (
        day_weights.join(history)
        .groupBy("item")
        .agg(share.alias("share"), last_week.alias("last_week"))
        .withColumn("day_date", explode_days(horizon.first, horizon.last))
        .select(
            "item",
            "day_date",
            (F.col("share") * weekly_profile[weekday_index]).alias("forecast_lines"),
            F.col("last_week")[weekday_index].alias("last_week_lines"),
        )
    )


def _compute_day_weights(counts: DataFrame) -> DataFrame:
    """Return each open day's recent weekday median (`usual`), `weight` and weighted lines since (`lines_since`)."""
    lines = F.col("lines")
    latest_first = period_window(F.desc("day_date"))
    weekday_window = Window.partitionBy(F.weekday("day_date"))
    decay = F.pow(0.5, F.row_number().over(latest_first) / _HALF_LIFE_DAYS)
    return (
        counts.groupBy("day_date")
        .agg(F.sum("line_count").alias("lines"))
        .withColumn(
            "is_recent",
            F.row_number().over(weekday_window.orderBy(F.desc("day_date")))
            <= _TRAFFIC_WEEKS,
        )
        .withColumn(
            "usual", F.median(F.when(F.col("is_recent"), lines)).over(weekday_window)
        )
        .withColumn(
            "weight", decay * F.least(_BUSY * F.col("usual") / lines, F.lit(1.0)) ** 2
        )
        .select(
            "day_date",
            "usual",
            "weight",
            F.sum(lines * F.col("weight")).over(cumulative_frame(latest_first)),
        )
        .toDF("day_date", "usual", "weight", "lines_since")
    )


def _error(forecast_col: str) -> Column:
    return F.sum(F.pow(F.log1p(forecast_col) - F.log1p("actual_lines"), 2))
