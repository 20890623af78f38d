"""Operators for published price reports whose source sale lines are no longer available."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.blocks import WindowBlocks
from pricetrail.distributed.ordered import with_window_measures, lead, row_number, lag
from pricetrail.distributed.sizing import get_partition_count
from pricetrail.functions.dates import explode_days, explode_months
from pricetrail.functions.sales import (
    BOTTLE,
    HOUSE_AND_CREDIT,
    OPEN_END_DATE,
    Exclusions,
    is_finite,
)
from pricetrail.functions.windows import earlier, cumulative_frame
from pricetrail.operators.period import Calendar
from pricetrail.operators.price_levels import get_latest_sales
from pricetrail.operators.selection import (
    filter_complete_sales,
    filter_has_item,
    replace_nan_with_null,
    regular,
    filter_by_tag,
)


def filter_reports_by_type(reports: DataFrame, tag: str = BOTTLE) -> DataFrame:
    """Return report rows published under `tag` that have a non-null item."""
    return filter_has_item(reports).filter(F.col("item_type") == tag)


def with_version_numbers(reports: DataFrame) -> DataFrame:
    """Add `version_no`, numbering each item's rows in `row_id` order. Expects reports of a single type."""
    return with_window_measures(
        WindowBlocks.plan(replace_nan_with_null(reports), ["item"], ["row_id"]),
        version_no=row_number(),
    )


def audit_reports(reports: DataFrame) -> DataFrame:
    """Run data quality checks and return one row per `row_id` and `problem`.

    A report consists of the rows for one item and type, ordered by `row_id`.
    """
    report_rows = replace_nan_with_null(reports).select(
        "row_id", "item", "item_type", "price", "valid_from", "valid_to"
    )
    blocks = WindowBlocks.plan(
        report_rows.dropna(subset=["item", "item_type"]),
        ["item", "item_type"],
        ["row_id"],
    )
    with_neighbours = with_window_measures(
        blocks, before=lag(F.struct("price", "valid_to")), next_row=lead("row_id")
    )

    days_since_previous_end = F.datediff("valid_from", "before.valid_to")
    is_last = F.col("next_row").isNull()
    checks = {
        "inverted": F.col("valid_to") < F.col("valid_from"),
        "gap": days_since_previous_end > 1,
        "overlap": days_since_previous_end < 1,
        "same_price": F.col("price") == F.col("before.price"),
        "late_start": F.col("before").isNull()
        & (F.col("valid_from") > Calendar.of(reports, "valid_from").first),
        "early_open": ~is_last & (F.col("valid_to") == OPEN_END_DATE),
        "not_open": is_last & (F.col("valid_to") != OPEN_END_DATE),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    incomplete_rows = report_rows.filter(
        F.greatest(*(F.col(name).isNull() for name in report_rows.columns))
    )
    return with_neighbours.select(
        "row_id", F.explode(violations).alias("problem")
    ).unionByName(
        incomplete_rows.select("row_id", F.lit("missing_value").alias("problem"))
    )


def compact_reports(reports: DataFrame) -> DataFrame:
    """Drop empty intervals and merge overlapping or adjacent intervals with the same price.

    Rows with the same start date are merged first, so each window partition has at most one row per day.
    """
    keys = ["item", "item_type", "price"]
    interval_window = Window.partitionBy(*keys).orderBy("valid_from")
    is_contiguous = (
        F.datediff("valid_from", F.max("valid_to").over(earlier(interval_window))) <= 1
    )
    return (
        _filter_priced_intervals(reports)
        .filter(F.col("item_type").isNotNull())
        .groupBy(*keys, "valid_from")
        .agg(F.max("valid_to").alias("valid_to"), F.count("*").alias("source_rows"))
        .withColumn("opens", F.when(is_contiguous, 0).otherwise(1))
        .withColumn("island", F.sum("opens").over(cumulative_frame(interval_window)))
        .groupBy(*keys, "island")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("source_rows").alias("source_rows"),
        )
        .drop("island")
    )


def explode_reports_to_daily_prices(reports: DataFrame) -> DataFrame:
    """Explode priced intervals to one row per item and `day`, with its `price` and `month_start`.

    Overlaps resolve to the highest `row_id`, and open intervals are capped at the latest `valid_from` in `reports`.
    Intervals are split by month and deduplicated before exploding to days, so overlaps cannot multiply the work.
    A small input can expand to many rows, so the partition count is based on the estimated number of days.
    """
    month = F.col("month_start")
    end_date = F.least("valid_to", Calendar.of(reports, "valid_from").last)
    segment_start = F.greatest("valid_from", month)
    segment_end = F.least(end_date, F.last_day(month))
    intervals = _filter_priced_intervals(reports).filter(
        F.col("valid_from") <= end_date
    )
    total_days = F.sum(F.datediff(end_date, "valid_from") + 1)
    span_days = F.datediff(F.max(end_date), F.min("valid_from")) + 1
    max_days_per_item = intervals.groupBy("item").agg(
        F.least(total_days, span_days).alias("days")
    )
    num_partitions = get_partition_count(
        reports.sparkSession, max_days_per_item.agg(F.sum("days")).first()[0] or 0
    )
    segments = (
        intervals.repartition(num_partitions, "row_id")
        .withColumn("month_start", explode_months(F.col("valid_from"), end_date))
        .groupBy("item", month, segment_start.alias("first"), segment_end.alias("last"))
        .agg(
            F.max("row_id").alias("row_id"), F.max_by("price", "row_id").alias("price")
        )
    )
    # Sort so that floating-point rounding in sums over the days does not depend on input partitioning.
    sorted_segments = segments.repartition(
        num_partitions, "item", month
    ).sortWithinPartitions("row_id")
    daily_prices = sorted_segments.withColumn(
        "day", explode_days(F.col("first"), F.col("last"))
    )
    return daily_prices.groupBy("item", month, "day").agg(
        F.max_by("price", "row_id").alias("price")
    )


def compute_time_weighted_prices(reports: DataFrame) -> DataFrame:
    """Compute each item's mean, minimum and maximum price per month, weighting every priced day equally."""
    return (
        explode_reports_to_daily_prices(reports)
        .groupBy("item", "month_start")
        .agg(
            F.count("*").cast("int").alias("priced_days"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
    )


def compute_price_list_changes(
    reports: DataFrame,
    lines: DataFrame,
    tag: str = BOTTLE,
    exclusions: Exclusions = HOUSE_AND_CREDIT,
) -> DataFrame:
    """Compare each item's last published price with the price of its latest regular sale."""
    published = filter_reports_by_type(reports, tag).filter(is_finite())
    published_prices = published.groupBy("item").agg(
        F.max_by("price", "row_id").alias("old_price")
    )
    sales = regular(filter_complete_sales(filter_by_tag(lines, tag)), exclusions)
    latest_prices = get_latest_sales(sales, "item").select(
        "item", F.col("price").alias("new_price")
    )
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    outcome = (
        F.when(old_price.isNull(), "new")
        .when(new_price.isNull(), "dropped")
        .when(new_price > old_price, "raised")
        .when(new_price < old_price, "cut")
        .otherwise("same")
    )
    return published_prices.join(latest_prices, "item", "full").withColumn(
        "outcome", outcome
    )


def _filter_priced_intervals(reports: DataFrame) -> DataFrame:
    return filter_has_item(reports).filter(
        is_finite() & (F.col("valid_from") <= F.col("valid_to"))
    )
