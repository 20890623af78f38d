"""Classify off-menu sales, training on manager reviews to catch cases that the table and payment rules miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.distributed.joins import lookup_join, filter_by_ids
from pricetrail.distributed.scratch import stage_to_parquet
from pricetrail.functions.dates import sale_date
from pricetrail.functions.sales import HOUSE_AND_CREDIT, Exclusions, finite_price
from pricetrail.models.classifier import is_held_out, train_classifier
from pricetrail.models.evaluation import EvaluationResult

_SUPPORT_WINDOW_DAYS = 28
_DENOMINATIONS_CENTS = (1, 5, 25)


def score_off_menu_lines(
    lines: DataFrame, reviews: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> EvaluationResult:
    """Score each line from 0 to 1, where higher means more likely not sold at the menu price.

    The main features are the share of the item's regular sales at the line's price on the same day, in a trailing
    window and in a leading window. Separate windows prevent a recent price change from being treated as an outlier.
    Non-round amounts, typical of percentage discounts and cost prices, add a signal for items with few sales.
    """
    sales = lines.select(
        "line_id",
        is_held_out("line_id").alias("held_out"),
        "item",
        F.unix_date(F.coalesce(sale_date(), "day_date")).alias("day_no"),
        finite_price().alias("price"),
        Exclusions(tables=exclusions.tables).matches().alias("house_table"),
        Exclusions(payments=exclusions.payments).matches().alias("on_credit"),
    )
    sales_with_support = lookup_join(
        sales, _compute_price_support(sales), ["item", "day_no", "price"], "left"
    )
    features = {
        "day_lines": F.zeroifnull("day_lines"),
        "day_share": F.zeroifnull("day_share"),
        "best_share": F.zeroifnull("best_share"),
        "in_majority": F.zeroifnull("best_share") >= 0.5,
        "unplaced": F.col("item").isNull() | F.col("day_no").isNull(),
        "unpriced": F.col("price").isNull(),
        "unpaid": F.coalesce(F.col("price") <= 0, F.lit(False)),
        **{
            f"not_in_{cents}_cents": ~_is_multiple_of(cents)
            for cents in _DENOMINATIONS_CENTS
        },
    }
    feature_cols = [*features, "house_table", "on_credit"]
    features_df = stage_to_parquet(
        sales_with_support.withColumns(features).select(
            "line_id", "held_out", *feature_cols
        ),
        "line-features",
    )
    labeled_df = lookup_join(
        reviews, filter_by_ids(features_df, reviews, "line_id"), ["line_id"]
    )
    score, metrics = train_classifier(labeled_df, feature_cols, "off_menu")
    return EvaluationResult(
        features_df.select("line_id", "held_out", score.alias("score")), metrics
    )


def _is_multiple_of(cents: int) -> Column:
    quotient = F.zeroifnull("price") * 100 / cents
    return F.abs(quotient - F.rint(quotient)) < 1e-6


def _compute_price_support(sales: DataFrame) -> DataFrame:
    """Return the regular line count, daily share and larger of the trailing and leading shares per item, day and price."""
    is_regular = ~F.col("house_table") & ~F.col("on_credit")
    counts = (
        sales.dropna(subset=["item", "day_no", "price"])
        .groupBy("item", "day_no", "price")
        .agg(F.count_if(is_regular).alias("lines"))
    )
    daily_totals = counts.groupBy("item", "day_no").agg(F.sum("lines").alias("lines"))
    price_counts = counts.select(
        "item",
        "day_no",
        "price",
        _surrounding_line_counts("item", "price").alias("part"),
    )
    item_counts = daily_totals.select(
        "item", "day_no", _surrounding_line_counts("item").alias("whole")
    )
    day_share, trailing_share, leading_share = (
        F.try_divide(f"part.{span}", f"whole.{span}")
        for span in ("day", "before", "after")
    )
    return price_counts.join(item_counts, ["item", "day_no"]).select(
        "item",
        "day_no",
        "price",
        F.col("part.day").alias("day_lines"),
        day_share.alias("day_share"),
        F.greatest(trailing_share, leading_share).alias("best_share"),
    )


def _surrounding_line_counts(*partition_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy("day_no")
    return F.struct(
        F.col("lines").alias("day"),
        F.sum("lines")
        .over(window.rangeBetween(-_SUPPORT_WINDOW_DAYS, 0))
        .alias("before"),
        F.sum("lines")
        .over(window.rangeBetween(0, _SUPPORT_WINDOW_DAYS))
        .alias("after"),
    )
