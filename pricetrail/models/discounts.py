"""Infer recurring discounts, such as happy hours, from sales data alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetrail.distributed.joins import lookup_join
from pricetrail.distributed.scratch import materialize
from pricetrail.functions.dates import hours_interval, sale_date, week_start
from pricetrail.functions.sales import HOUSE_AND_CREDIT, Exclusions
from pricetrail.models.list_prices import fit_step_curves
from pricetrail.models.rule_search import (
    MIN_KNOWN_HITS,
    PERCENT_TOLERANCE,
    RULE_SCHEMA,
    Schedule,
    item_rules,
    known_rules,
)
from pricetrail.operators.price_levels import count_lines_by_price, compute_usual_prices
from pricetrail.operators.selection import filter_menu_sales

# Minimum number of rules that must share a schedule for it to be common, regardless of the total number of schedules.
_COMMON_RULES = 3


def infer_discount_rules(
    lines: DataFrame,
    day_start_hour: int = 6,
    min_percent: int = 3,
    exclusions: Exclusions = HOUSE_AND_CREDIT,
) -> DataFrame:
    """Infer recurring discount rules, returning one row per item and rule.

    Regular sales are first aggregated to one price per item and hour, which caps each item at 24 rows a day and keeps
    a large discounted bill from being counted many times. A weekly step curve fitted to these prices gives the list
    price, and `item_rules` searches for discounts relative to it.

    Args:
        lines: Sale lines.
        day_start_hour: The hour at which a business day begins. Earlier hours belong to the previous day.
        min_percent: Minimum discount percentage. Smaller reductions are treated as list price.
        exclusions: Lines to exclude from inference.

    Returns:
        `item`; `rule_no`, starting at 1; `discount_rate`, as a fraction of list price; `from_hour` (inclusive) and
        `until_hour` (exclusive); `weekdays`; `valid_from` and `valid_to`, the first and last business day the rule was
        observed; `still_running`, true unless later sales contradict it; `discount_hours`, the number of hours showing
        the discount; and `hit_share`, their share of the rule's hours with sales.
    """
    business_time = F.col("sold_at") - hours_interval(day_start_hour)
    slot_keys = [
        "item",
        sale_date(business_time).alias("day"),
        F.hour(business_time).alias("slot"),
    ]
    slots = materialize(
        compute_usual_prices(
            filter_menu_sales(lines, exclusions), *slot_keys
        ).withColumn("week", week_start("day"))
    )
    list_prices = fit_step_curves(count_lines_by_price(slots, "item", "week"), "week")

    percent = F.round(100 * (1 - F.col("price") / F.col("list_price")))
    percent_off = (
        F.when(percent >= min_percent, percent).otherwise(0.0).alias("percent_off")
    )
    with_list_prices = slots.join(list_prices, ["item", "week"])
    rules = _search_rules(
        with_list_prices.select(
            "item", F.unix_date("day").alias("day_no"), "slot", percent_off
        )
    )
    rule_window = Window.partitionBy("item").orderBy(
        "first_day", "first_slot", "percent_off", "weekdays"
    )
    return rules.select(
        "item",
        F.row_number().over(rule_window).alias("rule_no"),
        (F.col("percent_off") / 100).alias("discount_rate"),
        ((F.col("first_slot") + day_start_hour) % 24).alias("from_hour"),
        ((F.col("last_slot") + day_start_hour) % 24 + 1).alias("until_hour"),
        "weekdays",
        F.date_from_unix_date("first_day").alias("valid_from"),
        F.date_from_unix_date("last_day").alias("valid_to"),
        "still_running",
        "discount_hours",
        "hit_share",
    )


def _search_rules(slots: DataFrame) -> DataFrame:
    """Search for rules per item, then test common schedules on items with too few sales to yield their own rules."""
    schema = from_arrow_schema(RULE_SCHEMA)
    discounted_hours = F.count_if(F.col("percent_off") > 0).over(
        Window.partitionBy("item")
    )
    slots = materialize(
        slots.withColumn("discounted", discounted_hours)
        .where(F.col("discounted") > 1)
        .drop("discounted")
    )
    rules = materialize(slots.groupBy("item").applyInArrow(item_rules, schema))
    unmatched_slots = slots.join(rules, "item", "left_anti")
    common_schedules = (
        rules.groupBy(*Schedule._fields)
        .agg(F.count("*").alias("rules"))
        .where(F.col("rules") >= _COMMON_RULES)
    )
    candidates = _find_candidate_schedules(unmatched_slots, common_schedules).select(
        F.col("item").alias("candidate"), *common_schedules.columns, "hits"
    )
    cogrouped = unmatched_slots.groupBy("item").cogroup(candidates.groupBy("candidate"))
    return rules.unionByName(cogrouped.applyInArrow(known_rules, schema))


def _find_candidate_schedules(slots: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return, per item, the schedules matching at least `MIN_KNOWN_HITS` of its discounted hours, counted in `hits`."""
    percent = F.col("percent_off")
    schedule_slots = (
        schedules.withColumn(
            "shown",
            F.explode(
                F.sequence(percent - PERCENT_TOLERANCE, percent + PERCENT_TOLERANCE)
            ),
        )
        .withColumn("slot", F.explode(F.sequence("first_slot", "last_slot")))
        .withColumn("weekday", F.explode(F.split("weekdays", ",")))
    )
    weekday = F.dayname(F.date_from_unix_date("day_no")).alias("weekday")
    discounted_slots = slots.where(percent > 0).select(
        "item", percent.cast("int").alias("shown"), "slot", weekday
    )
    grouped_matches = lookup_join(
        discounted_slots, schedule_slots, ["shown", "slot", "weekday"]
    ).groupBy("item", *schedules.columns)
    return grouped_matches.agg(F.count("*").alias("hits")).where(
        F.col("hits") >= MIN_KNOWN_HITS
    )
