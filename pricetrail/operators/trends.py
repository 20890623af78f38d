"""Long-term menu price trends and their effect on demand and margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricetrail.distributed.joins import LookupTable
from pricetrail.functions.dates import (
    day_before,
    explode_months,
    month_start,
    sale_date,
    sale_month,
    week_start,
)
from pricetrail.functions.names import drink
from pricetrail.functions.sales import (
    BOTTLE,
    GLASS,
    HOUSE_AND_CREDIT,
    Exclusions,
    is_finite,
    most_frequent,
)
from pricetrail.functions.windows import period_window, is_first_row, cumulative_frame
from pricetrail.operators.price_levels import (
    compute_confirmed_monthly_prices,
    compute_monthly_prices,
    count_lines_by_price,
    compute_usual_prices,
)
from pricetrail.operators.selection import (
    filter_menu_sales,
    filter_has_item,
    filter_paid_sales,
)


def detect_repricings(
    lines: DataFrame,
    hold_days: int = 3,
    span_days: int = 28,
    exclusions: Exclusions = HOUSE_AND_CREDIT,
) -> DataFrame:
    """Detect sustained price changes and count the item's lines in the `span_days` before and after each.

    A change is sustained if the daily mode price is constant for `hold_days` sale dates on each side of it. The
    change date belongs to the period after the change.
    """
    item_window = Window.partitionBy("item").orderBy("day_no")
    return (
        compute_usual_prices(
            filter_menu_sales(lines, exclusions),
            "item",
            F.unix_date(sale_date()).alias("day_no"),
        )
        .select(
            "item",
            F.date_from_unix_date("day_no").alias("change_date"),
            _held_price(item_window, range(-hold_days, 0)).alias("old_price"),
            _held_price(item_window, range(hold_days)).alias("new_price"),
            F.zeroifnull(
                F.sum("line_count").over(item_window.rangeBetween(-span_days, -1))
            ).alias("lines_before"),
            F.sum("line_count")
            .over(item_window.rangeBetween(0, span_days - 1))
            .alias("lines_after"),
        )
        .filter(F.col("old_price") != F.col("new_price"))
    )


def summarise_repricings_by_week(repricings: DataFrame) -> DataFrame:
    """Aggregate the output of `detect_repricings` by week. A new menu appears as a week with many repricings."""
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    return repricings.groupBy(week_start("change_date").alias("week_start")).agg(
        F.count_if(new_price > old_price).alias("rises"),
        F.count_if(new_price < old_price).alias("cuts"),
        F.count_distinct("item").alias("item_count"),
        F.avg(new_price / old_price).alias("mean_ratio"),
    )


def compute_chained_price_index(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Compute a monthly chained Jevons index with base 100.

    Each link is the geometric mean price ratio of the items sold in both that month and the previous one.
    """
    item_window = Window.partitionBy("item").orderBy("month_start")
    month_window = period_window("sold_in")
    sold_in_previous_month = F.lag("month_start").over(item_window) == F.add_months(
        "month_start", -1
    )
    links = (
        compute_monthly_prices(filter_menu_sales(lines, exclusions))
        .withColumn(
            "log_ratio",
            F.when(
                sold_in_previous_month,
                F.log("price") - F.log(F.lag("price").over(item_window)),
            ),
        )
        .groupBy(F.col("month_start").alias("sold_in"))
        .agg(
            F.count("log_ratio").alias("matched_items"),
            F.zeroifnull(F.avg("log_ratio")).alias("log_link"),
        )
        .withColumn("log_index", F.sum("log_link").over(cumulative_frame(month_window)))
        .withColumn(
            "until",
            day_before(
                F.lead("sold_in").over(month_window), otherwise=F.col("sold_in")
            ),
        )
    )
    has_sales = F.col("month_start") == F.col("sold_in")
    return links.withColumn(
        "month_start", explode_months(F.col("sold_in"), F.col("until"))
    ).select(
        "month_start",
        F.when(has_sales, F.col("matched_items")).otherwise(0).alias("matched_items"),
        F.when(has_sales, F.exp("log_link")).otherwise(1.0).alias("link_ratio"),
        (100 * F.exp("log_index")).alias("price_index"),
    )


def compute_bottle_glass_ratios(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Compute the bottle-to-glass price ratio per drink and month, excluding items whose name contains both tags."""
    is_bottle = F.col("item").contains(BOTTLE)
    is_glass = F.col("item").contains(GLASS)
    drink_name = F.when(is_bottle, drink("item", BOTTLE)).otherwise(
        drink("item", GLASS)
    )
    sales = filter_menu_sales(lines, exclusions).filter(is_bottle != is_glass)
    return (
        compute_usual_prices(
            sales,
            drink_name.alias("drink"),
            sale_month().alias("month_start"),
            is_bottle.alias("is_bottle"),
        )
        .filter(F.col("drink") != "")
        .groupBy("drink", "month_start")
        .agg(
            F.max(F.when(F.col("is_bottle"), F.col("price"))).alias("bottle_price"),
            F.max(F.when(~F.col("is_bottle"), F.col("price"))).alias("glass_price"),
        )
        .dropna()
        .withColumn("glasses_per_bottle", F.col("bottle_price") / F.col("glass_price"))
    )


def compute_item_margins(
    lines: DataFrame, exclusions: Exclusions = HOUSE_AND_CREDIT
) -> DataFrame:
    """Compute each item's menu price, unit cost and margin per month.

    Reports only have a placeholder for the cost. House tables mostly pay cost price, so the cost is inferred as their
    most frequent price below the month's menu price. It is forward-filled until they buy the item again, and
    `cost_month` records when it was observed.
    """
    month_keys = ["item", "month_start"]
    menu_lookup = LookupTable(
        compute_confirmed_monthly_prices(filter_menu_sales(lines, exclusions)).toDF(
            *month_keys, "menu_price"
        ),
        month_keys,
    )
    house_sales = filter_paid_sales(lines).filter(
        Exclusions(tables=exclusions.tables).matches()
    )
    house_prices = menu_lookup.join(
        count_lines_by_price(house_sales, "item", sale_month().alias("month_start"))
    )
    mode_cost = F.min(F.struct(-F.col("line_count"), "price", "month_start"))
    costs = (
        house_prices.filter(F.col("price") < F.col("menu_price"))
        .groupBy(*month_keys)
        .agg(mode_cost.alias("cost"))
    )
    fill_window = cumulative_frame(Window.partitionBy("item").orderBy("month_start"))
    return (
        menu_lookup.table.join(costs, month_keys, "left")
        .withColumn("cost", F.last("cost", ignorenulls=True).over(fill_window))
        .select(
            "item",
            "month_start",
            "menu_price",
            F.col("cost.price").alias("unit_cost"),
            F.col("cost.month_start").alias("cost_month"),
            (1 - F.col("cost.price") / F.col("menu_price")).alias("margin"),
        )
    )


def decompose_revenue_changes(lines: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change into four additive effects for each calendar month.

    With each item's lines valued at its monthly mode price, `price_effect` is the price change at current volume,
    `volume_effect` is the volume change at previous prices, and `range_effect` comes from added or dropped items.
    `off_menu_effect` is the change in the difference between actual revenue and revenue at mode prices.
    """
    price = F.col("price")
    count = F.col("line_count")
    month = F.col("month_start")
    sales = filter_has_item(lines).filter(F.col("day_date").isNotNull() & is_finite())
    mode_price = most_frequent("price").alias("price")
    revenue = F.sum(price * count).alias("paid")
    summary = F.struct(
        mode_price,
        F.sum(count).alias("lines"),
        revenue,
        (mode_price * F.sum(count)).alias("worth"),
    )
    monthly_sales = (
        count_lines_by_price(
            sales, "item", month_start("day_date").alias("month_start")
        )
        .groupBy("item", month)
        .agg(summary)
    )
    current_sales = monthly_sales.toDF("item", "month_start", "new")
    previous_sales = current_sales.select(
        "item", F.add_months(month, 1).alias("month_start"), F.col("new").alias("old")
    )
    revenue_change = F.zeroifnull("new.paid") - F.zeroifnull("old.paid")
    change_at_mode_prices = F.zeroifnull("new.worth") - F.zeroifnull("old.worth")
    effects = {
        "takings_change": revenue_change,
        "price_effect": (F.col("new.price") - F.col("old.price")) * F.col("new.lines"),
        "volume_effect": (F.col("new.lines") - F.col("old.lines")) * F.col("old.price"),
        "range_effect": F.when(
            F.isnull("new") | F.isnull("old"), change_at_mode_prices
        ),
        "off_menu_effect": revenue_change - change_at_mode_prices,
    }
    month_window = period_window("active_month")
    end_date = F.date_sub(F.lead("active_month").over(month_window), 1)
    totals = (
        current_sales.join(previous_sales, ["item", "month_start"], "full")
        .groupBy(month.alias("active_month"))
        .agg(*(F.sum(effect).alias(name) for name, effect in effects.items()))
        .withColumns({"until": end_date, "is_first": is_first_row(month_window)})
    )
    # Fill in the inactive months after each row. The month after the last sale has a null `until`, so it is dropped.
    all_months = totals.withColumn(
        "month_start", explode_months(F.col("active_month"), F.col("until"))
    )
    is_active = month == F.col("active_month")
    effect_columns = (
        F.zeroifnull(F.when(is_active, F.col(name))).alias(name) for name in effects
    )
    return all_months.filter(~(F.col("is_first") & is_active)).select(
        month, *effect_columns
    )


def estimate_price_elasticities(
    lines: DataFrame,
    min_lines: int = 10,
    min_months: int = 8,
    min_price_ratio: float = 1.01,
    exclusions: Exclusions = HOUSE_AND_CREDIT,
) -> DataFrame:
    """Estimate each item's price elasticity by least-squares regression of log monthly sales on log monthly price.

    Months with fewer than `min_lines` lines are ignored. An item needs `min_months` qualifying months and a maximum
    price above `min_price_ratio` times its minimum, since elasticity cannot be estimated without price variation.
    """
    log_demand = F.log("line_count")
    log_price = F.log("price")
    return (
        compute_monthly_prices(filter_menu_sales(lines, exclusions))
        .filter(F.col("line_count") >= min_lines)
        .groupBy("item")
        .agg(
            F.count("*").alias("month_count"),
            F.regr_slope(log_demand, log_price).alias("elasticity"),
            F.regr_intercept(log_demand, log_price).alias("intercept"),
            (F.max("price") > min_price_ratio * F.min("price")).alias("moved"),
        )
        .filter(F.col("moved") & (F.col("month_count") >= min_months))
        .drop("moved")
    )


def _held_price(window: WindowSpec, offsets: range) -> Column:
    """Return the price if it is the same at every row offset in `offsets`, otherwise null."""
    common_price, *other_prices = (
        F.lead("price", offset).over(window) for offset in offsets
    )
    for price in other_prices:
        common_price = F.when(common_price == price, price)
    return common_price
