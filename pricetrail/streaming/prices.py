"""Streaming jobs over sale lines: price history, current prices, daily price ranges and floor price alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.sales import BOTTLE, HOUSE_AND_CREDIT, Exclusions
from pricetrail.operators.dips import floor_alerts, build_floor_price_lookup
from pricetrail.operators.period import origin_date
from pricetrail.operators.price_levels import (
    compute_daily_price_ranges,
    get_latest_sales,
)
from pricetrail.operators.selection import filter_complete_sales, regular, filter_by_tag
from pricetrail.plans.stored_history import IncrementalHistory
from pricetrail.sinks.stored_tables import AppendTable, KeyedTable
from pricetrail.streaming.job import StreamJob

_ALERT_SCHEMA = "line_id bigint, item string, sold_at timestamp_ntz, price double, floor_price double, explained boolean"


class PriceHistoryStream(StreamJob):
    """Maintain the SCD Type 2 price history. Tagged lines are retained because late data can split any earlier run."""

    def __init__(self, spark: SparkSession, base_dir: str, tag: str = BOTTLE) -> None:
        super().__init__(spark, base_dir)
        self._tag = tag
        self._earliest = KeyedTable(
            spark,
            f"{base_dir}/earliest_sale",
            "tag string, sold_at timestamp_ntz",
            ["tag"],
        )
        self._history = IncrementalHistory(spark, base_dir, tag)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_earliest_df = self._earliest.read(before=batch_id).select("sold_at")
        sale_times_df = batch_df.select("sold_at").unionByName(previous_earliest_df)
        origin = origin_date(sale_times_df)
        origin_changed = origin != origin_date(previous_earliest_df)
        if origin_changed:
            earliest_df = sale_times_df.agg(
                F.lit(self._tag).alias("tag"), F.min("sold_at").alias("sold_at")
            )
            self._earliest.upsert(earliest_df, number=batch_id)
        self._history.absorb(batch_df, origin, origin_changed, batch_id)

    def result(self) -> DataFrame:
        return self._history.read()


class CurrentPriceStream(StreamJob):
    """Track each item's latest regular sale by event time, not arrival time. The state is one row per item."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        exclusions: Exclusions = HOUSE_AND_CREDIT,
    ) -> None:
        super().__init__(spark, base_dir)
        self._exclusions = exclusions
        schema = "item string, line_id bigint, sold_at timestamp_ntz, price double, line_count bigint"
        self._prices = KeyedTable(spark, f"{base_dir}/prices", schema, ["item"])

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_sales(
            regular(filter_complete_sales(stream_df), self._exclusions), "item"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._prices.upsert(batch_df, number=batch_id)

    def result(self) -> DataFrame:
        return self._prices.read()


class DailyPriceRangeStream(StreamJob):
    """Maintain open, high, low and close (OHLC) prices per tagged item and sale date."""

    def __init__(self, spark: SparkSession, base_dir: str, tag: str = BOTTLE) -> None:
        super().__init__(spark, base_dir)
        self._tag = tag
        schema = (
            "item string, sale_date date, open_price double, close_price double, low_price double, high_price double, "
            "line_count bigint"
        )
        self._ranges = KeyedTable(
            spark, f"{base_dir}/ranges", schema, ["item", "sale_date"]
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return compute_daily_price_ranges(
            filter_complete_sales(filter_by_tag(stream_df, self._tag))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ranges.upsert(batch_df, number=batch_id)

    def result(self) -> DataFrame:
        return self._ranges.read()


class FloorAlertStream(StreamJob):
    """Emit an alert for each sale below its item's floor price. The watchlist is read once, when the job is created."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        watchlist: DataFrame,
        exclusions: Exclusions = HOUSE_AND_CREDIT,
    ) -> None:
        super().__init__(spark, base_dir)
        self._floors = build_floor_price_lookup(watchlist)
        self._exclusions = exclusions
        self._alerts = AppendTable(spark, f"{base_dir}/alerts", _ALERT_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.append(
            floor_alerts(batch_df, self._floors, self._exclusions), batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
