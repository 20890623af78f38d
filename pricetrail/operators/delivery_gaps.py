"""Find the tills and trading days for which no valid file has been delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import materialize
from pricetrail.functions.parsing import parse_day
from pricetrail.sources.deliveries import classify_deliveries

_FILE_NAME_PATTERN = r"\Atill([0-9]+)_([0-9-]{10})\.csv\z"


def with_till_and_day(deliveries: DataFrame) -> DataFrame:
    """Add `till` and `day_date`, parsed from file names like 'till07_2024-03-09.csv'. Other names get a null date."""
    till, day = (
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, group_idx)
        for group_idx in (1, 2)
    )
    return deliveries.withColumns({"till": till, "day_date": parse_day(day)})


def find_missing_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each `till` and `day_date` with no valid file, along with its count of `rejected_files`.

    A trading day is any date with a delivery or sale line. A till is expected to deliver a file for every trading day,
    starting from the date of its first delivery.
    """
    parsed = with_till_and_day(deliveries).filter(F.col("day_date").isNotNull())
    validation_results = classify_deliveries(parsed.drop("till", "day_date"))
    classified = parsed.select("file_id", "till", "day_date").join(
        validation_results, "file_id"
    )
    received = materialize(
        classified.groupBy("till", "day_date").agg(
            F.bool_or(F.col("verdict") == "ok").alias("is_served"),
            F.count("*").alias("rejected_files"),
        )
    )
    # Collect all trading days into one array; its size is bounded by the number of calendar days.
    trading_days = (
        received.select("day_date")
        .union(lines.select("day_date"))
        .agg(F.collect_set("day_date"))
        .scalar()
    )
    tills = (
        received.groupBy("till")
        .agg(F.min("day_date").alias("since"))
        .withColumn("days", trading_days)
    )
    expected = tills.withColumn("day_date", F.explode("days")).filter(
        F.col("day_date") >= F.col("since")
    )
    missing = expected.join(received, ["till", "day_date"], "left").filter(
        ~F.col("is_served").eqNullSafe(True)
    )
    return missing.select(
        "till", "day_date", F.zeroifnull("rejected_files").alias("rejected_files")
    )
