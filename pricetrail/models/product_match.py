"""Match product names with a classifier trained on reviewed pairs, using spelling, serving and price features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.joins import LookupTable
from pricetrail.functions.names import extract_digits, name_core, serving
from pricetrail.functions.sales import SERVINGS
from pricetrail.models.classifier import is_held_out, train_classifier
from pricetrail.models.evaluation import EvaluationResult
from pricetrail.operators.price_levels import compute_usual_prices
from pricetrail.operators.selection import filter_menu_sales

# Names beyond this edit distance are considered different. The cap also keeps long names cheap to compare.
_EDIT_DISTANCE_CAP = 8


def score_product_matches(pairs: DataFrame, lines: DataFrame) -> EvaluationResult:
    """Score each pair from 0 to 1, where higher means more likely the same product. The score is symmetric."""
    price_lookup = LookupTable(
        compute_usual_prices(filter_menu_sales(lines), "item").drop("line_count"),
        ["item"],
    )
    features_df = pairs.withColumn("held_out", is_held_out("pair_id"))
    for side in "ab":
        features_df = (
            price_lookup.join(
                features_df.withColumnRenamed(f"item_{side}", "item"), "left"
            )
            .withColumns(
                {f"core_{side}": name_core("item"), f"price_{side}": F.col("price")}
            )
            .drop("item", "price")
        )
    features = _build_pair_features(
        F.col("core_a"), F.col("core_b"), F.abs(F.log("price_a") - F.log("price_b"))
    )
    features_df = features_df.withColumns(features)
    score, metrics = train_classifier(features_df, list(features), "same_product")
    return EvaluationResult(
        features_df.select("pair_id", "held_out", score.alias("score")), metrics
    )


def _build_pair_features(
    name_a: Column, name_b: Column, price_gap: Column
) -> dict[str, Column]:
    edit_distance = F.coalesce(
        F.nullif(F.levenshtein(name_a, name_b, _EDIT_DISTANCE_CAP), F.lit(-1)),
        F.lit(_EDIT_DISTANCE_CAP),
    )
    serving_tags = [tag.lower() for tag in SERVINGS]
    return {
        "edits": edit_distance,
        "within_a_typo": edit_distance <= 2,
        "same_digits": extract_digits(name_a) == extract_digits(name_b),
        "same_serving": serving(name_a, serving_tags) == serving(name_b, serving_tags),
        "price_gap": F.least(F.zeroifnull(price_gap), F.lit(0.5)),
        "never_sold": price_gap.isNull(),
    }
