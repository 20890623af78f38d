"""Logistic regression on labeled examples, with a deterministic holdout set for evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.distributed.scratch import materialize

_HOLD_OUT_ONE_IN = 5

# Round weights so that scores do not depend on task completion order.
_WEIGHT_DECIMALS = 6


def is_held_out(id_col: str) -> Column:
    """Return whether a row is in the holdout set. The split is based on the id, so it is stable across runs."""
    return F.col(id_col) % _HOLD_OUT_ONE_IN == 0


def train_classifier(
    reviews: DataFrame, feature_cols: Sequence[str], label_col: str
) -> tuple[Column, dict[str, float | None]]:
    """Train on reviews labeled 0 or 1, reserving the `held_out` rows for evaluation.

    Returns a score expression in [0, 1] over the non-null `feature_cols`, and the evaluation metrics. If either class
    is missing from the training set, every row's score is the smoothed positive rate.
    """
    labeled = reviews.filter(F.col(label_col).isin(0, 1))
    examples = materialize(
        labeled.select(
            "held_out", F.col(label_col).cast("double").alias("label"), *feature_cols
        )
    )
    class_counts = {
        (row.held_out, row.label): row["count"]
        for row in examples.groupBy("held_out", "label").count().collect()
    }
    train_counts, holdout_counts = (
        [class_counts.get((held_out, label), 0) for label in (0.0, 1.0)]
        for held_out in (False, True)
    )

    if all(train_counts):
        score = _fit_score_expression(examples.filter(~F.col("held_out")), feature_cols)
    else:
        score = F.lit((train_counts[1] + 1) / (sum(train_counts) + 2))
    auc = None
    if all(holdout_counts):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = evaluator.evaluate(examples.filter("held_out").withColumn("score", score))
    return score, {
        "training_examples": sum(train_counts),
        "held_out_examples": sum(holdout_counts),
        "held_out_auc": auc,
    }


def _fit_score_expression(examples: DataFrame, feature_cols: Sequence[str]) -> Column:
    features = [F.col(name).cast("double") for name in feature_cols]
    train_df = examples.withColumn("features", array_to_vector(F.array(*features)))
    model = LogisticRegression(regParam=0.002, tol=1e-4).fit(train_df)
    log_odds = F.lit(round(model.intercept, _WEIGHT_DECIMALS))
    for feature, weight in zip(features, model.coefficients.toArray().tolist()):
        log_odds += feature * round(weight, _WEIGHT_DECIMALS)
    return 1 / (1 + F.exp(-log_odds))
