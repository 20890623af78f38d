"""Literal columns and empty DataFrames for use in query plans."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(
    values: Sequence[object] | Mapping[object, object], data_type: str
) -> Column:
    """Build a typed array or map literal. Unlike `F.lit`, it supports structs and is a single expression at any size."""
    return F.from_json(
        F.lit(json.dumps(values, default=str)), data_type, {"mode": "FAILFAST"}
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so joins and unions with it are pruned."""
    return spark.createDataFrame([], schema).limit(0)
