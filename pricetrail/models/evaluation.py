"""Model predictions and their evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.sinks.csv_reports import write_csv

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Predicted rows and quality metrics computed on holdout data."""

    rows: DataFrame
    quality: dict[str, float | None]

    def reported(self, out_dir: str) -> DataFrame:
        """Log the metrics, write them to `Model_Quality` in `out_dir`, and return the predicted rows."""
        _log.info("Model quality: %s", self.quality)
        metrics = (
            F.lit(value).cast("string").alias(name)
            for name, value in self.quality.items()
        )
        write_csv(
            self.rows.sparkSession.range(1, numPartitions=1).select(*metrics),
            f"{out_dir}/Model_Quality",
        )
        return self.rows
