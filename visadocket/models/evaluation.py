"""Backtest results for models trained on earlier filings and evaluated on later ones."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visadocket.workspace import generate_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Held-out predictions and metrics. A metric is ``None`` if there are no rows to evaluate."""

    model: str
    predictions: DataFrame
    metrics: Mapping[str, float | None]

    def report(self, output_dir: str | None = None) -> DataFrame:
        """Log the metrics, save them as ``<model>_metrics.json``, and return the predictions."""
        spark = self.predictions.sparkSession
        path = f"{output_dir or generate_scratch_path(spark, self.model)}/{self.model}_metrics.json"
        columns = (
            F.lit(value).cast("double").alias(name)
            for name, value in self.metrics.items()
        )
        spark.range(1, numPartitions=1).select(*columns).write.json(
            path, mode="overwrite"
        )
        log.info("Held-out results of the %s model: %s", self.model, dict(self.metrics))
        return self.predictions
