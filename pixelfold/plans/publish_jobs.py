"""Publishing a trained model for others to use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelfold.operators.history import epoch_history
from pixelfold.operators.publishing import best_model
from pixelfold.plans.common import table
from pixelfold.session import fresh_dir
from pixelfold.sources.versions import current_version, next_version_dir

# DuckDB: the newest checkpoint of the best run that has sound weights and class names.
PUBLISH_BEST_MODEL_SQL = """
WITH events AS (SELECT DISTINCT ON (event_id) * FROM batch_metrics),
top AS (SELECT *, max(attempt) OVER (PARTITION BY run, epoch) AS newest FROM events),
accuracy AS (
  SELECT run, epoch, sum(n_correct) / sum(n) AS val_acc FROM top
  WHERE attempt = newest AND lower(phase) = 'val' AND n_correct IS NOT NULL GROUP BY run, epoch
),
best AS (SELECT run, max(val_acc) AS best_val_acc FROM accuracy GROUP BY run),
tensors AS (SELECT DISTINCT ON (run, epoch, tensor) * FROM checkpoints),
final AS (SELECT * FROM tensors JOIN (SELECT run, max(epoch) AS epoch FROM tensors GROUP BY run) USING (run, epoch)),
sound AS (
  SELECT run FROM final GROUP BY run
  HAVING bool_and(len("values") = list_product(shape) AND len(list_filter("values", lambda v: isfinite(v))) = len("values"))
),
names AS (SELECT run, any_value(classes) AS classes FROM run_classes GROUP BY run),
winner AS (SELECT run, best_val_acc, classes FROM best JOIN sound USING (run) JOIN names USING (run) ORDER BY best_val_acc DESC, run LIMIT 1)
SELECT run, epoch, tensor, shape, "values", classes, best_val_acc FROM final JOIN winner USING (run)
"""


def publish_best_model(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Job: publishes the newest weights of the run with the best validation accuracy, with its class names.

    ``model`` is a table of versions. The weights are checked first, and readers see the new version only once it is
    complete; a run that fails, or finds no sound weights, leaves the published model as it was.
    """
    model = model or fresh_dir(spark, "published_model")
    found = best_model(epoch_history(table(spark, folder, "batch_metrics")), table(spark, folder, "checkpoints"), table(spark, folder, "run_classes")).persist()
    try:
        if found.isEmpty():
            raise ValueError("no run has a validation accuracy, class names and sound weights")
        found.write.mode("errorifexists").parquet(next_version_dir(spark, model))
    finally:
        found.unpersist()
    return published_model(spark, model)


def published_model(spark: SparkSession, model: str) -> DataFrame:
    """The newest complete version of a published model."""
    version = current_version(spark, model)
    if version is None:
        raise ValueError(f"nothing is published at {model}")
    return spark.read.parquet(version)
