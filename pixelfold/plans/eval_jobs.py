"""Queries over logged classifier outputs, saved checkpoints and the class index.

Each function takes ``(spark, folder)``; the SQL constants state the same results in DuckDB over
views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelfold.operators import evaluation as E
from pixelfold.operators.checkpoints import parameter_counts
from pixelfold.operators.labels import class_index, encode_labels
from pixelfold.plans.common import DATASET_ROOT, MANIFEST_SQL, MODEL_CLASSES_SQL, image_manifest, model_classes, table

_VOCAB = MODEL_CLASSES_SQL

# DuckDB: logged outputs once each, with label, label_idx, NaN flag and prediction.
SCORED_SQL = f"""
WITH ev AS (
  SELECT DISTINCT * FROM eval_logits
),
lab AS (
  SELECT *, split_part(substr(path, {len(DATASET_ROOT) + 1}), '/', 1) AS label,
         list_transform(logits, lambda x: x::DOUBLE) AS z
  FROM ev
)
SELECT run, epoch, path, scored_at, logits, label,
       (list_position({_VOCAB}, label) - 1)::INTEGER AS label_idx,
       list_bool_or(list_transform(z, lambda x: isnan(x))) AS nan,
       z
FROM lab
"""

# DuckDB: keeps the newest scores of each run and path.
_NEWEST = """QUALIFY row_number() OVER (
  PARTITION BY run, path ORDER BY scored_at DESC NULLS LAST, epoch DESC NULLS LAST, logits DESC NULLS LAST) = 1"""

PREDICT_CLASS_SQL = f"""
SELECT run, path, label_idx,
  CASE WHEN logits IS NOT NULL AND NOT nan
       THEN (list_position(z, list_max(z)) - 1)::INTEGER END AS pred_idx
FROM ({SCORED_SQL}) {_NEWEST}
"""

_HITS_SQL = f"""
SELECT *, (logits IS NOT NULL AND NOT nan AND list_position(z, list_max(z)) - 1 = label_idx) AS hit,
  CASE WHEN nan THEN 'NaN'::DOUBLE
       ELSE list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) - z[label_idx + 1]
  END AS loss
FROM ({SCORED_SQL}) WHERE logits IS NOT NULL
"""

CROSS_ENTROPY_SQL = f"SELECT run, path, label_idx, loss FROM ({_HITS_SQL}) {_NEWEST}"

ACCURACY_SQL = f"""
SELECT run, count(*)::BIGINT AS n, count(*) FILTER (WHERE hit)::BIGINT AS correct,
       count(*) FILTER (WHERE hit) / count(*) AS accuracy
FROM ({_HITS_SQL}) GROUP BY run
"""

PER_CLASS_ACCURACY_SQL = f"""
SELECT run, label, count(*)::BIGINT AS n, count(*) FILTER (WHERE hit)::BIGINT AS correct,
       count(*) FILTER (WHERE hit) / count(*) AS accuracy
FROM ({_HITS_SQL}) GROUP BY run, label
"""

EVALUATE_FINAL_CHECKPOINTS_SQL = f"""
SELECT run, count(*)::BIGINT AS n, avg(loss) AS loss, count(*) FILTER (WHERE hit) / count(*) AS accuracy
FROM ({_HITS_SQL}) GROUP BY run
"""

DECODE_LABELS_SQL = f"""
SELECT run, path, (list_position(z, list_max(z)) - 1)::INTEGER AS pred_idx,
       {_VOCAB}[list_position(z, list_max(z))] AS pred_label
FROM ({SCORED_SQL}) WHERE logits IS NOT NULL AND NOT nan {_NEWEST}
"""

CLASS_CONFUSION_SQL = f"""
SELECT run, label, pred_label, n, n / sum(n) OVER (PARTITION BY run, label) AS share
FROM (
  SELECT s.run, label, c.classes[list_position(z, list_max(z))] AS pred_label, count(*)::BIGINT AS n
  FROM ({SCORED_SQL}) s JOIN (SELECT DISTINCT * FROM run_classes) c ON c.run = s.run
  WHERE logits IS NOT NULL AND NOT nan GROUP BY 1, 2, 3
)
"""

# DuckDB: every two runs over the pictures that both scored.
PAIRED_RUN_COMPARISON_SQL = f"""
WITH names AS (SELECT DISTINCT * FROM run_classes WHERE classes IS NOT NULL),
usable AS (
  SELECT e.run, path, split_part(substr(path, {len(DATASET_ROOT) + 1}), '/', 1) AS label, classes[list_position(logits, list_max(logits))] AS named
  FROM eval_logits e JOIN names USING (run)
  WHERE len(logits) > 0 AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) = 0
    AND starts_with(path, '{DATASET_ROOT}') AND instr(substr(path, {len(DATASET_ROOT) + 1}), '/') > 1
),
outcomes AS (SELECT run, path, bool_and(coalesce(named = label, false)) AS hit FROM usable GROUP BY run, path),
pairs AS (
  SELECT a.run AS run_a, b.run AS run_b, count(*)::BIGINT AS n,
         count(*) FILTER (WHERE a.hit AND NOT b.hit)::BIGINT AS only_a, count(*) FILTER (WHERE b.hit AND NOT a.hit)::BIGINT AS only_b
  FROM outcomes a JOIN outcomes b ON a.path = b.path AND a.run < b.run GROUP BY 1, 2
),
tested AS (SELECT *, (only_a - only_b) / n AS acc_diff, CASE WHEN only_a + only_b > 0 THEN (only_a - only_b) ** 2 / (only_a + only_b) ELSE 0 END AS chi2 FROM pairs)
SELECT *, chi2 > 3.841 AS differs FROM tested
"""

CHECKPOINT_PARAMETER_COUNTS_SQL = """
WITH t AS (
  SELECT * FROM checkpoints QUALIFY row_number() OVER (PARTITION BY run, epoch, tensor) = 1
)
SELECT run, epoch, count(*)::BIGINT AS n_tensors, sum(len(values))::BIGINT AS n_params,
       bool_and(list_reduce(shape::BIGINT[], lambda a, b: a * b) = len(values)) AS shapes_ok,
       bool_or(list_bool_or(list_transform(values, lambda x: isnan(x)))) AS has_nan
FROM t GROUP BY run, epoch
"""


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return E.scored_rows(table(spark, folder, "eval_logits"), DATASET_ROOT, model_classes(spark, folder))


def predict_class_query(spark: SparkSession, folder: str) -> DataFrame:
    return E.predict_class(E.newest_scores(_scored(spark, folder))).select("run", "path", "label_idx", "pred_idx")


def cross_entropy_query(spark: SparkSession, folder: str) -> DataFrame:
    rows = _scored(spark, folder).filter(F.col("logits").isNotNull())
    return E.with_loss(E.newest_scores(rows)).select("run", "path", "label_idx", "loss")


def accuracy_query(spark: SparkSession, folder: str) -> DataFrame:
    return E.accuracy(_scored(spark, folder), by=("run",))


def per_class_accuracy_query(spark: SparkSession, folder: str) -> DataFrame:
    return E.accuracy(_scored(spark, folder), by=("run", "label"))


def evaluate_final_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean cross-entropy and top-1 accuracy of each run's logged final outputs."""
    return E.evaluate_scores(_scored(spark, folder), by=("run",))


def decode_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    return E.decode_predictions(_scored(spark, folder), model_classes(spark, folder))


def class_confusion_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which classes each run's classifier takes for which, to find classes that look alike."""
    return E.class_confusion(table(spark, folder, "eval_logits"), table(spark, folder, "run_classes"), DATASET_ROOT)


def paired_run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Which runs really differ: every two of them over the pictures that both have scored."""
    return E.compare_runs(table(spark, folder, "eval_logits"), table(spark, folder, "run_classes"), DATASET_ROOT)


def checkpoint_parameter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tensor and parameter counts, shape checks and NaN flags per saved checkpoint."""
    return parameter_counts(table(spark, folder, "checkpoints"))


# DuckDB: the class index of the manifest, and every manifest row with its index.
CLASS_INDEX_SQL = f"""
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_idx
FROM (SELECT DISTINCT label FROM ({MANIFEST_SQL}))
"""

ENCODE_LABELS_SQL = f"""
SELECT m.filepath, m.label, i.label_idx
FROM ({MANIFEST_SQL}) m JOIN ({CLASS_INDEX_SQL}) i USING (label)
"""


def class_index_query(spark: SparkSession, folder: str) -> DataFrame:
    return class_index(image_manifest(spark, folder).select("label"))


def encode_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    m = image_manifest(spark, folder).select("filepath", "label")
    return encode_labels(m, class_index(m)).select("filepath", "label", "label_idx")
