"""Split, class index and logged-output queries against DuckDB, plus split properties."""

from __future__ import annotations

import math

import pytest

from conftest import compare_with_sql, data_dir
from pixelfold.functions.logits import argmax, cross_entropy
from pixelfold.operators import splits as S
from pixelfold.operators.evaluation import compare_runs
from pixelfold.plans import eval_jobs as E
from pixelfold.plans import image_jobs as I
from pixelfold.plans import split_jobs as J

CASES = [
    ("split_count_report", J.split_count_report_query, J.SPLIT_COUNT_REPORT_SQL, ["label"]),
    ("split_proportion_report", J.split_proportion_report_query, J.SPLIT_PROPORTION_REPORT_SQL, ["label"]),
    ("split_sizes", J.split_sizes_query, J.SPLIT_SIZES_SQL, ["split"]),
    ("low_sample_classes", J.low_sample_classes_query, J.LOW_SAMPLE_CLASSES_SQL, ["label", "split"]),
    ("validate_manifest", J.validate_manifest_query, J.VALIDATE_MANIFEST_SQL, None),
    ("scan_image_folder", J.scan_image_folder, J.SCAN_IMAGE_FOLDER_SQL, ["filepath"]),
    ("filter_extensions", J.filter_extensions_query, J.FILTER_EXTENSIONS_SQL, ["filepath"]),
    ("label_from_path", J.label_from_path_query, J.LABEL_FROM_PATH_SQL, ["filepath"]),
    ("class_index", E.class_index_query, E.CLASS_INDEX_SQL, ["label"]),
    ("encode_labels", E.encode_labels_query, E.ENCODE_LABELS_SQL, ["filepath"]),
    ("predict_class", E.predict_class_query, E.PREDICT_CLASS_SQL, ["run", "path"]),
    ("cross_entropy", E.cross_entropy_query, E.CROSS_ENTROPY_SQL, ["run", "path"]),
    ("accuracy", E.accuracy_query, E.ACCURACY_SQL, ["run"]),
    ("per_class_accuracy", E.per_class_accuracy_query, E.PER_CLASS_ACCURACY_SQL, ["run", "label"]),
    ("evaluate_final_checkpoints", E.evaluate_final_checkpoints, E.EVALUATE_FINAL_CHECKPOINTS_SQL, ["run"]),
    ("decode_labels", E.decode_labels_query, E.DECODE_LABELS_SQL, ["run", "path"]),
    ("class_confusion", E.class_confusion_query, E.CLASS_CONFUSION_SQL, ["run", "label", "pred_label"]),
    ("paired_run_comparison", E.paired_run_comparison, E.PAIRED_RUN_COMPARISON_SQL, ["run_a", "run_b"]),
    ("channel_stats_or_default", I.channel_stats_or_default_query, I.CHANNEL_STATS_OR_DEFAULT_SQL, ["run", "channel"]),
    ("checkpoint_parameter_counts", E.checkpoint_parameter_counts, E.CHECKPOINT_PARAMETER_COUNTS_SQL, ["run", "epoch"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, duck, folder, name, query, sql, key):
    compare_with_sql(query(spark, folder), duck, sql, key)


def test_split_membership_matches_quotas(spark, duck, folder):
    splits = J.train_val_test_split_query(spark, folder)
    counted = S.split_count_report(splits)
    compare_with_sql(counted, duck, J.SPLIT_COUNT_REPORT_SQL, ["label"])
    rows = splits.toPandas()
    assert rows.filepath.is_unique


def test_split_ignores_row_order_and_partitioning(spark, folder):
    m = J.scan_image_folder(spark, folder)
    a = S.train_val_test_split(m).toPandas().set_index("filepath").split
    b = S.train_val_test_split(m.repartition(3).orderBy("label")).toPandas().set_index("filepath").split
    assert a.sort_index().equals(b.sort_index())


def test_hand_worked_quotas(spark):
    rows = [(f"a{i}", "a") for i in range(60)] + [(f"b{i}", "b") for i in range(40)]
    df = spark.createDataFrame(rows, "filepath string, label string")
    report = {r["label"]: (r["train"], r["val"], r["test"]) for r in S.split_count_report(S.train_val_test_split(df)).collect()}
    assert report == {"a": (42, 9, 9), "b": (28, 6, 6)}
    holdout = S.stratified_split(df).groupBy("label", "split").count().collect()
    assert {(r["label"], r["split"]): r["count"] for r in holdout} == {
        ("a", "train"): 42, ("a", "rest"): 18, ("b", "train"): 28, ("b", "rest"): 12
    }


def test_seeded_shuffle_is_a_permutation(spark, folder):
    p = J.seeded_shuffle_query(spark, folder).toPandas()
    assert sorted(p.position) == list(range(len(p)))


def test_batches_are_full_but_the_last(spark, folder):
    b = J.assign_batches_query(spark, folder).toPandas()
    sizes = b.groupby(["split", "epoch", "batch_id"]).size()
    for (split, epoch), s in sizes.groupby(level=[0, 1]):
        s = s.sort_index()
        assert (s.iloc[:-1] == 32).all() and 0 < s.iloc[-1] <= 32
    val = b[b.split == "val"].pivot(index="filepath", columns="epoch", values="batch_id")
    assert (val.nunique(axis=1) == 1).all()
    train = b[b.split == "train"].pivot(index="filepath", columns="epoch", values="batch_id")
    assert not (train[1] == train[2]).all()


def test_logit_expressions(spark):
    df = spark.createDataFrame(
        [([1.0, 3.0, 3.0], 1), ([0.0] * 17, 0), ([1000.0, 0.0], 1), ([float("nan"), 1.0], 0)],
        "logits array<float>, label_idx int",
    )
    rows = df.select(argmax("logits").alias("p"), cross_entropy("logits", "label_idx").alias("l")).collect()
    assert rows[0]["p"] == 1
    assert math.isclose(rows[1]["l"], math.log(17), rel_tol=1e-9)
    assert math.isclose(rows[2]["l"], 1000.0, rel_tol=1e-9)
    assert rows[3]["p"] is None and math.isnan(rows[3]["l"])


def test_empty_manifest_fails(spark):
    from pixelfold.sources.listing import validate_manifest

    empty = spark.createDataFrame([], "filepath string, label string")
    with pytest.raises(Exception, match="no image files"):
        validate_manifest(empty).collect()


def test_classes_without_pictures_keep_their_names(spark):
    # The small collection has no pictures of some classes that the runs were trained on.
    small = data_dir("sf0.001")
    names = {r["run"]: r["classes"] for r in spark.read.parquet(f"{small}/run_classes.parquet").collect()}
    rows = E.decode_labels_query(spark, small).collect()
    assert rows and all(r["pred_label"] == names[r["run"]][r["pred_idx"]] for r in rows)
    assert E.accuracy_query(spark, small).count() > 0


def test_newest_scores_win(spark):
    import datetime as dt

    from pixelfold.operators import evaluation as EV

    # made-up retries of one picture: a later one with other scores, listed twice
    day = lambda d: dt.datetime(2026, 1, d)
    rows = [("r", 1, "file:/x/A/a.png", s, t) for s, t in [([3.0, 1.0], day(1)), ([1.0, 3.0], day(2)), ([1.0, 3.0], day(2)), ([0.0, 9.0], None)]]
    logged = spark.createDataFrame(rows, "run string, epoch int, path string, logits array<float>, scored_at timestamp")
    got = EV.decode_predictions(EV.scored_rows(logged, "file:/x/", ["A", "B"]), ["A", "B"]).collect()
    assert [(r["pred_idx"], r["pred_label"]) for r in got] == [(1, "B")]


def test_scores_must_match_the_vocabulary(spark):
    import datetime as dt

    from pyspark.errors import PySparkException

    from pixelfold.operators import evaluation as EV

    # made-up logged outputs: three scores per row against a two-name vocabulary
    rows = [("r", 1, "file:/x/A/a.png", [0.1, 0.2, 0.3], dt.datetime(2026, 1, 1))]
    logged = spark.createDataFrame(rows, "run string, epoch int, path string, logits array<float>, scored_at timestamp")
    with pytest.raises(PySparkException):
        EV.scored_rows(logged, "file:/x/", ["A", "B"]).collect()
    ok = EV.scored_rows(logged, "file:/x/", ["A", "B", "C"]).first()
    assert ok["label_idx"] == 0


def test_runs_are_compared_on_common_pictures(spark):
    nan, root = float("nan"), "file:/r/"
    right, wrong = [1.0, 0.0], [0.0, 1.0]
    rows = [(run, f"{root}x/{i}", right if i < good else wrong) for run, good in (("a", 20), ("b", 12), ("c", 20)) for i in range(20)]
    rows += [("b", f"{root}x/0", wrong), ("a", f"{root}x/99", right), ("a", f"{root}top", right), ("unnamed", f"{root}x/1", right), ("a", f"{root}x/1", [nan, 1.0]), ("a", f"{root}x/1", None), ("a", f"{root}x/1", [])]
    logged = spark.createDataFrame(rows, "run string, path string, logits array<float>")
    names = spark.createDataFrame([(r, ["x", "y"]) for r in "abc"] + [("a", ["x", "y"])], "run string, classes array<string>")
    got = {tuple(r) for r in compare_runs(logged, names, root).collect()}
    assert got == {("a", "b", 20, 9, 0, 0.45, 9.0, True), ("a", "c", 20, 0, 0, 0.0, 0.0, False), ("b", "c", 20, 0, 9, -0.45, 9.0, True)}
    assert compare_runs(logged.limit(0), names, root).isEmpty()
