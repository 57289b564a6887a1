"""Physical plans: file bytes are read only where a query needs them, and never shuffled whole."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from pixelfold.plans import common, image_jobs, profile_jobs, split_jobs
from pixelfold.sources.listing import current_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _exchange_inputs(df) -> list[str]:
    """The ``Input`` line of every shuffle in the formatted plan."""
    return re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: (\[[^\n]*\])", _formatted(df))


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_manifest_scan_skips_file_bytes(spark, folder):
    plan = _plan(common.image_manifest(spark, folder))
    schemas = _read_schemas(plan)
    assert schemas and all("content" not in s for s in schemas), schemas


def test_split_report_skips_file_bytes(spark, folder):
    schemas = _read_schemas(_plan(split_jobs.split_count_report_query(spark, folder)))
    assert schemas and all("content" not in s for s in schemas), schemas


def test_class_sketch_reads_paths_only(spark, folder):
    schemas = _read_schemas(_plan(common.labelled_images(spark, folder).select("label", "path")))
    assert schemas == ["struct<path:string>"]


def test_header_probe_shuffles_header_not_bytes(spark, folder):
    # the bytes are cut to the header inside the scan's stage, before the shuffle
    inputs = _exchange_inputs(profile_jobs.image_metadata(spark, folder))
    assert inputs and all("content#" not in i for i in inputs), inputs


def test_profile_shuffles_no_file_bytes(spark, folder):
    for df in (profile_jobs.class_exemplars_query(spark, folder), split_jobs.split_count_report_query(spark, folder)):
        inputs = _exchange_inputs(df)
        assert inputs and all("content#" not in i for i in inputs), inputs


def test_file_bytes_go_from_the_scan_to_the_decoder(spark, folder, monkeypatch):
    # as on a cluster whose scans have a task for every core
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", property(lambda self: 1))
    jobs = (image_jobs.decoded, image_jobs.split_files, image_jobs.channel_stats_query, image_jobs.preprocess_eval_query, profile_jobs.quality_report_query)
    for job in jobs:
        inputs = _exchange_inputs(job(spark, folder))
        assert all("content#" not in i and "data#" not in i for i in inputs), (job.__name__, inputs)


def test_current_files_match_the_manifest(spark, folder):
    listed = common.listing(spark, folder)
    columns = ["filepath", "label", "modification_time", "length", "extension", "digest"]
    want = common.image_manifest(spark, folder, with_digest=True).select(columns).collect()
    for most in (0, 1000):
        found = current_files(listed, common.DATASET_ROOT, most_repeated=most).withColumn("digest", F.xxhash64("content"))
        assert sorted(found.select(columns).collect()) == sorted(want)


def test_bounds_give_the_split(spark, folder):
    want = split_jobs.train_val_test_split_query(spark, folder).collect()
    assert sorted(image_jobs.split_files(spark, folder).select("filepath", "label", "split").collect()) == sorted(want)
