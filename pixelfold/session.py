"""Session helpers: a local session for tests and scripts, and the shared output folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "pixelfold") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, Arrow, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage there, so the folder must be visible to every
    executor. In local mode an unset setting is filled with a fresh temporary folder; on a
    cluster an unset setting is an error, because a machine-local folder would lose data when an
    executor goes away.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="pixelfold-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder name for one run of ``job`` under the shared checkpoint folder.

    Nothing is created; the writers create the folder.
    """
    root = checkpoint_root(spark)
    return f"{root}/pixelfold/{job}/{uuid.uuid4().hex}"


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and its path there: local and mounted folders and the usual object stores."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def table_path(folder: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers, once per Spark application.

    The package's modules are zipped and added with ``addPyFile``, the mechanism behind
    ``--py-files``; an installation on the executors would make this a no-op in practice.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(here)
    target = os.path.join(tempfile.mkdtemp(prefix="pixelfold-code-"), "pixelfold.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, names in os.walk(here):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def arrow_map(df, func, schema):
    """``df.mapInArrow(func, schema)`` after making sure the workers can import this package."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
