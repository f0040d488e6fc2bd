"""Session helpers: input tables and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from storey.model import ELEMENT_SCHEMA


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers, once per Spark application.

    The package is zipped on the driver and added with ``addPyFile``, so
    executors import it whatever their working folder or Python path.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="storey-package-")
    archive = shutil.make_archive(
        os.path.join(folder, "storey"), "zip", root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_elements(spark: SparkSession, data_dir: str, name: str = "osm_elements") -> DataFrame:
    """The element table with its declared column order."""
    df = read_table(spark, data_dir, name)
    return df.select(*[f.name for f in ELEMENT_SCHEMA.fields])


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Work files that must survive executor loss go below it.  The setting is
    read from the session; a caller without one must configure it.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return conf


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one job's intermediate table."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """The session's checkpoint folder; in local mode, ``default`` (or a temp folder) when unset.

    On a cluster the folder must be configured, since it has to be shared by
    all executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    folder = default or tempfile.mkdtemp(prefix="storey-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint folder for one job's outputs."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as a Parquet table below the shared checkpoint folder and rereads it.

    Later steps read the table instead of computing ``df`` again, and a lost
    executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
