"""Stored feature tables: clustered by location, versioned, replaced atomically.

Each table lives under ``<root>/<table>/v<stamp>-<id>/``.  A write always goes
to a new version folder, and readers take the newest folder that has a
``_SUCCESS`` marker, so a reader never sees a mix of old and new files.
Rows are range-partitioned on a coarse tile key and sorted by envelope, so
Parquet row-group statistics on ``xmin, ymin, xmax, ymax`` let bounding-box
reads skip most files.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storey.model import HALF_WORLD

# Zoom of the tile grid used as clustering key.
CLUSTER_ZOOM = 14


def _cluster_key(df: DataFrame) -> DataFrame:
    t = 2 * HALF_WORLD / (2**CLUSTER_ZOOM)
    cx = F.floor((F.col("xmin") + F.lit(HALF_WORLD)) / F.lit(t))
    cy = F.floor((F.lit(HALF_WORLD) - F.col("ymax")) / F.lit(t))
    return df.withColumn("_cx", cx).withColumn("_cy", cy)


def clustered(df: DataFrame) -> DataFrame:
    """Rows range-partitioned by coarse tile and sorted by envelope (when the table has one)."""
    if "xmin" not in df.columns:
        return df
    keyed = _cluster_key(df)
    return keyed.repartitionByRange("_cx", "_cy").sortWithinPartitions("_cx", "_cy", "ymin", "xmin").drop("_cx", "_cy")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """The newest complete version folder of a table, or ``None``."""
    fs, p, jvm = _hadoop_fs(spark, table_root)
    if not fs.exists(p):
        return None
    versions = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith("v")),
        reverse=True,
    )
    for v in versions:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(table_root, v, "_SUCCESS"))):
            return os.path.join(table_root, v)
    return None


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Writes ``df`` as a new version of table ``name`` under ``root``; returns its folder."""
    folder = os.path.join(root, name, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    clustered(df).write.mode("errorifexists").parquet(folder)
    return folder


def read_table_version(spark: SparkSession, root: str, name: str) -> DataFrame:
    folder = latest_version(spark, os.path.join(root, name))
    if folder is None:
        raise FileNotFoundError(f"no complete version of table {name} under {root}")
    return spark.read.parquet(folder)


def write_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Writes every table and returns each one read back from its new version."""
    out = {}
    for name, df in tables.items():
        folder = write_table(df, root, name)
        out[name] = df.sparkSession.read.parquet(folder)
    return out
