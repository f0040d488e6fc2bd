"""The full import: element store to the nine stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storey.functions import projection as P
from storey.operators.validation import reject_report
from storey.plans.base import IndoorData, point_envelope
from storey.session import job_folder, read_elements
from storey.sources.feature_store import write_table, write_tables

TABLE_ORDER = [
    "indoor_polygon",
    "indoor_linestring",
    "transportation_linestring",
    "poi_point",
    "poi_polygon",
    "area_point",
    "area_heatpoint",
    "poi_stop_centroid",
    "poi_stop_rank",
]


def import_tables(data: IndoorData) -> dict[str, DataFrame]:
    """The nine tables of an import, with envelope columns on every feature table."""
    c = data.cleaned
    pois = data.pois
    return {
        "indoor_polygon": data.indoor_polygon,
        "indoor_linestring": data.indoor_linestring,
        "transportation_linestring": data.transportation_linestring,
        "poi_point": pois.filter(F.col("source") == "point").drop("source"),
        "poi_polygon": pois.filter(F.col("source") == "polygon").drop("source"),
        "area_point": point_envelope(data.area_points).withColumn("geometry", P.point_geometry(F.col("px"), F.col("py"))),
        "area_heatpoint": point_envelope(data.heat_points).withColumn("geometry", P.point_geometry(F.col("px"), F.col("py"))),
        "poi_stop_centroid": c.centroids,
        "poi_stop_rank": c.stop_ranks.select("osm_id", "uic_ref", F.col("rank").alias("rk")),
    }


def stored_pois(data: IndoorData, root: str) -> DataFrame:
    """Writes the POI and stop tables below ``root`` and returns the stored POIs with their ``source``."""
    tables = import_tables(data)
    written = write_tables({name: tables[name] for name in ("poi_point", "poi_polygon", "poi_stop_centroid", "poi_stop_rank")}, root)
    points, polygons = (written[f"poi_{kind}"].withColumn("source", F.lit(kind)) for kind in ("point", "polygon"))
    return points.unionByName(polygons)


def table_summary(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, distinct_ids)`` of written tables, read back."""
    rows = []
    for name in TABLE_ORDER:
        df = written[name]
        key = "uic_ref" if name == "poi_stop_centroid" else "osm_id"
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_ids")).first()
        rows.append((name, int(agg["row_count"]), int(agg["distinct_ids"])))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, distinct_ids bigint")


def run_import(spark: SparkSession, elements: DataFrame, out: str) -> DataFrame:
    """Validates the extract, writes the nine tables and the reject list under ``out``.

    Every table is written as a new version, so a rerun replaces the tables
    without appending.  Returns one summary row per table.
    """
    data = IndoorData(elements)
    write_table(reject_report(data.latest, data.features), out, "rejects")
    written = write_tables(import_tables(data), out)
    return table_summary(spark, written)


def import_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full import of the element table into a new job folder."""
    return run_import(spark, read_elements(spark, data_dir), job_folder(spark, "import"))


def write_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the nine tables, reads each back, and reports its row count."""
    data = IndoorData(read_elements(spark, data_dir))
    root = job_folder(spark, "features")
    written = write_tables(import_tables(data), root)
    rows = []
    for name in TABLE_ORDER:
        rows.append((name, written[name].count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def import_from_xml(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Import from XML extract files (see :mod:`storey.sources.osm_xml`)."""
    from storey.sources.osm_xml import read_osm_xml

    return run_import(spark, read_osm_xml(spark, path), os.path.join(out))
