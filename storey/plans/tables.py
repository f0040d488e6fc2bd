"""Jobs over the element store: validation, routing into feature tables, geometry.

Each function takes a Spark session and the folder holding the input tables
(``osm_elements.parquet`` and friends) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storey.functions import levels as L
from storey.functions import projection as P
from storey.functions import taxonomy as X
from storey.operators import mapping as M
from storey.operators.elements import assemble_multipolygons as _assemble_multipolygons
from storey.operators.elements import assemble_ways as _assemble_ways
from storey.operators.elements import latest_elements
from storey.plans.base import IndoorData
from storey.session import job_folder, read_elements
from storey.sources.feature_store import write_table


# DuckDB statements that state the results of some jobs over the same input tables.
DATASET_BBOX_SQL = """
SELECT min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north,
       count(DISTINCT CASE WHEN type = 'node' THEN id END) AS node_count
FROM osm_elements
WHERE lon IS NOT NULL AND lat IS NOT NULL
"""

FILTER_VALID_LEVEL_SQL = r"""
SELECT type, id, version, tags['level'] AS level
FROM osm_elements
WHERE regexp_full_match(tags['level'], '-?[0-9]+\.?[0-9]*([;-]-?[0-9]+\.?[0-9]*)*')
"""

EXPLODE_LEVELS_SQL = r"""
WITH latest AS (
  SELECT type, id, tags['level'] AS lv, coalesce(tags['repeat_on'], '') AS ro
  FROM (SELECT *, row_number() OVER (PARTITION BY type, id ORDER BY version DESC) AS rn FROM osm_elements)
  WHERE rn = 1 AND tags['level'] IS NOT NULL
), toks AS (
  SELECT type, id, unnest(list_concat(string_split(lv, ';'), string_split(ro, ';'))) AS tok FROM latest
), ranges AS (
  SELECT type, id,
         try_cast(regexp_extract(tok, '^(-?[0-9]+)-(-?[0-9]+)$', 1) AS BIGINT) AS a,
         try_cast(regexp_extract(tok, '^(-?[0-9]+)-(-?[0-9]+)$', 2) AS BIGINT) AS b
  FROM toks WHERE regexp_full_match(tok, '(-?[0-9]+)-(-?[0-9]+)')
)
SELECT type, id, CAST(v AS DECIMAL(18,1)) AS level
FROM ranges, generate_series(a, b) AS g(v)
WHERE a IS NOT NULL AND b IS NOT NULL AND a <= b AND b::HUGEINT - a < 1000
UNION ALL
SELECT type, id, try_cast(tok AS DECIMAL(18,1)) AS level
FROM toks
WHERE regexp_full_match(tok, '-?[0-9]+\.?[0-9]?') AND try_cast(tok AS DECIMAL(18,1)) IS NOT NULL
"""


def _data(spark: SparkSession, data_dir: str) -> IndoorData:
    return IndoorData(read_elements(spark, data_dir))


def filter_valid_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements whose level tag passes the import gate shared by all feature tables."""
    return M.filter_valid_level(read_elements(spark, data_dir))


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing of every element into the tables that accept it, with the matched tag pair."""
    return M.map_features(_data(spark, data_dir).features)


def map_indoor_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms, corridors, areas, floor outlines, columns and platforms."""
    return _data(spark, data_dir).indoor_polygon.drop("geometry", "area")


def map_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walls (indoor=wall) as lines, with floors and envelope."""
    return _data(spark, data_dir).indoor_linestring.drop("geometry")


def map_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stairs and escalators (highway=steps) as lines, with conveying, floors and envelope."""
    return _data(spark, data_dir).transportation_linestring.drop("geometry")


def map_poi_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI nodes with their typed columns and Web Mercator position."""
    return _data(spark, data_dir).poi_point.drop("geometry", "tags")


def map_poi_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI closed ways and multipolygons with typed columns, planar area and envelope."""
    return _data(spark, data_dir).poi_polygon.drop("geometry", "tags")


def prune_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every element's tag map reduced to the keys the service reads."""
    return M.pruned_tags(read_elements(spark, data_dir))


def explode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element and floor occurrence of its level and repeat_on tags."""
    latest = latest_elements(read_elements(spark, data_dir)).filter(F.map_contains_key("tags", "level"))
    df = latest.select(
        "type", "id", F.col("tags")["level"].alias("lv"), F.coalesce(F.col("tags")["repeat_on"], F.lit("")).alias("ro")
    )
    return df.select("type", "id", F.explode(L.expand_floors("lv", "ro")).alias("level"))


def assemble_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and ring geometry of every tagged way whose nodes all exist."""
    latest = latest_elements(read_elements(spark, data_dir))
    ways = _assemble_ways(latest, lambda w: w.filter(F.size("tags") > 0))
    return ways.select("id", "closed", "geometry")


def assemble_multipolygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multipolygon relations with stitched rings, nested holes and planar area."""
    return _assemble_multipolygons(latest_elements(read_elements(spark, data_dir)))


def reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node coordinates in Web Mercator, and back to degrees (rounded to 9 decimals)."""
    nodes = (
        read_elements(spark, data_dir)
        .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct("lon", "lat"), F.struct("version", "ts")).alias("p"))
    )
    x = P.lon_to_x(F.col("p.lon"))
    y = P.lat_to_y(F.col("p.lat"))
    return nodes.select(
        "id",
        x.alias("x"),
        y.alias("y"),
        F.round(P.x_to_lon(x), 9).alias("lon2"),
        F.round(P.y_to_lat(y), 9).alias("lat2"),
    )


def dataset_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude/latitude extent of the data and the number of distinct nodes with coordinates."""
    el = read_elements(spark, data_dir).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return el.agg(
        F.min("lon").alias("west"),
        F.min("lat").alias("south"),
        F.max("lon").alias("east"),
        F.max("lat").alias("north"),
        F.count_distinct(F.when(F.col("type") == "node", F.col("id"))).alias("node_count"),
    )


def flag_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each indoor polygon's tags make it a point of interest."""
    return _data(spark, data_dir).indoor_polygon.select("osm_id", X.is_poi(F.col("tags")).alias("is_poi"))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements with an accepted tag pair that enter no feature table, with the first reason.

    Stored as the table ``quarantine`` in a new job folder.
    """
    from storey.operators.validation import reject_report as _reject

    data = _data(spark, data_dir)
    return spark.read.parquet(write_table(_reject(data.latest, data.features), job_folder(spark, "rejects"), "quarantine"))
