"""POI jobs: cleaning, classification, names, ids, transit stops and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storey.functions import ids as I
from storey.functions import projection as P
from storey.functions import taxonomy as X
from storey.model import LANGUAGE_FIELDS
from storey.operators import poi as PO
from storey.plans.base import IndoorData
from storey.plans.imports import stored_pois
from storey.session import job_folder, read_elements, read_table


# DuckDB statement of the public-id decoding over the lookup table.
RESOLVE_GLOBAL_IDS_SQL = r"""
WITH parts AS (
  SELECT request_id, global_id,
         split_part(global_id, ':', 1) AS prefix,
         CASE WHEN contains(global_id, ':') THEN trim(split_part(global_id, ':', 2)) ELSE '' END AS num
  FROM poi_lookups
), parsed AS (
  SELECT request_id, global_id, prefix,
         CASE WHEN regexp_full_match(num, '[+-]?[0-9]+') THEN try_cast(num AS BIGINT) END AS n
  FROM parts
)
SELECT request_id,
       CASE WHEN global_id IS NULL THEN NULL
            WHEN prefix = 'relation' THEN try_cast(-(n::HUGEINT) - 100000000000000000 AS BIGINT)
            WHEN prefix = 'way' THEN try_cast(-(n::HUGEINT) AS BIGINT)
            ELSE n END AS osm_id
FROM parsed
"""


def _data(spark: SparkSession, data_dir: str) -> IndoorData:
    return IndoorData(read_elements(spark, data_dir))


def _raw_pois(data: IndoorData) -> DataFrame:
    """Mapped (not yet cleaned) points and polygons with ``source``."""
    cols = PO.POI_COLUMNS
    return data.poi_point.select(*cols, F.lit("point").alias("source")).unionByName(
        data.poi_polygon.select(*cols, F.lit("polygon").alias("source"))
    )


def clean_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned POIs: points from valid polygons, stations, names, name tags, main stops.

    Stores the two POI tables and the stop tables in a new job folder.
    """
    return PO.clean_report(stored_pois(_data(spark, data_dir), job_folder(spark, "pois")))


def reclassify_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subclass after turning generic stations into subway stations or halts."""
    return PO.reclassify_stations(_raw_pois(_data(spark, data_dir))).select("source", "osm_id", "subclass")


def name_atms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of unnamed cash machines taken from their operator or network (points only)."""
    pts = PO.reclassify_stations(_data(spark, data_dir).poi_point)
    return PO.name_atms(pts).select("osm_id", "name", F.col("tags")["name"].alias("name_tag"))


def name_lockers_and_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of unnamed parcel lockers and chargers from brand or operator plus ref."""
    both = _raw_pois(_data(spark, data_dir))
    return PO.name_lockers_and_chargers(both).select("source", "osm_id", "name", F.col("tags")["name"].alias("name_tag"))


def enrich_name_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Latin, non-Latin and international name tags after enrichment."""
    both = PO.enrich_name_tags(_raw_pois(_data(spark, data_dir)))
    t = F.col("tags")
    return both.select(
        "source", "osm_id", t["name:latin"].alias("name_latin"), t["name:nonlatin"].alias("name_nonlatin"),
        t["name_int"].alias("name_int"),
    )


def poi_polygons_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and point chosen for each POI polygon: centroid, interior point or unchanged."""
    polys = PO.poi_polygons_to_points(_data(spark, data_dir).poi_polygon)
    is_pt = F.col("geometry.kind") == "point"
    return polys.select(
        "osm_id",
        "rule",
        F.when(is_pt, F.col("geometry.parts")[0][0][0]["x"]).alias("px"),
        F.when(is_pt, F.col("geometry.parts")[0][0][0]["y"]).alias("py"),
    )


def classify_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display class of every cleaned POI by the first matching taxonomy rule."""
    pois = _data(spark, data_dir).pois
    return pois.select("source", "osm_id", X.poi_class(F.col("subclass"), F.col("mapping_key")).alias("class"))


def prioritize_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label priority of every cleaned POI: important classes first, unnamed last."""
    pois = _data(spark, data_dir).pois
    cls = X.poi_class(F.col("subclass"), F.col("mapping_key"))
    return pois.select("source", "osm_id", X.poi_priority(F.col("name"), cls).alias("priority"))


def refine_poi_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail subclass, normalized layer and indoor flag of every cleaned POI."""
    a = PO.poi_attributes(_data(spark, data_dir).pois)
    return a.select(
        "source", "osm_id", F.col("subclass_out").alias("subclass"), F.col("layer_out").alias("layer"),
        F.col("indoor_out").alias("indoor"),
    )


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI names with English and German fallbacks and the ref, as the POI layer shows them."""
    a = PO.poi_attributes(_data(spark, data_dir).pois)
    return a.select(
        "source", "osm_id", F.col("name_out").alias("name"), F.col("name_en_out").alias("name_en"),
        F.col("name_de_out").alias("name_de"), F.col("ref_out").alias("ref"),
    )


def add_global_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public id (type:number) of every mapped POI."""
    raw = _raw_pois(_data(spark, data_dir))
    return raw.select("source", "osm_id", I.global_id(F.col("osm_id")).alias("id"))


def add_feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile feature key of every mapped POI, distinct between points and polygons."""
    raw = _raw_pois(_data(spark, data_dir))
    return raw.select(
        "source", "osm_id", I.feature_key(F.col("osm_id"), F.col("source") == "polygon").alias("feature_key")
    )


def resolve_global_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed internal id of every lookup request's public id (NULL when it does not parse)."""
    lookups = read_table(spark, data_dir, "poi_lookups")
    return lookups.select("request_id", I.resolve_global_id(F.col("global_id")).alias("osm_id"))


def stop_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop count and centroid per station code."""
    return _data(spark, data_dir).cleaned.centroids


def rank_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each station's stops by mode, then distance to the centroid."""
    return _data(spark, data_dir).cleaned.stop_ranks


def flag_main_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-stop flag of every cleaned POI point."""
    return _data(spark, data_dir).cleaned.points.select("osm_id", "agg_stop")


def station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station code: stop count, centre, main stop and the modes serving it."""
    c = _data(spark, data_dir).cleaned
    main = c.stop_ranks.filter(F.col("rank") == 1).select("uic_ref", F.col("osm_id").alias("main_osm_id"))
    modes = c.stops.filter(F.col("uic_ref") != "").groupBy("uic_ref").agg(
        F.array_join(F.array_sort(F.collect_set("subclass")), ",").alias("modes")
    )
    return (
        c.centroids.join(main, "uic_ref", "left")
        .join(modes, "uic_ref", "left")
        .select("uic_ref", F.col("count").alias("stop_count"), "x", "y", "main_osm_id", "modes")
    )


# ---------------------------------------------------------------------------
# lookups and GeoJSON


def geojson_features(pois: DataFrame) -> DataFrame:
    """``(osm_id, source, id, feature)``: each cleaned POI as a GeoJSON Feature text in degrees."""
    a = PO.poi_attributes(pois)

    def coord(p):
        return F.array(F.round(P.x_to_lon(p.getField("x")), 9), F.round(P.y_to_lat(p.getField("y")), 9))

    kind = F.col("geometry.kind")
    point_coords = coord(F.col("geometry.parts")[0][0][0])
    rings = F.transform(F.col("geometry.parts"), lambda part: F.transform(part, lambda r: F.transform(r, coord)))
    geometry_json = (
        F.when(kind == "point", F.concat(F.lit('{"type":"Point","coordinates":'), F.to_json(point_coords), F.lit("}")))
        .when(
            F.size(F.col("geometry.parts")) == 1,
            F.concat(F.lit('{"type":"Polygon","coordinates":'), F.to_json(rings[0]), F.lit("}")),
        )
        .otherwise(F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), F.to_json(rings), F.lit("}")))
    )
    props = F.struct(
        F.col("id").alias("id"),
        F.col("name_out").alias("name"),
        F.col("name_en_out").alias("name_en"),
        F.col("name_de_out").alias("name_de"),
        F.col("tags").alias("tags"),
        F.col("class").alias("class"),
        F.col("subclass_out").alias("subclass"),
        F.col("layer_out").alias("layer"),
        F.col("indoor_out").alias("indoor"),
        F.col("level").alias("level"),
    )
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        geometry_json,
        F.lit(',"properties":'),
        F.to_json(props, {"ignoreNullFields": "false"}),
        F.lit("}"),
    )
    return a.select("osm_id", "source", "id", feature.alias("feature"))


def write_geojson(features: DataFrame, out: str) -> None:
    """Writes the Feature texts as text files, one Feature per line."""
    features.select(F.col("feature").alias("value")).write.mode("overwrite").text(out)


def export_poi_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned POI as a GeoJSON Feature (one per public id), also written as text lines to a new job folder."""
    feats = geojson_features(_data(spark, data_dir).pois).select("id", "feature")
    out = job_folder(spark, "geojson")
    write_geojson(feats, out)
    return spark.read.text(out).select(F.get_json_object("value", "$.properties.id").alias("id"), F.col("value").alias("feature"))


def _lookup_matches(spark: SparkSession, data_dir: str):
    data = _data(spark, data_dir)
    lookups = read_table(spark, data_dir, "poi_lookups").select(
        "request_id", "global_id", I.resolve_global_id(F.col("global_id")).alias("osm_id")
    )
    # One candidate per osm_id: the polygon when both exist.
    pick = data.pois.withColumn("_pref", F.when(F.col("source") == "polygon", 0).otherwise(1))
    best = pick.groupBy("osm_id").agg(F.min("_pref").alias("_pref"))
    chosen = pick.join(best, ["osm_id", "_pref"]).drop("_pref")
    return lookups, chosen


def lookup_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI details per lookup request, preferring the polygon when both match."""
    lookups, chosen = _lookup_matches(spark, data_dir)
    a = PO.poi_attributes(chosen)
    return lookups.filter(F.col("osm_id").isNotNull()).join(a, "osm_id").select(
        "request_id", "osm_id", "source", F.col("name_out").alias("name"), "class",
        F.col("subclass_out").alias("subclass"), "level",
    )


def poi_lookup_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """A GeoJSON Feature (or NULL) for every lookup request."""
    lookups, chosen = _lookup_matches(spark, data_dir)
    feats = geojson_features(chosen).select("osm_id", "feature")
    return lookups.join(feats, "osm_id", "left").select(
        "request_id", "global_id", F.col("feature").isNotNull().alias("found"), "feature"
    )


def project_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language name fields present in the enriched tags of POIs and area labels."""
    data = _data(spark, data_dir)
    pois = data.pois.select("source", "osm_id", "tags")
    areas = data.area_points.select(F.lit("area").alias("source"), "osm_id", "tags")
    both = pois.unionByName(areas)
    fields = F.array(*[F.lit(f) for f in LANGUAGE_FIELDS])
    kept = both.select("source", "osm_id", F.map_filter("tags", lambda k, v: F.array_contains(fields, k)).alias("t"))
    return kept.select("source", "osm_id", F.explode("t").alias("field", "value"))
