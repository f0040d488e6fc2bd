"""Routing of tagged elements into the five feature tables.

Each table accepts elements carrying one of its (key, value) pairs, tried in
the table's key order, with a well-formed ``level`` tag.  Polygon tables take
closed ways of at least four refs (unless ``area=no``) and multipolygon
relations; line tables take ways unless closed and tagged ``area=yes``; the
point table takes nodes.  Matching is a chain of native ``CASE`` expressions
over the tag map, so it runs in whole-stage code generation; geometry is
assembled only for elements that some table accepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storey.functions import ids as I
from storey.functions import projection as P
from storey.functions.levels import valid_level
from storey.functions.vocabulary import (
    INDOOR_LINE_VALUES,
    INDOOR_POLYGON_VALUES,
    POI_KEY_ORDER,
    POI_VALUES,
    STEPS_VALUES,
    kept_tag_keys,
)
from storey.operators.elements import assemble_multipolygons, assemble_ways, latest_elements

TABLES = ["indoor_polygon", "indoor_linestring", "transportation_linestring", "poi_point", "poi_polygon"]


def _match_key(tags: Column, keys: list[str], values: dict[str, list[str]]) -> Column:
    """The first key in ``keys`` whose tag value is accepted, else NULL."""
    expr = None
    for k in keys:
        cond = tags.getItem(k).isin(list(dict.fromkeys(values[k])))
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr


def table_matches(tags: Column) -> dict[str, Column]:
    """Matched mapping key per table family (NULL when nothing matches)."""
    return {
        "indoor_polygon": _match_key(tags, list(INDOOR_POLYGON_VALUES), INDOOR_POLYGON_VALUES),
        "indoor_linestring": _match_key(tags, list(INDOOR_LINE_VALUES), INDOOR_LINE_VALUES),
        "transportation_linestring": _match_key(tags, list(STEPS_VALUES), STEPS_VALUES),
        "poi": _match_key(tags, POI_KEY_ORDER, POI_VALUES),
    }


def prune_tags(tags: Column) -> Column:
    """Tag map restricted to the keys the service reads, plus every ``name:*`` key."""
    kept = F.array(*[F.lit(k) for k in kept_tag_keys()])
    return F.map_filter(tags, lambda k, v: F.array_contains(kept, k) | k.startswith("name:"))


def tag_string(tags: Column, key: str) -> Column:
    """Tag value, or '' when absent."""
    return F.coalesce(tags.getItem(key), F.lit(""))


def tag_bool(tags: Column, key: str) -> Column:
    """False for an absent tag and for '', 'no', 'false' and '0'; true otherwise."""
    v = tags.getItem(key)
    return ~(v.isNull() | v.isin("", "no", "false", "0"))


def tag_int(tags: Column, key: str) -> Column:
    """Tag value as an integer when it is an optional '-' and ASCII digits; NULL otherwise."""
    v = tags.getItem(key)
    return F.when(v.rlike(r"^-?[0-9]+\z"), v.try_cast("int"))


def _with_matches(latest: DataFrame) -> DataFrame:
    m = table_matches(F.col("tags"))
    return latest.select(
        "*",
        m["indoor_polygon"].alias("_m_ip"),
        m["indoor_linestring"].alias("_m_il"),
        m["transportation_linestring"].alias("_m_tl"),
        m["poi"].alias("_m_poi"),
    )


def _any_match() -> Column:
    return F.col("_m_ip").isNotNull() | F.col("_m_il").isNotNull() | F.col("_m_tl").isNotNull() | F.col("_m_poi").isNotNull()


def candidates(latest: DataFrame) -> DataFrame:
    """Deduplicated elements with an accepted pair and a valid level, with their matches."""
    return _with_matches(latest.filter(F.size("tags") > 0)).filter(_any_match() & valid_level(F.col("tags")["level"]))


def build_features(elements: DataFrame, latest: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
    """All feature rows of all five tables.

    Columns: ``table_name, type, id, osm_id, mapping_key, mapping_value, tags
    (raw), geometry, area``.  ``area`` is the planar area of polygons.
    ``only`` (``type, id``) restricts the elements routed, for incremental
    refreshes; geometry still reads the whole store.
    """
    latest = latest if latest is not None else latest_elements(elements)
    cand = candidates(latest)
    if only is not None:
        cand = cand.join(only.select("type", "id"), ["type", "id"], "left_semi")
    cand_ids = cand.select("type", "id", "_m_ip", "_m_il", "_m_tl", "_m_poi")

    nodes = cand.filter(F.col("type") == "node").filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "type",
        "id",
        "tags",
        "_m_ip",
        "_m_il",
        "_m_tl",
        "_m_poi",
        P.point_geometry(P.lon_to_x(F.col("lon")), P.lat_to_y(F.col("lat"))).alias("geometry"),
        F.lit(None).cast("double").alias("area"),
        F.lit(False).alias("closed"),
    )

    way_ids = cand.filter(F.col("type") == "way").select("id")
    ways = assemble_ways(latest, lambda w: w.join(way_ids, "id", "left_semi"))
    ways = ways.join(cand_ids.filter(F.col("type") == "way").drop("type"), "id").select(
        F.lit("way").alias("type"),
        "id",
        "tags",
        "_m_ip",
        "_m_il",
        "_m_tl",
        "_m_poi",
        "geometry",
        P.polygon_area("geometry").alias("area"),
        "closed",
    )

    rel_ids = cand.filter(F.col("type") == "relation").select("id")
    rels = assemble_multipolygons(latest, lambda r: r.join(rel_ids, "id", "left_semi"))
    rel_meta = cand.filter(F.col("type") == "relation").select(
        "id", "tags", "_m_ip", "_m_il", "_m_tl", "_m_poi"
    )
    rels = rels.join(rel_meta, "id").select(
        F.lit("relation").alias("type"),
        "id",
        "tags",
        "_m_ip",
        "_m_il",
        "_m_tl",
        "_m_poi",
        "geometry",
        "area",
        F.lit(True).alias("closed"),
    )

    shaped = nodes.unionByName(ways).unionByName(rels)
    kind = F.col("geometry.kind")
    area_yes = F.coalesce(F.col("tags")["area"] == "yes", F.lit(False))
    line_ok = (F.col("type") == "way") & ~(F.col("closed") & area_yes)
    routes = [
        ("indoor_polygon", F.col("_m_ip"), kind == "polygon"),
        ("indoor_linestring", F.col("_m_il"), line_ok),
        ("transportation_linestring", F.col("_m_tl"), line_ok),
        ("poi_point", F.col("_m_poi"), F.col("type") == "node"),
        ("poi_polygon", F.col("_m_poi"), kind == "polygon"),
    ]
    entries = F.array(
        *[
            F.when(key.isNotNull() & ok, F.struct(F.lit(name).alias("table_name"), key.alias("mapping_key")))
            for name, key, ok in routes
        ]
    )
    exploded = shaped.select(
        "type", "id", "tags", "geometry", "area", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")
    )
    return exploded.select(
        F.col("e.table_name").alias("table_name"),
        "type",
        "id",
        I.signed_id(F.col("type"), F.col("id")).alias("osm_id"),
        F.col("e.mapping_key").alias("mapping_key"),
        F.col("tags")[F.col("e.mapping_key")].alias("mapping_value"),
        "tags",
        "geometry",
        "area",
    )


def map_features(features: DataFrame) -> DataFrame:
    """Routing result: one row per table and signed id with the matched tag pair."""
    return features.select("table_name", "osm_id", "mapping_key", "mapping_value")


def _envelope_cols() -> list[Column]:
    xmin, ymin, xmax, ymax = P.envelope(F.col("geometry"))
    return [xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax")]


def map_indoor_polygons(features: DataFrame) -> DataFrame:
    """The indoor_polygon table: class from the matched value, tag columns, pruned tags, envelope."""
    t = F.col("tags")
    return features.filter(F.col("table_name") == "indoor_polygon").select(
        "osm_id",
        F.col("mapping_value").alias("class"),
        tag_string(t, "room").alias("subclass"),
        tag_string(t, "level").alias("level"),
        tag_string(t, "repeat_on").alias("repeat_on"),
        tag_string(t, "ref").alias("ref"),
        tag_string(t, "name").alias("name"),
        tag_string(t, "name:en").alias("name_en"),
        tag_string(t, "name:de").alias("name_de"),
        tag_string(t, "access").alias("access"),
        prune_tags(t).alias("tags"),
        "geometry",
        "area",
        *_envelope_cols(),
    )


def map_walls(features: DataFrame) -> DataFrame:
    """The indoor_linestring table of walls."""
    t = F.col("tags")
    return features.filter(F.col("table_name") == "indoor_linestring").select(
        "osm_id",
        F.lit("wall").alias("class"),
        tag_string(t, "level").alias("level"),
        tag_string(t, "repeat_on").alias("repeat_on"),
        "geometry",
        *_envelope_cols(),
    )


def map_steps(features: DataFrame) -> DataFrame:
    """The transportation_linestring table of steps."""
    t = F.col("tags")
    return features.filter(F.col("table_name") == "transportation_linestring").select(
        "osm_id",
        F.col("mapping_value").alias("class"),
        tag_string(t, "conveying").alias("conveying"),
        tag_string(t, "level").alias("level"),
        tag_string(t, "repeat_on").alias("repeat_on"),
        "geometry",
        *_envelope_cols(),
    )


POI_STRING_COLUMNS = [
    ("name", "name"),
    ("name_en", "name:en"),
    ("name_de", "name:de"),
    ("ref", "ref"),
    ("station", "station"),
    ("funicular", "funicular"),
    ("information", "information"),
    ("uic_ref", "uic_ref"),
    ("religion", "religion"),
    ("level", "level"),
]
POI_TRAILING_STRINGS = [("sport", "sport"), ("vending", "vending"), ("repeat_on", "repeat_on"), ("operator", "operator"), ("network", "network"), ("brand", "brand")]


def _poi_columns() -> list[Column]:
    t = F.col("tags")
    cols = [
        "osm_id",
        F.col("mapping_key"),
        F.col("mapping_value").alias("subclass"),
    ]
    cols += [tag_string(t, key).alias(name) for name, key in POI_STRING_COLUMNS]
    cols += [tag_bool(t, "indoor").alias("indoor"), tag_int(t, "layer").alias("layer")]
    cols += [tag_string(t, key).alias(name) for name, key in POI_TRAILING_STRINGS]
    cols += [prune_tags(t).alias("tags")]
    return cols


def map_poi_points(features: DataFrame) -> DataFrame:
    """The poi_point table with its typed columns and position."""
    return features.filter(F.col("table_name") == "poi_point").select(
        *_poi_columns(),
        "geometry",
        F.col("geometry.parts")[0][0][0]["x"].alias("x"),
        F.col("geometry.parts")[0][0][0]["y"].alias("y"),
    )


def map_poi_polygons(features: DataFrame) -> DataFrame:
    """The poi_polygon table with its typed columns, area and envelope."""
    return features.filter(F.col("table_name") == "poi_polygon").select(
        *_poi_columns(),
        "area",
        "geometry",
        *_envelope_cols(),
    )


def feature_tables(elements: DataFrame) -> dict[str, DataFrame]:
    """The five mapped tables from raw elements (features computed once per call)."""
    features = build_features(elements)
    return {
        "indoor_polygon": map_indoor_polygons(features),
        "indoor_linestring": map_walls(features),
        "transportation_linestring": map_steps(features),
        "poi_point": map_poi_points(features),
        "poi_polygon": map_poi_polygons(features),
    }


def filter_valid_level(elements: DataFrame) -> DataFrame:
    """Elements whose ``level`` tag passes the import gate (duplicates kept)."""
    lvl = F.col("tags")["level"]
    return elements.filter(valid_level(lvl)).select("type", "id", "version", lvl.alias("level"))


def pruned_tags(elements: DataFrame) -> DataFrame:
    """``(type, id, tags)`` with tags pruned, for every latest element with tags."""
    latest = latest_elements(elements)
    return latest.filter(F.size("tags") > 0).select("type", "id", prune_tags(F.col("tags")).alias("tags"))
