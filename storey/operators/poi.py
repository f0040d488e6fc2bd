"""POI cleaning, transit stop groups and POI attributes.

Cleaning order for points: station reclassification, ATM naming, locker and
charger naming, name enrichment, then the main-stop flag.  Polygons first
become points where that is safe (valid polygons), then get the same steps
without ATM naming, and never carry a main-stop flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storey.functions import ids as I
from storey.functions import names as N
from storey.functions import projection as P
from storey.functions import taxonomy as X
from storey.operators.shapes import polygon_point_col

# Columns shared by the cleaned point and polygon tables.
POI_COLUMNS = [
    "osm_id", "mapping_key", "subclass", "name", "name_en", "name_de", "ref", "station", "funicular", "information",
    "uic_ref", "religion", "level", "indoor", "layer", "sport", "vending", "repeat_on", "operator", "network", "brand",
    "tags",
]


def reclassify_stations(df: DataFrame) -> DataFrame:
    """``station`` becomes ``subway`` (station=subway) or ``halt`` (funicular=yes)."""
    sub = F.col("subclass")
    return df.withColumn(
        "subclass",
        F.when((sub == "station") & (F.col("station") == "subway"), F.lit("subway"))
        .when((sub == "station") & (F.col("funicular") == "yes"), F.lit("halt"))
        .otherwise(sub),
    )


def name_atms(df: DataFrame) -> DataFrame:
    """Unnamed ATMs take the operator tag, else the network tag, as name."""
    t = F.col("tags")
    source = F.coalesce(t["operator"], t["network"])
    hit = (F.col("subclass") == "atm") & (F.col("name") == "") & source.isNotNull()
    return df.withColumn("name", F.when(hit, source).otherwise(F.col("name"))).withColumn(
        "tags", F.when(hit, N.set_tag(t, "name", source)).otherwise(t)
    )


def name_lockers_and_chargers(df: DataFrame) -> DataFrame:
    """Unnamed parcel lockers and chargers take brand (else operator) plus ref."""
    t = F.col("tags")
    source = F.coalesce(t["brand"], t["operator"])
    label = F.trim(F.concat(source, F.lit(" "), F.coalesce(t["ref"], F.lit(""))))
    hit = F.col("subclass").isin("parcel_locker", "charging_station") & (F.col("name") == "") & source.isNotNull()
    return df.withColumn("name", F.when(hit, label).otherwise(F.col("name"))).withColumn(
        "tags", F.when(hit, N.set_tag(t, "name", label)).otherwise(t)
    )


def enrich_name_tags(df: DataFrame) -> DataFrame:
    """Adds the derived name tags when none of them is present yet."""
    t = F.col("tags")
    return df.withColumn("tags", F.when(N.has_enriched_tags(t), t).otherwise(N.enriched_name_tags(t)))


def poi_polygons_to_points(polygons: DataFrame) -> DataFrame:
    """Valid polygons become their centroid (hull uses every vertex) or interior point.

    Adds ``rule`` and replaces ``geometry``; invalid polygons stay unchanged.
    """
    with_pt = polygons.withColumn("_pt", polygon_point_col(F.col("geometry")))
    moved = F.col("_pt.rule") != "unchanged"
    return with_pt.withColumn("rule", F.col("_pt.rule")).withColumn(
        "geometry",
        F.when(moved, P.point_geometry(F.col("_pt.px"), F.col("_pt.py"))).otherwise(F.col("geometry")),
    ).drop("_pt")


def _finish(df: DataFrame, source: str) -> DataFrame:
    xmin, ymin, xmax, ymax = P.envelope(F.col("geometry"))
    is_point = F.col("geometry.kind") == "point"
    return (
        df.withColumn("source", F.lit(source))
        .withColumn("x", F.when(is_point, F.col("geometry.parts")[0][0][0]["x"]))
        .withColumn("y", F.when(is_point, F.col("geometry.parts")[0][0][0]["y"]))
        .withColumn("xmin", xmin)
        .withColumn("ymin", ymin)
        .withColumn("xmax", xmax)
        .withColumn("ymax", ymax)
    )


def clean_names_and_tags(df: DataFrame, with_atms: bool) -> DataFrame:
    """Station reclassification, naming and name enrichment in three projections.

    Equivalent to applying :func:`reclassify_stations`, :func:`name_atms`
    (when ``with_atms``), :func:`name_lockers_and_chargers` and
    :func:`enrich_name_tags` in turn.  The new name is computed once as a
    scalar, so the tag map is rebuilt once instead of once per step.
    """
    df = reclassify_stations(df)
    t = F.col("tags")
    atm_source = F.coalesce(t["operator"], t["network"])
    atm_hit = (F.col("subclass") == "atm") & (F.col("name") == "") & atm_source.isNotNull()
    if not with_atms:
        atm_hit = F.lit(False)
    locker_source = F.coalesce(t["brand"], t["operator"])
    locker_label = F.trim(F.concat(locker_source, F.lit(" "), F.coalesce(t["ref"], F.lit(""))))
    locker_hit = (
        F.col("subclass").isin("parcel_locker", "charging_station") & (F.col("name") == "") & locker_source.isNotNull()
    )
    named = df.select(
        "*",
        F.when(atm_hit, atm_source).when(locker_hit, locker_label).alias("_new_name"),
    )
    renamed = F.col("_new_name").isNotNull()
    named = named.select(
        *[c for c in named.columns if c not in ("tags", "name", "_new_name")],
        F.when(renamed, F.col("_new_name")).otherwise(F.col("name")).alias("name"),
        F.when(renamed, N.set_tag(F.col("tags"), "name", F.col("_new_name"))).otherwise(F.col("tags")).alias("_base"),
        F.when(renamed, F.col("_new_name")).otherwise(F.col("tags")["name"]).alias("_name_tag"),
        N.has_enriched_tags(F.col("tags")).alias("_has_enriched"),
        F.col("tags")["name:en"].alias("_name_en_tag"),
        F.col("tags")["int_name"].alias("_int_name_tag"),
    )
    additions = N.name_tag_additions(F.col("_name_tag"), F.col("_name_en_tag"), F.col("_int_name_tag"), None)
    final_tags = F.when(F.col("_has_enriched"), F.col("_base")).otherwise(F.map_concat(F.col("_base"), additions))
    return named.withColumn("tags", final_tags).drop("_base", "_name_tag", "_has_enriched", "_name_en_tag", "_int_name_tag")


def clean_points_before_flag(points: DataFrame) -> DataFrame:
    """POI points cleaned up to (not including) the main-stop flag."""
    df = clean_names_and_tags(points.select(*POI_COLUMNS, "geometry"), with_atms=True)
    return _finish(df, "point")


def clean_polygons(polygons: DataFrame) -> DataFrame:
    """POI polygons turned into points where valid and cleaned; never a main stop."""
    df = poi_polygons_to_points(polygons.select(*POI_COLUMNS, "area", "geometry"))
    df = clean_names_and_tags(df, with_atms=False)
    return _finish(df, "polygon").withColumn("agg_stop", F.lit(None).cast("int"))


# ---------------------------------------------------------------------------
# transit stops


def transit_stops(cleaned_points: DataFrame) -> DataFrame:
    """Cleaned points whose subclass is a transit stop mode."""
    return cleaned_points.filter(X.is_stop(F.col("subclass"))).select("osm_id", "subclass", "uic_ref", "x", "y")


def stop_centroids(stops: DataFrame) -> DataFrame:
    """``(uic_ref, count, x, y)`` per station code with two or more stops.

    Coincident stops count as rows but weigh once in the centroid, which is
    given only from three stops up.  Aggregation is two-level (per distinct
    point, then per code), so a station with many stops is pre-aggregated
    before its final group.
    """
    per_point = stops.filter(F.col("uic_ref") != "").groupBy("uic_ref", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_point.groupBy("uic_ref").agg(
        F.sum("n").alias("count"), F.avg("x").alias("cx"), F.avg("y").alias("cy")
    )
    return grouped.filter(F.col("count") >= 2).select(
        "uic_ref",
        "count",
        F.when(F.col("count") >= 3, F.col("cx")).alias("x"),
        F.when(F.col("count") >= 3, F.col("cy")).alias("y"),
    )


def rank_stops(stops: DataFrame, centroids: DataFrame) -> DataFrame:
    """``(osm_id, uic_ref, rank)``: by mode, then distance to the centroid, then id."""
    c = centroids.select("uic_ref", F.col("x").alias("cx"), F.col("y").alias("cy"))
    joined = stops.join(c, "uic_ref")
    dist = F.sqrt((F.col("x") - F.col("cx")) ** 2 + (F.col("y") - F.col("cy")) ** 2)
    w = Window.partitionBy("uic_ref").orderBy(
        X.stop_mode_rank(F.col("subclass")).asc_nulls_last(), dist.asc_nulls_last(), F.col("osm_id")
    )
    return joined.select("osm_id", "uic_ref", F.row_number().over(w).alias("rank"))


def flag_main_stops(points: DataFrame, ranks: DataFrame) -> DataFrame:
    """``agg_stop`` 1 for first-ranked and ungrouped stops, NULL otherwise."""
    r = ranks.select("osm_id", F.col("rank").alias("_rk"))
    joined = points.join(r, "osm_id", "left")
    flag = F.when(X.is_stop(F.col("subclass")) & (F.col("_rk").isNull() | (F.col("_rk") == 1)), F.lit(1))
    return joined.withColumn("agg_stop", flag.cast("int")).drop("_rk")


class CleanedPois:
    """Cleaned POI tables plus the stop tables derived on the way."""

    def __init__(self, points: DataFrame, polygons: DataFrame, cleaned: bool = False):
        before = points if cleaned else clean_points_before_flag(points)
        self.before = before
        self.stops = transit_stops(before)
        self.centroids = stop_centroids(self.stops)
        self.stop_ranks = rank_stops(self.stops, self.centroids)
        self.points = flag_main_stops(before, self.stop_ranks)
        self.polygons = polygons if cleaned else clean_polygons(polygons)

    @classmethod
    def from_cleaned(cls, before_points: DataFrame, cleaned_polygons: DataFrame) -> "CleanedPois":
        """Stop groups and flags over already cleaned points and polygons."""
        return cls(before_points, cleaned_polygons, cleaned=True)

    def union(self) -> DataFrame:
        """Points and polygons in one frame with ``source`` and ``feature_key``."""
        cols = POI_COLUMNS + ["geometry", "source", "x", "y", "xmin", "ymin", "xmax", "ymax", "agg_stop"]
        both = self.points.select(*cols).unionByName(self.polygons.select(*cols))
        return both.withColumn("feature_key", I.feature_key(F.col("osm_id"), F.col("source") == "polygon"))


def clean_report(pois: DataFrame) -> DataFrame:
    """Compact view of cleaned POIs: subclass, name, sorted tag text, geometry kind, point and main-stop flag."""
    return pois.select(
        "source",
        "osm_id",
        "subclass",
        "name",
        N.tags_text(F.col("tags")).alias("tags_text"),
        F.col("geometry.kind").alias("geom_kind"),
        "x",
        "y",
        "agg_stop",
    )


def poi_attributes(pois: DataFrame) -> DataFrame:
    """Adds display attributes: class, priority, global id and refined fields.

    ``class`` uses the stored subclass; ``subclass_out`` is the refined one.
    """
    detail = {k: F.col(k) for k in ("information", "religion", "sport", "vending")}
    cls = X.poi_class(F.col("subclass"), F.col("mapping_key"))
    names = N.poi_names(F.col("name"), F.col("name_en"), F.col("name_de"), F.col("ref"))
    return pois.select(
        "*",
        cls.alias("class"),
        X.poi_priority(F.col("name"), cls).alias("priority"),
        I.global_id(F.col("osm_id")).alias("id"),
        X.refined_subclass(F.col("subclass"), detail).alias("subclass_out"),
        F.nullif(F.col("layer"), F.lit(0)).alias("layer_out"),
        F.when(F.col("indoor"), F.lit(1)).alias("indoor_out"),
        names["name"].alias("name_out"),
        names["name_en"].alias("name_en_out"),
        names["name_de"].alias("name_de_out"),
        names["ref"].alias("ref_out"),
    )
