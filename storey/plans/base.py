"""Shared building blocks of the jobs: feature tables, cleaned POIs, points and layer scopes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storey.functions import names as N
from storey.functions import taxonomy as X
from storey.model import INDOOR_ZOOM, LAYER_BUFFER
from storey.operators import layers as LY
from storey.operators import mapping as M
from storey.operators.elements import latest_elements
from storey.operators.poi import CleanedPois, clean_points_before_flag, clean_polygons, poi_attributes
from storey.operators.shapes import interior_point_col
from storey.operators.tiling import assign_tiles
from storey.session import ensure_checkpoint_dir

TILE_KEYS = ["z", "x", "y"]


class IndoorData:
    """Feature tables and derived tables of one element store.

    With ``persist=True`` the routed features, the cleaned POIs and the
    label and heat points are checkpointed to the shared checkpoint folder
    when first used: many tables and layers read them, so geometry is
    assembled and the Python geometry steps run once per job, and the plans
    of later steps start from a short lineage that survives executor loss.
    """

    def __init__(self, elements: DataFrame, persist: bool = True, only: DataFrame | None = None, latest: DataFrame | None = None):
        self.elements = elements
        self.persist = persist
        self.only = only
        if latest is not None:
            self.__dict__["latest"] = latest

    def _materialize(self, df: DataFrame) -> DataFrame:
        if not self.persist:
            return df
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_elements(self.elements)

    @cached_property
    def features(self) -> DataFrame:
        f = M.build_features(self.elements, self.latest, self.only)
        return self._materialize(f)

    @cached_property
    def indoor_polygon(self) -> DataFrame:
        return M.map_indoor_polygons(self.features)

    @cached_property
    def indoor_linestring(self) -> DataFrame:
        return M.map_walls(self.features)

    @cached_property
    def transportation_linestring(self) -> DataFrame:
        return M.map_steps(self.features)

    @cached_property
    def poi_point(self) -> DataFrame:
        return M.map_poi_points(self.features)

    @cached_property
    def poi_polygon(self) -> DataFrame:
        return M.map_poi_polygons(self.features)

    @cached_property
    def cleaned(self) -> CleanedPois:
        """Cleaned points (before the stop flag) and polygons, materialized once; stop tables on top."""
        before = self._materialize(clean_points_before_flag(self.poi_point))
        polygons = self._materialize(clean_polygons(self.poi_polygon))
        return CleanedPois.from_cleaned(before, polygons)

    @cached_property
    def pois(self) -> DataFrame:
        """Cleaned points and polygons with ``source`` and ``feature_key``."""
        return self._materialize(self.cleaned.union())

    @cached_property
    def area_points(self) -> DataFrame:
        """Label points of named or numbered non-POI indoor polygons (tags enriched)."""
        p = self.indoor_polygon.filter(
            ((F.col("name") != "") | (F.col("ref") != "")) & (X.is_poi(F.col("tags")) == F.lit(False))
        )
        p = p.withColumn("_pt", interior_point_col(F.col("geometry")))
        out = p.select(
            "osm_id",
            F.col("_pt.px").alias("px"),
            F.col("_pt.py").alias("py"),
            "name",
            "name_en",
            "name_de",
            "ref",
            "level",
            "repeat_on",
            N.enriched_name_tags(F.col("tags")).alias("tags"),
        )
        return self._materialize(out)

    @cached_property
    def heat_points(self) -> DataFrame:
        p = self.indoor_polygon.filter(F.col("class") != "level")
        p = p.withColumn("_pt", interior_point_col(F.col("geometry")))
        out = p.select("osm_id", F.col("_pt.px").alias("px"), F.col("_pt.py").alias("py"))
        return self._materialize(out)


def point_envelope(df: DataFrame, x: str = "px", y: str = "py") -> DataFrame:
    """Adds an envelope of zero size around a point column pair."""
    return df.withColumn("xmin", F.col(x)).withColumn("xmax", F.col(x)).withColumn("ymin", F.col(y)).withColumn("ymax", F.col(y))


# ---------------------------------------------------------------------------
# layers over all zoom-17 tiles


def tiled_layer_area(data: IndoorData) -> DataFrame:
    """Area layer over all zoom-17 tiles."""
    b = LAYER_BUFFER["area"]
    polys = assign_tiles(data.indoor_polygon, INDOOR_ZOOM, INDOOR_ZOOM, b)
    walls = assign_tiles(data.indoor_linestring, INDOOR_ZOOM, INDOOR_ZOOM, b)
    return LY.layer_area(polys, walls, TILE_KEYS)


def tiled_layer_transportation(data: IndoorData) -> DataFrame:
    """Transportation layer over all zoom-17 tiles."""
    steps = assign_tiles(data.transportation_linestring, INDOOR_ZOOM, INDOOR_ZOOM, LAYER_BUFFER["transportation"])
    return LY.layer_transportation(steps, TILE_KEYS)


def tiled_layer_area_name(data: IndoorData) -> DataFrame:
    """Area-name layer over all zoom-17 tiles."""
    labels = assign_tiles(point_envelope(data.area_points), INDOOR_ZOOM, INDOOR_ZOOM, LAYER_BUFFER["area_name"])
    return LY.layer_area_name(labels, TILE_KEYS)


def tiled_layer_heat(data: IndoorData, minzoom: int = 0, maxzoom: int = INDOOR_ZOOM - 1) -> DataFrame:
    """Heat layer over the zooms below the indoor zoom."""
    pts = assign_tiles(point_envelope(data.heat_points), minzoom, maxzoom, LAYER_BUFFER["heat"])
    return LY.layer_heat(pts, TILE_KEYS)


def ranked_pois(data: IndoorData) -> DataFrame:
    """POIs with attributes, placed in every zoom-17 tile (64-pixel buffer) and ranked per cell."""
    tiled = assign_tiles(poi_attributes(data.pois), INDOOR_ZOOM, INDOOR_ZOOM, LAYER_BUFFER["poi"])
    return LY.rank_pois(tiled, TILE_KEYS, F.col("z"))


def tiled_layer_poi(data: IndoorData) -> DataFrame:
    """POI layer over all zoom-17 tiles."""
    return LY.layer_poi(ranked_pois(data), TILE_KEYS)


def tiled_dissolve(data: IndoorData) -> DataFrame:
    """Merged open areas over all zoom-17 tiles."""
    polys = assign_tiles(data.indoor_polygon, INDOOR_ZOOM, INDOOR_ZOOM, LAYER_BUFFER["area"])
    return LY.dissolve_open_areas(polys, TILE_KEYS)
