"""The five map layers, per tile or per viewport.

Every layer takes feature rows already placed in a *scope* (a tile ``z, x, y``
or a viewport) and a ``zoom`` column.  Scope columns are part of every group
and window key, because merged areas and POI ranks only involve features of
the same tile or viewport.

Open areas are merged with an exact union area computed per small grid cell:
members are split over the cells of a fine grid their envelope touches, each
cell's union is measured in a bounded Arrow task, and the pieces are summed.
A tile crowded with thousands of corridors therefore spreads over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storey.functions import levels as L
from storey.functions import projection as P
from storey.functions import taxonomy as X
from storey.functions.outlines import outline
from storey.functions.planar import polygon_area, split_rings, union_area
from storey.functions.vocabulary import OPEN_CLASSES
from storey.model import GEOMETRY, HALF_WORLD
from storey.operators.groups import spread
from storey.operators.shapes import flat_geometry
from storey.operators.tiling import tile_ranges

H = HALF_WORLD
FLOOR = L.FLOOR_TYPE

# Zoom of the grid whose cells split the union of open areas.
DISSOLVE_GRID_ZOOM = 18


def explode_floors(df: DataFrame, level: str = "level", repeat_on: str = "repeat_on", out: str = "floor") -> DataFrame:
    """One row per floor occurrence of ``level`` then ``repeat_on`` (repeats kept)."""
    return df.withColumn(out, F.explode(L.expand_floors(level, repeat_on)))


# ---------------------------------------------------------------------------
# dissolve


@F.pandas_udf(T.DoubleType())
def _cell_union_udf(members: pd.Series, x0: pd.Series, y0: pd.Series, x1: pd.Series, y1: pd.Series) -> pd.Series:
    """Union area of each cell's members inside the cell."""
    areas = []
    for ms, *box in zip(members, x0, y0, x1, y1):
        polys = [split_rings(m["xs"], m["ys"], m["rs"], m["pr"]) for m in ms if m["xs"] is not None and len(m["xs"])]
        areas.append(float(union_area(polys, tuple(box))))
    return pd.Series(areas, dtype=float)


def dissolve(members: DataFrame, keys: list[str]) -> DataFrame:
    """Union of member polygons per ``keys + [level, access]``.

    ``members`` needs the key columns, ``osm_id``, ``level`` (decimal floor), ``access``,
    ``geometry`` and its envelope.  Returns the keys with ``member_count``,
    ``area`` (union, overlaps once) and the union's envelope.

    Members are spread over the cells of a fine grid their envelope touches;
    each cell's members are gathered natively (bounded by the cell) and its
    union area inside the cell is measured by an Arrow-batched UDF over many
    cells at once.  Each member counts, and gives its envelope, only in its
    home cell (the one holding its top-left corner).  The outermost cells reach
    on without end, for areas beyond the tile grid.  Members and cells are put
    in order before they are joined, so that equal input gives equal sums.
    """
    gz = DISSOLVE_GRID_ZOOM
    t = 2 * H / (2**gz)
    n = 2**gz
    xs, ys, rs, pr = flat_geometry(F.col("geometry"))
    r = tile_ranges(F.lit(gz), 0)
    cells = (
        members.select(*keys, "osm_id", "level", "access", "xmin", "ymin", "xmax", "ymax", xs.alias("xs"), ys.alias("ys"), rs.alias("rs"), pr.alias("pr"))
        .withColumn("cx", F.explode(F.sequence(r["lo_x"], r["hi_x"])))
        .withColumn("cy", F.explode(F.sequence(r["lo_y"], r["hi_y"])))
    )
    home_x = F.greatest(F.lit(0), F.least(F.floor((F.col("xmin") + F.lit(H)) / F.lit(t)), F.lit(n - 1)))
    home_y = F.greatest(F.lit(0), F.least(F.floor((F.lit(H) - F.col("ymax")) / F.lit(t)), F.lit(n - 1)))
    cells = cells.withColumn("home", (home_x == F.col("cx")) & (home_y == F.col("cy")))
    home = F.col("home")
    gathered = spread(cells, *keys, "level", "access", "cx", "cy").groupBy(*keys, "level", "access", "cx", "cy").agg(
        F.array_sort(F.collect_list(F.struct("osm_id", "xs", "ys", "rs", "pr"))).alias("members"),
        F.sum(home.cast("long")).alias("n_home"),
        F.min(F.when(home, F.col("xmin"))).alias("hxmin"),
        F.min(F.when(home, F.col("ymin"))).alias("hymin"),
        F.max(F.when(home, F.col("xmax"))).alias("hxmax"),
        F.max(F.when(home, F.col("ymax"))).alias("hymax"),
    )
    edge = lambda cell, at, end, value: F.when(cell == at, F.lit(end)).otherwise(value)
    inf = float("inf")
    piece = _cell_union_udf(
        F.col("members"),
        edge(F.col("cx"), 0, -inf, F.col("cx") * F.lit(t) - F.lit(H)),
        edge(F.col("cy"), n - 1, -inf, F.lit(H) - (F.col("cy") + 1) * F.lit(t)),
        edge(F.col("cx"), n - 1, inf, (F.col("cx") + 1) * F.lit(t) - F.lit(H)),
        edge(F.col("cy"), 0, inf, F.lit(H) - F.col("cy") * F.lit(t)),
    )
    pieces = gathered.select(*keys, "level", "access", "cx", "cy", "n_home", "hxmin", "hymin", "hxmax", "hymax", piece.alias("area_piece"))
    in_order = lambda value: F.transform(F.array_sort(F.collect_list(F.struct("cx", "cy", F.col(value).alias("v")))), lambda c: c["v"])
    return pieces.groupBy(*keys, "level", "access").agg(
        F.sum("n_home").alias("member_count"),
        F.aggregate(in_order("area_piece"), F.lit(0.0), lambda a, b: a + b).alias("area"),
        F.min("hxmin").alias("xmin"),
        F.min("hymin").alias("ymin"),
        F.max("hxmax").alias("xmax"),
        F.max("hymax").alias("ymax"),
    )


OUTLINE_TYPE = T.StructType(
    [T.StructField("outline", GEOMETRY), T.StructField("outline_length", T.DoubleType()), T.StructField("area", T.DoubleType())]
)


@F.pandas_udf(OUTLINE_TYPE)
def _outline_udf(members: pd.Series) -> pd.DataFrame:
    rows = []
    for ms in members:
        parts = outline([split_rings(m["xs"], m["ys"], m["rs"], m["pr"]) for m in ms if m["xs"] is not None and len(m["xs"])])
        shape = [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts]
        length = sum(float(np.hypot(*np.diff(ring, axis=0).T).sum()) for part in parts for ring in part)
        rows.append(({"kind": "polygon", "parts": shape}, length, polygon_area(parts)))
    return pd.DataFrame(rows, columns=OUTLINE_TYPE.names)


def outlines(members: DataFrame, keys: list[str]) -> DataFrame:
    """One drawn shape per ``keys + [level, access]``: the ground that its members cover, without inner borders.

    ``members`` as in :func:`dissolve`.  Adds ``outline``, ``outline_length``
    and ``area``.  Each group is outlined as a whole, a crowd of members in
    halves, so that borders inside it are soon gone.  Members are put in order
    first, so that equal input gives equal shapes.
    """
    xs, ys, rs, pr = flat_geometry(F.col("geometry"))
    flat = F.struct("osm_id", xs.alias("xs"), ys.alias("ys"), rs.alias("rs"), pr.alias("pr"))
    groups = [*keys, "level", "access"]
    gathered = spread(members.select(*groups, flat.alias("member")), *groups).groupBy(*groups).agg(F.array_sort(F.collect_list("member")).alias("members"))
    return gathered.select(*keys, "level", "access", _outline_udf("members").alias("o")).select(*keys, "level", "access", "o.*")


# ---------------------------------------------------------------------------
# area layer


def area_rows(polygons: DataFrame, walls: DataFrame, keys: list[str]) -> DataFrame:
    """Polygons and walls of a scope, one row per floor occurrence, with ``is_poi`` and ``open``."""
    poly = polygons.select(
        *keys, "osm_id", "class", "subclass", "level", "repeat_on", "access", "tags", "geometry", "area",
        "xmin", "ymin", "xmax", "ymax",
    )
    wall = walls.select(
        *keys,
        "osm_id",
        "class",
        F.lit(None).cast("string").alias("subclass"),
        "level",
        "repeat_on",
        F.lit(None).cast("string").alias("access"),
        F.lit(None).cast("map<string,string>").alias("tags"),
        "geometry",
        F.lit(0.0).alias("area"),
        "xmin", "ymin", "xmax", "ymax",
    )
    rows = explode_floors(poly.unionByName(wall)).drop("level").withColumnRenamed("floor", "level")
    return rows.withColumn("is_poi", X.is_poi(F.col("tags"))).withColumn("open", F.col("class").isin(OPEN_CLASSES))


def layer_area(polygons: DataFrame, walls: DataFrame, keys: list[str], with_geometry: bool = False) -> DataFrame:
    """Area layer rows: dissolved open areas plus every other polygon and wall, per floor.

    With ``with_geometry`` the rows keep a ``geometry``: that of a merged row
    is its outline.
    """
    rows = area_rows(polygons, walls, keys)
    extra_merged = [F.col("outline").alias("geometry")] if with_geometry else []
    extra_pass = ["geometry"] if with_geometry else []
    merged_members = rows.filter(F.col("open") & (F.col("is_poi") == F.lit(False)))
    merged = (outlines if with_geometry else dissolve)(merged_members, keys).select(
        *keys,
        F.lit(None).cast("long").alias("osm_id"),
        F.lit("area").alias("class"),
        F.lit(None).cast("string").alias("subclass"),
        F.lit(False).alias("is_poi"),
        "level",
        "access",
        "area",
        *extra_merged,
    )
    passthrough = rows.filter(
        (F.col("open") & (F.col("is_poi") == F.lit(True))) | (F.col("open") == F.lit(False))
    ).select(*keys, "osm_id", "class", "subclass", "is_poi", "level", "access", "area", *extra_pass)
    return merged.unionByName(passthrough)


def open_areas(polygons: DataFrame) -> DataFrame:
    """The polygons that are merged, one row per floor: open areas that are no places of interest."""
    rows = explode_floors(polygons).drop("level").withColumnRenamed("floor", "level")
    return rows.filter(F.col("class").isin(OPEN_CLASSES) & (X.is_poi(F.col("tags")) == F.lit(False)))


def dissolve_open_areas(polygons: DataFrame, keys: list[str]) -> DataFrame:
    """Merged open areas per scope, floor and access, with member count, union area and envelope."""
    return dissolve(open_areas(polygons), keys)


# ---------------------------------------------------------------------------
# other layers


def layer_transportation(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Step rows per floor; a conveying of '' or 'no' becomes NULL."""
    rows = explode_floors(steps)
    conveying = F.nullif(F.nullif(F.col("conveying"), F.lit("")), F.lit("no"))
    return rows.select(*keys, "osm_id", "class", conveying.alias("conveying"), F.col("floor").alias("level"))


def layer_area_name(labels: DataFrame, keys: list[str]) -> DataFrame:
    """Label rows per floor.  ``labels`` has the raw name columns and the label point."""
    from storey.functions.names import label_names

    names = label_names(F.col("name"), F.col("name_en"), F.col("name_de"), F.col("ref"))
    rows = explode_floors(labels)
    return rows.select(
        *keys,
        "osm_id",
        names["name"].alias("name"),
        names["name_en"].alias("name_en"),
        names["name_de"].alias("name_de"),
        names["ref"].alias("ref"),
        F.col("floor").alias("level"),
        "px",
        "py",
    )


def layer_heat(points: DataFrame, keys: list[str]) -> DataFrame:
    """Heat rows: the signed id of each placed point."""
    return points.select(*keys, F.col("osm_id").alias("id"))


def rank_pois(pois: DataFrame, keys: list[str], zoom: Column) -> DataFrame:
    """Adds ``rank``: importance order within label grid cells of each scope.

    The cell side is 100 pixels at the scope's zoom; a POI's cell holds its
    point, or its envelope centre.  Order: priority, then feature key.
    """
    side = F.lit(100.0) * P.pixel_width(zoom)
    cx = F.floor(((F.col("xmin") + F.col("xmax")) / 2) / side)
    cy = F.floor(((F.col("ymin") + F.col("ymax")) / 2) / side)
    w = Window.partitionBy(*keys, "_cell_x", "_cell_y").orderBy(F.col("priority"), F.col("feature_key"))
    return (
        pois.withColumn("_cell_x", cx)
        .withColumn("_cell_y", cy)
        .withColumn("rank", F.row_number().over(w))
        .drop("_cell_x", "_cell_y")
    )


def layer_poi(ranked: DataFrame, keys: list[str]) -> DataFrame:
    """POI layer rows per floor from ranked POIs with attributes (see ``poi_attributes``)."""
    rows = explode_floors(ranked)
    return rows.select(
        *keys,
        "feature_key",
        "id",
        F.col("name_out").alias("name"),
        F.col("name_en_out").alias("name_en"),
        F.col("name_de_out").alias("name_de"),
        F.col("ref_out").alias("ref"),
        "class",
        F.col("subclass_out").alias("subclass"),
        "agg_stop",
        F.col("layer_out").alias("layer"),
        F.col("indoor_out").alias("indoor"),
        F.col("floor").alias("level"),
        "rank",
    )
