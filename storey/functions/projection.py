"""Web Mercator projection, geometry envelopes and tile arithmetic as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from storey.model import EARTH_RADIUS, HALF_WORLD, TILE_PIXELS

R = EARTH_RADIUS
H = HALF_WORLD


def lon_to_x(lon: Column) -> Column:
    return F.lit(R) * F.radians(lon)


def lat_to_y(lat: Column) -> Column:
    return F.lit(R) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def x_to_lon(x: Column) -> Column:
    return F.degrees(x / F.lit(R))


def y_to_lat(y: Column) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(y / F.lit(R))) - F.lit(math.pi / 2))


def tile_size(z: Column | int) -> Column:
    """Tile side in metres at zoom ``z``."""
    zc = z if isinstance(z, Column) else F.lit(z)
    return F.lit(2 * H) / F.pow(F.lit(2.0), zc)


def pixel_width(z: Column | int) -> Column:
    return tile_size(z) / F.lit(TILE_PIXELS)


def point_geometry(x: Column, y: Column) -> Column:
    """Geometry struct of one point."""
    return F.struct(
        F.lit("point").alias("kind"),
        F.array(F.array(F.array(F.struct(x.alias("x"), y.alias("y"))))).alias("parts"),
    )


def geometry_vertices(geom: Column) -> Column:
    return F.flatten(F.flatten(geom.getField("parts")))


def envelope(geom: Column) -> list[Column]:
    """``[xmin, ymin, xmax, ymax]`` of a geometry struct."""
    verts = geometry_vertices(geom)
    xs = F.transform(verts, lambda p: p.getField("x"))
    ys = F.transform(verts, lambda p: p.getField("y"))
    return [F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)]


def with_envelope(df, geom_col: str = "geometry"):
    xmin, ymin, xmax, ymax = envelope(F.col(geom_col))
    return df.withColumn("xmin", xmin).withColumn("ymin", ymin).withColumn("xmax", xmax).withColumn("ymax", ymax)


def ring_area_sql(ring: str) -> str:
    """Signed shoelace area of a ring (array of x/y structs) as SQL text.

    Measured from the first vertex: far from the origin, products of full coordinates lose the decimals.
    """
    x, y = (lambda i: f"({ring}[{i}].x - {ring}[0].x)"), (lambda i: f"({ring}[{i}].y - {ring}[0].y)")
    return (
        f"aggregate(sequence(0, greatest(size({ring}) - 2, 0)), cast(0.0 AS double), "
        f"(acc, i) -> acc + CASE WHEN size({ring}) < 2 THEN 0.0 ELSE "
        f"{x('i')} * {y('i + 1')} - {x('i + 1')} * {y('i')} END) / 2.0"
    )


def polygon_area(geom_col: str = "geometry") -> Column:
    """Planar area of a polygon geometry: shells minus holes, per part; 0 for points and lines."""
    shell = ring_area_sql("p[0]")
    holes = (
        "aggregate(slice(p, 2, greatest(size(p) - 1, 1)), cast(0.0 AS double), "
        f"(acc2, r) -> acc2 + abs({ring_area_sql('r')}))"
    )
    expr = (
        f"CASE WHEN `{geom_col}`.kind = 'polygon' THEN "
        f"aggregate(`{geom_col}`.parts, cast(0.0 AS double), "
        f"(acc0, p) -> acc0 + abs({shell}) - CASE WHEN size(p) > 1 THEN {holes} ELSE 0.0 END) "
        f"ELSE 0.0 END"
    )
    return F.expr(expr)
