"""Representative points of polygons, as Arrow-batched pandas UDFs.

Geometry is handed to Python as flat coordinate arrays plus ring and part
sizes (built natively in the JVM), so only four numeric arrays cross per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storey.functions.planar import centroid, hull_vertex_count, interior_point, is_valid_polygon, split_rings, union_area


def flat_geometry(geom: Column) -> list[Column]:
    """``xs, ys, ring_sizes, part_rings`` of a geometry struct."""
    verts = F.flatten(F.flatten(geom.getField("parts")))
    return [
        F.transform(verts, lambda v: v.getField("x")),
        F.transform(verts, lambda v: v.getField("y")),
        F.flatten(F.transform(geom.getField("parts"), lambda p: F.transform(p, lambda r: F.size(r)))),
        F.transform(geom.getField("parts"), lambda p: F.size(p)),
    ]


def _parts_of(xs, ys, rs, pr):
    if xs is None or len(xs) == 0:
        return None
    return split_rings(xs, ys, rs, pr)


@F.pandas_udf(T.StructType([T.StructField("px", T.DoubleType()), T.StructField("py", T.DoubleType())]))
def _interior_point_udf(xs: pd.Series, ys: pd.Series, rs: pd.Series, pr: pd.Series) -> pd.DataFrame:
    px, py = [], []
    for a, b, c, d in zip(xs, ys, rs, pr):
        parts = _parts_of(a, b, c, d)
        pt = interior_point(parts) if parts else None
        px.append(None if pt is None else float(pt[0]))
        py.append(None if pt is None else float(pt[1]))
    return pd.DataFrame({"px": pd.array(px, dtype="Float64"), "py": pd.array(py, dtype="Float64")})


@F.pandas_udf(
    T.StructType(
        [T.StructField("rule", T.StringType()), T.StructField("px", T.DoubleType()), T.StructField("py", T.DoubleType())]
    )
)
def _polygon_point_udf(xs: pd.Series, ys: pd.Series, rs: pd.Series, pr: pd.Series) -> pd.DataFrame:
    rules, px, py = [], [], []
    for a, b, c, d in zip(xs, ys, rs, pr):
        parts = _parts_of(a, b, c, d)
        if not parts or not is_valid_polygon(parts):
            rules.append("unchanged")
            px.append(None)
            py.append(None)
            continue
        n_points = sum(len(r) for rings in parts for r in rings)
        allv = np.concatenate([r for rings in parts for r in rings])
        pt = None
        if hull_vertex_count(allv) == n_points:
            pt = centroid(parts)
            rule = "centroid"
        if pt is None:
            pt = interior_point(parts)
            rule = "interior"
        rules.append(rule)
        px.append(float(pt[0]))
        py.append(float(pt[1]))
    return pd.DataFrame(
        {"rule": rules, "px": pd.array(px, dtype="Float64"), "py": pd.array(py, dtype="Float64")}
    )


def interior_point_col(geom: Column) -> Column:
    """``struct<px, py>``: the scan-line interior point of a polygon geometry."""
    return _interior_point_udf(*flat_geometry(geom))


def polygon_point_col(geom: Column) -> Column:
    """``struct<rule, px, py>``: centroid, interior point, or unchanged for invalid polygons."""
    return _polygon_point_udf(*flat_geometry(geom))


@F.pandas_udf(T.BooleanType())
def _other_ground_udf(
    xs: pd.Series, ys: pd.Series, rs: pd.Series, pr: pd.Series, xs2: pd.Series, ys2: pd.Series, rs2: pd.Series, pr2: pd.Series
) -> pd.Series:
    out = []
    for a, b in zip(zip(xs, ys, rs, pr), zip(xs2, ys2, rs2, pr2)):
        a, b = _parts_of(*a), _parts_of(*b)
        if a is None or b is None:
            out.append((a is None) != (b is None))
            continue
        both = union_area([a, b])
        # square metres that rounding may add; moving a corner by the finest step of a coordinate changes more
        out.append(2 * both - union_area([a]) - union_area([b]) > 1e-3 + 1e-9 * both)
    return pd.Series(out)


def other_ground(a: Column, b: Column) -> Column:
    """True when two polygon geometries cover different ground, however their rings are written."""
    return _other_ground_udf(*flat_geometry(a), *flat_geometry(b))
