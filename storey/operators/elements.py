"""Element store operations: deduplication and geometry assembly.

Elements arrive as one row per element version, with exact copies from
overlapping extract blocks.  Ways refer to nodes and relations to ways, so
geometry is built by equi-joins on ids (a shuffle on the node id) followed by
an ordered ``collect_list`` per way; multipolygon rings are stitched per
relation in a bounded grouped-Arrow step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storey.functions import projection as P
from storey.functions.planar import interior_point, polygon_area, signed_area, _point_in_ring
from storey.model import GEOMETRY
from storey.operators.groups import computed_where


def latest_elements(elements: DataFrame) -> DataFrame:
    """One row per (type, id): the greatest version; exact copies count once."""
    w = Window.partitionBy("type", "id").orderBy(F.col("version").desc(), F.col("ts").desc())
    return elements.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def node_coordinates(latest: DataFrame) -> DataFrame:
    """``(node_id, x, y)`` in Web Mercator for every node with coordinates."""
    return (
        latest.filter((F.col("type") == "node") & F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .select(
            F.col("id").alias("node_id"),
            P.lon_to_x(F.col("lon")).alias("x"),
            P.lat_to_y(F.col("lat")).alias("y"),
        )
    )


def way_shapes(ways: DataFrame, nodes_xy: DataFrame) -> DataFrame:
    """``(id, closed, pts)``: the ordered vertices of every way whose nodes all exist.

    ``ways`` needs ``id`` and ``refs``.  The refs are exploded with their
    position, joined to node coordinates on the node id, and regathered in ref
    order per way.  A way with any missing node gives no row.
    """
    exploded = ways.select("id", F.posexplode("refs").alias("pos", "ref"))
    joined = exploded.join(nodes_xy, exploded["ref"] == nodes_xy["node_id"], "inner")
    gathered = joined.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_found"),
        F.array_sort(F.collect_list(F.struct("pos", "x", "y"))).alias("pts"),
    )
    sized = ways.select(
        "id",
        F.size("refs").alias("n_refs"),
        (F.col("refs")[0] == F.element_at("refs", -1)).alias("closed"),
    ).filter(F.col("n_refs") > 0)
    return (
        sized.join(gathered, "id")
        .filter(F.col("n_found") == F.col("n_refs"))
        .select(
            "id",
            "closed",
            "n_refs",
            F.transform("pts", lambda p: F.struct(p.getField("x").alias("x"), p.getField("y").alias("y"))).alias("pts"),
        )
    )


def assemble_ways(latest: DataFrame, ways_filter=None) -> DataFrame:
    """Line and ring geometry for ways.

    A closed way (first ref equals last) of at least 4 refs, not tagged
    ``area=no``, becomes a polygon; any other way a line.  Output: ``id,
    closed, n_refs, area_tag, tags, geometry``.
    """
    ways = latest.filter(F.col("type") == "way")
    if ways_filter is not None:
        ways = ways_filter(ways)
    shapes = way_shapes(ways.select("id", "refs"), node_coordinates(latest))
    meta = ways.select("id", "tags", "version")
    out = meta.join(shapes, "id")
    is_polygon = F.col("closed") & (F.col("n_refs") >= 4) & ~F.coalesce(F.col("tags")["area"] == "no", F.lit(False))
    return out.withColumn(
        "geometry",
        F.struct(
            F.when(is_polygon, F.lit("polygon")).otherwise(F.lit("line")).alias("kind"),
            F.array(F.array(F.col("pts"))).alias("parts"),
        ),
    ).drop("pts")


# ---------------------------------------------------------------------------
# multipolygons



def _stitch(lines):
    """Join open polylines end to end into closed rings; ``None`` when impossible.

    ``lines`` is a list of ``(first_ref, last_ref, coords)``.
    """
    rings = []
    pending = []
    for first, last, coords in lines:
        if first == last and len(coords) >= 4:
            rings.append(coords)
        else:
            pending.append([first, last, coords])
    while pending:
        first, last, coords = pending.pop(0)
        parts = [coords]
        start, end = first, last
        progress = True
        while end != start and progress:
            progress = False
            for k, (f2, l2, c2) in enumerate(pending):
                if f2 == end:
                    parts.append(c2[1:])
                    end = l2
                elif l2 == end:
                    parts.append(c2[::-1][1:])
                    end = f2
                else:
                    continue
                pending.pop(k)
                progress = True
                break
        if end != start:
            return None
        ring = np.concatenate(parts)
        if len(ring) < 4:
            return None
        rings.append(ring)
    return rings


def _ring_struct(ring):
    return [{"x": float(x), "y": float(y)} for x, y in ring]


def stitch_members(members):
    """``(area, geometry dict)`` of one relation from its member ways, or ``None``.

    ``members`` is a sequence of dicts with ``pos, role, first_ref, last_ref,
    xs, ys``.
    """
    outer_lines, inner_lines = [], []
    for m in sorted(members, key=lambda m: m["pos"]):
        coords = np.column_stack([np.asarray(m["xs"], dtype=float), np.asarray(m["ys"], dtype=float)])
        target = inner_lines if m["role"] == "inner" else outer_lines
        target.append((m["first_ref"], m["last_ref"], coords))
    outers = _stitch(outer_lines)
    inners = _stitch(inner_lines) if inner_lines else []
    if not outers or inners is None:
        return None
    parts = [[o] for o in outers]
    areas = [abs(signed_area(o)) for o in outers]
    for hole in inners:
        # a point inside the hole: its vertices may lie on the shell
        hx, hy = interior_point([[hole]]) or hole[0]
        candidates = [i for i, o in enumerate(outers) if _point_in_ring(hx, hy, o)]
        if not candidates:
            return None
        best = min(candidates, key=lambda i: areas[i])
        parts[best].append(hole)
    geometry = {"kind": "polygon", "parts": [[_ring_struct(r) for r in rings] for rings in parts]}
    return polygon_area(parts), geometry


@F.pandas_udf(T.StructType([T.StructField("area", T.DoubleType()), T.StructField("geometry", GEOMETRY)]))
def _stitch_udf(members: pd.Series) -> pd.DataFrame:
    areas, geoms = [], []
    for ms in members:
        res = stitch_members(list(ms)) if ms is not None and len(ms) > 0 else None
        areas.append(None if res is None else res[0])
        geoms.append(None if res is None else res[1])
    return pd.DataFrame({"area": pd.array(areas, dtype="Float64"), "geometry": geoms})


def assemble_multipolygons(latest: DataFrame, relation_filter=None) -> DataFrame:
    """Polygons of ``type=multipolygon`` relations from their member ways.

    Every member way must exist.  Outer members (role ``outer`` or ``''``) and
    inner members are each joined end to end into closed rings; each inner
    ring nests in the smallest outer ring containing it.  Relations failing
    these rules give no row.  Output: ``id, area, geometry``.
    """
    rels = latest.filter((F.col("type") == "relation") & (F.col("tags")["type"] == "multipolygon"))
    if relation_filter is not None:
        rels = relation_filter(rels)
    members = rels.select(F.col("id").alias("rel_id"), F.posexplode("members").alias("pos", "m")).filter(
        F.col("m.type") == "way"
    ).select("rel_id", "pos", F.col("m.ref").alias("way_id"), F.col("m.role").alias("role"))
    member_ids = members.select(F.col("way_id").alias("id")).distinct()
    ways = latest.filter(F.col("type") == "way").join(member_ids, "id", "left_semi")
    shapes = way_shapes(ways.select("id", "refs"), node_coordinates(latest))
    refs_ends = ways.select(
        F.col("id").alias("wid"), F.col("refs")[0].alias("first_ref"), F.element_at("refs", -1).alias("last_ref")
    )
    shaped = shapes.join(refs_ends, shapes["id"] == refs_ends["wid"]).select(
        F.col("id").alias("way_id"),
        "first_ref",
        "last_ref",
        F.transform("pts", lambda p: p.getField("x")).alias("xs"),
        F.transform("pts", lambda p: p.getField("y")).alias("ys"),
    )
    joined = members.join(shaped, "way_id", "left").select(
        "rel_id",
        "pos",
        "role",
        "first_ref",
        "last_ref",
        "xs",
        "ys",
        F.col("xs").isNotNull().alias("found"),
    )
    # One row per relation with its members gathered (bounded by the relation's size); the
    # stitching UDF then runs over Arrow batches of many relations.
    gathered = joined.groupBy("rel_id").agg(
        F.min(F.col("found").cast("int")).alias("all_found"),
        F.collect_list(F.struct("pos", "role", "first_ref", "last_ref", "xs", "ys")).alias("members"),
    )
    stitched = computed_where(gathered.filter(F.col("all_found") == 1), "r", _stitch_udf(F.col("members")), lambda r: r["geometry"].isNotNull())
    return stitched.select(
        F.col("rel_id").alias("id"), F.col("r.area").alias("area"), F.col("r.geometry").alias("geometry")
    )
