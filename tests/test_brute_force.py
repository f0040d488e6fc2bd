"""Tile placement and POI ranks on real rows, against plain Python recomputation."""

import math


from storey.model import HALF_WORLD
from storey.operators.tiling import assign_tiles
from storey.plans import base as B
from storey.plans.base import IndoorData
from storey.session import read_elements

H = HALF_WORLD


def tiles_of(xmin, ymin, xmax, ymax, z, buf):
    t = 2 * H / 2**z
    b = buf * t / 256
    n = 2**z
    clamp = lambda v: max(0, min(n - 1, v))
    lo_x = clamp(math.ceil((xmin - b + H) / t) - 1)
    hi_x = clamp(math.floor((xmax + b + H) / t))
    lo_y = clamp(math.ceil((H - ymax - b) / t) - 1)
    hi_y = clamp(math.floor((H - ymin + b) / t))
    return {(z, x, y) for x in range(lo_x, hi_x + 1) for y in range(lo_y, hi_y + 1)}


def test_assign_tiles_matches_python(spark, small_dir):
    polys = IndoorData(read_elements(spark, small_dir)).indoor_polygon.select("osm_id", "xmin", "ymin", "xmax", "ymax")
    rows = polys.collect()
    got = {(r["osm_id"], r["z"], r["x"], r["y"]) for r in assign_tiles(polys, 15, 17, 4).collect()}
    want = set()
    for r in rows:
        for z in range(15, 18):
            for t in tiles_of(r["xmin"], r["ymin"], r["xmax"], r["ymax"], z, 4):
                want.add((r["osm_id"],) + t)
    assert got == want


def test_rank_pois_matches_python(spark, small_dir):
    data = IndoorData(read_elements(spark, small_dir))
    ranked = {(r["z"], r["x"], r["y"], r["source"], r["osm_id"]): r["rank"] for r in B.ranked_pois(data).collect()}
    from storey.operators.poi import poi_attributes

    pois = poi_attributes(data.pois).select("source", "osm_id", "xmin", "ymin", "xmax", "ymax", "priority", "feature_key").collect()
    side = 100 * (2 * H / 2**17 / 256)
    cells = {}
    for p in pois:
        cx = math.floor(((p["xmin"] + p["xmax"]) / 2) / side)
        cy = math.floor(((p["ymin"] + p["ymax"]) / 2) / side)
        for t in tiles_of(p["xmin"], p["ymin"], p["xmax"], p["ymax"], 17, 64):
            cells.setdefault(t + (cx, cy), []).append(p)
    want = {}
    for key, members in cells.items():
        members.sort(key=lambda p: (p["priority"], p["feature_key"]))
        for i, p in enumerate(members):
            want[key[:3] + (p["source"], p["osm_id"])] = i + 1
    assert ranked == want
