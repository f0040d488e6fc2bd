"""Area, transportation and POI layers on small hand-built feature rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from storey.functions import projection as P
from storey.operators import layers as LY

A = [(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)]
B = [(0, 1), (0, 2), (2, 1), (1, 1), (0, 1)]
C = [(4, 4), (4, 5), (5, 5), (5, 4), (4, 4)]

POLY_DDL = (
    "viewport_id long, osm_id long, class string, subclass string, level string, repeat_on string, access string, "
    "tags map<string,string>, geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>, "
    "area double, xmin double, ymin double, xmax double, ymax double"
)


def poly_row(osm_id, cls, subclass, ring, tags, access=""):
    xs = [p[0] for p in ring]
    ys = [p[1] for p in ring]
    geom = {"kind": "polygon", "parts": [[[{"x": float(x), "y": float(y)} for x, y in ring]]]}
    return (1, osm_id, cls, subclass, "1", "", access, tags, geom, 0.0, float(min(xs)), float(min(ys)), float(max(xs)), float(max(ys)))


def area_layer(spark, rows):
    polys = spark.createDataFrame(rows, POLY_DDL)
    walls = spark.createDataFrame([], "viewport_id long, osm_id long, class string, level string, repeat_on string, "
                                  "geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>, "
                                  "xmin double, ymin double, xmax double, ymax double")
    return LY.layer_area(polys, walls, ["viewport_id"])


def test_rooms_and_pois_stay_apart_from_merged_areas(spark):
    wide = [(0, 0), (0, 3), (4, 3), (4, 0), (0, 0)]
    rows = [
        poly_row(11, "corridor", None, wide, {}), poly_row(12, "corridor", None, A, {}), poly_row(13, "room", "office", C, {}),
        poly_row(14, "corridor", None, wide, {"shop": "kiosk"}),
    ]
    out = {r["osm_id"]: r for r in area_layer(spark, rows).collect()}
    assert set(out) == {None, 13, 14} and abs(out[None]["area"] - 12.0) < 1e-9
    assert out[14]["is_poi"] and not out[13]["is_poi"] and out[13]["level"] == Decimal("1.0")


def test_disjoint_open_areas_make_one_row_and_null_tags_drop(spark):
    rows = [poly_row(1, "corridor", None, A, {}), poly_row(2, "corridor", None, C, {}), poly_row(3, "corridor", None, B, None)]
    out = area_layer(spark, rows).collect()
    assert len(out) == 1 and abs(out[0]["area"] - 2.0) < 1e-9


def test_access_null_and_empty_group_apart(spark):
    rows = [poly_row(1, "area", None, A, {}, access=None), poly_row(2, "area", None, A, {}, access="")]
    out = area_layer(spark, rows).collect()
    assert len(out) == 2


def test_transportation_conveying(spark):
    df = spark.createDataFrame(
        [(1, "steps", "yes", "1", ""), (2, "steps", "", "1", ""), (3, "steps", "no", "1", ""), (4, "steps", "No", "1", "")],
        "osm_id long, class string, conveying string, level string, repeat_on string",
    )
    got = sorted((r["osm_id"], r["conveying"]) for r in LY.layer_transportation(df, []).collect())
    assert got == [(1, "yes"), (2, None), (3, None), (4, "No")]


def test_rank_shares_floor_copies_and_leaves_gaps(spark):
    # one label cell: a named bank on floors 0;1, a named cafe on 2, an unnamed telephone on 0, and one without floors
    side = 100 * 2 * P.H / 2**17 / 256
    base = dict(xmin=side * 0.2, xmax=side * 0.2, ymin=side * 0.2, ymax=side * 0.2)
    rows = [
        (1, 50, 10, "0;1"),
        (2, 300, 20, "2"),
        (3, 2000, 30, "0"),
        (4, 10, 5, "G"),
    ]
    df = spark.createDataFrame(
        [(17, osm_id, prio, fk, lvl, "", base["xmin"], base["xmax"], base["ymin"], base["ymax"]) for osm_id, prio, fk, lvl in rows],
        "z int, osm_id long, priority int, feature_key long, level string, repeat_on string, xmin double, xmax double, ymin double, ymax double",
    )
    ranked = LY.rank_pois(df, [], F.col("z"))
    exploded = LY.explode_floors(ranked)
    got = sorted((r["osm_id"], float(r["floor"]), r["rank"]) for r in exploded.collect())
    assert got == [(1, 0.0, 2), (1, 1.0, 2), (2, 2.0, 3), (3, 0.0, 4)]


def test_small_groups_are_outlined_by_many_tasks(spark):
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    schema = "z int, x int, y int, osm_id long, level int, access string, geometry struct<kind: string, parts: array<array<array<struct<x: double, y: double>>>>>"
    members = spark.createDataFrame([(17, k, 0, k, 0, "", ("polygon", [[ring]])) for k in range(40)], schema)
    found = LY.outlines(members, ["z", "x", "y"])
    assert found.count() == 40
    assert found.select(F.spark_partition_id().alias("task")).distinct().count() > 1
