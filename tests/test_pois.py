"""POI cleaning steps, transit stop groups and the GeoJSON lookup."""

import json

from pyspark.sql import functions as F

from storey.functions import projection as P
from storey.operators import poi as PO
from storey.operators.poi import POI_COLUMNS


def poi_rows(spark, rows):
    """Rows of dicts with a subset of POI columns; the rest default to '' (strings) or NULL."""
    defaults = {c: "" for c in POI_COLUMNS}
    defaults.update({"indoor": False, "layer": None, "tags": {}, "osm_id": 0})
    data = []
    for r in rows:
        d = dict(defaults)
        d.update(r)
        x, y = d.pop("x", 0.0), d.pop("y", 0.0)
        d["geometry"] = {"kind": "point", "parts": [[[{"x": float(x), "y": float(y)}]]]}
        data.append(d)
    ddl = (
        "osm_id long, mapping_key string, subclass string, name string, name_en string, name_de string, ref string, "
        "station string, funicular string, information string, uic_ref string, religion string, level string, "
        "indoor boolean, layer int, sport string, vending string, repeat_on string, operator string, network string, "
        "brand string, tags map<string,string>, geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
    )
    return spark.createDataFrame([tuple(d[c] for c in POI_COLUMNS + ["geometry"]) for d in data], ddl)


def test_station_reclassification(spark):
    df = poi_rows(spark, [
        {"osm_id": 1, "subclass": "station", "station": "subway", "funicular": "yes"},
        {"osm_id": 2, "subclass": "station", "funicular": "yes"},
        {"osm_id": 3, "subclass": "station", "station": "Subway"},
    ])
    got = sorted((r["osm_id"], r["subclass"]) for r in PO.reclassify_stations(df).collect())
    assert got == [(1, "subway"), (2, "halt"), (3, "station")]


def test_atm_naming_only_for_points(spark):
    pts = poi_rows(spark, [{"osm_id": 1, "subclass": "atm", "tags": {"operator": "Op"}}])
    cleaned = PO.clean_points_before_flag(pts).first()
    assert cleaned["name"] == "Op" and cleaned["tags"]["name"] == "Op"
    polys = poi_rows(spark, [{"osm_id": 2, "subclass": "atm", "tags": {"operator": "Op"}}]).withColumn("area", F.lit(0.0))
    polys = polys.withColumn(
        "geometry",
        F.struct(F.lit("polygon").alias("kind"), F.array(F.array(F.array(
            *[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in [(0, 0), (1, 0), (1, 1), (0, 0)]]
        ))).alias("parts")),
    )
    assert PO.clean_polygons(polys).first()["name"] == ""


def test_locker_naming(spark):
    df = poi_rows(spark, [
        {"osm_id": 1, "subclass": "parcel_locker", "tags": {"brand": "B", "ref": "7"}},
        {"osm_id": 2, "subclass": "parcel_locker", "tags": {"brand": "B"}},
        {"osm_id": 3, "subclass": "charging_station", "name": "x", "tags": {"brand": "B"}},
    ])
    got = sorted((r["osm_id"], r["name"]) for r in PO.clean_points_before_flag(df).collect())
    assert got == [(1, "B 7"), (2, "B"), (3, "x")]


def test_stop_groups(spark):
    df = poi_rows(spark, [
        {"osm_id": 1, "subclass": "bus_stop", "uic_ref": "A", "x": 0},
        {"osm_id": 2, "subclass": "tram_stop", "uic_ref": "A", "x": 5},
        {"osm_id": 3, "subclass": "bus_stop", "uic_ref": "B", "x": 0},
        {"osm_id": 4, "subclass": "bus_stop", "uic_ref": "B", "x": 0},
        {"osm_id": 5, "subclass": "bus_stop", "uic_ref": "B", "x": 6},
        {"osm_id": 6, "subclass": "bus_stop", "uic_ref": ""},
        {"osm_id": 7, "subclass": "cafe", "uic_ref": "A"},
    ])
    c = PO.CleanedPois(df, df.limit(0).withColumn("area", F.lit(0.0)))
    cents = {r["uic_ref"]: r for r in c.centroids.collect()}
    assert cents["A"]["count"] == 2 and cents["A"]["x"] is None
    assert cents["B"]["count"] == 3 and cents["B"]["x"] == 3.0
    flags = dict((r["osm_id"], r["agg_stop"]) for r in c.points.collect())
    assert flags[2] == 1 and flags[1] is None and flags[6] == 1 and flags[7] is None
    assert sum(1 for k in (3, 4, 5) if flags[k] == 1) == 1


def test_geojson_lookup_feature(spark):
    from storey.plans.pois import geojson_features

    x = float(spark.range(1).select(P.lon_to_x(F.lit(1.0))).first()[0])
    y = float(spark.range(1).select(P.lat_to_y(F.lit(1.0))).first()[0])
    df = poi_rows(spark, [{"osm_id": 626844376, "mapping_key": "shop", "subclass": "supermarket", "name": "test",
                           "tags": {"shop": "supermarket"}, "x": x, "y": y}])
    pois = PO.CleanedPois(df, df.limit(0).withColumn("area", F.lit(0.0))).union()
    feat = json.loads(geojson_features(pois).first()["feature"])
    assert feat["geometry"] == {"type": "Point", "coordinates": [1.0, 1.0]}
    props = feat["properties"]
    assert list(props) == ["id", "name", "name_en", "name_de", "tags", "class", "subclass", "layer", "indoor", "level"]
    assert props["id"] == "node:626844376" and props["class"] == "grocery" and props["layer"] is None
    assert props["name"] == props["name_en"] == props["name_de"] == "test"
