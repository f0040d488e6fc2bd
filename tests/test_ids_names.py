"""Public ids, feature keys and name fallbacks."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storey.functions import ids as I
from storey.functions import names as N


def test_global_ids(spark):
    df = spark.createDataFrame([(626844375,), (-626844375,), (-100000000626844375,)], "osm_id long")
    got = [r[0] for r in df.select(I.global_id(F.col("osm_id"))).collect()]
    assert got == ["node:626844375", "way:626844375", "relation:626844375"]


def test_resolve_global_ids(spark):
    ids = [
        "node:626844375", "way:626844375", "relation:626844375", "Way:5", " node:7", "area:3", "12", "node:",
        "node:abc", "node:99999999999999999999", None, "", "way: 8 ", "node:1:2",
    ]
    df = spark.createDataFrame([(i,) for i in ids], "g string")
    got = [r[0] for r in df.select(I.resolve_global_id(F.col("g"))).collect()]
    assert got == [
        626844375, -626844375, -100000000626844375, 5, 7, 3, None, None, None, None, None, None, -8, 1,
    ]


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=-(2**62), max_value=2**62))
def test_global_id_round_trip(spark, n):
    df = spark.createDataFrame([(n,)], "osm_id long")
    back = df.select(I.resolve_global_id(I.global_id(F.col("osm_id")))).first()[0]
    assert back == n


def test_feature_keys(spark):
    df = spark.createDataFrame([(5, False), (-5, True), (5, True), (-100000000000000005, True)], "osm_id long, poly boolean")
    got = [r[0] for r in df.select(I.feature_key(F.col("osm_id"), F.col("poly"))).collect()]
    assert got == [50, 54, 51, 1000000000000000054]


def test_poi_names(spark):
    df = spark.createDataFrame([("", "X", "", "")], "name string, name_en string, name_de string, ref string")
    n = N.poi_names(F.col("name"), F.col("name_en"), F.col("name_de"), F.col("ref"))
    row = df.select(*[v.alias(k) for k, v in n.items()]).first()
    assert row["name"] is None and row["name_en"] == "X" and row["name_de"] == "" and row["ref"] is None


def test_enriched_name_tags(spark):
    # made-up names in several scripts for the test
    rows = [({"name": "Café"},), ({"name": "Кафе", "name:en": "Cafe"},), ({"name": "123"},), ({"name": "Δ", "int_name": "D"},)]
    df = spark.createDataFrame(rows, "tags map<string,string>")
    got = [dict(r[0]) for r in df.select(N.enriched_name_tags(F.col("tags"))).collect()]
    assert got[0] == {"name": "Café", "name:latin": "Café", "name_int": "Café"}
    assert got[1]["name:latin"] == "Cafe" and got[1]["name:nonlatin"] == "Кафе" and got[1]["name_int"] == "Cafe"
    assert got[2]["name:latin"] == "123" and "name:nonlatin" not in got[2]
    assert got[3]["name_int"] == "D" and got[3]["name:latin"] == "D"
