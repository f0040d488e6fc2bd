"""POI flag, display class, label priority and attribute refinement."""

import pytest
from pyspark.sql import functions as F

from storey.functions import taxonomy as X


@pytest.mark.parametrize(
    "tags,expected",
    [
        ({"amenity": "bench", "indoor": "room"}, True),
        ({"craft": "shoemaker"}, True),
        ({"shop": ""}, True),
        ({"SHOP": "kiosk"}, False),
        ({"indoor": "corridor", "name": "Passage"}, False),
        ({}, False),
        (None, None),
    ],
)
def test_is_poi(spark, tags, expected):
    df = spark.createDataFrame([(tags,)], "tags map<string,string>")
    assert df.select(X.is_poi(F.col("tags")).alias("p")).first()["p"] is expected


@pytest.mark.parametrize(
    "key,subclass,expected",
    [
        ("amenity", "university", "college"),
        ("office", "university", "office"),
        ("office", "charity", "shop"),
        ("amenity", "taxi", "office"),
        ("craft", "tailor", "shop"),
        ("craft", "brewery", "craft"),
        ("aeroway", "gate", "aeroway"),
        ("barrier", "gate", "gate"),
        ("door", "no", "entrance"),
        ("emergency", "phone", "telephone"),
        ("leisure", "pitch", "pitch"),
        ("railway", "station", "railway"),
        ("aerialway", "station", "aerialway"),
        ("railway", "subway", "railway"),
        ("shop", "supermarket", "grocery"),
    ],
)
def test_poi_class(spark, key, subclass, expected):
    df = spark.createDataFrame([(key, subclass)], "k string, s string")
    assert df.select(X.poi_class(F.col("s"), F.col("k")).alias("c")).first()["c"] == expected


@pytest.mark.parametrize(
    "name,cls,expected",
    [("x", "telephone", 10), ("x", "bank", 50), ("", "bank", 2000), (None, "cafe", 300), (" ", "zoo", 1000)],
)
def test_priority(spark, name, cls, expected):
    df = spark.createDataFrame([(name, cls)], "n string, c string")
    assert df.select(X.poi_priority(F.col("n"), F.col("c")).alias("p")).first()["p"] == expected


def test_refined_subclass(spark):
    df = spark.createDataFrame(
        [("pitch", "", "", "", ""), ("pitch", "", "", "tennis", ""), ("information", "board", "", "", ""), ("cafe", "", "", "", "")],
        "s string, information string, religion string, sport string, vending string",
    )
    detail = {k: F.col(k) for k in ("information", "religion", "sport", "vending")}
    got = [r["r"] for r in df.select(X.refined_subclass(F.col("s"), detail).alias("r")).collect()]
    assert got == [None, "tennis", "board", "cafe"]
