"""Floor expansion and the level import gate."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storey.functions.levels import expand_floors, valid_level


def floors(spark, level, repeat_on=""):
    df = spark.createDataFrame([(level, repeat_on)], "level string, repeat_on string")
    row = df.select(expand_floors("level", "repeat_on").alias("f")).first()
    return [float(v) for v in row["f"]]


@pytest.mark.parametrize(
    "level,expected",
    [
        ("7", [7]),
        ("roof", []),
        ("4,5", []),
        ("-0.5", [-0.5]),
        ("0;9;4", [0, 4, 9]),
        ("-2-1", [-2, -1, 0, 1]),
        ("-5--4;12", [-5, -4, 12]),
        ("8-8", [8]),
    ],
)
def test_level_to_floors(spark, level, expected):
    assert sorted(floors(spark, level)) == expected


@pytest.mark.parametrize(
    "level,repeat_on,expected",
    [
        ("3", "", [3]),
        ("-1", "6", [-1, 6]),
        ("0", "10-12", [0, 10, 11, 12]),
        ("2;3", "7.5", [2, 3, 7.5]),
    ],
)
def test_level_with_repeat_on(spark, level, repeat_on, expected):
    assert floors(spark, level, repeat_on) == expected


@pytest.mark.parametrize("level", ["3-1", "1.25", "0.5-2", "1-2-3", "0-1000000", "99999999999999999999"])
def test_imported_levels_without_floors(spark, level):
    assert floors(spark, level) == []


def test_loose_number_forms(spark):
    assert floors(spark, "1.") == [1]
    assert floors(spark, "01") == [1]
    assert floors(spark, "1", "1; 2") == [1, 1]
    assert floors(spark, "1", "1") == [1, 1]
    assert floors(spark, None, None) == []


def test_floor_type_is_decimal(spark):
    df = spark.createDataFrame([("1.5", "")], "level string, repeat_on string")
    assert df.select(expand_floors("level", "repeat_on").alias("f")).first()["f"] == [Decimal("1.5")]


@pytest.mark.parametrize(
    "level,ok",
    [
        ("1", True), ("-1;0", True), ("1-3", True), ("3-1", True), ("1.25", True), ("1.", True),
        ("0-1000000", True), ("", False), (" 1", False), ("1;2 ", False), ("1,2", False), ("G", False),
        ("1\n", False), (None, False),
    ],
)
def test_import_gate(spark, level, ok):
    df = spark.createDataFrame([(level,)], "level string")
    assert df.select(valid_level(F.col("level")).alias("v")).first()["v"] is ok
