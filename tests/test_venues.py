"""Jobs on whole venues, on a made-up building and against plain Python over the test tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import types as T

from storey.functions.levels import expand_floors
from storey.model import ELEMENT_SCHEMA
from storey.plans import search

STEP = 1e-4  # degrees, 11 m


@pytest.fixture(scope="module")
def building(spark, tmp_path_factory):
    """A made-up mall on a grid, read like any folder of input tables."""
    nodes, rows = {}, []

    def node(x, y, **tags):
        if (x, y) not in nodes:
            nodes[x, y] = len(nodes) + 1
            rows.append([nodes[x, y], "node", 1, datetime(2024, 1, 1), 1, 1, "u", x * STEP, y * STEP, tags, None, None])
        return nodes[x, y]

    def way(number, points, **tags):
        rows.append([number, "way", 1, datetime(2024, 1, 1), 1, 1, "u", None, None, tags, [node(*p) for p in points], None])

    box = lambda x, y, x2, y2: [(x, y), (x2, y), (x2, y2), (x, y2), (x, y)]
    node(0, 0.5, entrance="main", level="0")
    node(1, 1, door="yes", level="0")
    node(2, 0.5, highway="elevator", level="0;2")
    node(1, 1.5, shop="bakery", name="Straße Bäcker", level="0")
    node(5.5, 1.5, shop="books", name="ＡＢＣ １２", level="4")
    way(1, [(0, 0), (4, 0), (4, 1), (2, 1), (1, 1), (0, 1), (0, 0.5), (0, 0)], indoor="corridor", level="0")
    way(2, [(0, 1), (1, 1), (2, 1), (2, 2), (0, 2), (0, 1)], indoor="room", level="0", name="Hall", ref="7")
    way(3, box(2, 1, 4, 2), indoor="room", level="0")  # no door
    way(4, box(0, 0, 4, 1), indoor="corridor", level="1")
    way(5, box(0, 0, 4, 1), indoor="corridor", level="2")
    way(6, box(0.5, 1.25, 1.5, 1.75), indoor="room", level="0", shop="bakery")  # around the bakery's point, inside the hall
    way(7, box(20, 20, 21, 21), indoor="area", level="-1")
    way(10, [(3, 0.5), (3.5, 0.5)], highway="steps", level="0;1")
    way(11, [(3, 5), (3, 6)], highway="steps", level="0;3")  # leads nowhere on floor 3
    folder = str(tmp_path_factory.mktemp("building"))
    spark.createDataFrame([tuple(r) for r in rows], ELEMENT_SCHEMA).write.parquet(os.path.join(folder, "osm_elements.parquet"))
    return folder, nodes


def test_words_in_any_script(spark, building):
    folder, nodes = building
    words = {(r.word, r.osm_id) for r in search.build_search_index(spark, folder).collect()}
    bakery, books = nodes[1, 1.5], nodes[5.5, 1.5]
    assert {("strasse", bakery), ("bäcker", bakery), ("abc", books), ("12", books), ("hall", -2), ("7", -2)} <= words
    places = spark.createDataFrame([("area", 1, {"name": "a_b  A", "name:ja": "駅 ①", "other": "x"}), ("area", 2, {"name": "--"}), ("area", 3, None)], "source string, osm_id long, tags map<string,string>")
    assert sorted((r.word, r.osm_id) for r in search.place_words(places).collect()) == [("1", 1), ("a", 1), ("b", 1), ("駅", 1)]
