"""Joins by contact and linked groups, against plain Python."""

import random

import numpy as np
import pytest
from storey.operators.groups import linked_groups


def _square(x, y, size=1.0):
    return np.array([[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]], float)


def test_groups_follow_long_chains_and_rings(spark):
    order = list(range(40))
    random.Random(2).shuffle(order)
    links = list(zip(order, order[1:])) + [(100, 101), (101, 102), (102, 100), (100, 101), (7, 7), (200, 200)]
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 0 for n in range(40)}, 100: 100, 101: 100, 102: 100}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_sizes_known_of_groups_stay_small(spark):
    order = list(range(40))
    random.Random(2).shuffle(order)
    found = linked_groups(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"))
    assert int(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()).bit_length() < 40
