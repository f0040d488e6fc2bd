"""Outlines of merged polygons: known shapes, and area and reach of random ones."""

import time

import numpy as np
import pytest

from storey.functions.outlines import outline
from storey.functions.planar import _point_in_ring, polygon_area, union_area


def box(x0, y0, x1, y1):
    return np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], float)


def length(parts):
    return sum(np.hypot(*np.diff(r, axis=0).T).sum() for p in parts for r in p)


AT = np.array([1.3e6, 6.1e6])


@pytest.mark.parametrize(
    "members,pieces,holes,area,border",
    [
        ([[[box(0, 0, 2, 2)]], [[box(2, 0, 4, 2)]]], 1, 0, 8, 12),  # shared edge
        ([[[box(0, 0, 2, 2)]], [[box(2, 1, 4, 3)]]], 1, 0, 8, 14),  # part of an edge
        ([[[box(0, 0, 2, 2)]], [[box(1, 1, 3, 3)]]], 1, 0, 7, 12),  # overlap
        ([[[box(0, 0, 2, 2)]], [[box(2, 2, 3, 3)]]], 2, 0, 5, 12),  # one common point
        ([[[box(0, 0, 9, 9), box(2, 2, 7, 7)]], [[box(2, 2, 4, 7)]]], 1, 1, 66, 52),  # a hole partly filled
        ([[[box(0, 0, 9, 9), box(2, 2, 7, 7)]], [[box(1, 1, 8, 8)]]], 1, 0, 81, 36),  # a hole covered
        ([[[box(0, 0, 9, 9), box(2, 2, 7, 7)]], [[box(3, 3, 4, 4)]]], 2, 1, 57, 60),  # an island
        ([[[box(0, 0, 2, 2)]], [[box(0, 0, 2, 2)]], [[box(0, 0, 1, 1)]]], 1, 0, 4, 8),  # copies
        ([[[np.array([[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]], float)]]], 2, 0, 2, 4 + 4 * 2**0.5),  # crosses itself
        ([[[box(0, 0, 1, 0)]]], 0, 0, 0, 0),
    ],
)
def test_known_shapes(members, pieces, holes, area, border):
    moved = [[[r + AT for r in p] for p in m] for m in members]
    for some in (moved, moved[::-1]):
        parts = outline(some)
        assert (len(parts), sum(len(p) - 1 for p in parts)) == (pieces, holes)
        assert polygon_area(parts) == pytest.approx(area, abs=1e-6) and length(parts) == pytest.approx(border, abs=1e-5)


def test_random_polygons():
    rng = np.random.default_rng(8)
    for _ in range(150):
        members = []
        for _ in range(rng.integers(1, 12)):
            if rng.random() < 0.5:
                x, y = rng.integers(0, 12, 2)
                ring = box(x, y, x + rng.integers(1, 5), y + rng.integers(1, 5))
            else:
                ring = rng.random((rng.integers(3, 7), 2)) * 12
                ring = np.vstack([ring, ring[:1]])
            members.append([[ring + AT]])
        parts = outline(members)
        assert polygon_area(parts) == pytest.approx(union_area(members), abs=1e-4)
        for x, y in rng.random((40, 2)) * 14 - 1 + AT:
            covered = any(_point_in_ring(x, y, m[0][0]) for m in members)
            assert covered == any(sum(_point_in_ring(x, y, r) for r in p) % 2 == 1 for p in parts)


def test_crowded_floor_is_outlined_in_time_that_follows_its_size():
    rng = np.random.default_rng(5)
    corners, sides = rng.uniform(0, 60, (500, 2)), rng.uniform(5, 15, (500, 2))
    crowd = [[[np.array([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]) @ np.array([[1.0, 0.3], [-0.3, 1.0]]) * side + corner]] for corner, side in zip(corners, sides)]
    start = time.monotonic()
    parts = outline(crowd)
    assert time.monotonic() - start < 8
    assert polygon_area(parts) == pytest.approx(union_area(crowd), abs=1e-6)
