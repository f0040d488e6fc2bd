"""Planar helpers: representative points, validity, union area, clipping."""

import numpy as np
import pytest

from storey.functions import planar as G
from storey.functions.projection import polygon_area
from storey.operators.elements import stitch_members


def ring(*pts):
    return np.array(pts, dtype=float)


TRIANGLE = [[ring((0, 1), (0, 2), (2, 1), (0, 1))]]
TRIANGLE_COLLINEAR = [[ring((0, 1), (0, 2), (2, 1), (1, 1), (0, 1))]]
U_SHAPE = [[ring((0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (1, 2), (1, 6), (0, 6), (0, 0))]]
HOLED = [[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), ring((2, 2), (6, 2), (6, 8), (2, 8), (2, 2))]]
BOWTIE = [[ring((0, 0), (2, 2), (2, 0), (0, 2), (0, 0))]]


def test_interior_points():
    assert G.interior_point(TRIANGLE) == pytest.approx((0.5, 1.5))
    assert G.interior_point(U_SHAPE) == pytest.approx((5, 4))
    assert G.interior_point(HOLED) == pytest.approx((8, 5))


def test_centroids():
    assert G.centroid(TRIANGLE) == pytest.approx((2 / 3, 4 / 3))
    assert G.centroid(U_SHAPE) == pytest.approx((3.25, 2.5))
    assert G.centroid(HOLED) == pytest.approx((5.3158, 5), abs=1e-4)


def test_hull_counts():
    pts = lambda parts: np.concatenate([r for rings in parts for r in rings])
    assert G.hull_vertex_count(pts(TRIANGLE)) == 4
    assert G.hull_vertex_count(pts(TRIANGLE_COLLINEAR)) == 4
    assert G.hull_vertex_count(pts(U_SHAPE)) == 5
    assert G.hull_vertex_count(pts(HOLED)) == 5


def test_validity():
    assert G.is_valid_polygon(TRIANGLE)
    assert G.is_valid_polygon(HOLED)
    assert G.is_valid_polygon(U_SHAPE)
    assert not G.is_valid_polygon(BOWTIE)
    open_ring = [[ring((0, 0), (1, 0), (1, 1))]]
    assert not G.is_valid_polygon(open_ring)
    hole_outside = [[ring((0, 0), (1, 0), (1, 1), (0, 1), (0, 0)), ring((5, 5), (6, 5), (6, 6), (5, 5))]]
    assert not G.is_valid_polygon(hole_outside)


def test_union_area_of_shared_edge_and_overlap():
    a = [[ring((0, 0), (0, 1), (1, 1), (1, 0), (0, 0))]]
    b = [[ring((0, 1), (0, 2), (2, 1), (1, 1), (0, 1))]]
    assert G.union_area([a, b]) == pytest.approx(2.0)
    assert G.union_area([a, a]) == pytest.approx(1.0)
    c = [[ring((4, 4), (4, 5), (5, 5), (5, 4), (4, 4))]]
    assert G.union_area([a, c]) == pytest.approx(2.0)
    assert G.union_area([HOLED]) == pytest.approx(76.0)


def test_union_area_split_over_cells_adds_up():
    rng = np.random.default_rng(7)
    polys = []
    for _ in range(25):
        x, y = rng.uniform(0, 50, 2)
        w, h = rng.uniform(1, 15, 2)
        polys.append([[ring((x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y))]])
    whole = G.union_area(polys)
    pieces = sum(G.union_area(polys, (cx, cy, cx + 10, cy + 10)) for cx in range(0, 70, 10) for cy in range(0, 70, 10))
    assert pieces == pytest.approx(whole, rel=1e-9)
    # brute force on a fine grid of sample points
    xs = np.arange(0.05, 70, 0.1)
    gx, gy = np.meshgrid(xs, xs)
    inside = np.zeros_like(gx, dtype=bool)
    for p in polys:
        r = p[0][0]
        inside |= (gx >= r[:, 0].min()) & (gx <= r[:, 0].max()) & (gy >= r[:, 1].min()) & (gy <= r[:, 1].max())
    assert whole == pytest.approx(inside.sum() * 0.01, rel=0.02)


def test_clip_square_and_line():
    sq = ring((-5, -5), (5, -5), (5, 5), (-5, 5), (-5, -5))
    [[c]] = G.clip_part([sq], (0, 0, 10, 10))
    assert abs(G.signed_area(c)) == pytest.approx(25)
    pieces = G.clip_line(ring((-5, 1), (5, 1), (5, 20)), (0, 0, 10, 10))
    assert len(pieces) == 1 and pieces[0][0].tolist() == [0, 1] and pieces[0][-1].tolist() == [5, 10]


def test_line_inside_the_box_stays_whole():
    rng = np.random.default_rng(1)
    for _ in range(200):
        line = rng.uniform(0.001, 9.999, (rng.integers(2, 12), 2))
        pieces = G.clip_line(line, (0, 0, 10, 10))
        assert len(pieces) == 1 and (pieces[0] == line).all()


def test_hole_inside_a_hole_is_invalid():
    square = lambda a, b: ring((a, a), (a, b), (b, b), (b, a), (a, a))
    assert not G.is_valid_polygon([[square(0, 10), square(1, 9), square(3, 5)]])
    assert G.is_valid_polygon([[square(0, 10), square(1, 3), square(4, 5)]])


def test_clip_takes_a_concave_shape_apart():
    # a comb with two teeth inside the box, its back outside
    comb = ring((-9, 1), (4, 1), (4, 2), (-5, 2), (-5, 6), (3, 6), (3, 8), (-9, 8), (-9, 1))
    parts = G.clip_part([comb], (0, 0, 10, 10))
    assert sorted(abs(G.signed_area(p[0])) for p in parts) == pytest.approx([4, 6])
    assert sorted((p[0][:, 1].min(), p[0][:, 1].max()) for p in parts) == [(1, 2), (6, 8)]


def test_clip_keeps_holes_and_opens_those_on_the_edge():
    square = lambda x, y, d: ring((x, y), (x, y + d), (x + d, y + d), (x + d, y), (x, y))
    parts = G.clip_part([square(-5, -5, 20), square(2, 2, 1), square(-1, 5, 2)], (0, 0, 10, 10))
    assert len(parts) == 1 and len(parts[0]) == 2
    assert abs(G.signed_area(parts[0][0])) == pytest.approx(98) and abs(G.signed_area(parts[0][1])) == pytest.approx(1)


def test_clip_area_equals_union_area_in_the_box():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = rng.integers(3, 14)
        turn, far = np.sort(rng.uniform(0, 2 * np.pi, n)), rng.integers(1, 9, n)
        star = np.round(np.column_stack([5 + far * np.cos(turn), 5 + far * np.sin(turn)]), int(rng.integers(0, 3)))
        star = np.vstack([star, star[:1]])
        if not G.is_valid_polygon([[star]]):
            continue
        box = (2, 3, 8, 9)
        parts = G.clip_part([star], box)
        assert sum(abs(G.signed_area(p[0])) for p in parts) == pytest.approx(G.union_area([[[star]]], box), abs=1e-9)


def test_self_crossing_member_takes_nothing_away():
    square = [[ring((0, 0), (0, 4), (4, 4), (4, 0), (0, 0))]]
    bow_tie = [[ring((1, 1), (3, 3), (3, 1), (1, 3), (1, 1))]]
    assert G.union_area([square, bow_tie]) == pytest.approx(16)
    assert G.union_area([bow_tie]) == pytest.approx(2)
    inf = float("inf")
    assert G.union_area([square], (-inf, 1, 2, inf)) == pytest.approx(6)


def test_area_far_from_the_origin(spark):
    corners = [(0.0, 0.0), (0.5, 0.0), (0.5, 0.25), (0.0, 0.25), (0.0, 0.0)]
    ring = [(x + 13000000.0, y + 6000000.0) for x, y in corners]
    assert G.signed_area(np.array(ring)) == 0.125
    shape = spark.createDataFrame([(("polygon", [[ring]]),)], "geometry struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>")
    assert shape.select(polygon_area("geometry")).first()[0] == 0.125


def test_centroid_far_from_the_origin():
    rng = np.random.default_rng(4)
    for x, y in ((1.9e7, 1.9e7), (-1.2e7, 6.1e6), (1.3e6, 6.2e6)):
        square = np.array([[0, 0], [12.5, 0], [12.5, 8.25], [0, 8.25], [0, 0]])
        assert np.allclose(G.centroid([[square + (x, y)]]), (x + 6.25, y + 4.125), rtol=0, atol=1e-3)
        ring = rng.random((3, 2)) * 10
        assert np.allclose(G.centroid([[np.vstack([ring, ring[:1]]) + (x, y)]]), ring.mean(axis=0) + (x, y), rtol=0, atol=1e-3)


def test_hole_that_touches_its_shell_nests():
    def way(pos, role, ring):
        xs, ys = zip(*ring)
        return {"pos": pos, "role": role, "first_ref": pos, "last_ref": pos, "xs": xs, "ys": ys}

    shell = way(0, "outer", [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)])
    for first in ((10, 5), (5, 10), (0, 5), (5, 0)):
        hole = way(1, "inner", [first, (6, 6), (4, 5), first])
        area, shape = stitch_members([shell, hole])
        assert len(shape["parts"]) == 1 and len(shape["parts"][0]) == 2 and area < 100
    assert stitch_members([shell, way(1, "inner", [(10, 5), (12, 6), (12, 5), (10, 5)])]) is None


def test_validity_of_a_very_long_ring():
    turn = np.linspace(0, 2 * np.pi, 100_001)[:-1]
    far = 1000 + 20 * np.sin(turn * 500)
    circle = np.column_stack([far * np.cos(turn), far * np.sin(turn)])
    closed = lambda r: [[np.vstack([r, r[:1]])]]
    assert G.is_valid_polygon(closed(circle))
    crossed = circle.copy()
    crossed[[70_000, 70_002]] = crossed[[70_002, 70_000]]
    crossed[70_001] += 0.001
    assert not G.is_valid_polygon(closed(crossed))
