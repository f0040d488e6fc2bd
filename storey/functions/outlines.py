"""Outline of the ground that several polygons cover together.

All borders are cut where they meet.  A piece stays when exactly one of its
sides is covered, so borders between neighbours cancel.  The pieces left are
joined into rings with the covered ground on their left.
"""

from __future__ import annotations

import numpy as np

from storey.functions.planar import _point_in_ring, interior_point, overlaps, signed_area

#: Points closer than this, in metres, are one point.
NEAR = 1e-6
#: More polygons than this are outlined in halves.
CROWD = 32


def _cut(a: np.ndarray, b: np.ndarray, points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts edges ``a -> b`` where they cross or touch: all points, the ends of each piece, and the edge it comes from."""
    low, high = np.minimum(a, b), np.maximum(a, b)
    order = np.argsort(low[:, 0], kind="stable")
    d = b - a
    size = np.hypot(*d.T)
    where, node, crossings = [], [], []
    for i, j in overlaps(low[:, 0], high[:, 0], order, low[:, 0] - NEAR, high[:, 0] + NEAR):
        close = (i != j) & (low[i] <= high[j] + NEAR).all(axis=1) & (high[i] >= low[j] - NEAR).all(axis=1)
        i, j = i[close], j[close]
        touch = np.zeros(len(i), bool)
        for end in (0, 1):  # corners of j on edge i
            p = points[ends[j, end]]
            along = ((p - a[i]) * d[i]).sum(axis=1) / size[i]
            off = np.abs((p[:, 0] - a[i, 0]) * d[i, 1] - (p[:, 1] - a[i, 1]) * d[i, 0]) / size[i]
            on = (off <= NEAR) & (along > NEAR) & (along < size[i] - NEAR)
            where.append(np.stack([i[on], along[on] / size[i][on]]))
            node.append(ends[j[on], end])
            touch |= (off <= NEAR) & (along >= -NEAR) & (along <= size[i] + NEAR)
            q = points[ends[i, end]]  # corners of i on edge j: no crossing besides
            along = ((q - a[j]) * d[j]).sum(axis=1) / size[j]
            off = np.abs((q[:, 0] - a[j, 0]) * d[j, 1] - (q[:, 1] - a[j, 1]) * d[j, 0]) / size[j]
            touch |= (off <= NEAR) & (along >= -NEAR) & (along <= size[j] + NEAR)
        rest = ~touch & (i < j)
        i, j = i[rest], j[rest]
        turn = d[i, 0] * d[j, 1] - d[i, 1] * d[j, 0]
        e = a[j] - a[i]
        with np.errstate(divide="ignore", invalid="ignore"):
            t, u = (e[:, 0] * d[j, 1] - e[:, 1] * d[j, 0]) / turn, (e[:, 0] * d[i, 1] - e[:, 1] * d[i, 0]) / turn
        hit = (turn != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
        crossings.append((i[hit], j[hit], t[hit], u[hit]))
    if crossings:
        i, j, t, u = (np.concatenate(c) for c in zip(*crossings))
        new = len(points) + np.arange(len(i))
        points = np.vstack([points, a[i] + t[:, None] * d[i]])
        where += [np.stack([i, t]), np.stack([j, u])]
        node += [new, new]
    n = np.arange(len(a))
    where = np.concatenate([np.stack([n, 0 * n]), np.stack([n, 0 * n + 1]), *where], axis=1)
    node = np.concatenate([ends[:, 0], ends[:, 1], *node])
    by_place = np.lexsort((where[1], where[0]))
    edge, node = where[0, by_place].astype(np.int64), node[by_place]
    same = edge[1:] == edge[:-1]
    return points, np.stack([node[:-1][same], node[1:][same]], axis=1), edge[1:][same]


def _merge(points: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points that are as good as equal become one."""
    _, first, at = np.unique(np.round(points / NEAR).astype(np.int64), axis=0, return_index=True, return_inverse=True)
    return points[first], at.ravel()[ends]


def _one_sided(points: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Border pieces with covered ground on one side only, as ``(from, to)`` with that ground on the left."""
    flip = ends[:, 0] > ends[:, 1]
    ends = np.where(flip[:, None], ends[:, ::-1], ends)
    # a piece that a member has twice is no border of it
    key, times = np.unique(np.column_stack([ends, owner]), axis=0, return_counts=True)
    key = key[times % 2 == 1]
    if not len(key):
        return np.zeros((0, 2), np.int64)
    pieces, at = np.unique(key[:, :2], axis=0, return_inverse=True)
    at, member = at.ravel(), key[:, 2]
    p, q = points[pieces[:, 0]], points[pieces[:, 1]]
    steep = np.abs(q[:, 1] - p[:, 1]) > np.abs(q[:, 0] - p[:, 0])
    members = int(member.max()) + 1
    bottom, top = np.full((members, 2), np.inf), np.full((members, 2), -np.inf)
    for end in (p, q):
        np.minimum.at(bottom, member, end[at])
        np.maximum.at(top, member, end[at])
    out = []
    for axis in (0, 1):  # flat pieces look up, steep ones to the right
        some = np.flatnonzero(steep == bool(axis))
        if not len(some):
            continue
        middle = (p[some] + q[some]) / 2
        a, b = p[at], q[at]
        low, high = np.minimum(a[:, axis], b[:, axis]), np.maximum(a[:, axis], b[:, axis])
        beyond = [np.zeros(0, np.int64)]  # (piece, member) with an odd number of the member's borders beyond the piece
        for i, j in overlaps(low, high, np.argsort(low, kind="stable"), middle[:, axis], middle[:, axis]):
            m, across = middle[i, axis], middle[i, 1 - axis]
            # a member that lies beyond the piece as a whole has an even number of borders there
            over = (low[j] <= m) & (high[j] > m) & (at[j] != some[i]) & (bottom[member[j], 1 - axis] <= across) & (top[member[j], 1 - axis] >= across)
            i, j, m, across = i[over], j[over], m[over], across[over]
            level = a[j, 1 - axis] + (m - a[j, axis]) * (b[j, 1 - axis] - a[j, 1 - axis]) / (b[j, axis] - a[j, axis])
            above = level > across
            found, n = np.unique(i[above] * members + member[j[above]], return_counts=True)
            beyond.append(found[n % 2 == 1])
        found, n = np.unique(np.concatenate(beyond), return_counts=True)
        odd = found[n % 2 == 1]
        place = np.full(len(pieces), -1)
        place[some] = np.arange(len(some))
        here = place[at] >= 0
        own = place[at[here]] * members + member[here]
        far, near = np.zeros(len(some), bool), np.zeros(len(some), bool)
        far[odd // members] = True
        # crossing its own border, a member changes sides
        near[np.setxor1d(odd, own) // members] = True
        one = far != near
        ahead = (q[some] - p[some])[:, axis] > 0
        # going on along the axis, "up" is on the left of a flat piece and "right" on the right of a steep one
        keep_way = (far == ahead) if axis == 0 else (far != ahead)
        out.append(np.where(keep_way[one, None], pieces[some[one]], pieces[some[one]][:, ::-1]))
    return np.concatenate(out)


def _rings(points: np.ndarray, pieces: np.ndarray) -> list[np.ndarray]:
    """Closed rings of directed border pieces; where several meet, each ring stays with the ground it encloses."""
    away: dict[int, list[int]] = {}
    for k, a in enumerate(pieces[:, 0].tolist()):
        away.setdefault(a, []).append(k)
    d = points[pieces[:, 1]] - points[pieces[:, 0]]
    angle = np.arctan2(d[:, 1], d[:, 0])
    left, rings = set(range(len(pieces))), []
    for k in range(len(pieces)):
        if k not in left:
            continue
        path: list[int] = []  # pieces of the ring so far
        seen: dict[int, int] = {}  # where the ring came through a point
        while True:
            left.discard(k)
            seen[int(pieces[k, 0])] = len(path)
            path.append(k)
            end = int(pieces[k, 1])
            if end in seen:  # a loop is closed; what came before it goes on
                loop = path[seen[end] :]
                rings.append(points[np.append(pieces[loop, 0], end)])
                path = path[: seen[end]]
                for e in loop:
                    del seen[int(pieces[e, 0])]
                if not path:
                    break
            back = angle[k] + np.pi
            open_ways = [e for e in away.get(end, []) if e in left]
            if not open_ways:
                break
            k = min(open_ways, key=lambda e: (back - angle[e] - 1e-12) % (2 * np.pi))
    return rings


def outline(polygons: list) -> list[list[np.ndarray]]:
    """Parts (shell, then holes) of the ground that at least one of ``polygons`` covers.

    A polygon covers what its rings enclose an odd number of times.  Parts that
    meet only in single points stay apart.  A crowd is outlined in halves that
    lie side by side, and then as two polygons, so borders inside it meet only
    their neighbours.
    """
    if len(polygons) > CROWD:
        middles = np.array([np.mean([ring.mean(axis=0) for part in parts for ring in part if len(ring)] or [[0.0, 0.0]], axis=0) for parts in polygons])
        order = np.argsort(middles[:, int(np.argmax(np.ptp(middles, axis=0)))], kind="stable")
        half = len(order) // 2
        polygons = [outline([polygons[k] for k in side]) for side in (order[:half], order[half:])]
    rings = [(k, ring) for k, parts in enumerate(polygons) for part in parts for ring in part if len(ring) > 2]
    if not rings:
        return []
    origin = rings[0][1][0]
    points = np.concatenate([ring for _, ring in rings]) - origin
    sizes = np.array([len(ring) for _, ring in rings])
    starts = np.delete(np.arange(len(points)), np.cumsum(sizes) - 1)
    owner = np.repeat([k for k, _ in rings], sizes - 1)
    points, ends = _merge(points, np.stack([starts, starts + 1], axis=1))
    real = ends[:, 0] != ends[:, 1]
    ends, owner = ends[real], owner[real]
    if not len(ends):
        return []
    points, ends, edge = _cut(points[ends[:, 0]], points[ends[:, 1]], points, ends)
    points, ends = _merge(points, ends)
    real = ends[:, 0] != ends[:, 1]
    found = [(signed_area(r), r) for r in _rings(points, _one_sided(points, ends[real], owner[edge[real]]))]
    shells = sorted(((area, ring) for area, ring in found if area > 0), key=lambda s: (s[0], s[1].min(axis=0).tolist()))
    parts = [[ring] for _, ring in shells]
    sizes = np.array([area for area, _ in shells])
    low, high = (np.array([end(ring, axis=0) for _, ring in shells]).reshape(-1, 2) for end in (np.min, np.max))
    for area, hole in found:
        if area < 0:
            x, y = interior_point([[hole]]) or hole[0]
            near = np.flatnonzero((sizes > -area) & (low <= (x, y)).all(axis=1) & (high >= (x, y)).all(axis=1))
            around = next((k for k in near if _point_in_ring(x, y, shells[k][1])), None)
            if around is not None:
                parts[around].append(hole)
    return [[ring + origin for ring in part] for part in parts]
