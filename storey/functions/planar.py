"""Small planar geometry helpers used inside Arrow-batched Spark tasks.

A polygon is a list of parts; a part is a list of rings; a ring is an ``(n, 2)``
numpy array, closed (first vertex repeated at the end).  Ring 0 of a part is
its shell.  These helpers work on one feature (or one bounded group) at a time;
Spark partitions and shuffles the work.
"""

from __future__ import annotations

import numpy as np


# ---------------------------------------------------------------------------
# flat <-> nested conversion


def split_rings(xs, ys, ring_sizes, part_rings):
    """Rebuild parts/rings from flat coordinate arrays and ring/part counts."""
    xs = np.asarray(xs, dtype=float)
    ys = np.asarray(ys, dtype=float)
    parts = []
    pos = 0
    ring_iter = iter(ring_sizes)
    for n_rings in part_rings:
        rings = []
        for _ in range(int(n_rings)):
            n = int(next(ring_iter))
            rings.append(np.column_stack([xs[pos:pos + n], ys[pos:pos + n]]))
            pos += n
        parts.append(rings)
    return parts


# ---------------------------------------------------------------------------
# measures


def signed_area(ring: np.ndarray) -> float:
    if len(ring) < 3:
        return 0.0
    # measured from the first vertex: far from the origin, products of full coordinates lose the decimals
    x, y = (ring - ring[0]).T
    return float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1])) / 2.0


def polygon_area(parts) -> float:
    total = 0.0
    for rings in parts:
        if not rings:
            continue
        total += abs(signed_area(rings[0])) - sum(abs(signed_area(r)) for r in rings[1:])
    return total


def centroid(parts):
    """Area centroid of a polygon with holes; ``None`` for zero area."""
    a_sum = 0.0
    cx = 0.0
    cy = 0.0
    # measured from the first vertex, as in signed_area
    origin = next((ring[0] for rings in parts for ring in rings if len(ring)), np.zeros(2))
    for rings in parts:
        for i, ring in enumerate(rings):
            if len(ring) < 3:
                continue
            (x0, y0), (x1, y1) = (ring[:-1] - origin).T, (ring[1:] - origin).T
            cross = x0 * y1 - x1 * y0
            a = cross.sum() / 2.0
            sign = 1.0 if i == 0 else -1.0
            # orient shells positive, holes negative
            s = sign * (1.0 if a >= 0 else -1.0)
            a_sum += s * a
            cx += s * ((x0 + x1) * cross).sum() / 6.0
            cy += s * ((y0 + y1) * cross).sum() / 6.0
    if a_sum == 0:
        return None
    return float(origin[0] + cx / a_sum), float(origin[1] + cy / a_sum)


def interior_point(parts):
    """Label point by horizontal scan.

    With ``m`` the middle of the envelope's y range, ``lo`` the greatest vertex
    y at or below ``m`` and ``hi`` the least vertex y above it, intersect the
    line ``y = (lo + hi) / 2`` with all rings and return the midpoint of the
    widest inside span (leftmost on ties).
    """
    rings = [r for rings in parts for r in rings if len(r) >= 2]
    if not rings:
        return None
    allv = np.concatenate(rings)
    ys = allv[:, 1]
    ymin, ymax = ys.min(), ys.max()
    m = (ymin + ymax) / 2.0
    below = ys[ys <= m]
    above = ys[ys > m]
    if len(below) == 0 or len(above) == 0:
        # zero height: every vertex on one line
        xs = allv[:, 0]
        return (xs.min() + xs.max()) / 2.0, ymin
    c = (below.max() + above.min()) / 2.0
    crossings = []
    for r in rings:
        y0, y1 = r[:-1, 1], r[1:, 1]
        x0, x1 = r[:-1, 0], r[1:, 0]
        hit = ((y0 <= c) & (y1 > c)) | ((y1 <= c) & (y0 > c))
        if hit.any():
            t = (c - y0[hit]) / (y1[hit] - y0[hit])
            crossings.append(x0[hit] + t * (x1[hit] - x0[hit]))
    if not crossings:
        return None
    xs = np.sort(np.concatenate(crossings))
    if len(xs) < 2:
        return None
    best = None
    for i in range(0, len(xs) - 1, 2):
        w = xs[i + 1] - xs[i]
        if best is None or w > best[0]:
            best = (w, (xs[i] + xs[i + 1]) / 2.0)
    return best[1], c


def hull_vertex_count(points: np.ndarray) -> int:
    """Vertices of the convex hull ring, closing vertex included; collinear points excluded."""
    pts = np.unique(points, axis=0)
    if len(pts) < 3:
        return len(pts) + (1 if len(pts) > 1 else 0)
    order = np.lexsort((pts[:, 1], pts[:, 0]))
    pts = pts[order]

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower: list = []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    upper: list = []
    for p in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    hull = lower[:-1] + upper[:-1]
    if len(hull) < 3:
        return len(hull) + 1
    return len(hull) + 1


# ---------------------------------------------------------------------------
# validity

#: Pairs of segments looked at together.
BLOCK = 1_000_000


def _segments(ring: np.ndarray) -> np.ndarray:
    keep = np.ones(len(ring), dtype=bool)
    keep[1:] = np.any(ring[1:] != ring[:-1], axis=1)
    r = ring[keep]
    return np.stack([r[:-1], r[1:]], axis=1)  # (n, 2, 2)


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def overlaps(low: np.ndarray, high: np.ndarray, order: np.ndarray, at_low: np.ndarray, at_high: np.ndarray):
    """Blocks of pairs ``(i, j)`` where range ``j``, taken in ``order`` of its low end, may overlap ``[at_low, at_high]`` of ``i``."""
    reach = np.maximum.accumulate(high[order])
    first, last = np.searchsorted(reach, at_low), np.searchsorted(low[order], at_high, side="right")
    counts = np.maximum(last - first, 0)
    cuts = np.searchsorted(np.cumsum(counts), np.arange(BLOCK, counts.sum() + BLOCK, BLOCK), side="left") + 1
    for a, b in zip(np.concatenate([[0], cuts[:-1]]), cuts):
        n = counts[a:b]
        if n.sum():
            i = np.repeat(np.arange(a, min(b, len(counts))), n)
            yield i, order[np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + first[i]]


def _meetings(sa: np.ndarray, sb: np.ndarray):
    """Pairs of segments ``i`` of ``sa`` and ``j`` of ``sb`` with a common point: ``(i, j, proper, overlap)``, a block at a time.

    ``proper`` ones cross, ``overlap`` ones lie on one line.
    """
    low, high = sb.min(axis=1), sb.max(axis=1)
    for i, j in overlaps(low[:, 0], high[:, 0], np.argsort(low[:, 0], kind="stable"), sa[:, :, 0].min(axis=1), sa[:, :, 0].max(axis=1)):
        near = (sa[i].min(axis=1) <= high[j]).all(axis=1) & (sa[i].max(axis=1) >= low[j]).all(axis=1)
        i, j = i[near], j[near]
        (p1, q1), (p2, q2) = sa[i].transpose(1, 2, 0), sb[j].transpose(1, 2, 0)
        o1, o2 = np.sign(_orient(*p1, *q1, *p2)), np.sign(_orient(*p1, *q1, *q2))
        o3, o4 = np.sign(_orient(*p2, *q2, *p1)), np.sign(_orient(*p2, *q2, *q1))
        touch = (o1 * o2 <= 0) & (o3 * o4 <= 0)
        yield i[touch], j[touch], ((o1 * o2 < 0) & (o3 * o4 < 0))[touch], ((o1 == 0) & (o2 == 0))[touch]


def _point_in_ring(px: float, py: float, ring: np.ndarray) -> bool:
    x0, y0 = ring[:-1, 0], ring[:-1, 1]
    x1, y1 = ring[1:, 0], ring[1:, 1]
    hit = ((y0 <= py) & (y1 > py)) | ((y1 <= py) & (y0 > py))
    if not hit.any():
        return False
    t = (py - y0[hit]) / (y1[hit] - y0[hit])
    xs = x0[hit] + t * (x1[hit] - x0[hit])
    return bool((xs > px).sum() % 2 == 1)


def _ring_is_simple(ring: np.ndarray) -> bool:
    if len(ring) < 4 or np.any(ring[0] != ring[-1]):
        return False
    seg = _segments(ring)
    n = len(seg)
    if n < 3:
        return False
    if abs(signed_area(np.concatenate([seg[:, 0], seg[-1:, 1]]))) == 0:
        return False
    for i, j, _, _ in _meetings(seg, seg):
        apart = np.abs(i - j)
        if np.any((apart > 1) & (apart < n - 1)):
            return False
    # spikes: consecutive segments folding back on themselves
    a = seg[:, 0]
    b = seg[:, 1]
    nxt = np.roll(np.arange(n), -1)
    c = b[nxt]
    cr = _orient(a[:, 0], a[:, 1], b[:, 0], b[:, 1], c[:, 0], c[:, 1])
    dot = (a[:, 0] - b[:, 0]) * (c[:, 0] - b[:, 0]) + (a[:, 1] - b[:, 1]) * (c[:, 1] - b[:, 1])
    if np.any((cr == 0) & (dot > 0)):
        return False
    return True


def is_valid_polygon(parts) -> bool:
    """Simple-features validity: simple closed rings, holes inside shells, no crossings."""
    if not parts:
        return False
    all_segments = []
    for rings in parts:
        if not rings:
            return False
        for ring in rings:
            if not _ring_is_simple(ring):
                return False
        shell = rings[0]
        for hole in rings[1:]:
            inside = [_point_in_ring(px, py, shell) for px, py in hole[:-1]]
            if not any(inside):
                return False
            if any(other is not hole and all(_point_in_ring(px, py, other) for px, py in hole[:-1]) for other in rings[1:]):
                return False
        all_segments.append([_segments(r) for r in rings])
    # rings of one part, and rings of different parts, may touch but not cross
    flat = [(pi, ri, s) for pi, rs in enumerate(all_segments) for ri, s in enumerate(rs)]
    for i in range(len(flat)):
        for j in range(i + 1, len(flat)):
            if any(proper.any() or overlap.any() for _, _, proper, overlap in _meetings(flat[i][2], flat[j][2])):
                return False
    # parts must not lie inside one another
    for i, ri in enumerate(parts):
        for j, rj in enumerate(parts):
            if i == j:
                continue
            vx, vy = ri[0][0]
            if _point_in_ring(vx, vy, rj[0]) and not any(_point_in_ring(vx, vy, h) for h in rj[1:]):
                return False
    return True


# ---------------------------------------------------------------------------
# union area by vertical slabs


def _edges(polygons) -> tuple[np.ndarray, np.ndarray]:
    """Edges ``x1, y1, x2, y2`` of all rings, and for each the number of the part it belongs to."""
    edges, owner, k = [np.zeros((0, 4))], [np.zeros(0, dtype=np.int64)], 0
    for parts in polygons:
        for rings in parts:
            for ring in rings:
                edges.append(np.hstack([ring[:-1], ring[1:]]))
                owner.append(np.full(len(ring) - 1, k))
            k += 1
    return np.concatenate(edges), np.concatenate(owner)


def _crossing_xs(ax, ay, bx, by) -> list[np.ndarray]:
    """x of every point where two edges meet; a block of edges at a time, so memory does not grow with the square."""
    n, found = len(ax), []
    step = max(1, 2_000_000 // max(n, 1))
    dx, dy = bx - ax, by - ay
    for s in range(0, n, step):
        i = slice(s, s + step)
        ex, ey = ax[None, :] - ax[i, None], ay[None, :] - ay[i, None]
        denom = dx[i, None] * dy[None, :] - dy[i, None] * dx[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (ex * dy[None, :] - ey * dx[None, :]) / denom
            u = (ex * dy[i, None] - ey * dx[i, None]) / denom
        ok = (denom != 0) & (t >= 0) & (t <= 1) & (u >= 0) & (u <= 1)
        found.append((ax[i, None] + t * dx[i, None])[ok])
    return found


def union_area(polygons, box=None) -> float:
    """Area of the union of polygons, optionally restricted to ``box = (x0, y0, x1, y1)``, whose sides may be infinite.

    Between consecutive breakpoints (vertex x values, pairwise edge crossings
    and box crossings) the covered length of a vertical line changes linearly,
    so the area of each slab is its width times the covered length at its
    middle.  A part covers what lies between its first and second edge along
    the line, its third and fourth, and so on; so a ring that crosses itself
    takes nothing away from its neighbours.
    """
    x0, y0, x1, y1 = box or (-np.inf, -np.inf, np.inf, np.inf)
    edges, owner = _edges(polygons)
    lo, hi = np.minimum(edges[:, 0], edges[:, 2]), np.maximum(edges[:, 0], edges[:, 2])
    used = (lo < hi) & (lo < x1) & (hi > x0)
    edges, owner, lo, hi = edges[used], owner[used], lo[used], hi[used]
    if not len(edges):
        return 0.0
    ax, ay, bx, by = edges.T
    breaks = [ax, bx, np.array([x0, x1]), *_crossing_xs(ax, ay, bx, by)]
    for yc in (y0, y1):
        if np.isfinite(yc):
            with np.errstate(divide="ignore", invalid="ignore"):
                t = (yc - ay) / (by - ay)
            breaks.append((ax + t * (bx - ax))[(by != ay) & (t > 0) & (t < 1)])
    xs = np.unique(np.concatenate(breaks))
    xs = xs[np.isfinite(xs) & (xs >= x0) & (xs <= x1)]
    if len(xs) < 2:
        return 0.0
    mids, widths = (xs[:-1] + xs[1:]) / 2.0, np.diff(xs)
    first, last = np.searchsorted(xs, lo), np.minimum(np.searchsorted(xs, hi), len(mids))
    # edges over each slab, to work on a bounded number of (slab, edge) pairs at a time
    load = np.cumsum(np.bincount(first, minlength=len(xs) + 1) - np.bincount(last, minlength=len(xs) + 1))[: len(mids)]
    block = np.cumsum(load) // 2_000_000
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(mids)]])
    total = 0.0
    for s0, s1 in zip(cuts[:-1], cuts[1:]):
        a, n = np.maximum(first, s0), np.maximum(np.minimum(last, s1) - np.maximum(first, s0), 0)
        e = np.repeat(np.arange(len(n)), n)
        slab = np.arange(len(e)) - np.repeat(np.cumsum(n) - n, n) + a[e]
        y = ay[e] + (mids[slab] - ax[e]) * (by[e] - ay[e]) / (bx[e] - ax[e])
        order = np.lexsort((y, owner[e], slab))  # each part has an even number of edges over a slab
        step = np.empty(len(e), dtype=np.int64)
        step[order] = np.where(np.arange(len(e)) % 2 == 0, 1, -1)
        y = np.clip(y, y0, y1)
        order = np.lexsort((-step, y, slab))
        covered = np.cumsum(step[order])[:-1] > 0
        total += float((np.diff(y[order]) * widths[slab[order][:-1]])[covered].sum())
    return total


# ---------------------------------------------------------------------------
# clipping


def _clip_side(rings, axis: int, limit: float, above: bool):
    """``(ring, is_hole)`` pairs cut to one side of the line where coordinate ``axis`` equals ``limit``.

    The pieces of the rings on that side end on the line.  Sorted along it,
    the first end belongs with the second, the third with the fourth: between
    them the line runs through the polygon.  Joining these pairs gives
    separate rings where the cut takes a polygon apart.
    """
    out, chains, ends = [], [], []
    for ring, is_hole in rings:
        inside = ring[:-1, axis] > limit if above else ring[:-1, axis] < limit
        if inside.all():
            out.append((ring, is_hole))
        if inside.all() or not inside.any():
            continue
        start = int(np.argmin(inside))
        pts, inside = np.roll(ring[:-1], -start, axis=0), np.roll(inside, -start)
        steps = np.diff(np.concatenate([inside, [False]]).astype(int))
        for i, j in zip(np.flatnonzero(steps == 1) + 1, np.flatnonzero(steps == -1)):
            chain = [pts[i - 1], *pts[i : j + 1], pts[(j + 1) % len(pts)]]
            for end, near in ((0, 1), (-1, -2)):
                p, q = chain[end], chain[near]
                slope = (p[1 - axis] - q[1 - axis]) / (p[axis] - q[axis])
                cut = np.empty(2)
                cut[axis], cut[1 - axis] = limit, q[1 - axis] + slope * (limit - q[axis]) if p[axis] != limit else p[1 - axis]
                chain[end] = cut
                # ends at one point are told apart by where their pieces go from there
                ends.append((cut[1 - axis], slope if above else -slope, len(ends)))
            chains.append(np.array(chain))
    ends.sort()
    partner = {}
    for (_, _, a), (_, _, b) in zip(ends[::2], ends[1::2]):
        partner[a], partner[b] = b, a
    left = set(range(len(chains)))
    while left:
        first = at = min(left) * 2
        pieces = []
        while True:
            left.discard(at // 2)
            pieces.append(chains[at // 2] if at % 2 == 0 else chains[at // 2][::-1])
            at = partner[at ^ 1]
            if at == first:
                break
        ring = np.concatenate(pieces)
        out.append((np.vstack([ring, ring[:1]]), False))
    return out


def clip_part(rings, box):
    """One polygon part (shell, then holes) cut to ``box``: a list of such parts, empty when nothing is left."""
    x0, y0, x1, y1 = box
    cut = [(r, i > 0) for i, r in enumerate(rings)]
    for axis, limit, above in ((0, x0, True), (0, x1, False), (1, y0, True), (1, y1, False)):
        cut = _clip_side(cut, axis, limit, above)
    parts = [[r] for r, is_hole in cut if not is_hole]
    for hole in (r for r, is_hole in cut if is_hole):
        around = [p for p in parts if len(parts) == 1 or _point_in_ring(*hole[0], p[0])]
        if around:
            around[0].append(hole)
    return parts


def clip_line(line: np.ndarray, box):
    """Liang-Barsky clip of a polyline to ``box``; returns a list of pieces."""
    x0, y0, x1, y1 = box
    pieces = []
    cur: list = []
    for i in range(len(line) - 1):
        px, py = line[i]
        qx, qy = line[i + 1]
        dx, dy = qx - px, qy - py
        t0, t1 = 0.0, 1.0
        ok = True
        for p, q in ((-dx, px - x0), (dx, x1 - px), (-dy, py - y0), (dy, y1 - py)):
            if p == 0:
                if q < 0:
                    ok = False
                    break
            else:
                r = q / p
                if p < 0:
                    t0 = max(t0, r)
                else:
                    t1 = min(t1, r)
        if not ok or t0 > t1:
            if cur:
                pieces.append(np.array(cur))
                cur = []
            continue
        # uncut ends keep their vertex, so that neighbouring segments meet exactly
        b = (px + t1 * dx, py + t1 * dy) if t1 < 1.0 else (qx, qy)
        if cur:
            cur.append(b)
        else:
            cur = [(px + t0 * dx, py + t0 * dy) if t0 > 0.0 else (px, py), b]
        if t1 < 1.0:
            pieces.append(np.array(cur))
            cur = []
    if cur:
        pieces.append(np.array(cur))
    return pieces


def round_half_up(a: np.ndarray) -> np.ndarray:
    return np.floor(np.asarray(a, dtype=float) + 0.5).astype(np.int64)


def dedupe_consecutive(a: np.ndarray) -> np.ndarray:
    if len(a) == 0:
        return a
    keep = np.ones(len(a), dtype=bool)
    keep[1:] = np.any(a[1:] != a[:-1], axis=1)
    return a[keep]

