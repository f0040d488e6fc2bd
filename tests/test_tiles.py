"""Tile expiry lists, tile expansion and vector tile encoding."""

from storey.operators import vector_tiles as VT


def brute_expand(tiles, minzoom, maxzoom):
    out = set()
    for z, x, y in tiles:
        for zz in range(minzoom, maxzoom + 1):
            if zz <= z:
                out.add((zz, x >> (z - zz), y >> (z - zz)))
            else:
                d = zz - z
                for xx in range(x << d, (x << d) + (1 << d)):
                    for yy in range(y << d, (y << d) + (1 << d)):
                        out.add((zz, xx, yy))
    return out


def test_tile_encoding_round_trip():
    feats = {
        "poi": [(51, {"name": "A", "level": "1", "rank": "2"}, VT.GEOM_POINT, [9, 50, 34])],
        "area": [(None, {"class": "room", "is_poi": "false", "level": "-0.5"}, VT.GEOM_POLYGON, [9, 0, 0, 26, 20, 0, 0, 20, 19, 0, 15])],
    }
    raw = VT.encode_tile(feats)
    import gzip

    decoded = VT.decode_tile(gzip.compress(raw, mtime=0))
    assert decoded["poi"][0][0] == 51 and decoded["poi"][0][1] == {"name": "A", "level": 1, "rank": 2}
    assert decoded["area"][0][1] == {"class": "room", "is_poi": False, "level": -0.5}
    assert list(decoded) == ["area", "poi"]


def test_clip_feature_drops_collapsed_and_keeps_edge_points():
    z, x, y = 17, 100, 200
    t = 2 * VT.H / 2**z
    west, north = -VT.H + x * t, VT.H - y * t
    import numpy as np

    pt = [[np.array([[west, north]])]]
    g, cmds, env = VT.clip_feature("point", pt, z, x, y, 4)
    assert env == (0, 0, 0, 0)
    far = [[np.array([[west - t, north]])]]
    assert VT.clip_feature("point", far, z, x, y, 4) is None
    tiny = [[np.array([[west + 1e-6, north - 1e-6], [west + 2e-6, north - 1e-6], [west + 2e-6, north - 2e-6], [west + 1e-6, north - 1e-6]])]]
    assert VT.clip_feature("polygon", tiny, z, x, y, 4) is None
