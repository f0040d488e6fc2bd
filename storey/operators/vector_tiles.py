"""Vector tiles: clipping to tiles, geometry commands and tile assembly.

Each tile feature is clipped to its buffered tile, converted to integer tile
pixels and encoded into vector-tile geometry commands independently, in an
Arrow-batched UDF over partitions.  Only the compact per-feature commands meet
in the per-tile group that writes the protobuf message, gzips it (header time
0) and keys it by MD5.
"""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storey.functions.planar import clip_line, clip_part, dedupe_consecutive, round_half_up, signed_area, split_rings
from storey.model import BOOLEAN_FIELDS, HALF_WORLD, LAYER_ORDER, MVT_EXTENT, NUMERIC_FIELDS
from storey.operators.groups import computed_where, spread
from storey.operators.shapes import flat_geometry

H = HALF_WORLD

GEOM_POINT, GEOM_LINE, GEOM_POLYGON = 1, 2, 3


# ---------------------------------------------------------------------------
# clipping and commands


def _zigzag(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def _command(cid: int, count: int) -> int:
    return (cid & 0x7) | (count << 3)


def _encode_rings(rings, closed: bool) -> list[int]:
    out: list[int] = []
    cx = cy = 0
    for r in rings:
        pts = r[:-1] if closed else r
        out.append(_command(1, 1))
        x, y = int(pts[0][0]), int(pts[0][1])
        out += [_zigzag(x - cx), _zigzag(y - cy)]
        cx, cy = x, y
        out.append(_command(2, len(pts) - 1))
        for p in pts[1:]:
            x, y = int(p[0]), int(p[1])
            out += [_zigzag(x - cx), _zigzag(y - cy)]
            cx, cy = x, y
        if closed:
            out.append(_command(7, 1))
    return out


def clip_feature(kind, parts, z, x, y, buffer_px):
    """Clip one feature to tile ``(z, x, y)`` grown by ``buffer_px``.

    Returns ``(gtype, commands, (umin, vmin, umax, vmax))`` or ``None`` when
    the shape is empty or collapses (line under two distinct points, polygon
    of zero area).
    """
    t = 2 * H / (2**z)
    west = -H + x * t
    north = H - y * t
    scale = MVT_EXTENT / t
    lim = 16 * buffer_px
    box = (-lim, -lim, MVT_EXTENT + lim, MVT_EXTENT + lim)

    def to_px(ring):
        return np.column_stack([(ring[:, 0] - west) * scale, (north - ring[:, 1]) * scale])

    if kind == "point":
        p = to_px(parts[0][0][:1])[0]
        if not (box[0] <= p[0] <= box[2] and box[1] <= p[1] <= box[3]):
            return None
        q = round_half_up(p)
        cmds = [_command(1, 1), _zigzag(int(q[0])), _zigzag(int(q[1]))]
        return GEOM_POINT, cmds, (int(q[0]), int(q[1]), int(q[0]), int(q[1]))
    if kind == "line":
        pieces = []
        for rings in parts:
            for ring in rings:
                for piece in clip_line(to_px(ring), box):
                    q = dedupe_consecutive(round_half_up(piece))
                    if len(q) >= 2:
                        pieces.append(q)
        if not pieces:
            return None
        allp = np.concatenate(pieces)
        env = (int(allp[:, 0].min()), int(allp[:, 1].min()), int(allp[:, 0].max()), int(allp[:, 1].max()))
        return GEOM_LINE, _encode_rings(pieces, closed=False), env
    # polygon
    out_rings = []
    for rings in (cut for part in parts for cut in clip_part([to_px(r) for r in part], box)):
        part_rings = []
        for i, c in enumerate(rings):
            q = dedupe_consecutive(round_half_up(c))
            if len(q) < 4 or np.any(q[0] != q[-1]):
                if len(q) >= 3:
                    q = np.vstack([q, q[:1]]) if np.any(q[0] != q[-1]) else q
                if len(q) < 4:
                    if i == 0:
                        break
                    continue
            a = signed_area(q.astype(float))
            if a == 0:
                if i == 0:
                    break
                continue
            # exterior rings positive in tile coordinates (clockwise on screen), holes negative
            want_positive = i == 0
            if (a > 0) != want_positive:
                q = q[::-1]
            part_rings.append(q)
        if part_rings:
            out_rings.extend(part_rings)
    if not out_rings:
        return None
    allp = np.concatenate(out_rings)
    env = (int(allp[:, 0].min()), int(allp[:, 1].min()), int(allp[:, 0].max()), int(allp[:, 1].max()))
    return GEOM_POLYGON, _encode_rings(out_rings, closed=True), env


CLIP_TYPE = T.StructType(
    [
        T.StructField("gtype", T.IntegerType()),
        T.StructField("commands", T.ArrayType(T.LongType())),
        T.StructField("umin", T.IntegerType()),
        T.StructField("vmin", T.IntegerType()),
        T.StructField("umax", T.IntegerType()),
        T.StructField("vmax", T.IntegerType()),
    ]
)


@F.pandas_udf(CLIP_TYPE)
def _clip_udf(
    kind: pd.Series, xs: pd.Series, ys: pd.Series, rs: pd.Series, pr: pd.Series, z: pd.Series, x: pd.Series, y: pd.Series, b: pd.Series
) -> pd.DataFrame:
    rows = {"gtype": [], "commands": [], "umin": [], "vmin": [], "umax": [], "vmax": []}
    for k, a, bb, c, d, zz, xx, yy, buf in zip(kind, xs, ys, rs, pr, z, x, y, b):
        res = None
        if a is not None and len(a) > 0:
            parts = split_rings(a, bb, c, d)
            res = clip_feature(k, parts, int(zz), int(xx), int(yy), int(buf))
        if res is None:
            for key in rows:
                rows[key].append(None)
            continue
        g, cmds, env = res
        rows["gtype"].append(g)
        rows["commands"].append(cmds)
        rows["umin"].append(env[0])
        rows["vmin"].append(env[1])
        rows["umax"].append(env[2])
        rows["vmax"].append(env[3])
    return pd.DataFrame(
        {
            "gtype": pd.array(rows["gtype"], dtype="Int32"),
            "commands": rows["commands"],
            "umin": pd.array(rows["umin"], dtype="Int32"),
            "vmin": pd.array(rows["vmin"], dtype="Int32"),
            "umax": pd.array(rows["umax"], dtype="Int32"),
            "vmax": pd.array(rows["vmax"], dtype="Int32"),
        }
    )


def _clip_point(geometry: Column) -> Column:
    """What :func:`clip_feature` returns for a point, as columns; NULL outside the buffered tile."""
    at = F.get(F.get(F.get(geometry.getField("parts"), F.lit(0)), F.lit(0)), F.lit(0))
    t = F.lit(2 * H) / F.pow(F.lit(2.0), F.col("z"))
    scale, reach = F.lit(float(MVT_EXTENT)) / t, 16 * F.col("buffer")
    u = (at.getField("x") - (F.lit(-H) + F.col("x") * t)) * scale
    v = ((F.lit(H) - F.col("y") * t) - at.getField("y")) * scale
    inside = u.between(-reach, MVT_EXTENT + reach) & v.between(-reach, MVT_EXTENT + reach)
    pixel = lambda c: F.floor(c + 0.5)
    zigzag = lambda c: F.shiftleft(c, 1).bitwiseXOR(F.shiftright(c, 63))
    commands = F.array(F.lit(_command(1, 1)).cast("long"), zigzag(pixel(u)), zigzag(pixel(v)))
    corner = [pixel(c).cast("int").alias(name) for c, name in ((u, "umin"), (v, "vmin"), (u, "umax"), (v, "vmax"))]
    return F.when(inside, F.struct(F.lit(GEOM_POINT).alias("gtype"), commands.alias("commands"), *corner))


def clip_to_tiles(tile_features: DataFrame) -> DataFrame:
    """Adds ``gtype, commands, umin, vmin, umax, vmax``; drops features that vanish after clipping.

    ``tile_features`` needs ``z, x, y, layer, buffer, geometry``.  Heat points,
    which are most of the features, are placed by plain columns.
    """
    kind = F.col("geometry.kind")
    heat = F.coalesce((F.col("layer") == "heat") & (kind == "point"), F.lit(False))
    shape = _clip_udf(kind, *flat_geometry(F.col("geometry")), F.col("z"), F.col("x"), F.col("y"), F.col("buffer"))
    left_over = lambda c: c["gtype"].isNotNull()
    shapes = computed_where(tile_features.filter(~heat), "_c", shape, left_over)
    points = computed_where(tile_features.filter(heat), "_c", _clip_point(F.col("geometry")), left_over)
    return shapes.unionByName(points).select(
        "*",
        F.col("_c.gtype").alias("gtype"),
        F.col("_c.commands").alias("commands"),
        F.col("_c.umin").alias("umin"),
        F.col("_c.vmin").alias("vmin"),
        F.col("_c.umax").alias("umax"),
        F.col("_c.vmax").alias("vmax"),
    ).drop("_c")


# ---------------------------------------------------------------------------
# protobuf


def _varint(n: int) -> bytes:
    n &= 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _len_field(field: int, payload: bytes) -> bytes:
    return _key(field, 2) + _varint(len(payload)) + payload


def _packed(field: int, values) -> bytes:
    return _len_field(field, b"".join(_varint(v) for v in values))


#: Kinds of the built-in layers' fields that are no strings.
_KINDS = dict.fromkeys(BOOLEAN_FIELDS, "bool") | dict.fromkeys(NUMERIC_FIELDS, "number")


def _value_message(key: str, text: str, kinds: dict[str, str] = _KINDS) -> tuple:
    """Typed vector-tile value for an attribute given as text; also its sort key."""
    kind = kinds.get(key)
    if kind == "bool":
        return ("bool", text == "true")
    if kind == "number":
        v = float(text)
        if v.is_integer() and abs(v) < 2**62:
            return ("sint", int(v))
        return ("double", v)
    return ("string", text)


def _encode_value(v: tuple) -> bytes:
    kind, val = v
    if kind == "string":
        return _len_field(1, val.encode("utf-8"))
    if kind == "double":
        import struct

        return _key(3, 1) + struct.pack("<d", val)
    if kind == "sint":
        return _key(6, 0) + _varint(_zigzag(val))
    return _key(7, 0) + _varint(1 if val else 0)


def encode_feature(fid, gtype: int, cmds) -> bytes:
    """One vector-tile Feature message without attributes."""
    fb = bytearray()
    if fid is not None:
        fb += _key(1, 0) + _varint(int(fid))
    fb += _key(3, 0) + _varint(int(gtype))
    fb += _packed(4, [int(c) for c in cmds])
    return _len_field(2, bytes(fb))


@F.pandas_udf(T.BinaryType())
def _feature_bytes_udf(fid: pd.Series, gtype: pd.Series, cmds: pd.Series) -> pd.Series:
    return pd.Series(
        [encode_feature(None if pd.isna(f) else int(f), int(g), c) for f, g, c in zip(fid, gtype, cmds)],
        dtype=object,
    )


def encode_tile(features_by_layer: dict, raw_layers: dict | None = None, extra: dict[str, dict[str, str]] | None = None) -> bytes:
    """Protobuf bytes of one tile.

    ``features_by_layer`` maps a layer name to a list of
    ``(feature_id or None, attrs dict, gtype, commands)`` in output order;
    ``raw_layers`` maps a layer name to its already encoded Feature messages;
    ``extra`` names further layers, with the kinds of their fields (``string``
    if not given).
    """
    out = bytearray()
    raw_layers = raw_layers or {}
    extra = extra or {}
    for name in [*LAYER_ORDER, *extra]:
        feats = features_by_layer.get(name)
        if name in raw_layers:
            body = _key(15, 0) + _varint(2) + _len_field(1, name.encode("utf-8")) + raw_layers[name]
            body += _key(5, 0) + _varint(MVT_EXTENT)
            out += _len_field(3, bytes(body))
            continue
        if not feats:
            continue
        keys: dict[str, int] = {}
        values: dict[tuple, int] = {}
        body = bytearray()
        body += _key(15, 0) + _varint(2)
        body += _len_field(1, name.encode("utf-8"))
        for fid, attrs, gtype, cmds in feats:
            fb = bytearray()
            if fid is not None:
                fb += _key(1, 0) + _varint(int(fid))
            tags = []
            for k in sorted(attrs):
                v = _value_message(k, attrs[k], extra.get(name, _KINDS))
                ki = keys.setdefault(k, len(keys))
                vi = values.setdefault(v, len(values))
                tags += [ki, vi]
            if tags:
                fb += _packed(2, tags)
            fb += _key(3, 0) + _varint(gtype)
            fb += _packed(4, cmds)
            body += _len_field(2, bytes(fb))
        for k in keys:
            body += _len_field(3, k.encode("utf-8"))
        for v in values:
            body += _len_field(4, _encode_value(v))
        body += _key(5, 0) + _varint(MVT_EXTENT)
        out += _len_field(3, bytes(body))
    return bytes(out)


def _feature_sort_key(fid, attrs, cmds):
    return (fid is None, fid if fid is not None else 0, sorted(attrs.items()), list(cmds))


def _build_tile(table: pa.Table, extra: dict[str, dict[str, str]] | None) -> pa.Table:
    d = table.to_pydict()
    by_layer: dict[str, list] = {}
    raw_layers: dict[str, bytes] = {}
    for layer, fid, keys, vals, gtype, cmds, blob in zip(
        d["layer"], d["feature_id"], d["attr_keys"], d["attr_values"], d["gtype"], d["commands"], d["blob"]
    ):
        if blob is not None:
            raw_layers[layer] = blob
            continue
        attrs = dict(zip(keys or [], vals or []))
        by_layer.setdefault(layer, []).append((fid, attrs, gtype, cmds))
    for layer in by_layer:
        by_layer[layer].sort(key=lambda f: _feature_sort_key(f[0], f[1], f[3]))
    raw = encode_tile(by_layer, raw_layers, extra)
    data = gzip.compress(raw, compresslevel=6, mtime=0)
    return pa.table(
        {
            "z": pa.array([d["z"][0]], pa.int32()),
            "x": pa.array([d["x"][0]], pa.int32()),
            "y": pa.array([d["y"][0]], pa.int32()),
            "data": pa.array([data], pa.binary()),
            "key": pa.array([hashlib.md5(data).hexdigest()], pa.string()),
        }
    )


# Layers whose features carry no attributes; they are pre-encoded and concatenated
# in salted chunks before the per-tile group.
PRE_ENCODED_LAYERS = ["heat"]


def _salts(z: Column) -> Column:
    """Chunks per tile: many at low zooms, where one tile gathers a whole region."""
    return F.when(z <= 8, F.lit(64)).when(z <= 12, F.lit(8)).otherwise(F.lit(1))


def _concat_sorted(sort_key: Column, payload: Column) -> Column:
    """Binary concatenation of a group's payloads in ``sort_key`` order (linear, via hex)."""
    items = F.array_sort(F.collect_list(F.struct(sort_key.alias("k"), payload.alias("b"))))
    return F.unhex(F.array_join(F.transform(items, lambda e: F.hex(e["b"])), ""))


def build_vector_tiles(clipped: DataFrame, extra: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """One gzipped vector tile per ``(z, x, y)`` with at least one surviving feature.

    Attribute-free layers (heat) are encoded feature by feature in an Arrow
    UDF, concatenated per tile in salted chunks (more chunks at low zooms),
    and only the chunks meet in the tile's group; other layers are encoded in
    the per-tile group, which also builds their key and value tables.
    ``extra`` are further layers and the kinds of their fields (see :func:`encode_tile`).
    """
    pre = clipped.filter(F.col("layer").isin(PRE_ENCODED_LAYERS))
    rest = clipped.filter(~F.col("layer").isin(PRE_ENCODED_LAYERS))
    encoded = pre.select(
        "z",
        "x",
        "y",
        "layer",
        F.col("feature_id"),
        _feature_bytes_udf(F.col("feature_id"), F.col("gtype"), F.col("commands")).alias("fb"),
    )
    salt = F.pmod(F.xxhash64("feature_id", "fb"), _salts(F.col("z")))
    chunks = encoded.withColumn("salt", salt).groupBy("z", "x", "y", "layer", "salt").agg(
        _concat_sorted(F.struct("feature_id", "fb"), F.col("fb")).alias("chunk")
    )
    blobs = chunks.groupBy("z", "x", "y", "layer").agg(_concat_sorted(F.col("salt"), F.col("chunk")).alias("blob"))
    rows = rest.select(
        "z",
        "x",
        "y",
        "layer",
        "feature_id",
        F.map_keys("attrs").alias("attr_keys"),
        F.map_values("attrs").alias("attr_values"),
        "gtype",
        "commands",
        F.lit(None).cast("binary").alias("blob"),
    ).unionByName(
        blobs.select(
            "z",
            "x",
            "y",
            "layer",
            F.lit(None).cast("long").alias("feature_id"),
            F.lit(None).cast("array<string>").alias("attr_keys"),
            F.lit(None).cast("array<string>").alias("attr_values"),
            F.lit(None).cast("int").alias("gtype"),
            F.lit(None).cast("array<bigint>").alias("commands"),
            "blob",
        )
    )
    return spread(rows, "z", "x", "y").groupBy("z", "x", "y").applyInArrow(lambda table: _build_tile(table, extra), "z int, x int, y int, data binary, key string")


# ---------------------------------------------------------------------------
# decoding (for checks and for readers of stored tiles)


def _read_varint(buf: bytes, pos: int):
    shift = 0
    result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes):
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 0:
            val, pos = _read_varint(buf, pos)
        elif wire == 1:
            val = buf[pos:pos + 8]
            pos += 8
        elif wire == 2:
            n, pos = _read_varint(buf, pos)
            val = buf[pos:pos + n]
            pos += n
        elif wire == 5:
            val = buf[pos:pos + 4]
            pos += 4
        else:
            raise ValueError("unsupported wire type")
        yield field, wire, val


def _unpack(buf: bytes):
    pos = 0
    out = []
    while pos < len(buf):
        v, pos = _read_varint(buf, pos)
        out.append(v)
    return out


def decode_tile(data: bytes) -> dict:
    """Decode gzipped tile bytes into ``{layer: [(id, attrs, gtype, commands)]}``."""
    import struct

    raw = gzip.decompress(data)
    out = {}
    for field, _, layer_buf in _fields(raw):
        if field != 3:
            continue
        name = None
        keys, values, feats = [], [], []
        for f, w, v in _fields(layer_buf):
            if f == 1:
                name = v.decode("utf-8")
            elif f == 3:
                keys.append(v.decode("utf-8"))
            elif f == 4:
                for vf, vw, vv in _fields(v):
                    if vf == 1:
                        values.append(vv.decode("utf-8"))
                    elif vf == 3:
                        values.append(struct.unpack("<d", vv)[0])
                    elif vf == 6:
                        values.append((vv >> 1) ^ -(vv & 1))
                    elif vf == 7:
                        values.append(bool(vv))
                    else:
                        values.append(vv)
            elif f == 2:
                feats.append(v)
        decoded = []
        for fbuf in feats:
            fid, tags, gtype, cmds = None, [], None, []
            for f, w, v in _fields(fbuf):
                if f == 1:
                    fid = v
                elif f == 2:
                    tags = _unpack(v)
                elif f == 3:
                    gtype = v
                elif f == 4:
                    cmds = _unpack(v)
            attrs = {keys[tags[i]]: values[tags[i + 1]] for i in range(0, len(tags), 2)}
            decoded.append((fid, attrs, gtype, cmds))
        out[name] = decoded
    return out


def number_text(c: Column) -> Column:
    """Shortest decimal text of a number column ('1', '-0.5')."""
    s = c.cast("string")
    return F.regexp_replace(s, r"\.0+$", "")

