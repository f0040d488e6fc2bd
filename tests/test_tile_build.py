"""Built tiles decode back to exactly the clipped feature rows, per tile and layer."""

from collections import Counter

from pyspark.sql import functions as F

from storey.model import GEOMETRY
from storey.operators import vector_tiles as VT
from storey.plans import tiles as TJ
from storey.plans.base import IndoorData
from storey.session import read_elements


def _typed(attrs):
    out = {}
    for k, v in (attrs or {}).items():
        kind, val = VT._value_message(k, v)
        out[k] = val
    return tuple(sorted(out.items()))


def test_tiles_decode_to_clipped_rows(spark, small_dir):
    data = IndoorData(read_elements(spark, small_dir))
    clipped = VT.clip_to_tiles(TJ.tile_feature_rows(data)).select(
        "z", "x", "y", "layer", "feature_id", "attrs", "gtype", "commands"
    ).persist()
    want = Counter(
        (r["z"], r["x"], r["y"], r["layer"], None if r["feature_id"] is None else r["feature_id"] & (2**64 - 1),
         _typed(r["attrs"]), r["gtype"], tuple(r["commands"]))
        for r in clipped.collect()
    )
    tiles = VT.build_vector_tiles(clipped).collect()
    got = Counter()
    for t in tiles:
        for layer, feats in VT.decode_tile(bytes(t["data"])).items():
            for fid, attrs, gtype, cmds in feats:
                got[(t["z"], t["x"], t["y"], layer, fid, tuple(sorted(attrs.items())), gtype, tuple(cmds))] += 1
    assert got == want
    # equal input gives equal bytes
    again = {(t["z"], t["x"], t["y"]): t["key"] for t in VT.build_vector_tiles(clipped).collect()}
    assert again == {(t["z"], t["x"], t["y"]): t["key"] for t in tiles}


def _counted(spark, kind, value):
    """A costly column that yields ``value(row number)``, and the number of rows it was computed for so far."""
    calls = spark.sparkContext.accumulator(0)

    def compute(i):
        calls.add(1)
        return value(i)

    return F.udf(compute, kind), calls


def test_features_are_drawn_once_for_clipping(spark):
    square = {"kind": "polygon", "parts": [[[{"x": float(x), "y": float(y)} for x, y in ((1, -1), (9, -1), (9, -9), (1, -9), (1, -1))]]]}
    drawn, calls = _counted(spark, GEOMETRY, lambda i: square if i % 2 else None)
    shapes = spark.range(10).select(F.lit(17).alias("z"), F.lit(2**16).alias("x"), F.lit(2**16).alias("y"), F.lit("area").alias("layer"), F.lit(4).alias("buffer"), drawn("id").alias("geometry"))
    assert len(VT.clip_to_tiles(shapes).select("gtype", "commands").collect()) == 5
    assert calls.value == 10


def test_size_report_builds_each_tile_once(spark):
    built, calls = _counted(spark, "binary", lambda i: bytes(i + 1))
    tiles = spark.range(6).select(F.lit(3).alias("z"), F.col("id").cast("int").alias("x"), F.lit(0).alias("y"), built("id").alias("data"))
    (row,) = TJ.tile_size_report_of(tiles).collect()
    assert (row.tile_count, row.total_bytes, row.max_bytes, row.largest) == (6, 21, 6, "3/5/0,3/4/0,3/3/0")
    assert calls.value == 6
