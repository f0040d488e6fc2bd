"""Heat points are placed in their tiles by columns, exactly as shapes are."""

from pyspark.sql import functions as F

from storey.functions.projection import point_geometry
from storey.operators.tiling import assign_tiles
from storey.operators.vector_tiles import clip_to_tiles
from storey.plans.base import point_envelope


def test_heat_points_are_clipped_like_other_points_but_without_python(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.3e6, 6.1e6), (3, -2.0e7, -2.0e7), (-4, 1222992.4526, -6261721.3571), (5, None, 1.0)], "osm_id long, px double, py double")
    tiled = assign_tiles(point_envelope(points), 0, 16, 4)
    # every other one lies elsewhere, so that some fall outside their tile
    moved = F.col("px") + F.when(F.col("z") % 2 == 0, 3e4).otherwise(0.0)
    rows = tiled.select("z", "x", "y", F.lit("heat").alias("layer"), "osm_id", point_geometry(moved, F.col("py")).alias("geometry"), F.lit(4).alias("buffer"))
    columns = ["z", "x", "y", "osm_id", "gtype", "commands", "umin", "vmin", "umax", "vmax"]
    heat, other = (clip_to_tiles(df).select(columns) for df in (rows, rows.withColumn("layer", F.lit("poi"))))
    assert sorted(heat.collect()) == sorted(other.collect())
    assert 0 < heat.count() < tiled.count()
    assert "EvalPython" not in heat._jdf.queryExecution().executedPlan().toString()
