"""Tile jobs: stacking layers into tile features, clipping, vector tiles, the stored pyramid and its statistics."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storey.functions import projection as P
from storey.model import (
    BOOLEAN_FIELDS,
    DEFAULT_TILESET,
    INDOOR_ZOOM,
    LANGUAGE_FIELDS,
    LAYER_BUFFER,
    LAYER_FIELDS,
    LAYER_ORDER,
    MAX_LATITUDE,
    NUMERIC_FIELDS,
)
from storey.operators import layers as LY
from storey.operators import vector_tiles as VT
from storey.operators.poi import poi_attributes
from storey.operators.tiling import assign_tiles
from storey.plans.base import TILE_KEYS, IndoorData, point_envelope
from storey.session import ensure_checkpoint_dir, job_folder, read_elements

FEATURE_COLUMNS = ["z", "x", "y", "layer", "feature_id", "attrs", "geometry", "buffer"]


def _text(name: str) -> Column:
    c = F.col(name)
    if name in BOOLEAN_FIELDS:
        return c.cast("string")
    if name in NUMERIC_FIELDS:
        return VT.number_text(c)
    return c


def _attrs(fields: list[str], tags: Column | None = None) -> Column:
    base = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(f) for f in fields]), F.array(*[_text(f) for f in fields])),
        lambda k, v: v.isNotNull(),
    )
    if tags is None:
        return base
    langs = F.array(*[F.lit(f) for f in LANGUAGE_FIELDS])
    return F.map_concat(base, F.map_filter(tags, lambda k, v: F.array_contains(langs, k)))


def _in_box(df: DataFrame, box) -> DataFrame:
    """Keeps tiles that overlap a lon/lat box ``(west, south, east, north)``."""
    if box is None:
        return df
    west, south, east, north = box
    t = P.tile_size(F.col("z"))
    x0 = F.lit(-P.H) + F.col("x") * t
    y1 = F.lit(P.H) - F.col("y") * t
    bx0 = P.lon_to_x(F.lit(west))
    bx1 = P.lon_to_x(F.lit(east))
    by0 = P.lat_to_y(F.lit(max(south, -MAX_LATITUDE)))
    by1 = P.lat_to_y(F.lit(min(north, MAX_LATITUDE)))
    return df.filter((x0 <= bx1) & (x0 + t >= bx0) & (y1 - t <= by1) & (y1 >= by0))


def tile_feature_rows(data: IndoorData, minzoom: int = 0, maxzoom: int = 17, box=None) -> DataFrame:
    """All layers stacked: ``z, x, y, layer, feature_id, attrs, geometry, buffer``.

    Indoor layers appear at the indoor zoom, the heat layer below it.  Each
    row keeps only the fields its layer publishes, as text.
    """
    frames = []
    if minzoom <= INDOOR_ZOOM <= maxzoom:
        z = INDOOR_ZOOM
        labels = assign_tiles(point_envelope(data.area_points), z, z, LAYER_BUFFER["area_name"])
        names = LY.layer_area_name(labels.withColumn("_tags", F.col("tags")), TILE_KEYS + ["_tags"])
        frames.append(
            names.select(
                *TILE_KEYS,
                F.lit("area_name").alias("layer"),
                F.lit(None).cast("long").alias("feature_id"),
                _attrs(LAYER_FIELDS["area_name"], F.col("_tags")).alias("attrs"),
                P.point_geometry(F.col("px"), F.col("py")).alias("geometry"),
            )
        )
        polys = assign_tiles(data.indoor_polygon, z, z, LAYER_BUFFER["area"])
        walls = assign_tiles(data.indoor_linestring, z, z, LAYER_BUFFER["area"])
        area = LY.layer_area(polys, walls, TILE_KEYS, with_geometry=True)
        frames.append(
            area.select(
                *TILE_KEYS,
                F.lit("area").alias("layer"),
                F.lit(None).cast("long").alias("feature_id"),
                _attrs(LAYER_FIELDS["area"]).alias("attrs"),
                "geometry",
            )
        )
        steps = assign_tiles(data.transportation_linestring, z, z, LAYER_BUFFER["transportation"])
        trans = LY.layer_transportation(steps.withColumn("_g", F.col("geometry")), TILE_KEYS + ["_g"])
        frames.append(
            trans.select(
                *TILE_KEYS,
                F.lit("transportation").alias("layer"),
                F.lit(None).cast("long").alias("feature_id"),
                _attrs(LAYER_FIELDS["transportation"]).alias("attrs"),
                F.col("_g").alias("geometry"),
            )
        )
        tiled = assign_tiles(poi_attributes(data.pois), z, z, LAYER_BUFFER["poi"])
        ranked = LY.rank_pois(tiled, TILE_KEYS, F.col("z"))
        poi = LY.layer_poi(ranked.withColumn("_g", F.col("geometry")).withColumn("_tags", F.col("tags")), TILE_KEYS + ["_g", "_tags"])
        frames.append(
            poi.select(
                *TILE_KEYS,
                F.lit("poi").alias("layer"),
                F.col("feature_key").alias("feature_id"),
                _attrs(LAYER_FIELDS["poi"], F.col("_tags")).alias("attrs"),
                F.col("_g").alias("geometry"),
            )
        )
    lo, hi = minzoom, min(maxzoom, INDOOR_ZOOM - 1)
    if lo <= hi:
        heat = assign_tiles(point_envelope(data.heat_points), lo, hi, LAYER_BUFFER["heat"])
        frames.append(
            heat.select(
                *TILE_KEYS,
                F.lit("heat").alias("layer"),
                F.col("osm_id").alias("feature_id"),
                F.create_map().cast("map<string,string>").alias("attrs"),
                P.point_geometry(F.col("px"), F.col("py")).alias("geometry"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    buffers = F.create_map(*[x for k, v in LAYER_BUFFER.items() for x in (F.lit(k), F.lit(v))])
    return _in_box(out.withColumn("buffer", buffers[F.col("layer")]), box)


def tiles_from_features(features: DataFrame, extra: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Clipped, encoded and gzipped tiles from stacked tile features; ``extra`` as in :func:`VT.build_vector_tiles`."""
    return VT.build_vector_tiles(VT.clip_to_tiles(features), extra)


def build_pyramid(data: IndoorData, minzoom: int = 0, maxzoom: int = 17, box=None, layers=()) -> DataFrame:
    """Every non-empty tile of the zoom range: ``z, x, y, data, key``.

    ``layers`` are user layers (see :mod:`storey.plans.user_layers`), which follow the built-in ones.
    """
    features, extra = tile_feature_rows(data, minzoom, maxzoom, box), {}
    for layer in layers:
        rows, extra[layer.name] = layer.tile_features(data, minzoom, maxzoom)
        if rows is not None:
            features = features.unionByName(_in_box(rows, box))
    return tiles_from_features(features, extra)


def _data(spark: SparkSession, data_dir: str) -> IndoorData:
    return IndoorData(read_elements(spark, data_dir))


def tile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five layers stacked, each row cut to its layer's published fields."""
    return tile_feature_rows(_data(spark, data_dir)).select("z", "x", "y", "layer", "feature_id", "attrs")


def clip_to_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile features clipped to their buffered tile, with their integer pixel envelope."""
    clipped = VT.clip_to_tiles(tile_feature_rows(_data(spark, data_dir)))
    return clipped.select("z", "x", "y", "layer", "feature_id", "umin", "vmin", "umax", "vmax")


def build_vector_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gzipped vector tiles with content keys for all zooms."""
    return build_pyramid(_data(spark, data_dir))


# ---------------------------------------------------------------------------
# stored pyramid


def write_pyramid(data: IndoorData, out: str, minzoom: int = 0, maxzoom: int = 17, box=None, layers=()) -> DataFrame:
    """Writes the tile table under ``out/tiles`` partitioned by zoom, and ``out/metadata.json``.

    Returns the stored table read back.  A rerun replaces the previous table.
    ``layers`` are user layers to add; the metadata lists every layer with its fields.
    """
    spark = data.elements.sparkSession
    tiles = build_pyramid(data, minzoom, maxzoom, box, layers)
    path = os.path.join(out, "tiles")
    tiles.write.mode("overwrite").partitionBy("z").parquet(path)
    stored = spark.read.parquet(path).select("z", "x", "y", "data", "key")
    meta = tileset_metadata_of(stored, data.elements)
    rows = [r.asDict() for r in meta.orderBy("z").collect()]
    if rows:
        doc = {
            "name": DEFAULT_TILESET.name,
            "minzoom": rows[0]["minzoom"],
            "maxzoom": rows[0]["maxzoom"],
            "bounds": rows[0]["bounds"],
            "attribution": rows[0]["attribution"],
            "layers": [{"id": name, "fields": LAYER_FIELDS[name]} for name in LAYER_ORDER] + [{"id": layer.name, "fields": list(layer.fields)} for layer in layers],
            "zooms": [{k: r[k] for k in ("z", "tile_count", "min_x", "max_x", "min_y", "max_y")} for r in rows],
        }
        spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1).write.mode("overwrite").text(
            os.path.join(out, "metadata")
        )
    return stored


def write_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and stores every non-empty tile of zooms 0-17 in a new job folder; returns the stored table."""
    return write_pyramid(_data(spark, data_dir), job_folder(spark, "tiles"))


def tileset_metadata_of(tiles: DataFrame, elements: DataFrame) -> DataFrame:
    """Per-zoom tile counts and ranges plus the tileset fields."""
    per_zoom = tiles.groupBy("z").agg(
        F.count(F.lit(1)).alias("tile_count"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )
    bbox = elements.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).agg(
        F.min("lon").alias("w"), F.min("lat").alias("s"), F.max("lon").alias("e"), F.max("lat").alias("n")
    )

    def clamp(c):
        return F.greatest(F.lit(-MAX_LATITUDE), F.least(F.lit(MAX_LATITUDE), c))

    bounds = bbox.select(
        F.concat_ws(",", F.col("w").cast("string"), clamp(F.col("s")).cast("string"), F.col("e").cast("string"), clamp(F.col("n")).cast("string")).alias("bounds")
    )
    zr = per_zoom.agg(F.min("z").alias("minzoom"), F.max("z").alias("maxzoom"))
    # bounds and the zoom range are single-row aggregates; joining them on a constant key keeps every zoom row
    return (
        per_zoom.withColumn("_k", F.lit(1))
        .join(zr.withColumn("_k", F.lit(1)), "_k")
        .join(bounds.withColumn("_k", F.lit(1)), "_k")
        .drop("_k")
        .select(
            F.col("z").cast("int"), "tile_count", F.col("min_x").cast("int"), F.col("max_x").cast("int"),
            F.col("min_y").cast("int"), F.col("max_y").cast("int"), F.col("minzoom").cast("int"),
            F.col("maxzoom").cast("int"), "bounds", F.lit(DEFAULT_TILESET.attribution).alias("attribution"),
        )
    )


def tileset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata of the stored pyramid of zooms 0-17."""
    data = _data(spark, data_dir)
    stored = write_pyramid(data, job_folder(spark, "tiles"))
    return tileset_metadata_of(stored, data.elements)


def tile_size_report_of(tiles: DataFrame, top: int = 3) -> DataFrame:
    """Per zoom: tile count, total, mean and largest compressed size, and the largest tiles' paths.

    Only the sizes are kept, so that every tile is built once for both.
    """
    from pyspark.sql import Window

    ensure_checkpoint_dir(tiles.sparkSession)
    sized = tiles.select("z", "x", "y", F.length("data").alias("bytes")).checkpoint()
    w = Window.partitionBy("z").orderBy(F.col("bytes").desc(), "x", "y")
    largest = (
        sized.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= top)
        .groupBy("z")
        .agg(
            F.array_join(
                F.transform(
                    F.sort_array(F.collect_list(F.struct(F.col("_r").alias("r"), F.format_string("%d/%d/%d", "z", "x", "y").alias("p")))),
                    lambda e: e["p"],
                ),
                ",",
            ).alias("largest")
        )
    )
    stats = sized.groupBy("z").agg(
        F.count(F.lit(1)).alias("tile_count"),
        F.sum("bytes").alias("total_bytes"),
        F.avg("bytes").alias("mean_bytes"),
        F.max("bytes").alias("max_bytes"),
    )
    return stats.join(largest, "z")


def tile_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compressed tile sizes per zoom of the full pyramid, to watch tiles that grow with the data."""
    return tile_size_report_of(build_pyramid(_data(spark, data_dir)))


# ---------------------------------------------------------------------------
# layer statistics


def _string_attrs(features: DataFrame) -> DataFrame:
    """``(z, layer, attribute, value)`` per feature and published string attribute (value NULL when absent)."""
    rows = []
    for layer, fields in LAYER_FIELDS.items():
        strings = [f for f in fields if f not in NUMERIC_FIELDS and f not in BOOLEAN_FIELDS]
        if layer in ("area_name", "poi"):
            strings = strings + LANGUAGE_FIELDS
        if not strings:
            continue
        part = features.filter(F.col("layer") == layer).select(
            "z", "layer", F.explode(F.array(*[F.lit(s) for s in strings])).alias("attribute"), "attrs"
        )
        rows.append(part.select("z", "layer", "attribute", F.col("attrs")[F.col("attribute")].alias("value")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def layer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature count per zoom, layer, string attribute and value (NULL counts absent values)."""
    feats = tile_feature_rows(_data(spark, data_dir)).select("z", "layer", "attrs")
    vals = _string_attrs(feats)
    return vals.groupBy("z", "layer", "attribute", "value").agg(F.count(F.lit(1)).alias("feature_count"))


def layer_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean, sample stddev and variance of numeric attributes per zoom and layer."""
    feats = tile_feature_rows(_data(spark, data_dir)).select("z", "layer", "attrs")
    rows = []
    for layer, fields in LAYER_FIELDS.items():
        nums = [f for f in fields if f in NUMERIC_FIELDS or f in BOOLEAN_FIELDS]
        if not nums:
            continue
        part = feats.filter(F.col("layer") == layer).select(
            "z", "layer", F.explode(F.array(*[F.lit(s) for s in nums])).alias("attribute"), "attrs"
        )
        v = F.col("attrs")[F.col("attribute")]
        num = F.when(v == "true", F.lit(1.0)).when(v == "false", F.lit(0.0)).otherwise(v.try_cast("double"))
        rows.append(part.select("z", "layer", "attribute", num.alias("v")))
    allv = rows[0]
    for r in rows[1:]:
        allv = allv.unionByName(r)
    return (
        allv.filter(F.col("v").isNotNull())
        .groupBy("z", "layer", "attribute")
        .agg(
            F.count("v").alias("n"),
            F.min("v").alias("min"),
            F.max("v").alias("max"),
            F.avg("v").alias("mean"),
            F.stddev_samp("v").alias("stddev"),
            F.var_samp("v").alias("variance"),
        )
    )


def layer_toplength(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k longest distinct values of each string attribute per zoom and layer."""
    from pyspark.sql import Window

    feats = tile_feature_rows(_data(spark, data_dir)).select("z", "layer", "attrs")
    vals = _string_attrs(feats).filter(F.col("value").isNotNull()).distinct()
    length = F.char_length("value")
    w = Window.partitionBy("z", "layer", "attribute").orderBy(length.desc(), F.col("value"))
    return (
        vals.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= k)
        .select("z", "layer", "attribute", "position", "value", length.alias("length"))
    )
