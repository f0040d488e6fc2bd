"""Schemas and the tileset configuration shared by all jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import types as T

# Web Mercator sphere radius in metres and derived constants.
EARTH_RADIUS = 6378137.0
HALF_WORLD = math.pi * EARTH_RADIUS  # H: half the world width in metres
TILE_PIXELS = 256
MVT_EXTENT = 4096
MAX_LATITUDE = 85.0511

# Offset separating relation ids from way ids in the signed id space.
RELATION_OFFSET = 10**17

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
    ]
)
GEOMETRY_ARROW = pa.struct(
    [
        ("kind", pa.string()),
        ("parts", pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))),
    ]
)
GEOMETRY_DDL = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"

MEMBER = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)

ELEMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("changeset", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("refs", T.ArrayType(T.LongType())),
        T.StructField("members", T.ArrayType(MEMBER)),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("op", T.StringType())] + list(ELEMENT_SCHEMA.fields)
)

ELEMENT_COLUMNS = [f.name for f in ELEMENT_SCHEMA.fields]

# Output layers in tile order, with their pixel buffers and zoom gates.
LAYER_ORDER = ["area_name", "area", "transportation", "poi", "heat"]
LAYER_BUFFER = {"area_name": 4, "area": 4, "transportation": 4, "poi": 64, "heat": 4}
INDOOR_ZOOM = 17
MAX_ZOOM = 17

# Fields each layer publishes in tiles (besides the language fields).
LAYER_FIELDS = {
    "area_name": ["name", "name_en", "name_de", "ref", "level"],
    "area": ["class", "subclass", "is_poi", "level", "access"],
    "transportation": ["class", "conveying", "level"],
    "poi": ["id", "name", "name_en", "name_de", "ref", "class", "subclass", "agg_stop", "layer", "level", "indoor", "rank"],
    "heat": [],
}
NUMERIC_FIELDS = {"level", "rank", "agg_stop", "layer", "indoor"}
BOOLEAN_FIELDS = {"is_poi"}

# Language codes of the tileset; tiles publish name:<code> for each of them.
LANGUAGES = [
    "ar", "az", "be", "bg", "br", "bs", "ca", "co", "cs", "cy", "da", "de", "el", "en", "eo", "es", "et", "eu",
    "fi", "fr", "fy", "ga", "gd", "he", "hr", "hu", "hy", "id", "is", "it", "ja", "ja_kana", "ja_rm", "ka",
    "kk", "kn", "ko", "ko_rm", "la", "lb", "lt", "lv", "mk", "mt", "ml", "nl", "no", "oc", "pl", "pt", "rm",
    "ro", "ru", "sk", "sl", "sq", "sr", "sr-Latn", "sv", "th", "tr", "uk", "zh",
]
# Derived name tags published next to the language fields.
EXTRA_NAME_FIELDS = ["name:latin", "name:nonlatin", "name_int"]
LANGUAGE_FIELDS = [f"name:{c}" for c in LANGUAGES] + EXTRA_NAME_FIELDS

ATTRIBUTION = (
    "Map data from OpenStreetMap contributors (ODbL); indoor map schema under CC-BY 4.0"
)


@dataclass(frozen=True)
class Tileset:
    """Static description of the tile pyramid."""

    name: str = "indoor"
    minzoom: int = 0
    maxzoom: int = MAX_ZOOM
    indoor_zoom: int = INDOOR_ZOOM
    layers: tuple = tuple(LAYER_ORDER)
    buffers: dict = field(default_factory=lambda: dict(LAYER_BUFFER))
    attribution: str = ATTRIBUTION


DEFAULT_TILESET = Tileset()
