"""Assignment of features to tiles and to viewports.

Both are range joins on envelopes.  Tiles are computed per feature from its
envelope (``explode(sequence(...))`` per axis, no join at all).  Viewports are
matched through an equi-join on a coarse tile grid followed by the exact
envelope test, so no pair of feature and viewport is compared unless they
share a grid cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storey.functions import projection as P
from storey.model import HALF_WORLD, INDOOR_ZOOM, TILE_PIXELS

H = HALF_WORLD


def _clamp(c: Column, n: Column) -> Column:
    return F.greatest(F.lit(0).cast("long"), F.least(c, n - 1))


def tile_ranges(z: Column, buffer_px: Column | int, xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax") -> dict[str, Column]:
    """Tile index ranges covered by a buffered envelope at zoom ``z``.

    With tile side ``T`` and buffer ``b`` in metres, the low column is
    ``ceil((xmin - b + H) / T) - 1`` and the high column ``floor((xmax + b + H) / T)``;
    rows likewise from the top edge; all clamped to the grid.  A feature
    touching a tile edge belongs to both tiles.
    """
    t = P.tile_size(z)
    b = (buffer_px if isinstance(buffer_px, Column) else F.lit(buffer_px)) * t / F.lit(TILE_PIXELS)
    n = F.pow(F.lit(2.0), z).cast("long")
    lo_x = F.ceil((F.col(xmin) - b + F.lit(H)) / t) - 1
    hi_x = F.floor((F.col(xmax) + b + F.lit(H)) / t)
    lo_y = F.ceil((F.lit(H) - F.col(ymax) - b) / t) - 1
    hi_y = F.floor((F.lit(H) - F.col(ymin) + b) / t)
    return {"lo_x": _clamp(lo_x, n), "hi_x": _clamp(hi_x, n), "lo_y": _clamp(lo_y, n), "hi_y": _clamp(hi_y, n)}


def assign_tiles(df: DataFrame, minzoom: int = INDOOR_ZOOM, maxzoom: int = INDOOR_ZOOM, buffer_px: int = 4) -> DataFrame:
    """Adds ``z, x, y``: one row per tile of ``minzoom..maxzoom`` the buffered envelope reaches."""
    zoomed = df.withColumn("z", F.explode(F.sequence(F.lit(minzoom), F.lit(maxzoom))))
    r = tile_ranges(F.col("z"), buffer_px)
    return (
        zoomed.withColumn("x", F.explode(F.sequence(r["lo_x"], r["hi_x"])))
        .withColumn("y", F.explode(F.sequence(r["lo_y"], r["hi_y"])))
        .withColumn("x", F.col("x").cast("int"))
        .withColumn("y", F.col("y").cast("int"))
    )


def assign_tiles_col_buffer(df: DataFrame, zooms: Column, buffer_col: str) -> DataFrame:
    """Like :func:`assign_tiles` with a per-row zoom array and buffer column."""
    zoomed = df.withColumn("z", F.explode(zooms))
    r = tile_ranges(F.col("z"), F.col(buffer_col))
    return (
        zoomed.withColumn("x", F.explode(F.sequence(r["lo_x"], r["hi_x"])))
        .withColumn("y", F.explode(F.sequence(r["lo_y"], r["hi_y"])))
        .withColumn("x", F.col("x").cast("int"))
        .withColumn("y", F.col("y").cast("int"))
    )


# ---------------------------------------------------------------------------
# viewports


def viewport_boxes(viewports: DataFrame) -> DataFrame:
    """Viewports with their box in Web Mercator: ``viewport_id, zoom, bxmin, bymin, bxmax, bymax``."""
    return viewports.select(
        "viewport_id",
        "zoom",
        P.lon_to_x(F.col("west")).alias("bxmin"),
        P.lat_to_y(F.col("south")).alias("bymin"),
        P.lon_to_x(F.col("east")).alias("bxmax"),
        P.lat_to_y(F.col("north")).alias("bymax"),
    )


def grid_zoom(zoom: Column) -> Column:
    """Grid used to match a viewport: its own zoom, capped at the indoor zoom."""
    return F.least(F.greatest(zoom, F.lit(0)), F.lit(INDOOR_ZOOM))


def match_viewports(features: DataFrame, boxes: DataFrame, grid_zooms: list[int]) -> DataFrame:
    """Pairs of feature rows and viewports whose envelopes overlap (edges included).

    ``features`` needs ``xmin, ymin, xmax, ymax``; ``boxes`` comes from
    :func:`viewport_boxes`.  Both sides are keyed by the tiles of the
    viewport's grid zoom they touch, and joined on ``(gz, gx, gy)``.  After
    the exact envelope test each pair is kept only in the cell holding the
    top-left corner of the two envelopes' intersection, so a pair met in
    several cells counts once without another shuffle.
    """
    zooms = sorted(set(grid_zooms)) or [INDOOR_ZOOM]
    zl = F.array(*[F.lit(z) for z in zooms])
    feat_cells = features.withColumn("gz", F.explode(zl))
    r = tile_ranges(F.col("gz"), 0)
    feat_cells = feat_cells.withColumn("gx", F.explode(F.sequence(r["lo_x"], r["hi_x"]))).withColumn(
        "gy", F.explode(F.sequence(r["lo_y"], r["hi_y"]))
    )
    b = boxes.withColumn("gz", grid_zoom(F.col("zoom")))
    rb = tile_ranges(F.col("gz"), 0, "bxmin", "bymin", "bxmax", "bymax")
    b = b.withColumn("gx", F.explode(F.sequence(rb["lo_x"], rb["hi_x"]))).withColumn(
        "gy", F.explode(F.sequence(rb["lo_y"], rb["hi_y"]))
    )
    joined = feat_cells.join(b, ["gz", "gx", "gy"])
    overlap = (
        (F.col("xmin") <= F.col("bxmax"))
        & (F.col("xmax") >= F.col("bxmin"))
        & (F.col("ymin") <= F.col("bymax"))
        & (F.col("ymax") >= F.col("bymin"))
    )
    t = P.tile_size(F.col("gz"))
    n = F.pow(F.lit(2.0), F.col("gz")).cast("long")
    ref_x = _clamp(F.floor((F.greatest(F.col("xmin"), F.col("bxmin")) + F.lit(H)) / t), n)
    ref_y = _clamp(F.floor((F.lit(H) - F.least(F.col("ymax"), F.col("bymax"))) / t), n)
    return joined.filter(overlap & (ref_x == F.col("gx")) & (ref_y == F.col("gy"))).drop("gz", "gx", "gy")
