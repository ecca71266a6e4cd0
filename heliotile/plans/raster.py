"""Stored map-service responses: acceptance audit, georeferenced pixels, mosaics and request manifests.

Pixels are decoded with built-in expressions: the body's hex text is cut into
byte pairs and read as numbers, so decoding stays in the JVM and each
response's pixels are generated by an ``explode`` of a pixel sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.session import job_path
from heliotile.sources.tables import read_table, spread_rows

CELL_KEYS = ["area_id", "i", "j"]
XML_PREFIX_HEX = "3C3F786D"  # the bytes '<?xm'
BAND_ROWS = 1024  # grid rows of an area per written mosaic file
GRID = 8  # cells per side of an area's request grid
DEFAULT_LAYER = "orthophoto"
DEFAULT_SERVICE = "https://maps.example.invalid/wms"


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_rows(read_table(spark, data_dir, "raster_responses"))


def audited(responses: DataFrame) -> DataFrame:
    """Adds accepted, reason ('status', 'xml' or null) and latest (latest fetch of its cell)."""
    xml = F.upper(F.hex(F.substring(F.col("body"), 1, 4))) == XML_PREFIX_HEX
    ok200 = F.col("status") == 200
    latest_at = F.max("fetched_at").over(Window.partitionBy(*CELL_KEYS))
    return responses.select(
        "*",
        (ok200 & ~xml).alias("accepted"),
        F.when(~ok200, F.lit("status")).when(xml, F.lit("xml")).alias("reason"),
        (F.col("fetched_at") == latest_at).alias("latest"),
    )


def raster_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored response with whether it is accepted, why not, and whether it is its cell's latest."""
    a = audited(_responses(spark, data_dir))
    return a.select("area_id", "i", "j", "fetched_at", "status", "accepted", "reason", "latest")


def accepted_tiles(responses: DataFrame) -> DataFrame:
    """Per cell, the accepted response with the latest fetched_at."""
    a = audited(responses).where(F.col("accepted"))
    best = a.groupBy(*CELL_KEYS).agg(F.max("fetched_at").alias("fetched_at"))
    return a.join(best, [*CELL_KEYS, "fetched_at"], "left_semi")


def _is_short() -> Column:
    """Whether a tile has no pixels or its body holds fewer bytes than they need."""
    pixels = F.col("width") * F.col("height")
    return F.coalesce((pixels < 1) | (F.length("body") < pixels * 3), F.lit(True))


def write_short_tiles(tiles: DataFrame, out: str) -> None:
    """Write the accepted tiles whose body is too short to decode, with the reason."""
    short = tiles.where(_is_short()).select(
        *CELL_KEYS, "fetched_at", "width", "height", F.length("body").alias("bytes"), F.lit("short_body").alias("reason")
    )
    short.write.mode("overwrite").parquet(out)


def pixels_of(tiles: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per pixel of each tile: map position (pixel centre, north up), r, g, b and the ``carried`` columns.

    Tiles with a short body give no pixels; ``write_short_tiles`` reports them.
    """
    n = F.col("width") * F.col("height")

    def pixel(k):
        byte = lambda offset: F.conv(F.hex(F.substring(F.col("body"), k * 3 + offset, F.lit(1))), 16, 10).cast("int")
        return F.struct(k.alias("_k"), byte(1).alias("r"), byte(2).alias("g"), byte(3).alias("b"))

    # each pixel is cut from the binary body before the rows multiply, so time grows with the pixels
    t = tiles.where(~_is_short()).select(
        *CELL_KEYS, "fetched_at", "xmin", "xmax", "ymin", "ymax", "width", "height", *carried,
        F.inline(F.transform(F.sequence(F.lit(0), n - 1), pixel)),
    )

    px = (F.col("_k") % F.col("width")).cast("int")
    py = (F.col("_k") / F.col("width")).cast("int")
    dx = (F.col("xmax") - F.col("xmin")) / F.col("width")
    dy = (F.col("ymax") - F.col("ymin")) / F.col("height")
    return t.select(
        *CELL_KEYS, "fetched_at", px.alias("px"), py.alias("py"),
        (F.col("xmin") + (px + 0.5) * dx).alias("x"), (F.col("ymax") - (py + 0.5) * dy).alias("y"),
        "r", "g", "b",
        dx.alias("_dx"), dy.alias("_dy"), *carried,
    )


def georeference_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pixel of each cell's latest accepted tile at its EPSG:25832 position.

    Tiles too short to decode are written to a quarantine table.
    """
    tiles = accepted_tiles(_responses(spark, data_dir))
    write_short_tiles(tiles, job_path(spark, data_dir, "short_tiles"))
    p = pixels_of(tiles)
    return p.select("area_id", "i", "j", "px", "py", "x", "y", "r", "g", "b")


def area_grids(tiles: DataFrame) -> DataFrame:
    """Per area the bounds of its accepted tiles and its pixel size (null if no tile can be decoded).

    The grid starts at (xmin, ymax) and runs east and south.
    """
    decoded = lambda side, pixels: F.max(F.when(~_is_short(), side / F.col(pixels)))
    return tiles.groupBy("area_id").agg(
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"), F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"),
        decoded(F.col("xmax") - F.col("xmin"), "width").alias("pixel_width"),
        decoded(F.col("ymax") - F.col("ymin"), "height").alias("pixel_height"),
    )


def mosaic_of(tiles: DataFrame) -> DataFrame:
    """Per area, pixels on one grid from the area's origin; later fetches win overlaps
    (ties to larger i, then larger j); uncovered cells give no row."""
    # a tile learns its area's origin and its place among the area's tiles before its pixels
    # become rows, so that a pixel is a few numbers and its winner the largest of one column
    origin = area_grids(tiles).select("area_id", F.col("xmin").alias("_ox"), F.col("ymax").alias("_oy"))
    keys = ["area_id", "fetched_at", "i", "j"]
    turn = F.rank().over(Window.partitionBy("area_id").orderBy("fetched_at", "i", "j")).cast("long")
    turns = tiles.select(*keys).distinct().select(*keys, turn.alias("_turn")).join(origin, "area_id")
    p = pixels_of(tiles.join(turns, keys), ["_ox", "_oy", "_turn"])
    gx = F.floor((F.col("x") - F.col("_ox")) / F.col("_dx")).cast("int")
    gy = F.floor((F.col("_oy") - F.col("y")) / F.col("_dy")).cast("int")
    colour = F.col("r") * 65536 + F.col("g") * 256 + F.col("b")
    g = p.select("area_id", gx.alias("gx"), gy.alias("gy"), (F.col("_turn") * 16777216 + colour).alias("_v"))
    g = g.groupBy("area_id", "gx", "gy").agg(F.max("_v").alias("_v"))
    byte = lambda shift: F.shiftright("_v", shift).bitwiseAND(F.lit(255)).cast("int")
    return g.select("area_id", "gx", "gy", byte(16).alias("r"), byte(8).alias("g"), byte(0).alias("b"))


def raster_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mosaic with one folder per area and return the written table.

    Each file holds a band of ``BAND_ROWS`` grid rows of one area, so an area of
    any size is written by many tasks and a small one gives a single file.
    """
    tiles = accepted_tiles(_responses(spark, data_dir))
    write_short_tiles(tiles, job_path(spark, data_dir, "short_tiles"))
    m = mosaic_of(tiles)
    out = job_path(spark, data_dir, "raster_mosaic")
    banded = m.repartition("area_id", F.floor(F.col("gy") / BAND_ROWS))
    banded.write.mode("overwrite").partitionBy("area_id").parquet(out)
    return spark.read.schema(m.schema).parquet(out).select(*m.columns)


def request_manifest(
    areas: DataFrame,
    n: int = GRID,
    size_px: int = 256,
    layer: str = DEFAULT_LAYER,
    service: str = DEFAULT_SERVICE,
    srs: str = "EPSG:25832",
) -> DataFrame:
    """(area_id, i, j, xmin, xmax, ymin, ymax, request, file_name): each area's box cut into an
    n x n grid, i eastward and j southward from the top, with a WMS 1.1.1 GetMap request per cell."""
    cells = areas.select(
        "area_id", "xmin", "xmax", "ymin", "ymax", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("j"))
    dx = (F.col("xmax") - F.col("xmin")) / n
    dy = (F.col("ymax") - F.col("ymin")) / n
    c = cells.select(
        "area_id", "i", "j",
        (F.col("xmin") + F.col("i") * dx).alias("cxmin"), (F.col("xmin") + (F.col("i") + 1) * dx).alias("cxmax"),
        (F.col("ymax") - (F.col("j") + 1) * dy).alias("cymin"), (F.col("ymax") - F.col("j") * dy).alias("cymax"),
    )
    req = F.format_string(
        f"{service}?SERVICE=WMS&VERSION=1.1.1&REQUEST=GetMap&LAYERS={layer}&STYLES=&SRS={srs}"
        f"&BBOX=%.3f,%.3f,%.3f,%.3f&WIDTH={size_px}&HEIGHT={size_px}&FORMAT=image/png",
        "cxmin", "cymin", "cxmax", "cymax",
    )
    name = F.format_string("tile_%d_%d_%d.png", "area_id", "i", "j")
    return c.select(
        "area_id", F.col("i").cast("int"), F.col("j").cast("int"),
        F.col("cxmin").alias("xmin"), F.col("cxmax").alias("xmax"), F.col("cymin").alias("ymin"),
        F.col("cymax").alias("ymax"), req.alias("request"), name.alias("file_name"),
    )


def raster_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8 x 8 request grid over the bounding box of each area's stored cells."""
    r = _responses(spark, data_dir)
    areas = r.groupBy("area_id").agg(
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"), F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax")
    )
    return request_manifest(areas)


# Reference SQL (DuckDB) over the raw tables, used by the tests.
RASTER_PAYLOAD_AUDIT_SQL = """
SELECT area_id, i, j, fetched_at, status,
  status = 200 AND NOT starts_with(hex(body), '3C3F786D') AS accepted,
  CASE WHEN status <> 200 THEN 'status' WHEN starts_with(hex(body), '3C3F786D') THEN 'xml' END AS reason,
  fetched_at = max(fetched_at) OVER (PARTITION BY area_id, i, j) AS latest
FROM raster_responses
"""
