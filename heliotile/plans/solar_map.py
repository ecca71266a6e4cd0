"""What the solar-potential map shows under each detected roof outline.

Outlines are cut into spans, one per pixel row and stretch inside the outline, so a
pixel joins the spans of its own row by equality and is never tested against edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.functions import geometry as G
from heliotile.operators import spatial as S
from heliotile.plans.buildings import areal_outlines_utm
from heliotile.plans.raster import accepted_tiles, area_grids, mosaic_of
from heliotile.sources.tables import read_table, spread_rows

#: Pixels of a row that share a join key with the spans over them.
BLOCK = 64


def outline_spans(outlines: DataFrame, grids: DataFrame) -> DataFrame:
    """Pixel runs inside each outline: (outline_id, area_id, gy, first, last), the ends included.

    ``outlines`` has ``geom`` in metres; ``grids`` comes from ``area_grids``.  A pixel
    is inside if its centre is inside a part of the outline and not in a hole of it.
    Runs of one outline don't overlap, also where its parts do.
    """
    b = G.geom_bounds(F.col("geom"))
    boxes = outlines.select("outline_id", *[b[c].alias(c) for c in ("xmin", "xmax", "ymin", "ymax")])
    grids = grids.where("pixel_width > 0 and pixel_height > 0")
    side = boxes.agg(F.percentile_approx(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")), 0.5)).first()[0]
    met = S.box_pairs(boxes, ["outline_id"], grids, ["area_id"], max(1.0, side or 0.0)).select("outline_id", "area_id")
    origin = grids.select("area_id", F.col("xmin").alias("ox"), F.col("ymax").alias("oy"), F.col("ymin").alias("end"), "pixel_width", "pixel_height")
    edges = S.layer_edges(outlines, "outline_id").join(met, "outline_id").join(origin, "area_id")

    # rows whose centre line an edge crosses; its lower end belongs to the edge, its upper one to the next
    row_at = lambda y: (F.col("oy") - y) / F.col("pixel_height") - 0.5
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    first = F.greatest(F.floor(row_at(high)), F.lit(0))
    last = F.least(F.ceil(row_at(low)), F.ceil(row_at(F.col("end"))))
    lines = edges.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("gy"))
    cy = F.col("oy") - (F.col("gy") + 0.5) * F.col("pixel_height")
    crossings = lines.where((F.col("y1") > cy) != (F.col("y2") > cy)).select(
        "outline_id", "area_id", "part", "gy",
        ((F.col("x1") + (cy - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")) - F.col("ox")) / F.col("pixel_width") - 0.5).alias("at"),
    )

    # every second crossing leads into the part, the one after it out again
    line = Window.partitionBy("outline_id", "area_id", "gy", "part").orderBy("at")
    runs = crossings.select("*", F.row_number().over(line).alias("number"), F.lead("at").over(line).alias("until"))
    runs = runs.where("number % 2 = 1").select(
        "outline_id", "area_id", "gy", (F.floor("at") + 1).alias("first"), (F.ceil("until") - 1).alias("last")
    )
    before = Window.partitionBy("outline_id", "area_id", "gy").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("last").over(before) + 1, F.col("first"))
    return runs.withColumn("first", F.greatest("first", covered)).where("first <= last")


def solar_exposure(outlines: DataFrame, mosaic: DataFrame, grids: DataFrame) -> DataFrame:
    """Number and mean colour of the map pixels inside each outline; a row for every outline.

    ``pixels`` is 0 and the means are null where no map covers the outline.  Pixels
    of overlapping maps all count.
    """
    outlines = outlines.checkpoint()
    spans = outline_spans(outlines, grids.checkpoint())
    blocks = F.sequence(F.floor(F.greatest("first", F.lit(0)) / BLOCK), F.floor(F.col("last") / BLOCK))
    spans = spans.where("last >= 0").select("*", F.explode(blocks).alias("block"))
    pixels = mosaic.withColumn("block", F.floor(F.col("gx") / BLOCK))
    sums = (
        spans.join(pixels, ["area_id", "gy", "block"])
        .where(F.col("gx").between(F.col("first"), F.col("last")))
        .groupBy("outline_id")
        .agg(F.count("*").alias("pixels"), *[F.avg(c).alias(f"mean_{c}") for c in "rgb"])
    )
    return outlines.select("outline_id").join(sums, "outline_id", "left").select(
        "outline_id", F.coalesce("pixels", F.lit(0)).cast("long").alias("pixels"), "mean_r", "mean_g", "mean_b"
    )


def roof_solar_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean solar-map colour under every detected roof outline."""
    tiles = accepted_tiles(spread_rows(read_table(spark, data_dir, "raster_responses")))
    outlines = areal_outlines_utm(spread_rows(read_table(spark, data_dir, "roof_outlines")))
    return solar_exposure(outlines, mosaic_of(tiles), area_grids(tiles))
