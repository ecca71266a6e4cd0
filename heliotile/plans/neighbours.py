"""Solar adoption around each tile, for studying how it spreads from roof to roof."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.plans.inputs import Inputs

#: A tile id names its steps east and north on the grid.
TILE_ID = r"\Atile_r(0|[1-9][0-9]{0,17})_c(0|[1-9][0-9]{0,17})\z"


def neighbour_adoption(panel: DataFrame) -> DataFrame:
    """Per panel row, the latest earlier panel areas of the up to eight tiles around it.

    An observation of a tile holds from the year after it up to the tile's next
    observation.  It is offered to the eight cells around, where the rows of the cell's
    tile pick the one that holds in their year, so the join meets at most eight
    histories per tile.  Tiles whose id gives no grid position have no neighbours.
    """
    part = lambda k: F.regexp_extract("tile", TILE_ID, k).try_cast("long")
    placed = panel.select("tile", "year", "panel_area_m2", part(1).alias("r"), part(2).alias("c"))
    following = F.lead("year").over(Window.partitionBy("tile").orderBy("year"))
    steps = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1) if (i, j) != (0, 0)]
    offered = (
        placed.where("panel_area_m2 is not null and r is not null and c is not null")
        .select("r", "c", F.col("year").alias("seen"), following.alias("next_seen"), F.col("panel_area_m2").alias("area"))
        .withColumn("cell", F.explode(F.array(*(F.struct((F.col("r") + i).alias("r"), (F.col("c") + j).alias("c")) for i, j in steps))))
        .select("cell.r", "cell.c", "seen", "next_seen", "area")
    )
    around = (
        placed.where("r is not null and c is not null").select("tile", "year", "r", "c")
        .join(offered, ["r", "c"])
        .where("seen < year and (next_seen is null or year <= next_seen)")
        .groupBy("tile", "year")
        .agg(F.count("*").alias("neighbours"), F.count_if(F.col("area") > 0).alias("adopters"), F.avg("area").alias("neighbour_area_m2"))
    )
    return panel.select("tile", "year").join(around, ["tile", "year"], "left").select(
        "tile", "year",
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        F.coalesce("adopters", F.lit(0)).alias("neighbour_adopters"),
        "neighbour_area_m2",
    )


def neighbour_adoption_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tile-year with the adoption of its surrounding tiles at earlier surveys."""
    return neighbour_adoption(Inputs(spark, data_dir).panel)
