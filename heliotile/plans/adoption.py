"""How solar adoption proceeds among tiles without panels, and what goes with panel area."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.plans.inputs import Inputs

DRIVERS = [
    "total_rooftops", "unemployment_rate", "average_age", "elderly_population", "young_population", "total_population",
    "employed", "ev_points_164m",
]
#: A driver is left out when less than this share of its variation is its own.
OWN_SHARE = 1e-9


def life_table(panel: DataFrame) -> DataFrame:
    """Per district and year, and per year for the whole city (null district), the tiles at risk and their first adoptions.

    A tile is at risk from its second survey on, as long as all earlier ones found no
    panel area; so tiles first seen with panels never are.  ``share_without`` is the
    share that stays without panels if each year's tiles at risk adopt at its rate.
    Rows without a panel area don't count.
    """
    earlier = Window.partitionBy("tile").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    at_risk = (
        panel.where("panel_area_m2 is not null")
        .withColumn("most_before", F.max("panel_area_m2").over(earlier))
        .where("most_before = 0")
        .groupBy("district_number", "year")
        .agg(F.count("*").alias("at_risk"), F.count_if(F.col("panel_area_m2") > 0).alias("adopters"))
    )
    city = at_risk.groupBy("year").agg(F.sum("at_risk").alias("at_risk"), F.sum("adopters").alias("adopters"))
    so_far = Window.partitionBy("district_number").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return (
        at_risk.unionByName(city.withColumn("district_number", F.lit(None).cast("string")))
        .withColumn("adoption_rate", F.col("adopters") / F.col("at_risk"))
        .withColumn("share_without", F.product(1 - F.col("adoption_rate")).over(so_far))
    )


def _products(rows: DataFrame, names: list[str]) -> np.ndarray:
    """Sums of products of every two columns, from one pass."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = rows.agg(*(F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs)).first()
    out = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums, strict=True):
        out[i, j] = out[j, i] = value or 0.0
    return out


def driver_effects(rows: DataFrame, drivers: list[str], outcome: str = "outcome") -> DataFrame:
    """Least-squares effect of each driver on ``outcome`` with a constant per ``tile`` and per ``year``.

    Returns ``driver``, ``effect``, ``std_error`` (robust to errors that go together
    within a ``district_number``) and ``rows``, the number of rows without nulls, which
    alone are used.  A driver that the constants and the drivers before it explain has
    no effect of its own (null).

    Tile constants are removed by taking every column relative to its tile's mean, so
    only sums of products leave the executors, however many tiles there are; years stay
    as columns of their own.
    """
    spark = rows.sparkSession
    used = rows.select("tile", "year", "district_number", *(F.col(c).cast("double").alias(c) for c in [*drivers, outcome])).dropna(
        subset=["tile", "year", *drivers, outcome]
    ).checkpoint()
    count, *spread = used.agg(F.count("*"), *(f(c) for c in drivers for f in (F.avg, F.stddev_pop))).first()
    schema = "driver string, effect double, std_error double, rows long"
    if not count:
        return spark.createDataFrame([(d, None, None, 0) for d in drivers], schema)
    mean, scale = spread[::2], [s or 1.0 for s in spread[1::2]]
    years = sorted(r.year for r in used.select("year").distinct().collect())[1:]

    columns = {f"y{y}": (F.col("year") == y).cast("double") for y in years}
    columns |= {f"x{k}": (F.col(d) - mean[k]) / scale[k] for k, d in enumerate(drivers)}
    columns["outcome_"] = F.col(outcome)
    names = list(columns)
    plain = used.select("tile", "district_number", *(c.alias(n) for n, c in columns.items()))
    means = plain.groupBy("tile").agg(*(F.avg(n).alias(f"{n}_mean") for n in names))
    within = plain.join(means, "tile").select("district_number", *((F.col(n) - F.col(f"{n}_mean")).alias(n) for n in names)).checkpoint()

    products = _products(within, names)
    kept: list[int] = []
    for k in range(len(names) - 1):
        shared = products[kept, k]
        own = products[k, k] - (shared @ np.linalg.solve(products[np.ix_(kept, kept)], shared) if kept else 0.0)
        if own > OWN_SHARE * count:  # scaled drivers vary by 1 a row
            kept.append(k)
    found = {}
    if kept:
        inverse = np.linalg.inv(products[np.ix_(kept, kept)])
        effects = inverse @ products[kept, -1]
        error = F.col("outcome_") - sum((F.col(names[k]) * float(b) for k, b in zip(kept, effects)), F.lit(0.0))
        scores = within.groupBy("district_number").agg(*(F.sum(F.col(names[k]) * error).alias(names[k]) for k in kept))
        variance = np.diag(inverse @ _products(scores, [names[k] for k in kept]) @ inverse)
        found = {names[k]: (float(b), float(np.sqrt(max(v, 0.0)))) for k, b, v in zip(kept, effects, variance)}
    result = [(d, *(v / scale[k] for v in found[f"x{k}"]), count) if f"x{k}" in found else (d, None, None, count) for k, d in enumerate(drivers)]
    return spark.createDataFrame(result, schema)


def adoption_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast tiles without solar panels get their first ones, per district and for the city."""
    return life_table(Inputs(spark, data_dir).panel).select(
        "district_number", "year", "at_risk", "adopters", "adoption_rate", "share_without"
    )


def adoption_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How population, age, unemployment and charge points go with the logarithm of panel area."""
    inputs = Inputs(spark, data_dir)
    rows = inputs.panel.join(inputs.ev.select("tile", "year", "ev_points_164m"), ["tile", "year"])
    return driver_effects(rows.withColumn("outcome", F.log1p("panel_area_m2")), DRIVERS)
