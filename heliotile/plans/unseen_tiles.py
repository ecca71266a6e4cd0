"""Panel area of tiles that the model never saw, learned from how other tiles developed."""

from __future__ import annotations

import math

from pyspark.ml import Transformer
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.operators.ordering import with_position
from heliotile.operators.scaling import MinMaxScaler
from heliotile.plans.inputs import Inputs
from heliotile.plans.models import search_parallelism, tile_folds
from heliotile.plans.panel import balanced_rows

FOLDS = 3

STEP_COLUMNS = [
    "total_rooftops", "unemployment_rate", "average_age", "elderly_population", "young_population", "total_population", "district_number",
]


def survey_samples(panel: DataFrame, length: int = 5) -> DataFrame:
    """Each row with ``length`` earlier rows of its tile, those flattened to one column per survey and measure.

    ``total_rooftops_1`` is the value one survey before, and so on.  Samples with a
    missing value, a district number that is none included, are left out.
    """
    history = Window.partitionBy("tile").orderBy("year")
    numbers = panel.select("tile", "year", "panel_area_m2", *[F.expr(f"try_cast({c} AS double)").alias(c) for c in STEP_COLUMNS])
    back = [F.lag(c, k).over(history).alias(f"{c}_{k}") for k in range(length, 0, -1) for c in STEP_COLUMNS]
    samples = numbers.select("tile", F.col("year").alias("target_year"), F.col("panel_area_m2").cast("double").alias("target_m2"), *back)
    return samples.dropna()


def _fit_forest(train: DataFrame, trees: int, seed: int) -> Transformer:
    """A forest whose depth and features per split suit tiles that it didn't see.

    A few large roofs hold most of the area, so deep trees learn single tiles by heart.
    Each setting is judged on training tiles left out of its fit.
    """
    forest = RandomForestRegressor(
        labelCol="target_scaled", predictionCol="prediction_scaled", numTrees=trees, minInstancesPerNode=20, seed=seed
    )
    rows = tile_folds(train).checkpoint()
    if rows.select("fold").distinct().count() < FOLDS:
        return forest.fit(rows)
    settings = ParamGridBuilder().addGrid(forest.maxDepth, [3, 6]).addGrid(forest.featureSubsetStrategy, ["0.1", "onethird", "all"]).build()
    error = RegressionEvaluator(labelCol="target_scaled", predictionCol="prediction_scaled", metricName="rmse")
    search = CrossValidator(
        estimator=forest, estimatorParamMaps=settings, evaluator=error, numFolds=FOLDS, foldCol="fold",
        parallelism=search_parallelism(train.sparkSession, len(settings)),
    )
    return search.fit(rows).bestModel


def predict_unseen(samples: DataFrame, train_share: float = 0.8, trees: int = 60, seed: int = 42) -> DataFrame:
    """Fit a forest on the first samples in tile order and predict the others, scaled and in square metres.

    Whole tiles lie on either side of the cut but for the one it may go through.
    Without a training sample there is nothing to learn from and the result is empty.
    """
    placed = with_position(samples, [F.col("tile"), F.col("target_year")])
    cut = math.floor(train_share * samples.count())
    train = placed.where(F.col("position") <= cut)
    features = [c for c in samples.columns if c not in ("tile", "target_year", "target_m2")]
    scaler = MinMaxScaler.fit(train, ["target_m2", *features])
    scaled = placed.select(
        "tile", "target_year", "target_m2", "position", scaler.scale("target_m2").alias("target_scaled"), *[scaler.scale(c).alias(c) for c in features]
    )
    ready = VectorAssembler(inputCols=features, outputCol="features").transform(scaled).drop(*features)
    test = ready.where(F.col("position") > cut)
    if cut:
        test = _fit_forest(ready.where(F.col("position") <= cut), trees, seed).transform(test)
    else:
        test = test.withColumn("prediction_scaled", F.lit(0.0)).limit(0)
    restored = scaler.restore("target_m2", F.col("prediction_scaled"))
    return test.select("tile", "target_year", "target_m2", "target_scaled", "prediction_scaled", restored.alias("prediction_m2"))


def unseen_tile_area_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area predictions for held-out tiles that were surveyed every time."""
    return predict_unseen(survey_samples(balanced_rows(Inputs(spark, data_dir).panel)))
