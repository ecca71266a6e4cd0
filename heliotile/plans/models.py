"""Model training, evaluation and explanation with MLlib.

Feature vectors are assembled only at the MLlib boundary; everything around
them (splits, targets, metrics, PCA statistics) is DataFrame expressions.
Fitted models are saved under the session's output folder and reloaded to
check that the stored model reproduces the predictions.  Tree counts, depths
and grids are parameters; the registered defaults follow the study's sizes
where MLlib allows (MLlib caps tree depth at 30).
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.functions import scoring as SC
from heliotile.operators.evaluation import auc_table, regression_metrics
from heliotile.operators.forest import fit_forest
from heliotile.plans.model_table import FEATURES, with_temporal_split
from heliotile.session import content_key, output_path, path_exists, run_key

LABEL = "log_area"
BOOSTED_FEATURES = [
    "total_rooftops", "unemployment_rate", "average_age", "total_population", "young_population",
    "elderly_population", "tile_encoded",
]
GRID_FEATURES = [f for f in FEATURES if f not in ("panel_area_lag1", "ev_points_164m")]
MAX_DEPTH = 30


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    from heliotile.plans.inputs import Inputs

    return Inputs(spark, data_dir).model


def with_targets(m: DataFrame) -> DataFrame:
    return m.withColumn(LABEL, F.log1p(F.col("panel_area_m2").cast("double"))).withColumn(
        "has_solar_d", F.col("has_solar").cast("double")
    )


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")


def forest_model(forest: RandomForestRegressor, features: list[str], train: DataFrame) -> PipelineModel:
    """``forest`` fitted on the feature columns of ``train``."""
    prepare = assembler(features)
    return PipelineModel([prepare, fit_forest(forest, prepare.transform(train))])


def _model_path(spark: SparkSession, name: str, *key) -> str:
    return output_path(spark, "models", f"{name}-{run_key(*key)}")


def save_and_check(model: PipelineModel, path: str, test: DataFrame, keys: list[str], col: str) -> PipelineModel:
    """Save ``model``, reload it, and fail when the reloaded model's ``col`` differs on ``test``."""
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = model.transform(test).select(*keys, F.col(col).alias("_a"))
    b = again.transform(test).select(*keys, F.col(col).alias("_b"))
    bad = a.join(b, keys, "full").where(~F.col("_a").eqNullSafe(F.col("_b"))).limit(1).count()
    if bad:
        raise RuntimeError(f"reloaded model at {path} does not reproduce its predictions")
    return again


def _split_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_targets(with_temporal_split(_history(spark, data_dir))).checkpoint()


# ------------------------------------------------------------------ two-stage model
def train_two_stage(
    rows: DataFrame,
    features: list[str] = FEATURES,
    classifier_rounds: int = 60,
    forest_trees: int = 50,
    forest_depth: int = 12,
    seed: int = 42,
) -> tuple[PipelineModel, PipelineModel]:
    """Stage 1: boosted trees for has_solar with balanced class weights, stopping on the
    validation year; stage 2: a forest for ln(1 + area) on all training rows."""
    fit_rows = rows.where(F.col("split").isin("train", "validation"))
    counts = fit_rows.where(F.col("split") == "train").groupBy("has_solar").count().collect()
    n = sum(r["count"] for r in counts)
    k = max(1, len(counts))
    weights = {r["has_solar"]: n / (k * r["count"]) for r in counts}
    w = F.lit(1.0)
    for cls, wt in weights.items():
        w = F.when(F.col("has_solar") == cls, F.lit(float(wt))).otherwise(w)
    fit_rows = fit_rows.withColumn("_w", w).withColumn("_is_val", F.col("split") == "validation")
    clf = Pipeline(stages=[
        assembler(features),
        GBTClassifier(labelCol="has_solar_d", featuresCol="features", weightCol="_w", maxDepth=5, stepSize=0.05,
                      maxIter=classifier_rounds, validationIndicatorCol="_is_val", seed=seed, maxBins=64),
    ]).fit(fit_rows)
    forest = RandomForestRegressor(labelCol=LABEL, featuresCol="features", numTrees=forest_trees, maxDepth=forest_depth,
                                   featureSubsetStrategy="all", seed=seed, maxBins=64)
    return clf, forest_model(forest, features, rows.where(F.col("split") == "train"))


def model_scorer(clf: PipelineModel, reg: PipelineModel):
    """A scorer (adds p and size) from the two fitted stages."""

    def score(df: DataFrame) -> DataFrame:
        a = clf.transform(df).withColumn("p", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction"
        )
        b = reg.transform(a).withColumn("size", F.expm1("prediction")).drop("features", "prediction")
        return b

    # saved forecasts are keyed by this name, so retrained models start a new one
    score.__name__ = f"two_stage_models-{clf.uid}-{reg.uid}"
    return score


def _gate_cols(df: DataFrame, gate=SC.DASHBOARD_GATE) -> DataFrame:
    high, low, boost = gate
    return df.withColumn("flag", SC.adoption_flag(F.col("p"))).withColumn(
        "gated", SC.hurdle_gate(F.col("p"), F.col("size"), high, low, boost)
    )


def train_two_stage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both stages on past years, save and reload them, and score the latest year."""
    rows = _split_model_rows(spark, data_dir)
    clf, reg = train_two_stage(rows)
    test = rows.where(F.col("split") == "test")
    clf = save_and_check(clf, _model_path(spark, "adoption_classifier", data_dir), test, ["tile", "year"], "probability")
    reg = save_and_check(reg, _model_path(spark, "size_forest", data_dir), test, ["tile", "year"], "prediction")
    scored = _gate_cols(model_scorer(clf, reg)(test))
    return scored.select(
        "tile", "year", "p", "flag", F.col("size").alias("raw_size"), F.col("gated").alias("gated_size")
    )


# ------------------------------------------------------------------ single regressors
def forest_area_regressor(
    spark: SparkSession, data_dir: str, trees: int = 100, depth: int = MAX_DEPTH, positives_only: bool = False,
    seed: int = 42,
) -> DataFrame:
    """A forest on ln(1 + area) trained on all earlier years, scoring the latest year."""
    rows = with_targets(_history(spark, data_dir))
    latest = rows.agg(F.max("year")).first()[0]
    train = rows.where(F.col("year") < latest)
    if positives_only:
        train = train.where(F.col("has_solar") == 1)
    test = rows.where(F.col("year") == latest)
    forest = RandomForestRegressor(labelCol=LABEL, featuresCol="features", numTrees=trees, maxDepth=depth,
                                   featureSubsetStrategy="all", seed=seed, maxBins=64)
    model = forest_model(forest, FEATURES, train)
    model = save_and_check(model, _model_path(spark, "forest", data_dir, trees, depth, positives_only, seed), test,
                           ["tile", "year"], "prediction")
    return model.transform(test).select(
        "tile", "year", F.col("panel_area_m2").alias("actual_area_m2"), F.col("prediction").alias("predicted_log"),
        F.expm1("prediction").alias("predicted_area_m2"),
    )


def best_round(errors: list[float], patience: int) -> int:
    """Index of the lowest error before ``patience`` rounds in a row bring no gain."""
    best = 0
    for k, error in enumerate(errors):
        if error < errors[best]:
            best = k
        elif k - best >= patience:
            break
    return best


def fit_with_patience(
    booster: GBTRegressor, features: list[str], train: DataFrame, validation: DataFrame, patience: int = 50
) -> PipelineModel:
    """Boosted trees up to the best round on ``validation``, stopping ``patience`` rounds without gain after it.

    MLlib's own early stopping asks every round for a gain of a given share, which ends
    slow learning rates too soon.  So all rounds are fitted and scored, and the trees
    after the best round are cut off.  Without validation rows all rounds stay.
    """
    prepare = assembler(features)
    model = booster.fit(prepare.transform(train))
    held = prepare.transform(validation)
    if not held.isEmpty():
        rounds = best_round(model.evaluateEachIteration(held, "squared"), patience) + 1
        context, fitted = train.sparkSession.sparkContext, model._java_obj
        regression, all_trees = context._jvm.org.apache.spark.ml.regression, fitted.trees()
        trees = context._gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
        weights = context._gateway.new_array(context._jvm.double, rounds)
        for k, weight in enumerate(model.treeWeights[:rounds]):
            trees[k], weights[k] = all_trees[k], float(weight)
        model = GBTRegressionModel(regression.GBTRegressionModel(fitted.uid(), trees, weights))
    return PipelineModel([prepare, model])


def boosted_area_regressor(spark: SparkSession, data_dir: str, rounds: int = 200, patience: int = 50, seed: int = 42) -> DataFrame:
    """Boosted trees on ln(1 + area), stopping after ``patience`` rounds without gain on the validation year."""
    rows = _split_model_rows(spark, data_dir)
    train, validation, test = (rows.where(F.col("split") == part) for part in ("train", "validation", "test"))
    booster = GBTRegressor(labelCol=LABEL, featuresCol="features", maxDepth=6, stepSize=0.05, subsamplingRate=0.8,
                           featureSubsetStrategy="0.8", maxIter=rounds, seed=seed, maxBins=64)
    model = fit_with_patience(booster, BOOSTED_FEATURES, train, validation, patience)
    model.write().overwrite().save(_model_path(spark, "boosted", data_dir, rounds, patience, seed))
    return model.transform(test).select(
        "tile", "year", "prediction", F.expm1("prediction").alias("area")
    )


def size_forest(rows: DataFrame, features: list[str], trees: int = 100, seed: int = 42) -> PipelineModel:
    forest = RandomForestRegressor(labelCol=LABEL, featuresCol="features", numTrees=trees, maxDepth=12,
                                   featureSubsetStrategy="all", seed=seed, maxBins=64)
    return forest_model(forest, features, rows.where(F.col("split") == "train"))


def impurity_importance(spark: SparkSession, data_dir: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Features ranked by impurity decrease in the size forest."""
    feats = [f for f in FEATURES if f not in exclude]
    rows = _split_model_rows(spark, data_dir)
    model = size_forest(rows, feats) if exclude else importance_forest(spark, data_dir, rows)
    imp = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(feats, imp)], "feature string, importance double")
    # one row per feature: ranking them in one task is bounded by the feature list
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


# ------------------------------------------------------------------ PCA
PCA_FEATURES = [
    "year", "tile_encoded", "total_rooftops", "unemployment_rate", "average_age", "elderly_population",
    "young_population", "total_population", "employed", "pv_price", "panel_area_lag1",
]


def standardized(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-scores with the mean and population deviation of ``fit_on`` (default ``df``); a constant is 0."""
    fit = (fit_on if fit_on is not None else df).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"{c}__m") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s") for c in cols],
    )
    j = df.join(F.broadcast(fit), how="inner", on=F.lit(True))
    for c in cols:
        s = F.col(f"{c}__s")
        j = j.withColumn(c, F.when(s > 0, (F.col(c).cast("double") - F.col(f"{c}__m")) / s).otherwise(F.lit(0.0)))
    return j.drop(*[f"{c}__m" for c in cols], *[f"{c}__s" for c in cols])


def covariance_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Population covariance of ``cols`` from one distributed pass (a p x p result)."""
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    r = df.agg(*aggs).first()
    n = float(r["n"])
    mean = np.array([r[f"s{i}"] for i in range(k)], dtype=float) / n
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] / n - mean[i] * mean[j]
    return cov


def pca_fit(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns, largest entry positive)."""
    w, v = np.linalg.eigh(covariance_matrix(standardized(df.select(*cols), cols), cols))
    order = np.argsort(w)[::-1]
    w, v = np.clip(w[order], 0.0, None), v[:, order]
    for k in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, k])), k] < 0:
            v[:, k] = -v[:, k]
    return w, v


def components_to_keep(w: np.ndarray, threshold: float = 0.95) -> int:
    ratio = w / w.sum() if w.sum() > 0 else np.zeros_like(w)
    cum = np.cumsum(ratio)
    return int(np.searchsorted(cum, threshold - 1e-12) + 1)


def pca_variance(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Variance ratio and running total of each principal component of the standardized features."""
    w, _ = pca_fit(_history(spark, data_dir), PCA_FEATURES)
    total = w.sum()
    ratio = w / total if total > 0 else np.zeros_like(w)
    cum = np.cumsum(ratio)
    k = components_to_keep(w, threshold)
    rows = [(i + 1, float(ratio[i]), float(cum[i]), k) for i in range(len(w))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double, n_components int")


def pca_projection(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Loadings of the kept components, each signed so its largest entry is positive."""
    w, v = pca_fit(_history(spark, data_dir), PCA_FEATURES)
    k = components_to_keep(w, threshold)
    rows = [(c + 1, f, float(v[i, c])) for c in range(k) for i, f in enumerate(PCA_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


def project_rows(df: DataFrame, cols: list[str], v: np.ndarray, k: int, fit_on: DataFrame | None = None) -> DataFrame:
    """Adds pc1..pck: standardized rows times the loadings."""
    z = standardized(df, cols, fit_on)
    for c in range(k):
        expr = sum((F.col(f) * float(v[i, c]) for i, f in enumerate(cols)), F.lit(0.0))
        z = z.withColumn(f"pc{c + 1}", expr)
    return z


DISTRICT_FEATURES = [
    "total_rooftops", "unemployment_rate", "average_age", "total_population", "young_population",
    "elderly_population", "employed", "panel_area_lag1", "pv_price", "year",
]


def pca_forest_districts(spark: SparkSession, data_dir: str, trees: int = 200, seed: int = 42) -> DataFrame:
    """District log area from scaled, PCA-reduced district features with a forest."""
    from heliotile.plans.model_table import district_rollup

    d = with_temporal_split(district_rollup(_history(spark, data_dir))).checkpoint()
    train = d.where(F.col("split") == "train")
    zt = standardized(train.select(*DISTRICT_FEATURES), DISTRICT_FEATURES)
    w, v = np.linalg.eigh(covariance_matrix(zt, DISTRICT_FEATURES))
    order = np.argsort(w)[::-1]
    w, v = np.clip(w[order], 0.0, None), v[:, order]
    k = components_to_keep(w)
    pcs = [f"pc{c + 1}" for c in range(k)]
    proj = project_rows(d, DISTRICT_FEATURES, v, k, fit_on=train).withColumn(LABEL, F.col("log_area"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=pcs, outputCol="features"),
        RandomForestRegressor(labelCol=LABEL, featuresCol="features", numTrees=trees, maxDepth=12, seed=seed),
    ]).fit(proj.where(F.col("split") == "train"))
    out = model.transform(proj.where(F.col("split") == "test"))
    return out.select("district_number", F.col("year").cast("int"), "log_area", "prediction")


# ------------------------------------------------------------------ searches
def tile_folds(df: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Adds fold (0..k-1) from a seeded hash of the tile, so a tile's rows stay in one fold."""
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.col("tile")), F.lit(k)).cast("int"))


def search_parallelism(spark: SparkSession, jobs: int) -> int:
    """Concurrent fits of a search: ``heliotile.search.parallelism`` if set, else up to 8."""
    n = int(spark.conf.get("heliotile.search.parallelism", None) or 8)
    return max(1, min(n, jobs))


def cv_metrics(spark: SparkSession, makers: list, rows: DataFrame, k: int = 3) -> list[tuple[float | None, float | None]]:
    """(mean R2, mean RMSE) over k folds for each setting; ``make()`` gives its unfitted pipeline.

    Each fit is its own set of Spark jobs; running several at once keeps the
    executors busy where one small fit would leave most task slots idle (as
    MLlib's CrossValidator does with ``parallelism``).  A fold is scored as soon as
    its model is fitted, which is then released.
    """
    from concurrent.futures import ThreadPoolExecutor

    y, p = F.col(LABEL), F.col("prediction")
    sse = F.sum((y - p) * (y - p))

    def score(task):
        make, fold = task
        model = make().fit(rows.where(F.col("fold") != fold))
        return model.transform(rows.where(F.col("fold") == fold)).agg(
            F.when(F.var_pop(y) > 0, 1.0 - sse / (F.var_pop(y) * F.count(y))), F.sqrt(sse / F.nullif(F.count(y), F.lit(0)))
        ).first()

    tasks = [(make, fold) for make in makers for fold in range(k)]
    with ThreadPoolExecutor(max_workers=search_parallelism(spark, len(tasks))) as pool:
        scores = list(pool.map(score, tasks))

    def mean(values):
        known = [v for v in values if v is not None]
        return float(np.mean(known)) if known else None

    return [tuple(map(mean, zip(*scores[i:i + k]))) for i in range(0, len(scores), k)]


def forest_scores(rows: DataFrame, fold: int, make, trees: tuple[int, ...]) -> list[float | None]:
    """R2 on one held-out fold for forests of each size in ``trees`` (rising).

    A forest's trees are independent draws, so the larger forests reuse the trees
    of the smaller ones: each step fits only the trees that it adds, and a forest
    predicts the mean over its trees.  ``make(n, seed)`` gives an unfitted forest
    of ``n`` trees.
    """
    held, total, before = rows.where(F.col("fold") == fold), F.lit(0.0), 0
    for k, size in enumerate(trees):
        model = make(size - before, k).fit(rows.where(F.col("fold") != fold))
        held = model.transform(held).drop("features").withColumnRenamed("prediction", f"part_{k}")
        total = total + F.col(f"part_{k}") * F.lit(float(size - before))
        held, before = held.withColumn(f"mean_{k}", total / F.lit(float(size))), size
    y = F.col(LABEL)
    spread = F.var_pop(y) * F.count(y)
    return list(held.agg(*[
        F.when(spread > 0, 1.0 - F.sum((y - F.col(f"mean_{k}")) ** 2) / spread) for k in range(len(trees))
    ]).first())


def forest_grid_search(
    spark: SparkSession, data_dir: str, trees=(100, 200, 300), depths=(10, 20), min_leaf=(1, 2, 4), seed: int = 42
) -> DataFrame:
    """Three-fold (by tile) cross-validated R2 of each forest setting; the best is refit and saved.

    Each fold is scored as soon as its forests are fitted, and these are then released.
    """
    from concurrent.futures import ThreadPoolExecutor

    rows = tile_folds(_split_model_rows(spark, data_dir).where(F.col("split") == "train")).checkpoint()
    sizes = tuple(sorted(trees))

    def forest(n, depth, leaf, seed):
        return Pipeline(stages=[
            assembler(GRID_FEATURES),
            RandomForestRegressor(labelCol=LABEL, featuresCol="features", numTrees=n, maxDepth=depth,
                                  minInstancesPerNode=leaf, featureSubsetStrategy="all", seed=seed, maxBins=64),
        ])

    shapes = [(d, leaf) for d in depths for leaf in min_leaf]
    tasks = [(d, leaf, f) for d, leaf in shapes for f in range(3)]
    with ThreadPoolExecutor(max_workers=search_parallelism(spark, len(tasks))) as pool:
        scores = list(pool.map(
            lambda t: forest_scores(rows, t[2], lambda n, k: forest(n, t[0], t[1], seed + k), sizes), tasks
        ))
    results = []
    for (d, leaf), folds in zip(shapes, (scores[i:i + 3] for i in range(0, len(scores), 3))):
        for t, per_fold in zip(sizes, zip(*folds)):
            known = [r for r in per_fold if r is not None]
            results.append((t, d, leaf, float(np.mean(known)) if known else None))
    best = max(results, key=lambda r: (-np.inf if r[3] is None else r[3], -r[0], -r[1]))
    forest(*best[:3], seed).fit(rows).write().overwrite().save(_model_path(spark, "forest_grid_best", data_dir))
    return spark.createDataFrame(
        [(*r, r[:3] == best[:3]) for r in results],
        "trees int, depth int, min_leaf int, mean_r2 double, best boolean",
    )


def boosted_random_search(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42, rounds: int = 60) -> DataFrame:
    """Three-fold (by tile) RMSE of randomly drawn boosting settings; the best is refit and saved."""
    rng = np.random.default_rng(seed)
    settings = [
        (k + 1, int(rng.integers(3, 11)), float(rng.uniform(0.01, 0.3)), float(rng.uniform(0.6, 1.0)),
         float(rng.uniform(0.6, 1.0)))
        for k in range(n)
    ]
    rows = tile_folds(_split_model_rows(spark, data_dir).where(F.col("split") == "train")).checkpoint()

    def make(depth, rate, rowf, colf):
        return Pipeline(stages=[
            assembler(BOOSTED_FEATURES),
            GBTRegressor(labelCol=LABEL, featuresCol="features", maxDepth=depth, stepSize=rate, subsamplingRate=rowf,
                         featureSubsetStrategy=str(colf), maxIter=rounds, seed=seed, maxBins=64),
        ])

    scores = cv_metrics(spark, [lambda s=s: make(*s[1:]) for s in settings], rows)
    results = [(*s, float(rmse)) for s, (_, rmse) in zip(settings, scores)]
    best = min(results, key=lambda r: (r[5], r[0]))
    model = make(*best[1:5]).fit(rows)
    model.write().overwrite().save(_model_path(spark, "boosted_search_best", data_dir, n, seed))
    return spark.createDataFrame(
        [(*r, r[0] == best[0]) for r in results],
        "setting int, depth int, rate double, row_fraction double, column_fraction double, mean_rmse double, best boolean",
    )


# ------------------------------------------------------------------ sequences
def sequence_area_regressor(spark: SparkSession, data_dir: str, length: int = 3, seed: int = 42) -> DataFrame:
    """Next-period area from a tile's last ``length`` feature rows, flattened and min-max scaled
    on training samples, with boosted trees; the last 15% of samples in (target_year, tile)
    order are held out."""
    from pyspark.ml.functions import array_to_vector

    from heliotile.operators.ordering import with_position
    from heliotile.plans.model_table import sequence_windows

    s = sequence_windows(_history(spark, data_dir), length).select(
        "tile", "target_year", F.flatten("steps").alias("x"), "target"
    )
    n = s.count()
    cut = n - int(np.ceil(0.15 * n))
    pos = with_position(s, [F.col("target_year").asc(), F.col("tile").asc()], "_pos")
    pos = pos.withColumn("split", F.when(F.col("_pos") <= cut, "train").otherwise("test"))
    width = length * 4
    xs = [F.col("x")[i].alias(f"x{i}") for i in range(width)]
    flat = pos.select("tile", "target_year", "target", "split", *xs)
    train = flat.where(F.col("split") == "train")
    fit = train.agg(*[F.min(f"x{i}").alias(f"lo{i}") for i in range(width)], *[F.max(f"x{i}").alias(f"hi{i}") for i in range(width)])
    j = flat.join(F.broadcast(fit), how="inner", on=F.lit(True))
    scaled = [
        F.when(F.col(f"hi{i}") > F.col(f"lo{i}"), (F.col(f"x{i}") - F.col(f"lo{i}")) / (F.col(f"hi{i}") - F.col(f"lo{i}")))
        .otherwise(F.lit(0.0)).alias(f"s{i}")
        for i in range(width)
    ]
    z = j.select("tile", "target_year", "target", "split", F.array(*scaled).alias("_a")).select(
        "tile", "target_year", "target", "split", array_to_vector(F.coalesce(
            F.transform("_a", lambda v: F.coalesce(v, F.lit(0.0))), F.array())).alias("features"),
        F.log1p("target").alias(LABEL),
    )
    model = GBTRegressor(labelCol=LABEL, featuresCol="features", maxDepth=5, stepSize=0.1, maxIter=60, seed=seed).fit(
        z.where(F.col("split") == "train")
    )
    return model.transform(z.where(F.col("split") == "test")).select(
        "tile", F.col("target_year").cast("int"), "target", F.expm1("prediction").alias("prediction")
    )


# ------------------------------------------------------------------ quantile forest
def quantile_forest_fit(train: DataFrame, features: list[str], trees: int = 100, min_leaf: int = 5, seed: int = 42):
    """A forest on area whose leaves keep their training labels (Meinshausen 2006).

    Returns the fitted pipeline and a table (tree, leaf, y, w) where w = 1 / (trees x leaf size):
    a test row's weight on a training label is the sum of w over the leaves it shares with it.
    """
    forest = RandomForestRegressor(labelCol="panel_area_m2", featuresCol="features", numTrees=trees, maxDepth=MAX_DEPTH,
                                   minInstancesPerNode=min_leaf, featureSubsetStrategy="onethird", seed=seed,
                                   leafCol="leaves", maxBins=64)
    model = forest_model(forest, features, train)
    leaves = model.transform(train).select(
        F.col("panel_area_m2").cast("double").alias("y"), F.posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    )
    # labels of one leaf are aggregated first, so the join below meets one row per (leaf, label)
    sizes = leaves.groupBy("tree", "leaf").agg(F.count(F.lit(1)).alias("_n"))
    table = leaves.groupBy("tree", "leaf", "y").agg(F.count(F.lit(1)).alias("_k")).join(sizes, ["tree", "leaf"]).select(
        "tree", "leaf", "y", (F.col("_k") / (F.col("_n") * F.lit(float(trees)))).alias("w")
    )
    return model, table


def quantile_predict(model: PipelineModel, table: DataFrame, rows: DataFrame, keys: list[str], taus=(0.1, 0.9)) -> DataFrame:
    """(keys..., p10, p90): weighted quantiles of the training labels sharing leaves with each row."""
    lv = model.transform(rows).select(*keys, F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))
    wts = lv.join(table, ["tree", "leaf"]).groupBy(*keys, "y").agg(F.sum("w").alias("w"))
    # one row's neighbourhood: at most trees x leaf-size labels, so a per-row window is bounded
    w = Window.partitionBy(*keys).orderBy("y").rowsBetween(Window.unboundedPreceding, 0)
    cum = wts.withColumn("cw", F.sum("w").over(w)).withColumn("tw", F.sum("w").over(Window.partitionBy(*keys)))
    aggs = [F.min(F.when(F.col("cw") >= F.lit(t) * F.col("tw") - 1e-12, F.col("y"))).alias(f"p{int(round(t * 100))}") for t in taus]
    return cum.groupBy(*keys).agg(*aggs)


def quantile_interval_forecast(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Tile p10/p90 area bands for the test year ('actual') and the stock scenarios, summed per
    year and district, with change of the p90 sum against the baseline scenario."""
    from heliotile.plans import forecast as FC

    rows = _split_model_rows(spark, data_dir)
    model, table = quantile_forest_fit(rows.where(F.col("split") == "train"), FEATURES, trees, seed=seed)
    table = table.checkpoint()
    test = rows.where(F.col("split") == "test").select("tile", *FEATURES, "district_number", "panel_area_m2")
    hist = _history(spark, data_dir)
    base_year = FC._latest_year(hist)
    year = 2027
    feats = FC.fixed_history_features(hist, year, base_year).withColumn("year", F.lit(year))
    scen = FC.apply_scenarios(feats, FC.scenario_table(spark)).select("scenario", "tile", *FEATURES, "district_number")
    qa = quantile_predict(model, table, test, ["tile"]).join(test.select("tile", "year", "district_number", "panel_area_m2"), "tile")
    qa = qa.withColumn("scenario", F.lit("actual"))
    qs = quantile_predict(model, table, scen, ["scenario", "tile"]).join(
        scen.select("scenario", "tile", "year", "district_number"), ["scenario", "tile"]
    )
    u = qa.select("scenario", "year", "district_number", "p10", "p90").unionByName(
        qs.select("scenario", "year", "district_number", "p10", "p90")
    ).checkpoint()
    g = u.groupingSets([["scenario", "year"], ["scenario", "district_number"]], "scenario", "year", "district_number").agg(
        F.grouping_id().alias("_gid"), F.sum("p10").alias("p10_sum"), F.sum("p90").alias("p90_sum")
    )
    g = g.select(
        "scenario",
        F.when(F.col("_gid") == 1, F.lit("year")).otherwise(F.lit("district")).alias("group_kind"),
        F.when(F.col("_gid") == 1, F.col("year").cast("string")).otherwise(F.col("district_number")).alias("group"),
        "p10_sum", "p90_sum",
    )
    base = g.where(F.col("scenario") == "baseline").select("group_kind", "group", F.col("p90_sum").alias("_b"))
    return g.join(base, ["group_kind", "group"], "left").select(
        "scenario", "group_kind", "group", "p10_sum", "p90_sum",
        SC.pct_change(F.col("p90_sum"), F.col("_b"), None).alias("pct_change_p90"),
    )


def quantile_band_coverage(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> float:
    """Share of test tiles whose area lies within their own p10-p90 band."""
    rows = _split_model_rows(spark, data_dir)
    model, table = quantile_forest_fit(rows.where(F.col("split") == "train"), FEATURES, trees, seed=seed)
    test = rows.where(F.col("split") == "test")
    q = quantile_predict(model, table, test, ["tile"]).join(test.select("tile", "panel_area_m2"), "tile")
    return q.agg(F.avg(F.col("panel_area_m2").between(F.col("p10"), F.col("p90")).cast("double"))).first()[0]


# ------------------------------------------------------------------ permutation importance
def permutation_drops(
    model: PipelineModel, test: DataFrame, features: list[str], repeats: int = 10, seed: int = 42
) -> DataFrame:
    """(feature, mean_drop, std_drop): drop in R2 when one feature is permuted across test rows.

    Each (feature, repeat) permutation pairs row positions in key order with
    positions in a seeded hash order, both numbered by range partitioning (no
    single-task window); the donor's value is joined in by position.  All
    permuted copies are scored in one pass and R2 is aggregated per copy.
    """
    from heliotile.operators.ordering import with_position

    keys = ["tile", "year"]
    extra = [f for f in features if f not in keys]
    base = with_position(test.select(*keys, *extra, LABEL), [F.col(k).asc() for k in keys], "pos")
    n = base.count()
    combos = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(r).alias("rep"), F.lit(i).alias("g"))
                       for i, (f, r) in enumerate((f, r) for f in features for r in range(repeats))])
    long = base.select(*keys, "pos", F.explode(combos).alias("c")).select(*keys, "pos", "c.*")
    h = F.xxhash64(F.lit(seed), F.col("feature"), F.col("rep"), *[F.col(k) for k in keys])
    ranked = with_position(long.withColumn("_h", h), [F.col("g").asc(), F.col("_h").asc(), *[F.col(k).asc() for k in keys]], "_gp")
    ranked = ranked.withColumn("donor", F.col("_gp") - F.col("g") * F.lit(n)).drop("_h", "_gp")
    donor_vals = base.select(F.col("pos").alias("donor"), F.array(*[F.col(f).cast("double") for f in features]).alias("_dv"))
    idx = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature")).cast("int")
    perm = ranked.join(donor_vals, "donor").join(base, [*keys, "pos"]).select(
        "feature", "rep", LABEL,
        *[F.when(F.col("feature") == f, F.element_at("_dv", idx)).otherwise(F.col(f).cast("double")).alias(f) for f in features],
    )
    scored = model.transform(perm)
    y, p = F.col(LABEL), F.col("prediction")
    r2 = scored.groupBy("feature", "rep").agg(
        (1.0 - F.sum((y - p) * (y - p)) / (F.var_pop(y) * F.count(F.lit(1)))).alias("r2")
    )
    b = regression_metrics(model.transform(base), LABEL, "prediction", "log").where(F.col("metric") == "r2").select(
        F.col("value").alias("_base")
    )
    d = r2.join(F.broadcast(b), how="inner", on=F.lit(True)).withColumn("drop", F.col("_base") - F.col("r2"))
    return d.groupBy("feature").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10, seed: int = 42) -> DataFrame:
    """Mean and spread of the held-out R2 drop of the size forest when each feature is shuffled."""
    rows = _split_model_rows(spark, data_dir)
    model = size_forest(rows, FEATURES)
    return permutation_drops(model, rows.where(F.col("split") == "test"), FEATURES, repeats, seed)


# ------------------------------------------------------------------ attributions
def importance_forest(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> PipelineModel:
    """The size forest of ``impurity_importance``, loaded if it was saved for the same rows, else fitted and saved."""
    rows = rows if rows is not None else _split_model_rows(spark, data_dir)
    path = _model_path(spark, "importance_forest", data_dir, content_key(rows))
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    model = size_forest(rows, FEATURES)
    model.write().overwrite().save(path)
    return model


def ensemble_nodes(spark: SparkSession, model: PipelineModel, name: str) -> tuple[DataFrame, dict[int, float], list[str]]:
    """Node table, per-tree output scale and input features of a pipeline ending in a tree ensemble.

    A forest averages its trees (scale 1 / trees); boosted trees add them with
    their tree weights.
    """
    from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel

    from heliotile.operators.treeshap import forest_node_table

    stage = model.stages[-1]
    features = list(model.stages[0].getInputCols())
    if isinstance(stage, RandomForestRegressionModel):
        scale = {t: 1.0 / stage.getNumTrees for t in range(stage.getNumTrees)}
    elif isinstance(stage, GBTRegressionModel):
        scale = dict(enumerate(float(w) for w in stage.treeWeights))
    else:
        raise TypeError(f"no tree attributions for {type(stage).__name__}")
    path = output_path(spark, "explained", f"{name}-{run_key(stage.uid)}")
    stage.write().overwrite().save(path)
    return forest_node_table(spark, path), scale, features


def attributions(spark: SparkSession, model: PipelineModel, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., feature, value, expected, prediction) exact tree Shapley values of ``model`` at ``rows``."""
    from heliotile.operators.treeshap import expected_values, tree_shap

    nodes, scale, features = ensemble_nodes(spark, model, name)
    nodes = nodes.checkpoint()
    scale_df = spark.createDataFrame(sorted(scale.items()), "tree int, scale double")
    expected = expected_values(nodes, scale_df).first()["expected"]
    vals = tree_shap(nodes, scale, rows, keys, features)
    cols = [*keys, *[f for f in features if f not in keys]]
    pred = model.transform(rows.select(*cols)).select(*keys, F.col("prediction").cast("double"))
    return vals.join(pred, keys).select(*keys, "feature", "value", F.lit(expected).alias("expected"), "prediction")


def shap_attributions(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Exact tree Shapley attributions of the size forest on a seeded sample of model rows.

    Writes the mean absolute attribution per feature beside the saved model.
    """
    from heliotile.operators.ordering import sample_rows

    rows = _split_model_rows(spark, data_dir)
    model = importance_forest(spark, data_dir, rows)
    sample = sample_rows(rows, ["tile", "year"], n, seed).select("tile", *FEATURES).checkpoint()
    out = attributions(spark, model, "importance_forest", sample, ["tile", "year"]).checkpoint()
    summary = out.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs_value"))
    summary.write.mode("overwrite").parquet(output_path(spark, "shap_summary", run_key(data_dir, n, seed)))
    return out.select(
        "tile", F.col("year").cast("int"), "feature", "value", "expected", "prediction"
    )


def saved_model_paths(spark: SparkSession, data_dir: str, rows: DataFrame) -> dict[str, str]:
    """Where the model jobs save their regressors for ``data_dir`` with default settings."""
    return {
        "importance_forest": _model_path(spark, "importance_forest", data_dir, content_key(rows)),
        "size_forest": _model_path(spark, "size_forest", data_dir),
        "forest_grid_best": _model_path(spark, "forest_grid_best", data_dir),
        "boosted_search_best": _model_path(spark, "boosted_search_best", data_dir, 20, 42),
        "boosted": _model_path(spark, "boosted", data_dir, 200, 42),
    }


def model_diagnostics(
    spark: SparkSession, data_dir: str, models: tuple[str, ...] | None = None, n: int = 200, seed: int = 42
) -> DataFrame:
    """One report of PCA (run once) and mean absolute attributions of each chosen saved model.

    A model that is not saved gives a 'missing' row and one whose explanation
    fails gives a 'failed' row with the error; the report goes on with the
    next.  The size forest of ``impurity_importance`` is fitted and saved when
    absent, so the report always explains at least one model.
    """
    from heliotile.operators.ordering import sample_rows

    schema = "section string, model string, item string, value double, status string, detail string"
    report: list[DataFrame] = []
    w, _ = pca_fit(_history(spark, data_dir), PCA_FEATURES)
    ratio = w / w.sum() if w.sum() > 0 else np.zeros_like(w)
    report.append(spark.createDataFrame(
        [("pca", None, f"pc{i + 1}", float(r), "ok", None) for i, r in enumerate(ratio)]
        + [("pca", None, "components_95", float(components_to_keep(w)), "ok", None)], schema,
    ))
    rows = _split_model_rows(spark, data_dir)
    importance_forest(spark, data_dir, rows)
    paths = saved_model_paths(spark, data_dir, rows)
    sample = sample_rows(rows, ["tile", "year"], n, seed).checkpoint()
    for name in models or tuple(paths):
        path = paths.get(name, name)
        try:
            model = PipelineModel.load(path)
        except Exception as e:
            report.append(spark.createDataFrame([("attribution", name, None, None, "missing", str(e))], schema))
            continue
        try:
            a = attributions(spark, model, name, sample, ["tile", "year"]).checkpoint()
            report.append(a.groupBy("feature").agg(F.avg(F.abs("value")).alias("value")).select(
                F.lit("attribution").alias("section"), F.lit(name).alias("model"), F.col("feature").alias("item"),
                "value", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("detail"),
            ))
        except Exception as e:
            report.append(spark.createDataFrame([("attribution", name, None, None, "failed", str(e))], schema))
    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out
