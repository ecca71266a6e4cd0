"""Year-by-year what-if forecasts of panel area per tile, and their reports.

History is the model table.  Each tile's forecast state is one row: the values
of its latest row and, per driver feature, the least-squares sums
``n, Sx, Sy, Sxx, Sxy`` of its (year, value) points, with x counted from the
latest history year.  A forecast step is then a narrow projection of that row:
evaluate each feature's line at the new year, adjust, clamp, score, gate, and
add the new point to the sums -- the same as refitting on the history with the
projected row appended, but with no further shuffle.  Only building the state
groups by tile.

Each step's state is written under the session's checkpoint folder, keyed by
the run's inputs and parameters, so a restarted job resumes at the first
missing year and a finished one is read back instead of recomputed.

A *scorer* adds ``p`` (adoption probability) and ``size`` (raw area) columns to a
DataFrame holding the model features.  :func:`fixed_scorer_frame` is the fixed
formula of :mod:`heliotile.functions.scoring`; fitted MLlib models plug in the
same way (see :mod:`heliotile.plans.models`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotile.functions import scoring as SC
from heliotile.session import checkpoint_root, content_key, job_path, materialize, path_exists, run_key

# The eight driver features projected by their per-tile trend.
TREND_FEATURES = [
    "average_age", "elderly_population", "young_population", "total_population",
    "unemployment_rate", "employed", "pv_price", "ev_points_164m",
]
CARRIED = ["total_rooftops", "tile_encoded", "district_number"]
DEFAULT_ADJUSTMENTS: dict[str, tuple[str, float]] = {"unemployment_rate": ("absolute", 2.0)}

# Stock what-if scenarios of the sweep, in order: (name, [(feature, op, value), ...]).
STOCK_SCENARIOS: list[tuple[str, list[tuple[str, str, float]]]] = [
    ("baseline", []),
    ("unemployment_down", [("unemployment_rate", "add", -1.5)]),
    ("unemployment_up", [("unemployment_rate", "add", 2.0)]),
    ("older", [("average_age", "add", 3.0), ("elderly_population", "multiply", 1.15)]),
    ("younger", [("average_age", "add", -2.0), ("young_population", "multiply", 1.1)]),
    ("shrink", [("total_population", "multiply", 0.9)]),
]

Scorer = Callable[[DataFrame], DataFrame]


def fixed_scorer_frame(df: DataFrame) -> DataFrame:
    """Adds p and size from the fixed formula over panel_area_lag1, unemployment_rate, total_rooftops."""
    lag = F.col("panel_area_lag1").cast("double")
    u = F.col("unemployment_rate").cast("double")
    r = F.col("total_rooftops").cast("double")
    return df.withColumn("p", SC.fixed_probability(lag, u, r)).withColumn("size", SC.fixed_size(lag, r))


def gated_columns(df: DataFrame, gate: tuple[float, float, float]) -> DataFrame:
    """Adds flag and gated from p and size."""
    high, low, boost = gate
    return df.withColumn("flag", SC.adoption_flag(F.col("p"))).withColumn(
        "gated", SC.hurdle_gate(F.col("p"), F.col("size"), high, low, boost)
    )


def _latest_year(history: DataFrame) -> int:
    v = history.agg(F.max("year")).first()[0]
    if v is None:
        raise ValueError("forecast history is empty")
    return int(v)


# ------------------------------------------------------------------ state
def _sums(f: str) -> list[str]:
    return [f"{f}__n", f"{f}__sx", f"{f}__sy", f"{f}__sxx", f"{f}__sxy"]


def tile_state(history: DataFrame, base_year: int, features: list[str] = TREND_FEATURES) -> DataFrame:
    """One row per tile with a row in ``base_year``: its latest values, its row count and,
    per feature, least-squares sums over non-null points (x = year - base_year)."""
    x = (F.col("year") - F.lit(base_year)).cast("double")
    aggs = [F.count(F.lit(1)).alias("rows"), F.max("year").alias("_last_year")]
    latest_cols = [*features, *CARRIED, "panel_area_m2", "panel_area_lag1"]
    aggs.append(F.max_by(F.struct(*[F.col(c) for c in latest_cols]), F.col("year")).alias("_last"))
    for f in features:
        v = F.col(f).cast("double")
        xv = F.when(v.isNotNull(), x)
        n, sx, sy, sxx, sxy = _sums(f)
        aggs += [
            F.count(v).alias(n), F.coalesce(F.sum(xv), F.lit(0.0)).alias(sx),
            F.coalesce(F.sum(v), F.lit(0.0)).alias(sy),
            F.coalesce(F.sum(xv * xv), F.lit(0.0)).alias(sxx), F.coalesce(F.sum(xv * v), F.lit(0.0)).alias(sxy),
        ]
    g = history.groupBy("tile").agg(*aggs).where(F.col("_last_year") == base_year)
    return g.select(
        "tile", "rows",
        *[F.col(f"_last.{c}").cast("double").alias(c) for c in features],
        *[F.col(f"_last.{c}").alias(c) for c in CARRIED],
        F.col("_last.panel_area_m2").cast("double").alias("last_area"),
        F.col("_last.panel_area_lag1").cast("double").alias("last_lag"),
        *[c for f in features for c in _sums(f)],
    )


def first_lag() -> Column:
    """Lag of the first forecast year: the latest area; a tile with one row keeps that row's lag."""
    return F.when(F.col("rows") >= 2, F.col("last_area")).otherwise(F.col("last_lag"))


def line_at(f: str, x: Column) -> Column:
    """Least-squares line of feature ``f`` from its sums, evaluated at ``x``."""
    n, sx, sy, sxx, sxy = (F.col(c) for c in _sums(f))
    den = n * sxx - sx * sx
    slope = F.when(den != 0, (n * sxy - sx * sy) / den).otherwise(F.lit(0.0))
    intercept = (sy - slope * sx) / n
    return intercept + slope * x


def project(
    state: DataFrame,
    x: float,
    adjustments: dict[str, tuple[str, float]] | None,
    features: list[str] = TREND_FEATURES,
    min_rows: int = 2,
) -> DataFrame:
    """Replaces each feature with its line at ``x``, adjusted and clamped, where the tile
    has ``min_rows`` rows and the feature two or more points; other values carry over."""
    adjustments = adjustments or {}
    out = state
    for f in features:
        fitted = (F.col("rows") >= min_rows) & (F.col(f"{f}__n") >= 2)
        v = line_at(f, F.lit(float(x)))
        if f in adjustments:
            kind, value = adjustments[f]
            v = SC.adjust(v, kind, value)
        out = out.withColumn(f, F.when(fitted, SC.clamp(v, f)).otherwise(F.col(f)))
    return out


def add_point(state: DataFrame, x: float, features: list[str] = TREND_FEATURES) -> DataFrame:
    """Adds (x, value) of every non-null feature to its sums and counts the new row."""
    out = state.withColumn("rows", F.col("rows") + 1)
    xl = F.lit(float(x))
    for f in features:
        v = F.col(f)
        has = v.isNotNull()
        n, sx, sy, sxx, sxy = _sums(f)
        out = out.select(
            *[c for c in out.columns if c not in (n, sx, sy, sxx, sxy)],
            (F.col(n) + F.when(has, 1).otherwise(0)).alias(n),
            (F.col(sx) + F.when(has, xl).otherwise(0.0)).alias(sx),
            (F.col(sy) + F.coalesce(v, F.lit(0.0))).alias(sy),
            (F.col(sxx) + F.when(has, xl * xl).otherwise(0.0)).alias(sxx),
            (F.col(sxy) + F.coalesce(v * xl, F.lit(0.0))).alias(sxy),
        )
    return out


def _score(df: DataFrame, scorer: Scorer, gate: tuple[float, float, float]) -> DataFrame:
    return gated_columns(scorer(df), gate)


FORECAST_COLUMNS = [
    "scenario", "tile", "year", "unemployment_rate", "average_age", "total_population", "elderly_population",
    "young_population", "employed", "pv_price", "ev_points_164m", "panel_area_lag1", "predicted_adoption_prob",
    "predicted_adoption_binary", "predicted_panel_area_raw", "predicted_panel_area_m2",
]


def _forecast_rows(scored: DataFrame, scenario: str, year: int, carried: Sequence[str]) -> DataFrame:
    return scored.select(
        F.lit(scenario).alias("scenario"), "tile", F.lit(year).cast("int").alias("year"),
        "unemployment_rate", "average_age", "total_population", "elderly_population", "young_population",
        "employed", "pv_price", F.col("ev_points_164m").cast("double").alias("ev_points_164m"),
        F.col("panel_area_lag1").cast("double").alias("panel_area_lag1"),
        F.col("p").alias("predicted_adoption_prob"), F.col("flag").alias("predicted_adoption_binary"),
        F.col("size").cast("double").alias("predicted_panel_area_raw"),
        F.col("gated").alias("predicted_panel_area_m2"), *carried,
    )


def _stored(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read ``path`` when a completed write is there, else build, write and read it."""
    if not path_exists(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recursive_forecast(
    history: DataFrame,
    target_year: int,
    adjustments: dict[str, tuple[str, float]] | None = None,
    scorer: Scorer = fixed_scorer_frame,
    gate: tuple[float, float, float] = SC.DASHBOARD_GATE,
    run_name: str = "forecast",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Baseline and adjusted forecast rows for every year after the history up to ``target_year``.

    Each year projects the trends (refitted on history plus earlier projections),
    feeds the previous gated prediction back as the lag, scores and gates.  The
    two scenarios differ only in the target year, so one run of states serves
    both and branches there.  ``carried`` names columns of ``CARRIED`` to return as well.
    """
    spark = history.sparkSession
    base = _latest_year(history)
    if target_year <= base:
        raise ValueError(f"target year {target_year} is not after the history's latest year {base}")
    adjustments = DEFAULT_ADJUSTMENTS if adjustments is None else adjustments
    root = f"{checkpoint_root(spark)}/heliotile-forecast/{run_name}-" + run_key(
        base, target_year, sorted(adjustments.items()), gate, content_key(history), scorer.__name__
    )
    state = _stored(spark, f"{root}/state-{base}", lambda: tile_state(history, base).withColumn("lag", first_lag()))
    out: list[DataFrame] = []
    for year in range(base + 1, target_year + 1):
        x = float(year - base)
        prev = state

        def step(prev=prev, x=x, adj=None):
            s = project(prev, x, adj).withColumns({"panel_area_lag1": F.col("lag"), "year": F.lit(base + int(x))})
            return _score(s, scorer, gate)

        if year < target_year:
            scored = _stored(spark, f"{root}/scored-{year}", step)
            rows = _forecast_rows(scored, "baseline", year, carried)
            out += [rows, rows.withColumn("scenario", F.lit("adjusted"))]
            nxt = add_point(scored.drop("p", "size", "flag"), x).withColumn("lag", F.col("gated")).drop("gated")
            state = nxt.select(*prev.columns)
        else:
            b = _stored(spark, f"{root}/scored-{year}-baseline", step)
            a = _stored(spark, f"{root}/scored-{year}-adjusted", lambda: step(adj=adjustments))
            out += [_forecast_rows(b, "baseline", year, carried), _forecast_rows(a, "adjusted", year, carried)]
    res = out[0]
    for r in out[1:]:
        res = res.unionByName(r)
    return res.select(*FORECAST_COLUMNS, *carried)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    from heliotile.plans.inputs import Inputs

    return Inputs(spark, data_dir).model


def _default_target(history: DataFrame) -> int:
    return _latest_year(history) + 3


def scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    target_year: int | None = None,
    adjustments: dict[str, tuple[str, float]] | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Baseline and adjusted forecasts of every latest tile, year by year to the target year.

    ``history`` is the model table of ``data_dir`` where the caller has it already.
    """
    h = _history(spark, data_dir) if history is None else history
    target = _default_target(h) if target_year is None else target_year
    return recursive_forecast(h, target, adjustments)


def run_scenario_forecast(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """Write the forecast table keyed by (scenario, tile, year), with one folder per scenario
    and year, and return the written table."""
    rows = scenario_forecast(spark, data_dir, **kw)
    out = job_path(spark, data_dir, "scenario_forecast")
    rows.write.mode("overwrite").partitionBy("scenario", "year").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def scenario_feature_projection(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    adjustments: dict[str, tuple[str, float]] | None = None,
) -> DataFrame:
    """Each latest tile's eight driver features projected to ``year`` (default the next year)."""
    h = _history(spark, data_dir)
    base = _latest_year(h)
    y = base + 1 if year is None else year
    if y <= base:
        raise ValueError(f"projection year {y} is not after the history's latest year {base}")
    s = tile_state(h, base)
    p = project(s, float(y - base), adjustments or {})
    return p.select(
        "tile", F.lit(y).cast("int").alias("year"), *TREND_FEATURES[:7],
        F.col("ev_points_164m").cast("double").alias("ev_points_164m"),
        first_lag().alias("panel_area_lag1"),
        F.col("total_rooftops").cast("int"), F.col("tile_encoded").cast("int"),
    ).select(
        "tile", "year", "average_age", "elderly_population", "young_population", "total_population",
        "unemployment_rate", "employed", "pv_price", "ev_points_164m", "panel_area_lag1", "total_rooftops",
        "tile_encoded",
    )


# ------------------------------------------------------------------ fixed-history forecast
FIXED_YEARS = (2025, 2026, 2027)
FIXED_FEATURES = [f for f in TREND_FEATURES if f != "employed"]


def fixed_history_features(history: DataFrame, year: int, base: int, state: DataFrame | None = None) -> DataFrame:
    """Features for ``year`` from trends fitted once on the history (employed held at its latest
    value, one-row tiles keep their latest values); lag is the latest panel area."""
    s = tile_state(history, base) if state is None else state
    return project(s, float(year - base), None, FIXED_FEATURES).withColumn("panel_area_lag1", F.col("last_area"))


def fixed_history_forecast_of(
    history: DataFrame,
    years: tuple[int, ...] = FIXED_YEARS,
    scorer: Scorer = fixed_scorer_frame,
    gate: tuple[float, float, float] = SC.NOTEBOOK_GATE,
) -> DataFrame:
    """Per year, trend features with the lag chained through the previous year's gated prediction."""
    base = _latest_year(history)
    years = tuple(sorted(years))
    if not years or years[0] <= base:
        raise ValueError("forecast years must all come after the history")
    state = tile_state(history, base).checkpoint()
    lag = state.select("tile", F.col("last_area").alias("_lag"))
    out = []
    for y in years:
        feats = project(state, float(y - base), None, FIXED_FEATURES).drop("panel_area_lag1")
        f = feats.join(lag, "tile").withColumn("panel_area_lag1", F.col("_lag")).drop("_lag")
        scored = _score(f, scorer, gate).select(
            "tile", F.lit(y).cast("int").alias("year"), F.col("ev_points_164m").cast("double").alias("ev_points_164m"),
            F.col("panel_area_lag1").cast("double").alias("panel_area_lag1"),
            F.col("p").alias("predicted_adoption_prob"), F.col("flag").alias("predicted_adoption_binary"),
            F.col("size").cast("double").alias("predicted_panel_area_raw"),
            F.col("gated").alias("predicted_panel_area_m2"),
        ).checkpoint()
        out.append(scored)
        lag = scored.select("tile", F.col("predicted_panel_area_m2").alias("_lag"))
    res = out[0]
    for r in out[1:]:
        res = res.unionByName(r)
    return res


def fixed_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles forecast over 2025-2027 with trends fitted once on observed rows."""
    return fixed_history_forecast_of(_history(spark, data_dir))


# ------------------------------------------------------------------ scenarios
def scenario_table(spark: SparkSession, scenarios=STOCK_SCENARIOS) -> DataFrame:
    """(scenario, order, feature, a, b): each scenario's changes folded into x -> a * x + b per feature."""
    rows = []
    for k, (name, changes) in enumerate(scenarios):
        fold: dict[str, tuple[float, float]] = {}
        for feature, op, value in changes:
            a, b = fold.get(feature, (1.0, 0.0))
            if op == "add":
                fold[feature] = (a, b + value)
            elif op == "multiply":
                fold[feature] = (a * value, b * value)
            else:
                raise ValueError(f"unknown scenario operation {op!r}")
        if not fold:
            rows.append((name, k, None, 1.0, 0.0))
        rows += [(name, k, f, a, b) for f, (a, b) in fold.items()]
    return spark.createDataFrame(rows, "scenario string, order int, feature string, a double, b double")


def apply_scenarios(base: DataFrame, scenarios: DataFrame, features: list[str] = TREND_FEATURES) -> DataFrame:
    """Every base row once per scenario, each feature mapped through the scenario's a * x + b.

    The scenario table is a handful of rows; it is grouped into one map per
    scenario and attached by broadcast, so the base rows are read once and
    copied per scenario without a shuffle.
    """
    maps = scenarios.groupBy("scenario", "order").agg(
        F.map_from_entries(
            F.filter(F.collect_list(F.struct("feature", F.struct("a", "b"))), lambda e: e["feature"].isNotNull())
        ).alias("_m")
    )
    rows = base.join(F.broadcast(maps), how="inner", on=F.lit(True))
    for f in features:
        ab = F.col("_m")[F.lit(f)]
        rows = rows.withColumn(f, F.when(ab.isNull(), F.col(f)).otherwise(F.col(f) * ab["a"] + ab["b"]))
    return rows.drop("_m")


def scenario_sweep_of(
    history: DataFrame,
    year: int = 2027,
    scenarios: list = STOCK_SCENARIOS,
    scorer: Scorer = fixed_scorer_frame,
    gate: tuple[float, float, float] = SC.NOTEBOOK_GATE,
) -> DataFrame:
    spark = history.sparkSession
    base_year = _latest_year(history)
    feats = fixed_history_features(history, year, base_year)
    rows = _score(apply_scenarios(feats, scenario_table(spark, scenarios)), scorer, gate)
    g = rows.groupBy("scenario", "order").agg(
        F.coalesce(F.sum("gated"), F.lit(0.0)).alias("total_area_m2"),
        F.avg("p").alias("mean_prob"),
        F.count(F.lit(1)).cast("bigint").alias("tiles"),
    )
    base = g.where(F.col("scenario") == "baseline").select(F.col("total_area_m2").alias("_base"))
    return g.join(F.broadcast(base), how="left", on=F.lit(True)).select(
        "scenario", "total_area_m2", "mean_prob", "tiles",
        SC.pct_change(F.col("total_area_m2"), F.col("_base"), 0.0).alias("pct_change"),
    )


def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock what-if scenarios scored on 2027 trend features, against the baseline."""
    return scenario_sweep_of(_history(spark, data_dir))


def scenario_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep as report text: grouped thousands, signed one-decimal percentages, parsed back."""
    s = scenario_sweep(spark, data_dir)
    whole = F.bround(F.col("total_area_m2"), 0)
    area_text = F.concat(F.format_number(whole, 0), F.lit(" m²"))
    pct = F.bround(F.col("pct_change"), 1)
    sign = F.when(pct >= 0, F.lit("+")).otherwise(F.lit(""))
    change_text = F.concat(sign, F.format_number(pct, 1), F.lit("%"))
    back = F.regexp_replace(F.regexp_replace(area_text, " m²$", ""), ",", "").cast("bigint")
    return s.select("scenario", area_text.alias("area_text"), change_text.alias("change_text"), back.alias("area_back"))


def scenario_compare_of(forecast: DataFrame) -> DataFrame:
    """Adjusted against baseline in the target year: totals, feature means and percent change."""
    target = forecast.agg(F.max("year").alias("_t"))
    f = forecast.join(F.broadcast(target), F.col("year") == F.col("_t"))
    means = ["unemployment_rate", "average_age", "total_population", "elderly_population", "young_population", "employed"]
    g = f.groupBy("scenario").agg(
        F.sum("predicted_panel_area_m2").alias("total_area"),
        F.sum("ev_points_164m").alias("ev_points"),
        *[F.avg(c).alias(c) for c in means],
    )
    measures = ["total_area", "ev_points", *means]
    long = g.select(
        "scenario",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])).alias("_s"),
    ).select("scenario", "_s.measure", "_s.v")
    wide = long.groupBy("measure").agg(
        F.max(F.when(F.col("scenario") == "baseline", F.col("v"))).alias("baseline"),
        F.max(F.when(F.col("scenario") == "adjusted", F.col("v"))).alias("adjusted"),
    )
    zero_is_zero = F.col("measure").isin("total_area", "ev_points")
    pct = F.when(
        F.col("baseline") == 0, F.when(zero_is_zero, F.lit(0.0))
    ).otherwise((F.col("adjusted") / F.col("baseline") - 1.0) * 100.0)
    return wide.select("measure", "baseline", "adjusted", pct.alias("pct_change"))


def scenario_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_compare_of(scenario_forecast(spark, data_dir))


# ------------------------------------------------------------------ reports
def forecast_yearly_summary_of(forecast: DataFrame) -> DataFrame:
    return forecast.groupBy("year").agg(
        F.sum("predicted_panel_area_m2").alias("total_area"),
        F.avg("predicted_adoption_prob").alias("mean_prob"),
        F.count(F.lit(1)).cast("bigint").alias("tiles"),
        F.sum("ev_points_164m").cast("double").alias("ev_points_sum"),
        F.avg("ev_points_164m").alias("ev_points_mean"),
    )


def forecast_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_yearly_summary_of(fixed_history_forecast(spark, data_dir))


def forecast_horizon_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    s = forecast_yearly_summary(spark, data_dir)
    g = s.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("total_area", "year").alias("first_area"), F.max_by("total_area", "year").alias("last_area"),
    )
    return g.select(
        F.col("first_year").cast("int"), F.col("last_year").cast("int"), "first_area", "last_area",
        SC.pct_change(F.col("last_area"), F.col("first_area"), None).alias("growth_pct"),
    )


def forecast_export_of(forecast: DataFrame) -> DataFrame:
    from heliotile.operators.ordering import with_position

    target = forecast.agg(F.max("year").alias("_t"))
    f = forecast.where(F.col("scenario") == "adjusted").join(F.broadcast(target), F.col("year") == F.col("_t"))
    f = f.select("tile", "year", "ev_points_164m", "predicted_panel_area_m2", "predicted_adoption_prob")
    order = [F.col("ev_points_164m").desc(), F.col("predicted_panel_area_m2").desc(), F.col("tile").asc()]
    return with_position(f, order).select(
        "position", "tile", "year", "ev_points_164m", "predicted_panel_area_m2", "predicted_adoption_prob"
    )


def forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjusted-scenario target-year forecast in export order with its position."""
    return forecast_export_of(scenario_forecast(spark, data_dir))


def write_csv_in_order(export: DataFrame, path: str) -> None:
    """Write ``export`` as one CSV file with a header, in the order of its position column."""
    one = export.repartition(1).sortWithinPartitions("position")
    one.write.mode("overwrite").option("header", True).csv(path)


def run_forecast_export(spark: SparkSession, data_dir: str, preview_rows: int = 100) -> DataFrame:
    """Write the ordered export as one CSV, its first rows as a preview beside it, and return all rows."""
    export = materialize(forecast_export(spark, data_dir), "forecast_export")
    write_csv_in_order(export, job_path(spark, data_dir, "forecast_export"))
    write_csv_in_order(export.where(F.col("position") <= preview_rows), job_path(spark, data_dir, "forecast_preview"))
    return export


def area_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar year from the first panel year to the target: actual and per-scenario totals."""
    from heliotile.plans.inputs import Inputs

    inputs = Inputs(spark, data_dir)
    h = inputs.model
    fc = scenario_forecast(spark, data_dir, history=h)
    actual = h.groupBy("year").agg(F.sum("panel_area_m2").alias("actual_area"))
    fsum = fc.groupBy("year").agg(
        F.sum(F.when(F.col("scenario") == "baseline", F.col("predicted_panel_area_m2"))).alias("baseline_area"),
        F.sum(F.when(F.col("scenario") == "adjusted", F.col("predicted_panel_area_m2"))).alias("adjusted_area"),
    )
    span = inputs.panel.agg(F.min("year").alias("lo")).join(fc.agg(F.max("year").alias("hi")), how="inner", on=F.lit(True))
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return years.join(actual, "year", "left").join(fsum, "year", "left").select(
        F.col("year").cast("int"), "actual_area", "baseline_area", "adjusted_area"
    )


def history_forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _history(spark, data_dir).select(
        "year", F.col("panel_area_m2").alias("pred"), F.col("panel_area_m2").alias("p10"),
        F.col("panel_area_m2").alias("p90"), "panel_area_lag1", F.lit(None).cast("double").alias("prob"),
    )
    f = fixed_history_forecast(spark, data_dir).select(
        "year", F.col("predicted_panel_area_m2").alias("pred"), F.lit(None).cast("double").alias("p10"),
        F.lit(None).cast("double").alias("p90"), "panel_area_lag1", F.col("predicted_adoption_prob").alias("prob"),
    )
    u = h.unionByName(f)
    return u.groupBy("year").agg(
        F.sum("pred").alias("area_sum"), F.sum("p10").alias("p10_sum"), F.sum("p90").alias("p90_sum"),
        F.sum("panel_area_lag1").alias("lag_sum"), F.avg("prob").alias("mean_prob"),
        F.count(F.lit(1)).cast("bigint").alias("tiles"),
    ).select(F.col("year").cast("int"), "area_sum", "p10_sum", "p90_sum", "lag_sum", "mean_prob", "tiles")


def district_summary(spark: SparkSession, data_dir: str, kind: str = "actual") -> DataFrame:
    """Per district and a grand total: area, tile means and probability, actual or forecast."""
    from heliotile.plans.panel import at_latest_year

    h = _history(spark, data_dir)
    if kind == "actual":
        rows = at_latest_year(h).select(
            "district_number", F.col("panel_area_m2").alias("area"), "total_population", "average_age",
            "unemployment_rate", F.col("ev_points_164m").cast("double").alias("ev"),
            F.lit(None).cast("double").alias("prob"),
        )
    elif kind == "forecast":
        fc = scenario_forecast(spark, data_dir, history=h).where(F.col("scenario") == "baseline")
        t = fc.agg(F.max("year").alias("_t"))
        fc = fc.join(F.broadcast(t), F.col("year") == F.col("_t"))
        dn = h.groupBy("tile").agg(F.max_by("district_number", "year").alias("district_number"))
        rows = fc.join(dn, "tile", "left").select(
            "district_number", F.col("predicted_panel_area_m2").alias("area"), "total_population", "average_age",
            "unemployment_rate", F.col("ev_points_164m").alias("ev"), F.col("predicted_adoption_prob").alias("prob"),
        )
    else:
        raise ValueError(f"unknown kind {kind!r}")
    g = rows.rollup("district_number").agg(
        F.grouping("district_number").alias("_g"),
        F.count(F.lit(1)).cast("bigint").alias("tiles"),
        F.sum("area").alias("total_area"),
        F.avg("total_population").alias("mean_total_population"),
        F.avg("average_age").alias("mean_average_age"),
        F.avg("unemployment_rate").alias("mean_unemployment_rate"),
        F.avg("ev").alias("mean_ev_points"),
        F.avg("prob").alias("mean_prob"),
    )
    return g.select(
        F.lit(kind).alias("kind"), F.when(F.col("_g") == 0, F.col("district_number")).alias("district_number"),
        "tiles", "total_area", "mean_total_population", "mean_average_age", "mean_unemployment_rate",
        "mean_ev_points", "mean_prob",
    )


def district_trajectory(spark: SparkSession, data_dir: str, district: str | None = None) -> DataFrame:
    """Actual and baseline forecast yearly area totals of one district (default: largest forecast)."""
    h = _history(spark, data_dir)
    fc = scenario_forecast(spark, data_dir, history=h).where(F.col("scenario") == "baseline")
    dn = h.groupBy("tile").agg(F.max_by("district_number", "year").alias("district_number"))
    fcd = fc.join(dn, "tile", "left")
    if district is None:
        t = fc.agg(F.max("year")).first()[0]
        top = (
            fcd.where(F.col("year") == t)
            .groupBy("district_number").agg(F.sum("predicted_panel_area_m2").alias("_a"))
            .where(F.col("district_number").isNotNull())
            .orderBy(F.col("_a").desc_nulls_last(), F.col("district_number").asc())
            .limit(1)
            .collect()
        )
        if not top:
            return h.select(
                F.lit(None).cast("string").alias("district_number"), F.lit(None).cast("int").alias("year"),
                F.lit(None).cast("string").alias("kind"), F.lit(None).cast("double").alias("total_area"),
            ).limit(0)
        district = top[0]["district_number"]
    actual = h.where(F.col("district_number") == district).groupBy("year").agg(
        F.sum("panel_area_m2").alias("total_area")
    ).withColumn("kind", F.lit("actual"))
    fore = fcd.where(F.col("district_number") == district).groupBy("year").agg(
        F.sum("predicted_panel_area_m2").alias("total_area")
    ).withColumn("kind", F.lit("forecast"))
    return actual.unionByName(fore).select(
        F.lit(district).alias("district_number"), F.col("year").cast("int"), "kind", "total_area"
    )


# ------------------------------------------------------------------ gate and holdout checks
def scored_model_rows(history: DataFrame, gate: tuple[float, float, float] = SC.DASHBOARD_GATE) -> DataFrame:
    return _score(history, fixed_scorer_frame, gate)


def hurdle_gate(
    spark: SparkSession, data_dir: str, high: float = 0.5, low: float = 0.3, boost: float = 0.5
) -> DataFrame:
    """Every model row scored by the fixed scorer and gated."""
    s = scored_model_rows(_history(spark, data_dir), (high, low, boost))
    return s.select(
        "tile", "year", "p", "flag", F.col("size").cast("double").alias("raw_size"),
        F.col("gated").alias("gated_size"),
    )


def _grid_values(lo: float, hi: float, step: float = 0.05) -> list[float]:
    n = int(round((hi - lo) / step))
    return [round(lo + k * step, 2) for k in range(n + 1)]


GATE_HIGHS = _grid_values(0.40, 0.65)
GATE_LOWS = _grid_values(0.00, 0.25)
GATE_BOOSTS = _grid_values(0.10, 0.55)


def gate_search(
    rows: DataFrame,
    label: str = "panel_area_m2",
    highs: list[float] = GATE_HIGHS,
    lows: list[float] = GATE_LOWS,
    boosts: list[float] = GATE_BOOSTS,
    floor: float = 1e-6,
) -> DataFrame:
    """Mean |ln(1 + max(gated, floor)) - ln(1 + label)| of every (high, low, boost) with low < high.

    Rows are never copied per setting.  Whether a row is below ``low``, above
    ``high`` or between depends only on where p falls among the threshold
    values, so rows are grouped into those few intervals (with partial
    aggregation), each carrying the sum of its three possible errors -- the
    boost-dependent one per boost.  The settings are then scored from the
    interval sums: a table of settings x intervals, independent of the data size.
    """
    spark = rows.sparkSession
    ts = sorted(set(highs) | set(lows))
    t_arr = F.array(*[F.lit(float(t)) for t in ts])
    p, size, y = F.col("p"), F.col("size"), F.col(label).cast("double")
    ly = F.log1p(y)

    def err(pred):
        return F.abs(F.log1p(F.greatest(pred, F.lit(floor))) - ly)

    r = rows.where(p.isNotNull() & size.isNotNull() & y.isNotNull()).select(
        F.size(F.filter(t_arr, lambda t: t < p)).alias("k"),
        F.exists(t_arr, lambda t: t == p).alias("eq"),
        err(F.lit(0.0)).alias("e_low"),
        err(p * size).alias("e_mid"),
        *[err((p + F.lit(b)) * size).alias(f"e_high_{i}") for i, b in enumerate(boosts)],
    )
    buckets = r.groupBy("k", "eq").agg(
        F.count(F.lit(1)).alias("n"), F.sum("e_low").alias("e_low"), F.sum("e_mid").alias("e_mid"),
        *[F.sum(f"e_high_{i}").alias(f"e_high_{i}") for i in range(len(boosts))],
    )
    settings = [
        (h, lo, b, ts.index(h), ts.index(lo), i)
        for h in highs for lo in lows for i, b in enumerate(boosts) if lo < h
    ]
    grid = spark.createDataFrame(settings, "high double, low double, boost double, ih int, il int, ib int")
    j = grid.join(F.broadcast(buckets), how="inner", on=F.lit(True))
    below = (F.col("k") < F.col("il")) | ((F.col("k") == F.col("il")) & ~F.col("eq"))
    above = F.col("ih") < F.col("k")
    e_high = F.element_at(F.array(*[F.col(f"e_high_{i}") for i in range(len(boosts))]), F.col("ib") + 1)
    e = F.when(above, e_high).when(below, F.col("e_low")).otherwise(F.col("e_mid"))
    g = j.groupBy("high", "low", "boost").agg((F.sum(e) / F.sum("n")).alias("mae"))
    # at most a few hundred settings: ranking them in one task is bounded by the grid
    w = Window.orderBy(F.col("mae").asc(), F.col("high").asc(), F.col("low").asc(), F.col("boost").asc())
    return g.select("high", "low", "boost", "mae", F.row_number().over(w).cast("int").alias("rank"))


def tune_hurdle_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate settings ranked by log-scale absolute error on the validation year."""
    from heliotile.plans.model_table import with_temporal_split

    h = with_temporal_split(_history(spark, data_dir)).where(F.col("split") == "validation")
    return gate_search(fixed_scorer_frame(h))


def holdout_metrics(scored: DataFrame, label: str = "panel_area_m2", cls: str = "has_solar") -> DataFrame:
    """(metric, scale, value): auc and accuracy of p, and r2, mae, mse, rmse of gated size on
    log and raw scales."""
    from heliotile.operators.evaluation import auc_table, regression_metrics

    y = F.col(label).cast("double")
    g = F.col("gated")
    acc = scored.agg(F.avg((F.col("flag") == F.col(cls)).cast("double")).alias("value")).select(
        F.lit("accuracy").alias("metric"), F.lit("prob").alias("scale"), "value"
    )
    auc = auc_table(scored, "p", cls).select(F.lit("auc").alias("metric"), F.lit("prob").alias("scale"), "value")
    raw = regression_metrics(scored.select(y.alias("y"), g.alias("yhat")), "y", "yhat", "raw")
    log = regression_metrics(scored.select(F.log1p(y).alias("y"), F.log1p(g).alias("yhat")), "y", "yhat", "log")
    return auc.unionByName(acc).unionByName(log).unionByName(raw)


def evaluate_two_stage_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    from heliotile.plans.panel import at_latest_year

    test = at_latest_year(_history(spark, data_dir))
    return holdout_metrics(scored_model_rows(test, SC.DASHBOARD_GATE))
