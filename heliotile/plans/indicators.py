"""District statistics: long-form workbook sheets to one district-by-year table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotile.functions import text as T
from heliotile.session import job_path
from heliotile.sources.tables import read_table

# The seven panel series: output column, indicator label, variant label and the
# sheet column holding the value.  Labels are matched exactly.
SERIES: list[tuple[str, str, str, str]] = [
    ("total_population", "Altersgruppen", "insgesamt", "indikatorwert"),
    ("young_population", "Altersgruppen", "bis 17 Jahre", "basiswert_1"),
    ("elderly_population", "Altersgruppen", "65 Jahre und älter", "basiswert_1"),
    ("average_age", "Durchschnittsalter", "insgesamt", "indikatorwert"),
    ("unemployment_rate", "Arbeitslose - Anteil", "insgesamt", "indikatorwert"),
    ("employed", "Erwerbsfähige", "insgesamt", "indikatorwert"),
    ("number_of_houses", "Baufertigstellungen", "Wohnungen Ein- und Zweifamilienhaus", "basiswert_2"),
]
SERIES_NAMES = [s[0] for s in SERIES]


def _series_of(ind: Column, var: Column) -> Column:
    expr = None
    for name, i, v, _ in SERIES:
        cond = (ind == F.lit(i)) & (var == F.lit(v))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _value_of(series: Column) -> Column:
    expr = None
    for name, _, _, col in SERIES:
        cond = series == F.lit(name)
        expr = F.when(cond, F.col(col)) if expr is None else expr.when(cond, F.col(col))
    return expr


def indicator_values(sheets: DataFrame) -> DataFrame:
    """Long table (series, year, district, value) of the panel series, one row per distinct value."""
    tagged = sheets.select(
        _series_of(F.col("indikator"), F.col("auspraegung")).alias("series"),
        T.strip_ws(F.col("jahr")).try_cast("int").alias("year"),
        T.area_district_code(F.col("raumbezug")).alias("district"),
        F.col("indikatorwert"), F.col("basiswert_1"), F.col("basiswert_2"),
    ).where(F.col("series").isNotNull())
    return tagged.select(
        "series", "year", "district", T.decimal_comma(_value_of(F.col("series"))).alias("value")
    ).distinct()


def clean_indicator_table(sheets: DataFrame) -> DataFrame:
    """(year, district, seven series) with one row per key found in any series.

    Repeated identical rows count once.  Two different non-null values for one
    series, year and district fail the job when the plan runs.
    """
    long = indicator_values(sheets)
    aggs = []
    for name in SERIES_NAMES:
        v = F.when(F.col("series") == name, F.col("value"))
        n = F.count_distinct(v)
        aggs.append(
            F.when(
                n > 1,
                F.raise_error(F.concat(F.lit(f"conflicting values for {name} in year "), F.col("year").cast("string"),
                                       F.lit(" district "), F.col("district"))),
            ).otherwise(F.max(v)).cast("double").alias(name)
        )
    return long.groupBy("year", "district").agg(*aggs)


def clean_indicator_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-by-year table of the seven indicator series the panel uses."""
    return clean_indicator_table(read_table(spark, data_dir, "indicator_sheets"))


def write_indicator_table(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the cleaned district indicator table to ``out`` (Parquet) and return it."""
    clean_indicator_sheets(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_clean_indicator_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the district indicator table under the output folder and return it."""
    return write_indicator_table(spark, data_dir, job_path(spark, data_dir, "district_indicators"))


def distinct_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator/variant pairs per workbook with their row count, year span and number of areas."""
    s = read_table(spark, data_dir, "indicator_sheets")
    yr = T.strip_ws(F.col("jahr")).try_cast("int")
    return s.groupBy("workbook", "indikator", "auspraegung").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(yr).alias("first_year"),
        F.max(yr).alias("last_year"),
        F.count_distinct(T.strip_ws(F.col("raumbezug"))).alias("areas"),
    )


def indicator_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per series of the cleaned indicator table, with its row count."""
    clean = clean_indicator_sheets(spark, data_dir)
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in SERIES_NAMES]
    wide = clean.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    stacked = wide.select(
        F.col("_rows").alias("rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in SERIES_NAMES])).alias("s"),
    )
    return stacked.select("s.column_name", F.col("s.nulls").cast("bigint").alias("nulls"), F.col("rows").cast("bigint"))


DISTRICT_CODES = [f"{d:02d}" for d in range(1, 26)]


def indicator_pivot(spark: SparkSession, data_dir: str, series: str = "unemployment_rate") -> DataFrame:
    """One indicator as a year-by-district matrix (d01..d25), the whole-city total left out."""
    if series not in SERIES_NAMES:
        raise ValueError(f"unknown series {series!r}")
    clean = clean_indicator_sheets(spark, data_dir).select("year", "district", F.col(series).alias("v"))
    aggs = []
    for d in DISTRICT_CODES:
        v = F.when(F.col("district") == d, F.col("v"))
        aggs.append(
            F.when(F.count(v) > 1, F.raise_error(F.lit(f"two values for district {d}")))
            .otherwise(F.max(v)).cast("double").alias(f"d{d}")
        )
    return clean.groupBy("year").agg(*aggs)


# Reference SQL (DuckDB) of the cleaned indicator table over the raw sheet view.
CLEAN_INDICATOR_SHEETS_SQL = """
WITH tagged AS (
  SELECT
    CASE
      WHEN indikator = 'Altersgruppen' AND auspraegung = 'insgesamt' THEN 'total_population'
      WHEN indikator = 'Altersgruppen' AND auspraegung = 'bis 17 Jahre' THEN 'young_population'
      WHEN indikator = 'Altersgruppen' AND auspraegung = '65 Jahre und älter' THEN 'elderly_population'
      WHEN indikator = 'Durchschnittsalter' AND auspraegung = 'insgesamt' THEN 'average_age'
      WHEN indikator = 'Arbeitslose - Anteil' AND auspraegung = 'insgesamt' THEN 'unemployment_rate'
      WHEN indikator = 'Erwerbsfähige' AND auspraegung = 'insgesamt' THEN 'employed'
      WHEN indikator = 'Baufertigstellungen' AND auspraegung = 'Wohnungen Ein- und Zweifamilienhaus' THEN 'number_of_houses'
    END AS series,
    TRY_CAST(regexp_replace(jahr, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS year,
    CASE WHEN regexp_matches(regexp_replace(raumbezug, '^\\s+|\\s+$', '', 'g'), '^[0-9]{2}')
         THEN substr(regexp_replace(raumbezug, '^\\s+|\\s+$', '', 'g'), 1, 2) ELSE '00' END AS district,
    indikatorwert, basiswert_1, basiswert_2
  FROM indicator_sheets
), vals AS (
  SELECT DISTINCT series, year, district,
    TRY_CAST(replace(regexp_replace(
      CASE WHEN series IN ('young_population', 'elderly_population') THEN basiswert_1
           WHEN series = 'number_of_houses' THEN basiswert_2 ELSE indikatorwert END,
      '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) AS value
  FROM tagged WHERE series IS NOT NULL
)
SELECT year, district,
  max(value) FILTER (WHERE series = 'total_population') AS total_population,
  max(value) FILTER (WHERE series = 'young_population') AS young_population,
  max(value) FILTER (WHERE series = 'elderly_population') AS elderly_population,
  max(value) FILTER (WHERE series = 'average_age') AS average_age,
  max(value) FILTER (WHERE series = 'unemployment_rate') AS unemployment_rate,
  max(value) FILTER (WHERE series = 'employed') AS employed,
  max(value) FILTER (WHERE series = 'number_of_houses') AS number_of_houses
FROM vals GROUP BY year, district
"""

DISTINCT_INDICATOR_SERIES_SQL = """
SELECT workbook, indikator, auspraegung, count(*) AS rows,
  min(TRY_CAST(regexp_replace(jahr, '^\\s+|\\s+$', '', 'g') AS INTEGER)) AS first_year,
  max(TRY_CAST(regexp_replace(jahr, '^\\s+|\\s+$', '', 'g') AS INTEGER)) AS last_year,
  count(DISTINCT regexp_replace(raumbezug, '^\\s+|\\s+$', '', 'g')) AS areas
FROM indicator_sheets GROUP BY workbook, indikator, auspraegung
"""
