"""Shared derived tables of one job run.

A job builds each derived table (panel, cleaned stations, EV features, model
table) once and hands the same DataFrame to every consumer.  The panel and the
model table feed many branches of a plan (lags, codes, trends, splits), so
they are written once to the shared checkpoint folder and read back; every
branch then scans a compact Parquet table instead of recomputing the spatial
assignment.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from heliotile.session import materialize
from heliotile.sources.tables import read_table


class Inputs:
    """Raw tables and derived tables of one run over ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, materialize_shared: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize_shared = materialize_shared
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.materialize_shared else df

    @cached_property
    def indicators(self) -> DataFrame:
        from heliotile.plans.indicators import clean_indicator_table

        return clean_indicator_table(self.table("indicator_sheets"))

    @cached_property
    def assigned(self) -> DataFrame:
        from heliotile.plans.districts import assign_tiles

        return assign_tiles(self.table("tile_snapshots"), self.table("districts"))

    @cached_property
    def panel(self) -> DataFrame:
        from heliotile.plans.panel import PANEL_COLUMNS, tile_panel_from

        p = tile_panel_from(self.table("tile_snapshots"), self.assigned, self.indicators)
        return self._keep(p, "tile_panel").select(*PANEL_COLUMNS)

    @cached_property
    def stations(self) -> DataFrame:
        from heliotile.plans.stations import clean_stations

        return clean_stations(self.table("charging_stations"))

    @cached_property
    def ev(self) -> DataFrame:
        from heliotile.plans.stations import ev_features

        return ev_features(self.panel, self.stations)

    @cached_property
    def model(self) -> DataFrame:
        from heliotile.plans.model_table import MODEL_COLUMNS, model_table

        m = model_table(self.panel, self.table("pv_prices"), self.ev)
        return self._keep(m, "model_table").select(*MODEL_COLUMNS)
