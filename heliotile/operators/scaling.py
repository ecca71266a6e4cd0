"""Min-max scaling that can be undone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MinMaxScaler:
    """Maps each column's range on the fitted rows to 0-1; values outside it are not clipped.

    A column that was constant, or null in all fitted rows, scales to 0.
    """

    bounds: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: list[str]) -> MinMaxScaler:
        found = rows.agg(*[f(F.col(c).cast("double")) for c in columns for f in (F.min, F.max)]).first()
        known = [0.0 if v is None else v for v in found]
        return cls({c: (known[2 * i], known[2 * i + 1]) for i, c in enumerate(columns)})

    def scale(self, column: str) -> Column:
        low, high = self.bounds[column]
        return (F.col(column) - low) / (high - low) if high > low else F.when(F.col(column).isNotNull(), 0.0)

    def restore(self, column: str, scaled: Column) -> Column:
        """The value of ``column`` that scales to ``scaled``."""
        low, high = self.bounds[column]
        return scaled * (high - low) + low
