"""Column functions of the two-stage prediction: the fixed scorer, the hurdle gate,
what-if adjustments and clamps, and percent changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gates (high, low, boost): the dashboard's and the forecast notebook's.
DASHBOARD_GATE = (0.5, 0.3, 0.5)
NOTEBOOK_GATE = (0.4, 0.3, 0.3)

# The fixed scorer: a stand-in for fitted models with a known formula, so that the
# forecast logic can be checked against SQL.
#   p = 1 / (1 + exp(-z)),  z = -1.0301237 + 0.004 * lag - 0.05 * unemployment_rate + 0.01 * total_rooftops
#   size = 0.8 * lag + total_rooftops
FIXED_INTERCEPT = -1.0301237
FIXED_LAG = 0.004
FIXED_UNEMPLOYMENT = -0.05
FIXED_ROOFTOPS = 0.01
FIXED_SIZE_LAG = 0.8

# Bounds applied after projecting a feature: (low, high); None means unbounded.
CLAMPS: dict[str, tuple[float | None, float | None]] = {
    "unemployment_rate": (0.0, 20.0),
    "average_age": (20.0, 60.0),
}
DEFAULT_CLAMP = (0.0, None)


def fixed_probability(lag: Column, unemployment: Column, rooftops: Column) -> Column:
    z = (
        F.lit(FIXED_INTERCEPT)
        + F.lit(FIXED_LAG) * lag
        + F.lit(FIXED_UNEMPLOYMENT) * unemployment
        + F.lit(FIXED_ROOFTOPS) * rooftops
    )
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fixed_size(lag: Column, rooftops: Column) -> Column:
    return F.lit(FIXED_SIZE_LAG) * lag + rooftops


def adoption_flag(p: Column) -> Column:
    return F.when(p.isNotNull(), F.when(p >= 0.5, 1).otherwise(0)).cast("int")


def hurdle_gate(p: Column, size: Column, high: float, low: float, boost: float) -> Column:
    """(p + boost) * size when p > high; 0 when p < low; otherwise p * size. Null in, null out."""
    return (
        F.when(p.isNull() | size.isNull(), F.lit(None).cast("double"))
        .when(p > F.lit(high), (p + F.lit(boost)) * size)
        .when(p < F.lit(low), F.lit(0.0))
        .otherwise(p * size)
    )


def adjust(c: Column, kind: str, value: float) -> Column:
    """'percent' multiplies by 1 + value / 100, 'absolute' adds value."""
    if kind == "percent":
        return c * F.lit(1.0 + value / 100.0)
    if kind == "absolute":
        return c + F.lit(float(value))
    raise ValueError(f"unknown adjustment kind {kind!r}")


def clamp(c: Column, feature: str) -> Column:
    """Bound a projected feature; a null stays null (``greatest(0, null)`` would be 0)."""
    lo, hi = CLAMPS.get(feature, DEFAULT_CLAMP)
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(out)


def pct_change(new: Column, base: Column, on_zero: float | None = None) -> Column:
    """(new / base - 1) * 100; ``on_zero`` (0 or null) when base is 0 or null."""
    z = F.lit(on_zero).cast("double")
    return F.when(base.isNull() | (base == 0), z).otherwise((new / base - 1.0) * 100.0)
