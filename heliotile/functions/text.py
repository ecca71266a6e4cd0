"""Text cleaning column functions for sheets, registers and area labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, tabs and newlines included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, _WS, "")


def coerce_numeric(c: Column) -> Column:
    """Text to double; text that is not a number (and NaN) becomes null."""
    v = strip_ws(c.cast("string")).try_cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def decimal_comma(c: Column, strict: bool = False) -> Column:
    """Read a number written with a decimal comma (``3,8`` -> 3.8, ``3`` -> 3.0).

    With ``strict`` bad text raises (ANSI cast); otherwise it becomes null.
    """
    s = F.translate(strip_ws(c.cast("string")), ",", ".")
    if strict:
        return s.cast("double")
    return F.nanvl(s.try_cast("double"), F.lit(None).cast("double"))


def zero_pad(c: Column, width: int = 2) -> Column:
    """Left-pad a key with zeros to ``width``; longer keys are never cut."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def district_number(sb_nummer: Column) -> Column:
    """Two-character district number of a border feature; 'N/A' when missing."""
    return F.coalesce(zero_pad(sb_nummer, 2), F.lit("N/A"))


def district_name(name: Column) -> Column:
    return F.coalesce(name, F.lit("Unknown"))


def area_district_code(label: Column) -> Column:
    """District code of a statistics area label: its first two characters when both
    are digits (after removing surrounding white space), else '00' (whole city)."""
    s = strip_ws(label)
    return F.when(s.rlike("^[0-9]{2}"), F.substring(s, 1, 2)).otherwise(F.lit("00"))


def area_label_name(label: Column) -> Column:
    """Place name of an area label: drop a digits-and-dash prefix, then a digits prefix."""
    s = strip_ws(label)
    s = F.regexp_replace(s, r"^[0-9]+\s*-\s*", "")
    s = F.regexp_replace(s, r"^[0-9]+", "")
    return strip_ws(s)


def year_of(c: Column, formats: tuple[str, ...] = ("dd.MM.yyyy", "yyyy-MM-dd")) -> Column:
    """Year of a date written in any of ``formats``; invalid dates give null."""
    s = strip_ws(c)
    parsed = F.coalesce(*[F.try_to_timestamp(s, F.lit(f)) for f in formats])
    return F.year(parsed)


def plain_int_in_range(c: Column, lo: int, hi: int) -> Column:
    """True when ``c`` (spaces around removed) is a plain unsigned integer in [lo, hi]."""
    s = strip_ws(c)
    return s.rlike("^[0-9]+$") & s.try_cast("int").between(lo, hi)
