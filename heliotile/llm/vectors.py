"""Reading vector columns: which rows take part, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    return F.coalesce(~bad & some, F.lit(False))


def fingerprint(vector: Column) -> list[Column]:
    """Two 64-bit hashes that together name a vector's exact content."""
    return [F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit("vector"), vector).alias("h2")]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow list column of equally long lists as a float64 matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1)
