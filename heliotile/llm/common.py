"""Helpers shared by the operators: lineage cuts and size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotile.session import checkpoint_root

#: Most rows of a table that is broadcast; rows are a few short columns.
BROADCAST_ROWS = 200_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, its lineage cut."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def join_small(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join with a table that is expected to be small: broadcast only if it has few rows.

    ``right`` is counted, so it should be checkpointed or cheap.
    """
    if right.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        right = F.broadcast(right)
    return left.join(right, on, how)
