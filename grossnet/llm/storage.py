"""Cutting lineage and joining small tables, in ways that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.plans.storage import shared_root

#: Tables with at most this many narrow rows are sent whole to every executor.
BROADCAST_ROWS = 100_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast only if its row count is below ``BROADCAST_ROWS``.

    Beyond that Spark shuffles both sides and splits the hot keys itself.
    """
    df = saved(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
