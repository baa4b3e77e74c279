"""Choosing the current version of rows recorded more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_row(columns: Sequence[str], order: str) -> Column:
    """The greatest of the rows' ``(order present, order, every column)`` structs.

    Rows with a value of ``order`` beat rows without one, then the largest ``order`` wins, and
    the remaining columns break ties, so the choice is the same on every run.
    """
    return F.max(F.struct(F.col(order).isNotNull().alias("_has_order"),
                          F.col(order).alias("_order"),
                          F.struct(*[F.col(c) for c in columns]).alias("_row")))


def latest_versions(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per ``key``: the one with the largest ``order`` value.

    Exact repeats of a version are the same row, so which copy wins does not matter. The choice
    is an aggregate, so each task first reduces its rows to one per key before the shuffle; a
    key holding a large share of all rows arrives as one row from each task, not as one
    oversized group.
    """
    rest = [c for c in rows.columns if c not in key]
    latest = rows.groupBy(*key).agg(latest_row(rest, order).alias("_latest"))
    return latest.select(*[F.col(c) for c in rows.columns if c in key],
                         *[F.col("_latest._row")[c].alias(c) for c in rest]) \
        .select(*rows.columns)
