"""Counting how many day intervals cover each day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_cover(rows: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Runs of days on which the number of intervals per ``keys`` is the same: ``day, until, n``.

    Each row of ``rows`` covers every day from ``start`` to ``end``, both included; a null ``end`` is open.
    ``n`` intervals cover the days from ``day`` up to but without ``until``, which is null for the last run.

    Intervals are first reduced to one change per key and day, combined map-side. So a key with any
    number of intervals is at most one row per calendar day when its running sum is taken.
    """
    changes = F.explode(F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add(end, 1).alias("day"), F.lit(-1).alias("change"))))
    per_day = rows.select(*keys, changes.alias("c")).where("c.day is not null") \
        .groupBy(*keys, F.col("c.day").alias("day")).agg(F.sum("c.change").alias("change"))
    order = Window.partitionBy(*keys).orderBy("day")
    return per_day.select(*keys, "day", F.lead("day").over(order).alias("until"),
                          F.sum("change").over(order).alias("n"))
