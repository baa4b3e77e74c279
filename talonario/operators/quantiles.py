"""Exact order statistics of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quartiles(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``group, q1, q3``: the values at place n/4 and 3n/4, rounded up, of each group's n values.

    ``value`` is a double that is never null; equal values each keep their place. Values are counted, and
    the counts added up over ranges a thousandth wide. That tells which ranges hold the two places, and
    only the different values in these are then put in order. So no task sorts a whole group.
    """
    size = F.abs(value)
    counts = rows.groupBy(group, value).agg(F.count("*").alias("n")).withColumn(
        "range", (F.signum(value) * F.floor(F.log1p(size) * 1000)).cast("long"))
    upwards = Window.partitionBy(group).orderBy("range")
    ranges = counts.groupBy(group, "range").agg(F.sum("n").alias("n")) \
        .withColumn("up_to", F.sum("n").over(upwards)) \
        .withColumn("total", F.sum("n").over(Window.partitionBy(group)))
    places = F.explode(F.expr("array(struct('q1' as name, (total + 3) div 4 as place), "
                              "struct('q3' as name, (3 * total + 3) div 4 as place))"))
    wanted = ranges.select(F.col(group).alias("_group"), F.col("range").alias("_range"), "up_to",
                           F.col("n").alias("_n"), places.alias("p")) \
        .where("p.place > up_to - _n and p.place <= up_to")
    found = counts.join(wanted, counts[group].eqNullSafe(wanted["_group"])
                        & (F.col("range") == F.col("_range")))
    inside = Window.partitionBy(group, "p.name").orderBy(value)
    return found.withColumn("passed", F.col("up_to") - F.col("_n") + F.sum("n").over(inside)) \
        .where("passed >= p.place").groupBy(group).agg(
        *[F.min(F.when(F.col("p.name") == q, F.col(value))).alias(q) for q in ("q1", "q3")])
