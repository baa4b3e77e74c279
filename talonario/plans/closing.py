"""Closing the books: fees that finished engagements will still bring once they are recorded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.plans import defaults
from talonario.sources import read_table


def unrecorded_fees_estimate(engagements: DataFrame, as_of: date | None) -> DataFrame:
    """Recorded, expected and missing fees of each end month before the month of ``as_of``.

    Older months show by which factor recorded fees still grow from one month of delay to the next. A
    month's recorded fees are multiplied by the factors of all delays that it has not reached yet. A delay
    without fees to compare counts as no growth. Repeated rows count once.

    Engagements are added up per end month and delay first, so all that follows is one row per pair of
    months in the history.
    """
    month = (as_of or date.today()).replace(day=1)
    start = F.lit(month)
    used = engagements.where("fee is not null").where(
        (F.col("end_date") < start) & (F.col("recorded_at") < start.cast("timestamp_ntz"))) \
        .select("engagement_id", "fee", F.trunc("end_date", "month").alias("month"),
                F.trunc(F.col("recorded_at").cast("date"), "month").alias("recorded")).distinct()

    def months(until, since):
        return (F.year(until) - F.year(since)) * 12 + F.month(until) - F.month(since)

    cells = used.groupBy("month", F.greatest(months(F.col("recorded"), F.col("month")), F.lit(0))
                         .alias("delay")).agg(F.sum("fee").alias("fees")) \
        .groupBy("month").agg(F.map_from_entries(F.collect_list(F.struct("delay", "fees"))).alias("fees")) \
        .withColumn("age", months(start, F.col("month")) - 1)
    by_delay = cells.select("month", "age", F.explode(F.expr("sequence(0, age)")).alias("k"), "fees") \
        .select("month", "age", "k", F.expr(
            "aggregate(map_entries(fees), 0L, (s, e) -> s + if(e.key <= k, e.value, 0L))").alias("so_far"),
            F.expr("aggregate(map_entries(fees), 0L, (s, e) -> s + if(e.key < k, e.value, 0L))").alias("before"))
    growth = by_delay.where("k > 0").groupBy("k").agg(F.expr(
        "if(sum(before) > 0, cast(sum(so_far) as double) / sum(before), 1d)").alias("g")) \
        .agg(F.array_sort(F.collect_list(F.struct("k", "g"))).alias("growth"))  # one row
    return by_delay.where("k = age").join(F.broadcast(growth)).select(
        "month", F.col("so_far").alias("recorded_fees"), F.expr(
            "so_far * aggregate(growth, 1d, (p, x) -> if(x.k > age, p * x.g, p))").alias("expected_fees")) \
        .withColumn("unrecorded_fees", F.col("expected_fees") - F.col("recorded_fees"))


def run_unrecorded_fees_estimate(spark: SparkSession, folder: str,
                                 as_of: date | None = defaults.AS_OF) -> DataFrame:
    return unrecorded_fees_estimate(read_table(spark, folder, "engagements"), as_of)


# -- the same estimate in SQL, for checking against an independent engine ------------------------

_MONTH = defaults.AS_OF.replace(day=1)

UNRECORDED_FEES_ESTIMATE_SQL = f"""
WITH e AS (
    SELECT DISTINCT engagement_id, fee, CAST(date_trunc('month', end_date) AS DATE) AS month,
           greatest(datediff('month', end_date, CAST(recorded_at AS DATE)), 0) AS delay
    FROM engagements WHERE fee IS NOT NULL AND end_date < DATE '{_MONTH}' AND recorded_at < DATE '{_MONTH}'
), m AS (SELECT DISTINCT month, datediff('month', month, DATE '{_MONTH}') - 1 AS age FROM e),
c AS (
    SELECT m.month, m.age, k, coalesce(sum(fee) FILTER (WHERE delay <= k), 0) AS c
    FROM m, (SELECT unnest(range(0, 100)) AS k) JOIN e ON true
    WHERE e.month = m.month AND k <= m.age GROUP BY ALL
), g AS (
    SELECT a.k, CASE WHEN sum(b.c) > 0 THEN CAST(sum(a.c) AS DOUBLE) / CAST(sum(b.c) AS DOUBLE) ELSE 1 END AS g
    FROM c a JOIN c b ON b.month = a.month AND b.k = a.k - 1 GROUP BY a.k
)
SELECT month, CAST(c AS BIGINT) AS recorded_fees,
       c * coalesce((SELECT product(g) FROM g WHERE g.k > age), 1) AS expected_fees,
       c * coalesce((SELECT product(g) FROM g WHERE g.k > age), 1) - c AS unrecorded_fees
FROM c WHERE k = age
"""
