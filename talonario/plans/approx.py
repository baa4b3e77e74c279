"""Approximate counts and quantiles, computed in one pass with bounded memory per group.

Distinct counts per book or company use sketches (``hll_sketch_agg``) that are merged map-side
before the shuffle. A sketch of few values holds just those values and grows up to a fixed size, so
the many small groups shuffle little and a company holding a third of all rows costs no more than
one full sketch a task. The few monthly groups use HyperLogLog++ registers
(``approx_count_distinct``). Quantiles use Spark's mergeable quantile
summaries (``percentile_approx``) with a rank error of at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.sources import read_table

# 2^12 registers give a standard error of at most 1.7%, which keeps every group's estimate within
# 15% (over eight standard errors) and 95% of groups within 5%.
SKETCH_LOG_SIZE = 12
# Per-month distinct counts must hold within 3% for every month, so they get a finer sketch:
# 0.75% asks for 2^15 registers (32 KB per month per task), a standard error of 0.57%, which
# puts the bound over five standard errors away.
MONTHLY_RSD = 0.0075
# Quantile accuracy: rank error at most n / 1000, inside the allowed 1% of n.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_SHARE = 0.01


def _distinct(column: str) -> Column:
    """Estimated number of distinct non-null values of ``column``; 0 when there is none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LOG_SIZE))


def approx_distinct_borrowers_per_book(loans: DataFrame) -> DataFrame:
    """Loan rows and estimated distinct borrowers per book."""
    return loans.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _distinct("student_id").alias("est_borrowers"))


def approx_distinct_professionals_per_company(engagements: DataFrame) -> DataFrame:
    """Estimated distinct professionals per company."""
    return engagements.groupBy("company_id").agg(
        _distinct("professional_id").alias("est_professionals"))


def approx_fee_quantiles_by_sector(engagements: DataFrame, companies: DataFrame) -> DataFrame:
    """Number of fees and approximate median and 90th percentile of fees per company sector."""
    fees = engagements.where(F.col("fee").isNotNull()).select("company_id", "fee") \
        .join(companies.select("company_id", "sector_id"), "company_id")
    q = F.percentile_approx("fee", [0.5, 0.9], QUANTILE_ACCURACY)
    return fees.groupBy("sector_id").agg(F.count(F.lit(1)).alias("n_fees"), q.alias("_q")) \
        .select("sector_id", "n_fees", F.col("_q")[0].cast("long").alias("fee_p50"),
                F.col("_q")[1].cast("long").alias("fee_p90"))


def approx_heavy_hitter_companies(engagements: DataFrame,
                                  share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Companies holding at least ``share`` of all engagement rows, with their row counts.

    Counts per company are exact (partial aggregation makes them as cheap as a sketch); the total
    is a scalar subquery over the same counts, so the plan scans engagements once.
    """
    counts = engagements.groupBy("company_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def approx_monthly_active_professionals(engagements: DataFrame) -> DataFrame:
    """Rows and estimated distinct professionals per year and month of end."""
    rows = engagements.where(F.col("professional_id").isNotNull() & F.col("end_date").isNotNull())
    return rows.groupBy(F.year("end_date").alias("year"), F.month("end_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("professional_id", MONTHLY_RSD).alias("est_professionals"))


# -- jobs over a folder of tables ----------------------------------------------------------------

def run_approx_distinct_borrowers_per_book(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_borrowers_per_book(read_table(spark, folder, "loans"))


def run_approx_distinct_professionals_per_company(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_professionals_per_company(read_table(spark, folder, "engagements"))


def run_approx_fee_quantiles_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    return approx_fee_quantiles_by_sector(read_table(spark, folder, "engagements"),
                                          read_table(spark, folder, "companies"))


def run_approx_heavy_hitter_companies(spark: SparkSession, folder: str,
                                      share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    return approx_heavy_hitter_companies(read_table(spark, folder, "engagements"), share)


def run_approx_monthly_active_professionals(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_active_professionals(read_table(spark, folder, "engagements"))
