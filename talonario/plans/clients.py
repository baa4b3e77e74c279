"""Reports on client companies: won and lost clients, restated tiers, and yearly invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talonario.functions import year_of, year_range
from talonario.plans import defaults
from talonario.plans.tiers import (GROUP, PROMOTIONS, monthly_engagements, promotion, tier,
                                   unsorted_company_tiers, vat_refund)
from talonario.sources import read_table

INVOICE_YEAR = defaults.AS_OF.year - 1


def company_churn_by_year(engagements: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies won, kept, won back and lost per sector and year, and the fees that the lost ones paid.

    A company is active in a year when one of its engagements ends in it. Companies still active in the
    last year of all are not lost yet. Repeated engagement rows count once.
    """
    years = engagements.where("end_date is not null") \
        .select("engagement_id", "company_id", "fee", F.year("end_date").alias("year")).distinct() \
        .groupBy("company_id", "year").agg(F.coalesce(F.sum("fee"), F.lit(0)).alias("fees"))
    active = years.join(companies.select("company_id", "sector_id"), "company_id")
    last = active.agg(F.max("year").alias("last_year"))
    order = Window.partitionBy("company_id").orderBy("year")
    seen = active.withColumn("before", F.lag("year").over(order)) \
        .withColumn("after", F.lead("year").over(order)).crossJoin(F.broadcast(last))
    here = F.struct("year", F.expr("if(before is null, 'new', if(before = year - 1, 'kept', 'returned'))")
                    .alias("kind"), F.lit(0).cast("long").alias("fees"))
    gone = F.when((F.col("year") < F.col("last_year"))
                  & (F.col("after").isNull() | (F.col("after") > F.col("year") + 1)),
                  F.struct((F.col("year") + 1).alias("year"), F.lit("lost").alias("kind"), "fees"))
    events = seen.select("sector_id", F.explode(F.array_compact(F.array(here, gone))).alias("e"))
    counts = [F.count_if(F.col("e.kind") == kind).alias(f"n_{kind}")
              for kind in ("new", "kept", "returned", "lost")]
    return events.groupBy("sector_id", F.col("e.year").alias("year")).agg(
        F.count_if(F.col("e.kind") != "lost").alias("n_active"), *counts,
        F.sum("e.fees").alias("lost_fees"))


def company_tier_restatements(companies: DataFrame, engagements: DataFrame,
                              as_of: date | None) -> DataFrame:
    """Companies whose tier report of ``as_of`` changes once late-recorded engagements are in.

    One pass counts each company's engagements of the year as known on that day and as known now.
    Groups that only the later report lists have null ``old_`` columns and are owed their whole refund.
    """
    year = year_of(as_of)
    known = F.col("recorded_at") < F.lit(as_of or date.today()).cast("timestamp_ntz")
    per_company = engagements.where(year_range(F.col("end_date"), year - 1)).groupBy("company_id").agg(
        F.count("professional_id").alias("n"), F.count_if(known).alias("listed"),
        F.count(F.when(known, F.col("professional_id"))).alias("n_known"))
    groups = per_company.join(companies.select("company_id", *GROUP), "company_id") \
        .groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("n", "listed", "n_known")])
    old = F.when(F.col("listed") > 0, monthly_engagements(F.col("n_known")))
    rows = groups.withColumn("old", old).withColumn("new", monthly_engagements(F.col("n"))) \
        .where(~F.col("old").eqNullSafe(F.col("new")))
    vat, m = F.col("vat"), {k: F.col(k) for k in ("old", "new")}
    listed = m["old"].isNotNull()
    return rows.select(
        F.col("tax_id").alias("company_tax_id"), F.col("name").alias("company"), "vat",
        *[m[k].alias(f"{k}_monthly_engagements") for k in m],
        F.when(listed, tier(m["old"])).alias("old_tier"), tier(m["new"]).alias("new_tier"),
        F.when(listed, promotion(m["old"])).alias("old_promotion"),
        promotion(m["new"]).alias("new_promotion"),
        (vat_refund(vat, m["new"]) - F.when(listed, vat_refund(vat, m["old"])).otherwise(0))
        .alias("refund_owed"))


def company_invoices(engagements: DataFrame, companies: DataFrame, year: int) -> DataFrame:
    """One invoice per company for the engagements that end in ``year``, less the promotion it earned.

    The promotion comes from the company's tier of the year before. It applies to the first engagement
    with a fee above 0, by end date and id. Repeated engagement rows count once.
    """
    first = F.min(F.when(F.col("fee") > 0, F.struct("end_date", "engagement_id", "fee")))
    billed = engagements.where(year_range(F.col("end_date"), year)) \
        .select("engagement_id", "company_id", "fee", "end_date").distinct().groupBy("company_id").agg(
        F.count("*").alias("n_engagements"), F.coalesce(F.sum("fee"), F.lit(0)).alias("gross_fees"),
        first.alias("first"))
    keys = [F.col(c).alias(f"_{c}") for c in GROUP]
    earned = engagements.where(year_range(F.col("end_date"), year - 1)).groupBy("company_id") \
        .agg(F.count("professional_id").alias("n")) \
        .join(companies.select("company_id", *keys), "company_id").groupBy(*[f"_{c}" for c in GROUP]) \
        .agg(promotion(monthly_engagements(F.sum("n"))).alias("promotion"))
    same = [companies[c].eqNullSafe(F.col(f"_{c}")) for c in GROUP]
    offers = companies.join(earned, same).select("company_id", "promotion")
    rows = billed.join(offers, "company_id", "left")
    percent = F.coalesce(*[F.when(F.col("promotion") == text, off) for _, text, off in PROMOTIONS], F.lit(0))
    discount = F.coalesce(F.round(F.col("first.fee").cast("decimal(20,0)") * percent / 100, 0)
                          .cast("long"), F.lit(0))
    return rows.select("company_id", "n_engagements", "gross_fees", "promotion",
                       F.when(percent > 0, F.col("first.engagement_id")).alias("discounted_engagement_id"),
                       discount.alias("discount"), (F.col("gross_fees") - discount).alias("amount_due"))


# -- jobs over a folder of tables ----------------------------------------------------------------

def run_company_churn_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return company_churn_by_year(read_table(spark, folder, "engagements"),
                                 read_table(spark, folder, "companies"))


def run_company_tier_restatements(spark: SparkSession, folder: str,
                                  as_of: date | None = defaults.AS_OF) -> DataFrame:
    return company_tier_restatements(read_table(spark, folder, "companies"),
                                     read_table(spark, folder, "engagements"), as_of)


def run_company_invoices(spark: SparkSession, folder: str, year: int = INVOICE_YEAR) -> DataFrame:
    return company_invoices(read_table(spark, folder, "engagements"),
                            read_table(spark, folder, "companies"), year)


# -- the same reports in SQL, for checking against an independent engine ------------------------

COMPANY_CHURN_BY_YEAR_SQL = """
WITH a AS (
    SELECT company_id, sector_id, CAST(year(end_date) AS INTEGER) AS year,
           CAST(coalesce(sum(fee), 0) AS BIGINT) AS fees
    FROM (SELECT DISTINCT engagement_id, company_id, fee, end_date FROM engagements)
    JOIN companies USING (company_id) WHERE end_date IS NOT NULL GROUP BY ALL
), y AS (SELECT unnest(generate_series(min(year), max(year))) AS year FROM a),
s AS (
    SELECT c.sector_id, CAST(y.year AS INTEGER) AS year, n.year IS NOT NULL AS now,
           p.year IS NOT NULL AS before, p.fees,
           EXISTS (SELECT 1 FROM a WHERE a.company_id = c.company_id AND a.year < y.year) AS ever
    FROM companies c CROSS JOIN y
    LEFT JOIN a n ON n.company_id = c.company_id AND n.year = y.year
    LEFT JOIN a p ON p.company_id = c.company_id AND p.year = y.year - 1
)
SELECT sector_id, year, count(*) FILTER (WHERE now) AS n_active,
       count(*) FILTER (WHERE now AND NOT ever) AS n_new, count(*) FILTER (WHERE now AND before) AS n_kept,
       count(*) FILTER (WHERE now AND ever AND NOT before) AS n_returned,
       count(*) FILTER (WHERE before AND NOT now) AS n_lost,
       CAST(coalesce(sum(fees) FILTER (WHERE before AND NOT now), 0) AS BIGINT) AS lost_fees
FROM s WHERE now OR before GROUP BY ALL
"""


def _restatement_sql() -> str:
    from talonario.plans.tiers import COMPANY_TIERS_SQL as report
    groups = report.replace("SELECT  tax_id AS company_tax_id", "SELECT start_date, tax_id AS company_tax_id")
    return f"""
WITH old AS (WITH engagements AS (SELECT * FROM engagements WHERE recorded_at < DATE '{defaults.AS_OF}')
             SELECT * FROM ({groups})),
now AS ({groups})
SELECT n.company_tax_id, n.company, n.vat, o.monthly_engagements AS old_monthly_engagements,
       n.monthly_engagements AS new_monthly_engagements, o.tier AS old_tier, n.tier AS new_tier,
       o.promotion AS old_promotion, n.promotion AS new_promotion,
       n.vat_refund - CASE WHEN o.tier IS NULL THEN 0 ELSE o.vat_refund END AS refund_owed
FROM now n LEFT JOIN old o ON o.company_tax_id IS NOT DISTINCT FROM n.company_tax_id
 AND o.company IS NOT DISTINCT FROM n.company AND o.vat IS NOT DISTINCT FROM n.vat
 AND o.start_date IS NOT DISTINCT FROM n.start_date
WHERE o.monthly_engagements IS DISTINCT FROM n.monthly_engagements
"""


COMPANY_TIER_RESTATEMENTS_SQL = _restatement_sql()

COMPANY_INVOICES_SQL = f"""
WITH e AS (SELECT DISTINCT engagement_id, company_id, fee, end_date FROM engagements
           WHERE year(end_date) = {INVOICE_YEAR}),
m AS (
    SELECT tax_id, name, vat, c.start_date, (count(professional_id) + 6) // 12 AS m
    FROM engagements e JOIN companies c USING (company_id)
    WHERE year(end_date) = {INVOICE_YEAR - 1} GROUP BY ALL
), o AS (
    SELECT company_id, CASE WHEN m >= 7 THEN 100 WHEN m = 6 THEN 40 WHEN m = 5 THEN 30
                            WHEN m >= 3 THEN 20 ELSE 0 END AS off
    FROM companies c JOIN m ON m.tax_id IS NOT DISTINCT FROM c.tax_id AND m.name IS NOT DISTINCT FROM c.name
     AND m.vat IS NOT DISTINCT FROM c.vat AND m.start_date IS NOT DISTINCT FROM c.start_date
), f AS (
    SELECT company_id, engagement_id, fee FROM e WHERE fee > 0
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY end_date, engagement_id) = 1
), b AS (
    SELECT company_id, count(*) AS n_engagements, CAST(coalesce(sum(fee), 0) AS BIGINT) AS gross_fees
    FROM e GROUP BY company_id
)
SELECT b.*, CASE off WHEN 100 THEN '1 ASESORIA GRATIS' WHEN 0 THEN 'CAPTAR CLIENTE'
                     ELSE '1 ASESORIA ' || off || '% DE DESCUENTO' END AS promotion,
       CASE WHEN off > 0 THEN engagement_id END AS discounted_engagement_id,
       CAST(coalesce(round(fee * off / 100), 0) AS BIGINT) AS discount,
       gross_fees - CAST(coalesce(round(fee * off / 100), 0) AS BIGINT) AS amount_due
FROM b LEFT JOIN o USING (company_id) LEFT JOIN f USING (company_id)
"""
