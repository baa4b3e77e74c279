"""Consulting reports and updates: fees per professional, sector and month, and salary raises.

Engagements are the large fact table; professionals, companies and the code lists are
dimensions. Every report filters engagements on a date range first (pushed into the scan), then
aggregates them on the key it joins by, and only then joins the dimensions, so the large table
is shuffled at most once, with map-side partial aggregation absorbing hot professionals and
companies.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.functions import join_parts, month_of_year_range, round_ratio, year_of, year_range
from talonario.plans import defaults
from talonario.session import run_folder
from talonario.sinks import VersionedTable
from talonario.sinks.tables import create_table_as
from talonario.sources import read_table, schema_of
from talonario.operators import code_names

BANKING, RETAIL = 3, 4  # sector codes compared in the dual-sector report
SMALL_RAISE, LARGE_RAISE = Decimal("1.10"), Decimal("1.15")


def surname_first(paternal: Column, maternal: Column, given: Column) -> Column:
    """``paternal maternal, given`` with case and spaces as stored, null parts as empty text."""
    return join_parts(paternal, " ", maternal, ", ", given)


def fee_statistics(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count of rows and total, rounded mean, min and max of non-null fees per ``keys``."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_engagements"),
        F.sum("fee").alias("total_fees"),
        round_ratio(F.sum("fee"), F.count("fee")).alias("avg_fee"),
        F.min("fee").alias("min_fee"),
        F.max("fee").alias("max_fee"),
    )


def dual_sector_fees(professionals: DataFrame, engagements: DataFrame,
                     companies: DataFrame) -> DataFrame:
    """Counts and fees in banking and retail for professionals with engagements in both sectors."""
    sectors = companies.where(F.col("sector_id").isin(BANKING, RETAIL)) \
        .select("company_id", "sector_id")
    # Combined per company and professional first, so a company with very many engagements meets
    # its sector with one row per professional.
    matched = engagements.where("professional_id is not null and company_id is not null") \
        .groupBy("company_id", "professional_id") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("fee").alias("fees")).join(sectors, "company_id")

    def of_sector(sector: int, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("sector_id") == sector, F.col(value))), F.lit(0))

    per = matched.groupBy("professional_id").agg(
        of_sector(BANKING, "n").alias("n_banking"),
        of_sector(BANKING, "fees").alias("fees_banking"),
        of_sector(RETAIL, "n").alias("n_retail"),
        of_sector(RETAIL, "fees").alias("fees_retail"),
    ).where((F.col("n_banking") > 0) & (F.col("n_retail") > 0))
    people = professionals.select(
        "professional_id",
        surname_first(F.col("paternal"), F.col("maternal"), F.col("given")).alias("professional"))
    return per.join(people, "professional_id").select(
        "professional_id", "professional", "n_banking", "fees_banking", "n_retail", "fees_retail",
        (F.col("n_banking") + F.col("n_retail")).alias("n_total"),
        (F.col("fees_banking") + F.col("fees_retail")).alias("fees_total"),
    ).orderBy("professional_id")


def monthly_fee_summary(professionals: DataFrame, engagements: DataFrame, code_lists: DataFrame,
                        as_of: date | None, month: int) -> DataFrame:
    """Fee statistics per professional for ``month`` of the year before ``as_of``."""
    year = year_of(as_of) - 1
    month_rows = engagements.where(month_of_year_range(F.col("end_date"), year, month)
                                   & F.col("professional_id").isNotNull())
    stats = fee_statistics(month_rows, ["professional_id"])
    people = professionals.select(
        "professional_id", "profession_id", "district_id",
        surname_first(F.col("paternal"), F.col("maternal"), F.col("given")).alias("full_name"))
    return stats.join(people, "professional_id") \
        .join(code_names(code_lists, "profession", "profession", "profession_id"), "profession_id") \
        .join(code_names(code_lists, "district", "district", "district_id"), "district_id") \
        .select("professional_id", "full_name", "profession", "district", "n_engagements",
                "total_fees", "avg_fee", "min_fee", "max_fee")


def month_fees(engagements: DataFrame, year: int, month: int) -> DataFrame:
    """Per professional with an engagement ending in ``month`` of ``year``: the sum of its fees."""
    return engagements.where(month_of_year_range(F.col("end_date"), year, month)
                             & F.col("professional_id").isNotNull()) \
        .groupBy("professional_id").agg(F.sum("fee").alias("total_fees"))


def month_fees_vs_salary(professionals: DataFrame, engagements: DataFrame, as_of: date | None,
                         month: int) -> DataFrame:
    """Fees of ``month`` of last year next to national id and current salary."""
    fees = month_fees(engagements, year_of(as_of) - 1, month)
    return fees.join(professionals.select("professional_id", "national_id", "salary"),
                     "professional_id") \
        .select("total_fees", "professional_id", "national_id", "salary")


def raise_factor(total_fees: Column, threshold: int) -> Column:
    """10% below the threshold, 15% otherwise, including when every fee is null."""
    return F.when(total_fees < F.lit(threshold), F.lit(SMALL_RAISE)).otherwise(F.lit(LARGE_RAISE))


def raised(salary: Column, factor: Column) -> Column:
    """``salary x factor`` computed exactly and rounded to whole pesos, halves away from zero."""
    return F.round(salary.cast("decimal(20,0)") * factor, 0).cast("long")


def salary_raise(professionals: DataFrame, engagements: DataFrame, as_of: date | None, month: int,
                 threshold: int) -> DataFrame:
    """The professionals table with the salaries of last year's ``month`` earners raised.

    A separate "matched" flag rides through the left join, so a professional whose fees that
    month are all null still counts as matched (and gets the larger raise).
    """
    fees = month_fees(engagements, year_of(as_of) - 1, month).withColumn("_matched", F.lit(True))
    joined = professionals.join(fees, "professional_id", "left")
    new_salary = F.when(F.col("_matched"), raised(F.col("salary"),
                                                  raise_factor(F.col("total_fees"), threshold))) \
        .otherwise(F.col("salary"))
    return joined.withColumn("salary", new_salary).select(*professionals.columns)


def monthly_fee_summary_all_months(engagements: DataFrame, as_of: date | None) -> DataFrame:
    """Fee statistics per professional and month, for every month of last year."""
    rows = engagements.where(year_range(F.col("end_date"), year_of(as_of) - 1)
                             & F.col("professional_id").isNotNull()) \
        .withColumn("month", F.month("end_date"))
    return fee_statistics(rows, ["professional_id", "month"])


def fees_by_sector_and_year(engagements: DataFrame, companies: DataFrame) -> DataFrame:
    """Engagement rows, fees and distinct professionals per company sector and year of end."""
    per = engagements.where("end_date is not null and company_id is not null") \
        .groupBy("company_id", "professional_id", F.year("end_date").alias("year")) \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("fee").alias("fees"))
    return per.join(companies.select("company_id", "sector_id"), "company_id") \
        .groupBy("sector_id", "year").agg(
            F.sum("n").alias("n_engagements"),
            F.sum("fees").alias("total_fees"),
            F.count_distinct("professional_id").alias("n_professionals"),
        )


def profession_district_fees(professionals: DataFrame, engagements: DataFrame,
                             code_lists: DataFrame, as_of: date | None) -> DataFrame:
    """Professionals, engagements and fees of last year per profession and district."""
    per = engagements.where(year_range(F.col("end_date"), year_of(as_of) - 1)
                            & F.col("professional_id").isNotNull()) \
        .groupBy("professional_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("fee").alias("_fees"))
    named = per.join(professionals.select("professional_id", "profession_id", "district_id"),
                     "professional_id") \
        .join(code_names(code_lists, "profession", "profession", "profession_id"), "profession_id") \
        .join(code_names(code_lists, "district", "district", "district_id"), "district_id")
    return named.groupBy("profession", "district").agg(
        F.count(F.lit(1)).alias("n_professionals"),
        F.sum("_n").alias("n_engagements"),
        F.sum("_fees").alias("total_fees"),
    )


def company_activity_by_month(engagements: DataFrame) -> DataFrame:
    """Rows, distinct engagements, distinct professionals and fees per company and month.

    Two distinct counts in one aggregate would copy every row once per count before the
    shuffle. Instead one branch aggregates per engagement (rows, fees) and then per month, the
    other takes the distinct professionals of each month, and the two small results are joined
    on company and month.
    """
    rows = engagements.where(F.col("end_date").isNotNull()) \
        .select("company_id", "engagement_id", "professional_id", "fee",
                F.year("end_date").alias("year"), F.month("end_date").alias("month"))
    keys = ["company_id", "year", "month"]
    per_engagement = rows.groupBy(*keys, "engagement_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("fee").alias("_fees"))
    counts = per_engagement.groupBy(*keys).agg(
        F.sum("_n").alias("n_engagements"),
        F.count("engagement_id").alias("n_distinct"),
        F.sum("_fees").alias("total_fees"))
    people = rows.select(*keys, "professional_id").distinct().groupBy(*keys).agg(
        F.count("professional_id").alias("n_professionals"))
    # Null-safe on the keys: rows with no company still form their own group.
    same = [counts[k].eqNullSafe(people[k]) for k in keys]
    return counts.join(people, same).select(*[counts[k] for k in keys], "n_engagements",
                                            "n_distinct", "n_professionals", "total_fees")


def fee_corrections_by_company(engagements: DataFrame) -> DataFrame:
    """Negative fee corrections per company and year of end, netted against the year's fees.

    A correction is an engagement row with a negative fee. Only company-years with at least one
    correction are listed, with their rows, corrections, gross fees (positive fees), the
    corrections' total, net fees, and the share of the gross taken back (null with no gross).
    Every recorded row counts, as in the other fee reports. One aggregate over the engagements,
    combined map-side before its shuffle, so a company holding many rows is one small group.
    """
    rows = engagements.where(F.col("end_date").isNotNull()) \
        .select("company_id", F.year("end_date").alias("year"), "fee")
    negative, positive = F.col("fee") < 0, F.col("fee") > 0
    per = rows.groupBy("company_id", "year").agg(
        F.count(F.lit(1)).alias("n_engagements"),
        F.count_if(negative).alias("n_corrections"),
        F.coalesce(F.sum(F.when(positive, F.col("fee"))), F.lit(0)).alias("gross_fees"),
        F.coalesce(F.sum(F.when(negative, F.col("fee"))), F.lit(0)).alias("corrections"),
    ).where(F.col("n_corrections") > 0)
    return per.select(
        "company_id", "year", "n_engagements", "n_corrections", "gross_fees", "corrections",
        (F.col("gross_fees") + F.col("corrections")).alias("net_fees"),
        round_ratio(-F.col("corrections") * 100, F.col("gross_fees"), scale=2)
        .alias("corrected_pct"))


def professional_fee_concentration(engagements: DataFrame) -> DataFrame:
    """Per company and year of end, the share of all fees earned by the top professional.

    An engagement recorded more than once counts once. Totals hold every fee, corrections and fees
    without a professional included. The top professional has the largest sum of fees, the smallest
    id on a tie, and is null when no fee names one; the share is null then, or when the total is not
    above 0. Fees are summed per professional first, so the choice among them sees one row each and
    is itself an aggregate that is combined before its shuffle.
    """
    fees = engagements.where(F.col("end_date").isNotNull() & F.col("fee").isNotNull()) \
        .select("engagement_id", "company_id", F.year("end_date").alias("year"),
                "professional_id", "fee").distinct()
    each = fees.groupBy("company_id", "year", "professional_id").agg(F.sum("fee").alias("fees"))
    named = F.when(F.col("professional_id").isNotNull(),
                   F.struct("fees", (-F.col("professional_id")).alias("minus_id")))
    top = each.groupBy("company_id", "year").agg(F.sum("fees").alias("total_fees"),
                                                 F.max(named).alias("top"))
    share = F.when(F.col("total_fees") > 0,
                   F.col("top.fees").cast("double") / F.col("total_fees").cast("double"))
    return top.select("company_id", "year", "total_fees",
                      (-F.col("top.minus_id")).alias("top_professional_id"),
                      F.col("top.fees").alias("top_fees"), share.alias("top_share"))


def salary_raise_multi_year(professionals: DataFrame, engagements: DataFrame, first_year: int,
                            last_year: int, month: int, threshold: int) -> DataFrame:
    """Final salary after the yearly raise of ``first_year`` to ``last_year``, compounding.

    The raise of year y depends only on the fees of ``month`` of y-1, so all years' factors come
    from one pass over engagements. Each professional then folds its few factors in year order,
    rounding after every year, inside one expression.
    """
    in_months = None
    for y in range(first_year - 1, last_year):
        cond = month_of_year_range(F.col("end_date"), y, month)
        in_months = cond if in_months is None else in_months | cond
    rows = engagements.where(in_months & F.col("professional_id").isNotNull())
    per_year = rows.groupBy("professional_id", (F.year("end_date") + 1).alias("run_year")) \
        .agg(F.sum("fee").alias("_fees"))
    steps = per_year.groupBy("professional_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("run_year"), raise_factor(F.col("_fees"), threshold).alias("factor")))).alias("_steps"))
    joined = professionals.select("professional_id", "salary").join(steps, "professional_id", "left")
    final = F.aggregate(F.coalesce(F.col("_steps"), F.array()),
                        F.col("salary").cast("decimal(38,0)"),
                        lambda acc, step: F.round(acc * step["factor"], 0).cast("decimal(38,0)"))
    return joined.select("professional_id", final.cast("long").alias("salary"),
                         F.coalesce(F.size("_steps"), F.lit(0)).cast("int").alias("years_raised")) \
        .withColumn("years_raised", F.when(F.col("years_raised") < 0, 0)
                    .otherwise(F.col("years_raised")))


# -- jobs over a folder of tables ----------------------------------------------------------------

def run_dual_sector_fees(spark: SparkSession, folder: str) -> DataFrame:
    return dual_sector_fees(read_table(spark, folder, "professionals"),
                            read_table(spark, folder, "engagements"),
                            read_table(spark, folder, "companies"))


def run_monthly_fee_summary(spark: SparkSession, folder: str, as_of: date = defaults.AS_OF,
                            month: int = defaults.FEE_MONTH, root: str | None = None) -> DataFrame:
    """Store the month's fee summary as a new report table and return it as read back.

    The table lies under ``root``, or in a new place; the run fails if ``root`` has that month already.
    """
    report = monthly_fee_summary(read_table(spark, folder, "professionals"),
                                 read_table(spark, folder, "engagements"),
                                 read_table(spark, folder, "code_lists"), as_of, month)
    root = root or run_folder(spark, "monthly_fee_summary")
    path = f"{root.rstrip('/')}/{year_of(as_of) - 1}-{month:02d}"
    return create_table_as(report, path).orderBy("professional_id")


def run_month_fees_vs_salary(spark: SparkSession, folder: str, as_of: date = defaults.AS_OF,
                             month: int = defaults.RAISE_MONTH) -> DataFrame:
    return month_fees_vs_salary(read_table(spark, folder, "professionals"),
                                read_table(spark, folder, "engagements"), as_of, month)


def professionals_versions(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, schema_of("professionals"))


def run_salary_raise_update(spark: SparkSession, folder: str, as_of: date = defaults.AS_OF,
                            month: int = defaults.RAISE_MONTH,
                            threshold: int = defaults.RAISE_THRESHOLD,
                            root: str | None = None) -> DataFrame:
    """Raise salaries into a new version of the professionals table under ``root`` and return it.

    Without ``root``, or when nothing is stored there, the table starts as a copy of the folder's
    professionals. Earlier versions stay readable. Each call raises the salaries that the last one left.
    """
    root = root or f"{run_folder(spark, 'salary_raise_update')}/professionals"
    table = professionals_versions(spark, root)
    if not table.head()[0]:
        table.overwrite(read_table(spark, folder, "professionals"))
    table.overwrite(salary_raise(table.read(), read_table(spark, folder, "engagements"), as_of,
                                 month, threshold))
    return table.read()


def run_salary_raise_cycle(spark: SparkSession, folder: str, as_of: date = defaults.AS_OF,
                           month: int = defaults.RAISE_MONTH,
                           threshold: int = defaults.RAISE_THRESHOLD) -> DataFrame:
    """The month report before the raise, the raise as a new version, and the report after it."""
    engagements = read_table(spark, folder, "engagements")
    table = professionals_versions(spark, f"{run_folder(spark, 'salary_raise_cycle')}/professionals")
    first = table.overwrite(read_table(spark, folder, "professionals"))
    before = month_fees_vs_salary(table.read(), engagements, as_of, month)
    table.overwrite(salary_raise(table.read(at=first), engagements, as_of, month, threshold))
    after = month_fees_vs_salary(table.read(), engagements, as_of, month)
    return before.join(after.select("professional_id", F.col("salary").alias("salary_after")),
                       "professional_id") \
        .select("professional_id", "national_id", "total_fees",
                F.col("salary").alias("salary_before"), "salary_after")


def run_monthly_fee_summary_all_months(spark: SparkSession, folder: str,
                                       as_of: date = defaults.AS_OF) -> DataFrame:
    return monthly_fee_summary_all_months(read_table(spark, folder, "engagements"), as_of)


def run_fees_by_sector_and_year(spark: SparkSession, folder: str) -> DataFrame:
    return fees_by_sector_and_year(read_table(spark, folder, "engagements"),
                                   read_table(spark, folder, "companies"))


def run_profession_district_fees(spark: SparkSession, folder: str,
                                 as_of: date = defaults.AS_OF) -> DataFrame:
    return profession_district_fees(read_table(spark, folder, "professionals"),
                                    read_table(spark, folder, "engagements"),
                                    read_table(spark, folder, "code_lists"), as_of)


def run_company_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return company_activity_by_month(read_table(spark, folder, "engagements"))


def run_fee_corrections_by_company(spark: SparkSession, folder: str) -> DataFrame:
    return fee_corrections_by_company(read_table(spark, folder, "engagements"))


MULTI_YEAR_FIRST, MULTI_YEAR_LAST = 2020, 2025  # raises of 2020-2025: March fees of 2019-2024


def run_professional_fee_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return professional_fee_concentration(read_table(spark, folder, "engagements"))


def run_salary_raise_multi_year(spark: SparkSession, folder: str,
                                first_year: int = MULTI_YEAR_FIRST,
                                last_year: int = MULTI_YEAR_LAST,
                                threshold: int = defaults.RAISE_THRESHOLD) -> DataFrame:
    return salary_raise_multi_year(read_table(spark, folder, "professionals"),
                                   read_table(spark, folder, "engagements"), first_year,
                                   last_year, defaults.RAISE_MONTH, threshold)


# -- the same reports in SQL, for checking against an independent engine ------------------------

_Y1 = defaults.AS_OF.year - 1


def _month_sql(month: int, year: int = _Y1) -> str:
    end = f"{year + 1}-01-01" if month == 12 else f"{year}-{month + 1:02d}-01"
    return f"end_date >= DATE '{year}-{month:02d}-01' AND end_date < DATE '{end}'"


DUAL_SECTOR_FEES_SQL = """
SELECT p.professional_id,
       coalesce(p.paternal, '') || ' ' || coalesce(p.maternal, '') || ', ' || coalesce(p.given, '')
           AS professional,
       count(*) FILTER (WHERE c.sector_id = 3) AS n_banking,
       CAST(coalesce(sum(e.fee) FILTER (WHERE c.sector_id = 3), 0) AS BIGINT) AS fees_banking,
       count(*) FILTER (WHERE c.sector_id = 4) AS n_retail,
       CAST(coalesce(sum(e.fee) FILTER (WHERE c.sector_id = 4), 0) AS BIGINT) AS fees_retail,
       count(*) AS n_total,
       CAST(coalesce(sum(e.fee) FILTER (WHERE c.sector_id = 3), 0)
            + coalesce(sum(e.fee) FILTER (WHERE c.sector_id = 4), 0) AS BIGINT) AS fees_total
FROM engagements e
JOIN professionals p ON e.professional_id = p.professional_id
JOIN companies c ON e.company_id = c.company_id
WHERE c.sector_id IN (3, 4)
GROUP BY p.professional_id, p.paternal, p.maternal, p.given
HAVING count(*) FILTER (WHERE c.sector_id = 3) > 0 AND count(*) FILTER (WHERE c.sector_id = 4) > 0
"""

MONTHLY_FEE_SUMMARY_SQL = f"""
SELECT p.professional_id,
       coalesce(p.paternal, '') || ' ' || coalesce(p.maternal, '') || ', ' || coalesce(p.given, '')
           AS full_name,
       pr.name AS profession, d.name AS district,
       count(*) AS n_engagements, CAST(sum(e.fee) AS BIGINT) AS total_fees,
       CAST(round(avg(e.fee)) AS BIGINT) AS avg_fee, min(e.fee) AS min_fee, max(e.fee) AS max_fee
FROM engagements e
JOIN professionals p ON e.professional_id = p.professional_id
JOIN (SELECT DISTINCT * FROM code_lists) pr ON pr.list_name = 'profession' AND pr.code = p.profession_id
JOIN (SELECT DISTINCT * FROM code_lists) d ON d.list_name = 'district' AND d.code = p.district_id
WHERE {_month_sql(defaults.FEE_MONTH)}
GROUP BY p.professional_id, p.paternal, p.maternal, p.given, pr.name, d.name
"""

MONTH_FEES_VS_SALARY_SQL = f"""
SELECT CAST(sum(e.fee) AS BIGINT) AS total_fees, p.professional_id, p.national_id, p.salary
FROM engagements e JOIN professionals p ON e.professional_id = p.professional_id
WHERE {_month_sql(defaults.RAISE_MONTH)}
GROUP BY p.professional_id, p.national_id, p.salary
"""

SALARY_RAISE_UPDATE_SQL = f"""
WITH m AS (
    SELECT professional_id, sum(fee) AS s FROM engagements
    WHERE {_month_sql(defaults.RAISE_MONTH)} AND professional_id IS NOT NULL
    GROUP BY professional_id
)
SELECT p.professional_id, p.national_id, p.given, p.paternal, p.maternal,
       CASE WHEN m.professional_id IS NULL THEN p.salary
            WHEN m.s < {defaults.RAISE_THRESHOLD} THEN CAST(round(p.salary * 1.10) AS BIGINT)
            ELSE CAST(round(p.salary * 1.15) AS BIGINT) END AS salary,
       p.commission_rate, p.profession_id, p.district_id, p.insurer_id, p.contract_id
FROM professionals p LEFT JOIN m ON m.professional_id = p.professional_id
"""

SALARY_RAISE_CYCLE_SQL = f"""
WITH m AS (
    SELECT professional_id, sum(fee) AS s FROM engagements
    WHERE {_month_sql(defaults.RAISE_MONTH)} AND professional_id IS NOT NULL
    GROUP BY professional_id
)
SELECT p.professional_id, p.national_id, CAST(m.s AS BIGINT) AS total_fees,
       p.salary AS salary_before,
       CASE WHEN m.s < {defaults.RAISE_THRESHOLD} THEN CAST(round(p.salary * 1.10) AS BIGINT)
            ELSE CAST(round(p.salary * 1.15) AS BIGINT) END AS salary_after
FROM professionals p JOIN m ON m.professional_id = p.professional_id
"""

MONTHLY_FEE_SUMMARY_ALL_MONTHS_SQL = f"""
SELECT professional_id, CAST(month(end_date) AS INTEGER) AS month, count(*) AS n_engagements,
       CAST(sum(fee) AS BIGINT) AS total_fees, CAST(round(avg(fee)) AS BIGINT) AS avg_fee,
       min(fee) AS min_fee, max(fee) AS max_fee
FROM engagements
WHERE professional_id IS NOT NULL AND end_date >= DATE '{_Y1}-01-01' AND end_date < DATE '{_Y1 + 1}-01-01'
GROUP BY 1, 2
"""

FEES_BY_SECTOR_AND_YEAR_SQL = """
SELECT c.sector_id, CAST(year(e.end_date) AS INTEGER) AS year, count(*) AS n_engagements,
       CAST(sum(e.fee) AS BIGINT) AS total_fees, count(DISTINCT e.professional_id) AS n_professionals
FROM engagements e JOIN companies c ON e.company_id = c.company_id
WHERE e.end_date IS NOT NULL
GROUP BY 1, 2
"""

PROFESSION_DISTRICT_FEES_SQL = f"""
SELECT pr.name AS profession, d.name AS district,
       count(DISTINCT e.professional_id) AS n_professionals, count(*) AS n_engagements,
       CAST(sum(e.fee) AS BIGINT) AS total_fees
FROM engagements e
JOIN professionals p ON e.professional_id = p.professional_id
JOIN (SELECT DISTINCT * FROM code_lists) pr ON pr.list_name = 'profession' AND pr.code = p.profession_id
JOIN (SELECT DISTINCT * FROM code_lists) d ON d.list_name = 'district' AND d.code = p.district_id
WHERE e.end_date >= DATE '{_Y1}-01-01' AND e.end_date < DATE '{_Y1 + 1}-01-01'
GROUP BY 1, 2
"""

COMPANY_ACTIVITY_BY_MONTH_SQL = """
SELECT company_id, CAST(year(end_date) AS INTEGER) AS year, CAST(month(end_date) AS INTEGER) AS month,
       count(*) AS n_engagements, count(DISTINCT engagement_id) AS n_distinct,
       count(DISTINCT professional_id) AS n_professionals, CAST(sum(fee) AS BIGINT) AS total_fees
FROM engagements WHERE end_date IS NOT NULL
GROUP BY 1, 2, 3
"""


FEE_CORRECTIONS_BY_COMPANY_SQL = """
WITH per AS (
    SELECT company_id, CAST(year(end_date) AS INTEGER) AS year, count(*) AS n_engagements,
           count(*) FILTER (WHERE fee < 0) AS n_corrections,
           CAST(coalesce(sum(fee) FILTER (WHERE fee > 0), 0) AS BIGINT) AS gross_fees,
           CAST(coalesce(sum(fee) FILTER (WHERE fee < 0), 0) AS BIGINT) AS corrections
    FROM engagements WHERE end_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, gross_fees + corrections AS net_fees,
       CASE WHEN gross_fees = 0 THEN NULL
            ELSE CAST((-corrections * 20000 + gross_fees) // (2 * gross_fees) AS DECIMAL(38,0)) * 0.01
       END AS corrected_pct
FROM per WHERE n_corrections > 0
"""

PROFESSIONAL_FEE_CONCENTRATION_SQL = """
WITH fees AS (
    SELECT DISTINCT engagement_id, company_id, CAST(year(end_date) AS INTEGER) AS year,
           professional_id, fee
    FROM engagements WHERE end_date IS NOT NULL AND fee IS NOT NULL
), total AS (
    SELECT company_id, year, CAST(sum(fee) AS BIGINT) AS total_fees FROM fees GROUP BY ALL
), top AS (
    SELECT company_id, year, professional_id AS top_professional_id,
           CAST(sum(fee) AS BIGINT) AS top_fees
    FROM fees WHERE professional_id IS NOT NULL GROUP BY company_id, year, professional_id
    QUALIFY row_number() OVER (PARTITION BY company_id, year
                               ORDER BY sum(fee) DESC, professional_id) = 1
)
SELECT company_id, year, total_fees, top_professional_id, top_fees,
       CASE WHEN total_fees > 0 THEN CAST(top_fees AS DOUBLE) / total_fees END AS top_share
FROM total LEFT JOIN top USING (company_id, year)
"""


def _multi_year_sql() -> str:
    steps = []
    previous = "SELECT professional_id, salary, 0 AS years_raised FROM professionals"
    for y in range(MULTI_YEAR_FIRST, MULTI_YEAR_LAST + 1):
        steps.append(f"""y{y} AS (
    SELECT p.professional_id,
           CASE WHEN m.professional_id IS NULL THEN p.salary
                WHEN m.s < {defaults.RAISE_THRESHOLD} THEN CAST(round(p.salary * 1.10) AS BIGINT)
                ELSE CAST(round(p.salary * 1.15) AS BIGINT) END AS salary,
           p.years_raised + CASE WHEN m.professional_id IS NULL THEN 0 ELSE 1 END AS years_raised
    FROM ({previous}) p LEFT JOIN (
        SELECT professional_id, sum(fee) AS s FROM engagements
        WHERE {_month_sql(defaults.RAISE_MONTH, y - 1)} AND professional_id IS NOT NULL
        GROUP BY professional_id) m ON m.professional_id = p.professional_id)""")
        previous = f"SELECT * FROM y{y}"
    return "WITH " + ",\n".join(steps) + f"""
SELECT professional_id, salary, CAST(years_raised AS INTEGER) AS years_raised
FROM y{MULTI_YEAR_LAST}"""


SALARY_RAISE_MULTI_YEAR_SQL = _multi_year_sql()
