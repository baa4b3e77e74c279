"""Company tiers: customer tier, promotion and VAT refund from the engagements of a year."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from talonario.functions import first_match, round_ratio, year_of, year_range
from talonario.plans import defaults
from talonario.session import run_folder
from talonario.sinks import VersionedTable
from talonario.sinks.tables import publish_view
from talonario.sources import read_table
from talonario.sources.tables import table_path

GROUP = ["tax_id", "name", "vat", "start_date"]
TIER_COLUMNS = ["company_tax_id", "company", "vat", "years_active", "monthly_engagements",
                "vat_refund", "tier", "promotion"]


def tier(m: Column) -> Column:
    """CLIENTE PREMIUM above 5 engagements a month, CLIENTE for 3 to 5, else CLIENTE POCO CONCURRIDO."""
    return first_match([(m > 5, "CLIENTE PREMIUM"), (m >= 3, "CLIENTE")],
                       "CLIENTE POCO CONCURRIDO")


# Promotions from the best down: engagements a month from which they are offered, text and percentage off.
PROMOTIONS = [(7, "1 ASESORIA GRATIS", 100), (6, "1 ASESORIA 40% DE DESCUENTO", 40),
              (5, "1 ASESORIA 30% DE DESCUENTO", 30), (3, "1 ASESORIA 20% DE DESCUENTO", 20)]


def promotion(m: Column) -> Column:
    """The promotion offered for ``m`` engagements a month."""
    return first_match([(m >= least, text) for least, text, _ in PROMOTIONS], "CAPTAR CLIENTE")


def monthly_engagements(n: Column) -> Column:
    """A year's ``n`` engagements per month, rounded half up."""
    return round_ratio(n, F.lit(12))


def vat_refund(vat: Column, m: Column) -> Column:
    """As many hundredths of the VAT as there are engagements a month, in whole pesos."""
    return F.round(vat.cast("decimal(20,0)") * m / F.lit(100), 0).cast("long")


def _tier_columns(n: Column, report_year: Column) -> list[Column]:
    m = monthly_engagements(n)
    return [
        F.col("tax_id").alias("company_tax_id"),
        F.col("name").alias("company"),
        F.col("vat"),
        (report_year - F.year("start_date")).cast("int").alias("years_active"),
        m.alias("monthly_engagements"),
        vat_refund(F.col("vat"), m).alias("vat_refund"),
        tier(m).alias("tier"),
        promotion(m).alias("promotion"),
    ]


def company_tiers(companies: DataFrame, engagements: DataFrame, as_of: date | None) -> DataFrame:
    """Tier, promotion and VAT refund per company group from last year's engagements, by company."""
    return unsorted_company_tiers(companies, engagements, as_of) \
        .orderBy(F.col("company").asc_nulls_last())


def unsorted_company_tiers(companies: DataFrame, engagements: DataFrame,
                           as_of: date | None) -> DataFrame:
    """The rows of :func:`company_tiers` in no order, for jobs that store or regroup them.

    Engagements are counted per company before the join, so the join and the regrouping by the
    company's tax id, name, VAT and start date see one row per company, however hot.
    """
    year = year_of(as_of)
    per_company = engagements.where(year_range(F.col("end_date"), year - 1)) \
        .groupBy("company_id").agg(F.count("professional_id").alias("_n"))
    groups = per_company.join(companies.select("company_id", *GROUP), "company_id") \
        .groupBy(*GROUP).agg(F.sum("_n").alias("_n"))
    return groups.select(*_tier_columns(F.col("_n"), F.lit(year)))


def company_tiers_by_year(companies: DataFrame, engagements: DataFrame) -> DataFrame:
    """Company tiers of every year of engagement history, tagged with the year counted."""
    per_company = engagements.where(F.col("end_date").isNotNull()) \
        .groupBy("company_id", F.year("end_date").alias("year")) \
        .agg(F.count("professional_id").alias("_n"))
    groups = per_company.join(companies.select("company_id", *GROUP), "company_id") \
        .groupBy("year", *GROUP).agg(F.sum("_n").alias("_n"))
    return groups.select(F.col("year"), *_tier_columns(F.col("_n"), F.col("year") + 1))


def company_tier_counts(tiers: DataFrame) -> DataFrame:
    """Companies and total VAT refund per tier and promotion."""
    return tiers.groupBy("tier", "promotion").agg(
        F.count(F.lit(1)).alias("n_companies"), F.sum("vat_refund").alias("total_vat_refund"))


def history_schema() -> StructType:
    parsed = _parse_datatype_string(
        "year int, company_tax_id string, company string, vat bigint, years_active int, "
        "monthly_engagements bigint, vat_refund bigint, tier string, promotion string")
    assert isinstance(parsed, StructType)
    return parsed


def merge_tier_history(history: VersionedTable, companies: DataFrame, engagements: DataFrame,
                       as_of: date) -> None:
    """Merge the tiers of ``as_of`` into the history under year ``year(as_of) - 1``.

    That year's stored rows are replaced in one commit; other years stay as they are.
    """
    year = year_of(as_of) - 1
    rows = unsorted_company_tiers(companies, engagements, as_of) \
        .select(F.lit(year).alias("year"), *TIER_COLUMNS)
    history.replace_values(rows, "year", [str(year)])


# -- jobs over a folder of tables ----------------------------------------------------------------

def company_tiers_view_sql(folder: str, as_of: date | None, today: str = "current_date()",
                           engagements: str | None = None) -> str:
    """:func:`company_tiers` as Spark SQL over the files of ``folder``.

    Without ``as_of`` the year is that of ``today``, evaluated whenever the view is read.
    ``engagements`` is the location of the engagements when they lie elsewhere.
    """
    year = str(as_of.year) if as_of else f"year({today})"
    return f"""
        WITH counted AS (
            SELECT company_id, count(professional_id) AS n
            FROM parquet.`{engagements or table_path(folder, "engagements")}`
            WHERE end_date >= make_date({year} - 1, 1, 1) AND end_date < make_date({year}, 1, 1)
            GROUP BY company_id
        ), grouped AS (
            SELECT tax_id, name, vat, start_date, (sum(n) + 6) DIV 12 AS m
            FROM counted JOIN parquet.`{table_path(folder, "companies")}` USING (company_id)
            GROUP BY tax_id, name, vat, start_date
        )
        SELECT tax_id AS company_tax_id, name AS company, vat,
               CAST({year} - year(start_date) AS INT) AS years_active, m AS monthly_engagements,
               CAST(round(CAST(vat AS DECIMAL(20, 0)) * m / 100, 0) AS BIGINT) AS vat_refund,
               CASE WHEN m > 5 THEN 'CLIENTE PREMIUM' WHEN m >= 3 THEN 'CLIENTE'
                    ELSE 'CLIENTE POCO CONCURRIDO' END AS tier,
               CASE WHEN m >= 7 THEN '1 ASESORIA GRATIS'
                    WHEN m = 6 THEN '1 ASESORIA 40% DE DESCUENTO'
                    WHEN m = 5 THEN '1 ASESORIA 30% DE DESCUENTO'
                    WHEN m >= 3 THEN '1 ASESORIA 20% DE DESCUENTO'
                    ELSE 'CAPTAR CLIENTE' END AS promotion
        FROM grouped ORDER BY name ASC NULLS LAST"""


def run_company_tiers(spark: SparkSession, folder: str, as_of: date | None = defaults.AS_OF,
                      view: str = "company_tiers") -> DataFrame:
    """Publish the tiers as a view, evaluated again at each read, and return the view."""
    return publish_view(spark, company_tiers_view_sql(folder, as_of), view)


def run_company_tiers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return company_tiers_by_year(read_table(spark, folder, "companies"),
                                 read_table(spark, folder, "engagements"))


def run_company_tier_counts(spark: SparkSession, folder: str,
                            as_of: date = defaults.AS_OF) -> DataFrame:
    tiers = unsorted_company_tiers(read_table(spark, folder, "companies"),
                                   read_table(spark, folder, "engagements"), as_of)
    return company_tier_counts(tiers)


# Runs of the history merge: three years, the last of them (2023) run twice.
HISTORY_RUNS = (date(2023, 3, 1), date(2024, 6, 15), date(2025, 1, 10), date(2024, 2, 1))


def run_company_tier_history_merge(spark: SparkSession, folder: str,
                                   runs: Sequence[date] = HISTORY_RUNS,
                                   root: str | None = None) -> DataFrame:
    """Merge the tiers of each run into the history under ``root``, or into a new one."""
    root = root or f"{run_folder(spark, 'company_tier_history')}/history"
    history = VersionedTable(spark, root, history_schema())
    companies = read_table(spark, folder, "companies")
    engagements = read_table(spark, folder, "engagements")
    for as_of in runs:
        merge_tier_history(history, companies, engagements, as_of)
    return history.read()


# -- the same reports in SQL, for checking against an independent engine ------------------------

def tiers_sql(year_filter: str, report_year: str, extra_key: str) -> str:
    return f"""
WITH g AS (
    SELECT {extra_key} c.tax_id, c.name, c.vat, c.start_date, count(e.professional_id) AS n
    FROM engagements e JOIN companies c ON e.company_id = c.company_id
    WHERE {year_filter}
    GROUP BY ALL
), m AS (SELECT *, CAST((n + 6) // 12 AS BIGINT) AS m FROM g)
SELECT {extra_key} tax_id AS company_tax_id, name AS company, vat,
       CAST({report_year} - year(start_date) AS INTEGER) AS years_active,
       m AS monthly_engagements, CAST(round(vat * m / 100) AS BIGINT) AS vat_refund,
       CASE WHEN m > 5 THEN 'CLIENTE PREMIUM' WHEN m >= 3 THEN 'CLIENTE'
            ELSE 'CLIENTE POCO CONCURRIDO' END AS tier,
       CASE WHEN m >= 7 THEN '1 ASESORIA GRATIS' WHEN m = 6 THEN '1 ASESORIA 40% DE DESCUENTO'
            WHEN m = 5 THEN '1 ASESORIA 30% DE DESCUENTO' WHEN m >= 3 THEN '1 ASESORIA 20% DE DESCUENTO'
            ELSE 'CAPTAR CLIENTE' END AS promotion
FROM m"""


_Y = defaults.AS_OF.year

COMPANY_TIERS_SQL = tiers_sql(
    f"e.end_date >= DATE '{_Y - 1}-01-01' AND e.end_date < DATE '{_Y}-01-01'", str(_Y), "")

COMPANY_TIERS_BY_YEAR_SQL = tiers_sql(
    "e.end_date IS NOT NULL", "(year + 1)", "CAST(year(e.end_date) AS INTEGER) AS year,"
).replace("SELECT  tax_id", "SELECT tax_id").replace(
    "SELECT CAST(year(e.end_date) AS INTEGER) AS year, tax_id AS company_tax_id",
    "SELECT year, tax_id AS company_tax_id")

COMPANY_TIER_COUNTS_SQL = f"""
WITH t AS ({COMPANY_TIERS_SQL})
SELECT tier, promotion, count(*) AS n_companies, CAST(sum(vat_refund) AS BIGINT) AS total_vat_refund
FROM t GROUP BY 1, 2
"""

COMPANY_TIER_HISTORY_MERGE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({y} AS INTEGER) AS year, * FROM ("
    + tiers_sql(f"e.end_date >= DATE '{y}-01-01' AND e.end_date < DATE '{y + 1}-01-01'",
                 str(y + 1), "") + ")"
    for y in sorted({d.year - 1 for d in HISTORY_RUNS}))
