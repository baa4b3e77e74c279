"""Rental reports: tenants by income band, staff salaries, rent per square metre."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.functions import (decode, exact_ratio, first_match, grouped_id, join_parts,
                                 phone_text, round_ratio, title_case)
from talonario.operators import exact_quartiles
from talonario.plans import defaults
from talonario.sources import read_table

# Staff category and branch names by code.
CATEGORIES = {1: "Gerente", 2: "Supervisor", 3: "Ejecutivo de Arriendo", 4: "Auxiliar"}
OTHER_CATEGORY = "Otra Categoría"
BRANCHES = {10: "Sucursal Las Condes", 20: "Sucursal Santiago Centro",
            30: "Sucursal Providencia", 40: "Sucursal Vitacura"}
OTHER_BRANCH = "Otra Sucursal"
# Property type names by one-letter code, compared exactly.
PROPERTY_TYPES = {"A": "CASA", "B": "DEPARTAMENTO", "C": "LOCAL", "D": "PARCELA SIN CASA",
                  "E": "PARCELA CON CASA"}
OTHER_TYPE = "OTRO TIPO"


def income_band(income: Column) -> Column:
    """TRAMO 1 above 500000, TRAMO 2 for 400000-500000, TRAMO 3 for 200000-399999, else TRAMO 4."""
    return first_match([(income > 500000, "TRAMO 1"),
                        (income.between(400000, 500000), "TRAMO 2"),
                        (income.between(200000, 399999), "TRAMO 3")], "TRAMO 4")


def price_class(rent_per_m2: Column) -> Column:
    """Económico below 5000 per m², Medio from 5000 to 10000, Alto above."""
    return first_match([(rent_per_m2 < 5000, "Económico"),
                        (rent_per_m2 <= 10000, "Medio")], "Alto")


def rent_ratio(rent: Column, area: Column) -> Column:
    """Rent per square metre of one property; a zero area stops the job."""
    return F.when(rent.isNull() | area.isNull(), F.lit(None).cast("double")) \
        .when(area == 0, F.raise_error(F.lit("a property has zero area")).cast("double")) \
        .otherwise(rent.cast("double") / area.cast("double"))


def tenant_income_bands(tenants: DataFrame, min_income: int, max_income: int) -> DataFrame:
    """Tenants with a mobile number and income in ``[min_income, max_income]``, formatted and banded.

    Sorted by the formatted name (code point order).
    """
    picked = tenants.where(F.col("income").between(min_income, max_income)
                           & F.col("mobile").isNotNull())
    return picked.select(
        grouped_id(F.col("id_number"), F.col("check_digit")).alias("national_id"),
        title_case(join_parts(F.col("given"), " ", F.col("paternal"), " ", F.col("maternal")))
        .alias("full_name"),
        title_case(F.col("address")).alias("address"),
        F.col("income"),
        phone_text(F.col("mobile")).alias("mobile"),
        income_band(F.col("income")).alias("income_band"),
    ).orderBy(F.col("full_name").asc_nulls_last(), F.col("national_id"))


def staff_salary_summary(staff: DataFrame, min_avg: Decimal | int) -> DataFrame:
    """Headcount and mean salary per (category, branch) whose exact mean salary is >= ``min_avg``.

    The headcount counts non-null branch codes; the mean is shown rounded, but filtered and
    sorted on its exact value.
    """
    return staff_salary_groups(staff, min_avg).orderBy(
        F.col("exact_avg").desc(), F.col("category_id").asc_nulls_last(),
        F.col("branch_id").asc_nulls_last()).drop("exact_avg")


def staff_salary_groups(staff: DataFrame, min_avg: Decimal | int) -> DataFrame:
    """The rows of :func:`staff_salary_summary` in no order, with their mean unrounded in ``exact_avg``."""
    groups = staff.groupBy("category_id", "branch_id").agg(
        F.count("branch_id").alias("headcount"),
        F.sum("salary").alias("_total"),
        F.count("salary").alias("_n"),
    )
    kept = groups.where((F.col("_n") > 0)
                        & (F.col("_total") >= F.lit(Decimal(min_avg)) * F.col("_n")))
    return kept.select(
        F.col("category_id"),
        decode(F.col("category_id"), CATEGORIES, OTHER_CATEGORY).alias("category"),
        F.col("headcount"),
        F.col("branch_id"),
        decode(F.col("branch_id"), BRANCHES, OTHER_BRANCH).alias("branch"),
        round_ratio(F.col("_total"), F.col("_n")).alias("avg_salary"),
        exact_ratio(F.col("_total"), F.col("_n")).alias("exact_avg"),
    )


def rent_per_area_by_type(properties: DataFrame, min_ratio: Decimal | int) -> DataFrame:
    """Per type code: count, mean rent, mean area and mean of per-property rent per m², with a class.

    Keeps types whose mean ratio is above ``min_ratio``, highest first.
    """
    groups = properties.groupBy("type_code").agg(
        F.count("type_code").alias("n_properties"),
        F.sum("rent").alias("_rent"), F.count("rent").alias("_n_rent"),
        F.sum("area").alias("_area"), F.count("area").alias("_n_area"),
        F.avg(rent_ratio(F.col("rent"), F.col("area"))).alias("rent_per_m2"),
    )
    kept = groups.where(F.col("rent_per_m2") > F.lit(float(min_ratio)))
    return kept.orderBy(F.col("rent_per_m2").desc(), F.col("type_code").asc_nulls_last()).select(
        F.col("type_code"),
        decode(F.col("type_code"), PROPERTY_TYPES, OTHER_TYPE).alias("type_label"),
        F.col("n_properties"),
        round_ratio(F.col("_rent"), F.col("_n_rent")).alias("avg_rent"),
        F.round(F.col("_area") / F.nullif(F.col("_n_area"), F.lit(0)).cast("decimal(20,0)"), 2)
        .cast("decimal(12,2)").alias("avg_area"),
        F.col("rent_per_m2"),
        price_class(F.col("rent_per_m2")).alias("price_class"),
    )


def tenant_income_band_counts(tenants: DataFrame) -> DataFrame:
    """Tenants, tenants with a mobile and mean income per income band, over known incomes."""
    banded = tenants.where(F.col("income").isNotNull()) \
        .withColumn("income_band", income_band(F.col("income")))
    return banded.groupBy("income_band").agg(
        F.count(F.lit(1)).alias("n_tenants"),
        F.count("mobile").alias("n_with_mobile"),
        (F.sum("income").cast("double") / F.count("income")).alias("avg_income"),
    )


def staff_salary_by_branch(staff: DataFrame) -> DataFrame:
    """Headcount and salary statistics per branch code, across categories."""
    return staff.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_staff"),
        (F.sum("salary").cast("double") / F.nullif(F.count("salary"), F.lit(0)))
        .alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    ).select("branch_id", decode(F.col("branch_id"), BRANCHES, OTHER_BRANCH).alias("branch"),
             "n_staff", "avg_salary", "min_salary", "max_salary")


def property_rent_classes(properties: DataFrame) -> DataFrame:
    """Rent per m² and price class of each property with known rent and area."""
    known = properties.where(F.col("rent").isNotNull() & F.col("area").isNotNull())
    ratio = rent_ratio(F.col("rent"), F.col("area"))
    return known.select(
        F.col("property_id"),
        decode(F.col("type_code"), PROPERTY_TYPES, OTHER_TYPE).alias("type_label"),
        ratio.alias("rent_per_m2"),
        price_class(ratio).alias("price_class"),
    )


def rent_outliers(properties: DataFrame) -> DataFrame:
    """Properties whose rent per square metre lies far outside the middle half of their type.

    Limits are one and a half times the distance between the exact quartiles below the first and above
    the third. Types are compared exactly, null being one of them.
    """
    rows = properties.where("rent is not null and area is not null").select(
        "property_id", "type_code", rent_ratio(F.col("rent"), F.col("area")).alias("rent_per_m2"))
    margin = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    limits = exact_quartiles(rows, "type_code", "rent_per_m2").select(
        F.col("type_code").alias("_type"), (F.col("q1") - margin).alias("low_limit"),
        (F.col("q3") + margin).alias("high_limit"))
    verdict = F.when(F.col("rent_per_m2") < F.col("low_limit"), "low") \
        .when(F.col("rent_per_m2") > F.col("high_limit"), "high")
    return rows.join(limits, rows["type_code"].eqNullSafe(limits["_type"])) \
        .withColumn("verdict", verdict).where(F.col("verdict").isNotNull()).drop("_type")


def expected_check_digit(id_number: Column) -> Column:
    """Modulo-11 check character of a national id number.

    The digits, from the rightmost, are multiplied by 2, 3, 4, 5, 6, 7, 2, 3, ... and summed;
    ``r = 11 - sum mod 11``, shown as ``0`` for 11, ``K`` for 10 and the digit otherwise.
    """
    digits = F.split(F.reverse(F.abs(id_number).cast("string")), "")
    weighted = F.transform(digits, lambda d, i: d.cast("int") * (i % 6 + 2))
    total = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x)
    r = F.lit(11) - total % 11
    return F.when(id_number.isNull(), F.lit(None).cast("string")) \
        .when(r == 11, F.lit("0")).when(r == 10, F.lit("K")).otherwise(r.cast("string"))


def tenant_check_digit_audit(tenants: DataFrame) -> DataFrame:
    """Tenants whose stored check character (trimmed, upper-cased) is empty or not the computed one."""
    expected = expected_check_digit(F.col("id_number"))
    stored = F.upper(F.regexp_replace(F.col("check_digit"), r"^\s+|\s+$", ""))
    return tenants.select("id_number", "check_digit", expected.alias("expected_digit")) \
        .where((stored == F.lit("")) | (stored != F.col("expected_digit")))


# -- jobs over a folder of tables ----------------------------------------------------------------

def run_tenant_income_bands(spark: SparkSession, folder: str,
                            min_income: int = defaults.MIN_INCOME,
                            max_income: int = defaults.MAX_INCOME) -> DataFrame:
    return tenant_income_bands(read_table(spark, folder, "tenants"), min_income, max_income)


def run_staff_salary_summary(spark: SparkSession, folder: str,
                             min_avg: Decimal | int = defaults.MIN_AVG_SALARY) -> DataFrame:
    return staff_salary_summary(read_table(spark, folder, "staff"), min_avg)


def run_rent_per_area_by_type(spark: SparkSession, folder: str,
                              min_ratio: Decimal | int = defaults.MIN_RENT_RATIO) -> DataFrame:
    return rent_per_area_by_type(read_table(spark, folder, "properties"), min_ratio)


def run_tenant_income_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tenant_income_band_counts(read_table(spark, folder, "tenants"))


def run_staff_salary_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return staff_salary_by_branch(read_table(spark, folder, "staff"))


def run_property_rent_classes(spark: SparkSession, folder: str) -> DataFrame:
    return property_rent_classes(read_table(spark, folder, "properties"))


def run_tenant_check_digit_audit(spark: SparkSession, folder: str) -> DataFrame:
    return tenant_check_digit_audit(read_table(spark, folder, "tenants"))


def run_rent_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return rent_outliers(read_table(spark, folder, "properties"))


# -- the same reports in SQL, for checking against an independent engine ------------------------

_TITLE = r"""CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(
    regexp_extract_all({x}, '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+'),
    lambda w: upper(w[1]) || lower(w[2:])), '') END"""

_INCOME_BAND = """CASE WHEN income > 500000 THEN 'TRAMO 1'
    WHEN income BETWEEN 400000 AND 500000 THEN 'TRAMO 2'
    WHEN income BETWEEN 200000 AND 399999 THEN 'TRAMO 3' ELSE 'TRAMO 4' END"""

TENANT_INCOME_BANDS_SQL = f"""
SELECT replace(format('{{:,}}', id_number), ',', '.') || '-' || check_digit AS national_id,
       {_TITLE.format(x="(coalesce(given, '') || ' ' || coalesce(paternal, '') || ' ' || coalesce(maternal, ''))")} AS full_name,
       {_TITLE.format(x="address")} AS address,
       income,
       substr(lpad(CAST(mobile AS VARCHAR), 9, '0'), 1, 2) || '-' ||
       substr(lpad(CAST(mobile AS VARCHAR), 9, '0'), 3, 3) || '-' ||
       substr(lpad(CAST(mobile AS VARCHAR), 9, '0'), 6, 4) AS mobile,
       {_INCOME_BAND} AS income_band
FROM tenants
WHERE income BETWEEN {defaults.MIN_INCOME} AND {defaults.MAX_INCOME} AND mobile IS NOT NULL
"""

_CATEGORY = """CASE category_id WHEN 1 THEN 'Gerente' WHEN 2 THEN 'Supervisor'
    WHEN 3 THEN 'Ejecutivo de Arriendo' WHEN 4 THEN 'Auxiliar' ELSE 'Otra Categoría' END"""
_BRANCH = """CASE branch_id WHEN 10 THEN 'Sucursal Las Condes' WHEN 20 THEN 'Sucursal Santiago Centro'
    WHEN 30 THEN 'Sucursal Providencia' WHEN 40 THEN 'Sucursal Vitacura' ELSE 'Otra Sucursal' END"""

STAFF_SALARY_SUMMARY_SQL = f"""
SELECT category_id, {_CATEGORY} AS category, count(branch_id) AS headcount, branch_id,
       {_BRANCH} AS branch, CAST(round(avg(salary)) AS BIGINT) AS avg_salary
FROM staff GROUP BY category_id, branch_id
HAVING count(salary) > 0 AND avg(salary) >= {defaults.MIN_AVG_SALARY}
"""

_TYPE_LABEL = """CASE type_code WHEN 'A' THEN 'CASA' WHEN 'B' THEN 'DEPARTAMENTO' WHEN 'C' THEN 'LOCAL'
    WHEN 'D' THEN 'PARCELA SIN CASA' WHEN 'E' THEN 'PARCELA CON CASA' ELSE 'OTRO TIPO' END"""

RENT_PER_AREA_BY_TYPE_SQL = f"""
SELECT type_code, {_TYPE_LABEL} AS type_label, count(type_code) AS n_properties,
       CAST(round(avg(rent)) AS BIGINT) AS avg_rent,
       CAST(round(avg(area), 2) AS DECIMAL(12,2)) AS avg_area,
       avg(CAST(rent AS DOUBLE) / CAST(area AS DOUBLE)) AS rent_per_m2,
       CASE WHEN avg(CAST(rent AS DOUBLE) / CAST(area AS DOUBLE)) < 5000 THEN 'Económico'
            WHEN avg(CAST(rent AS DOUBLE) / CAST(area AS DOUBLE)) <= 10000 THEN 'Medio'
            ELSE 'Alto' END AS price_class
FROM properties GROUP BY type_code
HAVING avg(CAST(rent AS DOUBLE) / CAST(area AS DOUBLE)) > {defaults.MIN_RENT_RATIO}
"""

TENANT_INCOME_BAND_COUNTS_SQL = f"""
SELECT {_INCOME_BAND} AS income_band, count(*) AS n_tenants, count(mobile) AS n_with_mobile,
       avg(income) AS avg_income
FROM tenants WHERE income IS NOT NULL GROUP BY 1
"""

STAFF_SALARY_BY_BRANCH_SQL = f"""
SELECT branch_id, {_BRANCH} AS branch, count(*) AS n_staff, avg(salary) AS avg_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM staff GROUP BY branch_id
"""

PROPERTY_RENT_CLASSES_SQL = f"""
SELECT property_id, {_TYPE_LABEL} AS type_label,
       CAST(rent AS DOUBLE) / CAST(area AS DOUBLE) AS rent_per_m2,
       CASE WHEN CAST(rent AS DOUBLE) / CAST(area AS DOUBLE) < 5000 THEN 'Económico'
            WHEN CAST(rent AS DOUBLE) / CAST(area AS DOUBLE) <= 10000 THEN 'Medio'
            ELSE 'Alto' END AS price_class
FROM properties WHERE rent IS NOT NULL AND area IS NOT NULL
"""

TENANT_CHECK_DIGIT_AUDIT_SQL = """
WITH digits AS (
    SELECT id_number, check_digit,
           list_sum(list_transform(range(length(CAST(id_number AS VARCHAR))),
               lambda i: CAST(substr(reverse(CAST(id_number AS VARCHAR)), i + 1, 1) AS INTEGER)
                    * (i % 6 + 2))) AS total
    FROM tenants
), expected AS (
    SELECT id_number, check_digit,
           CASE 11 - total % 11 WHEN 11 THEN '0' WHEN 10 THEN 'K'
                ELSE CAST(11 - total % 11 AS VARCHAR) END AS expected_digit
    FROM digits
)
SELECT id_number, check_digit, expected_digit FROM expected
WHERE upper(regexp_replace(check_digit, '^\\s+|\\s+$', '', 'g')) = ''
   OR upper(regexp_replace(check_digit, '^\\s+|\\s+$', '', 'g')) <> expected_digit
"""

RENT_OUTLIERS_SQL = """
WITH p AS (
    SELECT property_id, type_code, CAST(rent AS DOUBLE) / CAST(area AS DOUBLE) AS rent_per_m2
    FROM properties WHERE rent IS NOT NULL AND area IS NOT NULL
), q AS (
    SELECT type_code, list_sort(list(rent_per_m2)) AS v, count(*) AS n FROM p GROUP BY type_code
), l AS (
    SELECT type_code, v[(n + 3) // 4] AS q1, v[(3 * n + 3) // 4] AS q3 FROM q
)
SELECT property_id, p.type_code, rent_per_m2, q1 - 1.5 * (q3 - q1) AS low_limit,
       q3 + 1.5 * (q3 - q1) AS high_limit,
       CASE WHEN rent_per_m2 < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS verdict
FROM p JOIN l ON l.type_code IS NOT DISTINCT FROM p.type_code
WHERE rent_per_m2 < q1 - 1.5 * (q3 - q1) OR rent_per_m2 > q3 + 1.5 * (q3 - q1)
"""
