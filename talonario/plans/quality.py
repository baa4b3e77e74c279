"""Data-quality checks: dangling references, repeated rows, conflicting versions, unknown codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.functions import round_ratio
from talonario.sources import read_table


def _missing(a: Column, b: Column, name_a: str, name_b: str) -> Column:
    return F.when(a & b, F.lit("both")).when(a, F.lit(name_a)).when(b, F.lit(name_b))


def _dangling(rows: DataFrame, dimension: DataFrame, key: str, flag: str) -> DataFrame:
    """The non-null ``key`` values used in ``rows`` that ``dimension`` lacks, with a flag column.

    The used values are aggregated to distinct ids first (combined map-side), so only ids, not
    rows, meet the dimension; the result is the few dangling ids, which the raw rows then join
    (broadcast by adaptive execution when measured small).
    """
    used = rows.select(key).where(F.col(key).isNotNull()).distinct()
    return used.join(dimension.select(key), key, "left_anti").withColumn(flag, F.lit(True))


def orphan_engagements(engagements: DataFrame, professionals: DataFrame,
                       companies: DataFrame) -> DataFrame:
    """Distinct engagement rows whose professional or company does not exist.

    A missing company id counts as a company that does not exist; a missing professional id
    does not count, since open engagements may have none yet.
    """
    rows = engagements.join(_dangling(engagements, professionals, "professional_id", "_no_p"),
                            "professional_id", "left") \
        .join(_dangling(engagements, companies, "company_id", "_no_c"), "company_id", "left")
    no_p = F.col("_no_p").isNotNull()
    no_c = F.col("company_id").isNull() | F.col("_no_c").isNotNull()
    orphans = rows.where(no_p | no_c).withColumn("missing", _missing(no_p, no_c, "professional",
                                                                     "company"))
    return orphans.dropDuplicates(engagements.columns) \
        .select("engagement_id", "professional_id", "company_id", "missing")


def orphan_loans(loans: DataFrame, books: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct loan rows whose book or student does not exist (a missing id counts as such)."""
    rows = loans.join(_dangling(loans, books, "book_id", "_no_b"), "book_id", "left") \
        .join(_dangling(loans, students, "student_id", "_no_s"), "student_id", "left")
    no_b = F.col("book_id").isNull() | F.col("_no_b").isNotNull()
    no_s = F.col("student_id").isNull() | F.col("_no_s").isNotNull()
    orphans = rows.where(no_b | no_s).withColumn("missing", _missing(no_b, no_s, "book", "student"))
    return orphans.dropDuplicates(loans.columns) \
        .select("loan_id", "recorded_at", "book_id", "student_id", "missing")


def engagement_repeated_rows(engagements: DataFrame) -> DataFrame:
    """Engagement rows present more than once (all columns equal, nulls equal) and their copies."""
    return engagements.groupBy(*engagements.columns).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1).select("engagement_id", "copies")


def loan_version_conflicts(loans: DataFrame) -> DataFrame:
    """Loans recorded in two or more distinct versions, with their first and latest return dates.

    Distinct versions of one loan differ in ``recorded_at`` (rows equal there are copies), so
    counting distinct stamps counts versions, and copies do not change the earliest or latest.
    """
    return loans.groupBy("loan_id").agg(
        F.count_distinct("recorded_at").alias("n_versions"),
        F.min_by("returned_date", "recorded_at").alias("first_returned_date"),
        F.max_by("returned_date", "recorded_at").alias("latest_returned_date"),
    ).where(F.col("n_versions") >= 2)


# Code columns of each table and the code list they refer to.
CODE_USES = {
    "professionals": {"profession_id": "profession", "district_id": "district",
                      "insurer_id": "insurer", "contract_id": "contract"},
    "companies": {"sector_id": "sector"},
    "students": {"programme_id": "programme"},
}


def used_codes(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """(list_name, code, n_rows) for the non-null codes used in ``columns`` of ``table``."""
    pairs = table.select(F.explode(F.array(*[
        F.struct(F.lit(list_name).alias("list_name"), F.col(col).cast("int").alias("code"))
        for col, list_name in columns.items()])).alias("_use")).select("_use.*")
    return pairs.where(F.col("code").isNotNull()).groupBy("list_name", "code") \
        .agg(F.count(F.lit(1)).alias("n_rows"))


def code_list_lookup_gaps(professionals: DataFrame, companies: DataFrame, students: DataFrame,
                          code_lists: DataFrame) -> DataFrame:
    """Codes used by professionals, companies or students that their code list lacks.

    Each table is aggregated to its few distinct codes before the union, so only those counts
    meet the code list.
    """
    uses = used_codes(professionals, CODE_USES["professionals"]) \
        .unionByName(used_codes(companies, CODE_USES["companies"])) \
        .unionByName(used_codes(students, CODE_USES["students"])) \
        .groupBy("list_name", "code").agg(F.sum("n_rows").alias("n_rows"))
    known = F.broadcast(code_lists.select("list_name", "code").distinct())
    return uses.join(known, ["list_name", "code"], "left_anti")


# Addresses longer than this many characters (after trimming) do not fit the tenant listing.
LONG_ADDRESS = 300


def _blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == "")


def contact_problems(long_address: int = LONG_ADDRESS) -> list[tuple[str, Column]]:
    """(problem, condition on a tenant row), in report order.

    A mobile is printed as nine digits, so a shorter number (usually an 8-digit one missing its
    leading digit) or a longer one cannot be dialled as shown.
    """
    mobile = F.col("mobile")
    return [
        ("mobile_missing", mobile.isNull()),
        ("mobile_short", mobile < 10 ** 8),
        ("mobile_long", mobile >= 10 ** 9),
        ("paternal_missing", _blank(F.col("paternal"))),
        ("maternal_missing", _blank(F.col("maternal"))),
        ("address_missing", _blank(F.col("address"))),
        ("address_too_long", F.length(F.trim(F.col("address"))) > long_address),
        ("income_missing", F.col("income").isNull()),
    ]


def tenant_contact_quality(tenants: DataFrame, long_address: int = LONG_ADDRESS) -> DataFrame:
    """Tenants per contact-detail problem, with their share of all tenants.

    Every problem is a conditional count in one aggregate over the tenants (partial counts per
    task, then a single row), which is then turned into one row per problem. A tenant with
    several problems counts once under each.
    """
    problems = contact_problems(long_address)
    counts = tenants.agg(F.count(F.lit(1)).alias("_all"),
                         *[F.count_if(cond).alias(name) for name, cond in problems])
    rows = counts.unpivot("_all", [name for name, _ in problems], "problem", "n_tenants")
    return rows.select("problem", "n_tenants",
                       round_ratio(F.col("n_tenants") * 100, F.col("_all"), scale=2)
                       .alias("pct_of_tenants"))


# -- jobs over a folder of tables ----------------------------------------------------------------

def run_orphan_engagements(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_engagements(read_table(spark, folder, "engagements"),
                              read_table(spark, folder, "professionals"),
                              read_table(spark, folder, "companies"))


def run_orphan_loans(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_loans(read_table(spark, folder, "loans"), read_table(spark, folder, "books"),
                        read_table(spark, folder, "students"))


def run_engagement_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_repeated_rows(read_table(spark, folder, "engagements"))


def run_loan_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return loan_version_conflicts(read_table(spark, folder, "loans"))


def run_code_list_lookup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return code_list_lookup_gaps(read_table(spark, folder, "professionals"),
                                 read_table(spark, folder, "companies"),
                                 read_table(spark, folder, "students"),
                                 read_table(spark, folder, "code_lists"))


def run_tenant_contact_quality(spark: SparkSession, folder: str) -> DataFrame:
    return tenant_contact_quality(read_table(spark, folder, "tenants"))


# -- the same checks in SQL, for checking against an independent engine -------------------------

_ORPHAN_ENGAGEMENT_ROWS_SQL = """
SELECT DISTINCT e.*,
       CASE WHEN e.professional_id IS NOT NULL AND p.professional_id IS NULL AND c.company_id IS NULL
            THEN 'both'
            WHEN e.professional_id IS NOT NULL AND p.professional_id IS NULL THEN 'professional'
            ELSE 'company' END AS missing
FROM engagements e
LEFT JOIN (SELECT DISTINCT professional_id FROM professionals) p ON p.professional_id = e.professional_id
LEFT JOIN (SELECT DISTINCT company_id FROM companies) c ON c.company_id = e.company_id
WHERE (e.professional_id IS NOT NULL AND p.professional_id IS NULL) OR c.company_id IS NULL
"""
ORPHAN_ENGAGEMENTS_SQL = ("SELECT engagement_id, professional_id, company_id, missing FROM ("
                          + _ORPHAN_ENGAGEMENT_ROWS_SQL + ")")

ORPHAN_LOANS_SQL = """
SELECT loan_id, recorded_at, book_id, student_id, missing FROM (
SELECT DISTINCT l.*,
       CASE WHEN b.book_id IS NULL AND s.student_id IS NULL THEN 'both'
            WHEN b.book_id IS NULL THEN 'book' ELSE 'student' END AS missing
FROM loans l
LEFT JOIN (SELECT DISTINCT book_id FROM books) b ON b.book_id = l.book_id
LEFT JOIN (SELECT DISTINCT student_id FROM students) s ON s.student_id = l.student_id
WHERE b.book_id IS NULL OR s.student_id IS NULL)
"""

ENGAGEMENT_REPEATED_ROWS_SQL = """
SELECT engagement_id, count(*) AS copies FROM engagements
GROUP BY engagement_id, professional_id, company_id, fee, start_date, end_date, recorded_at
HAVING count(*) > 1
"""

LOAN_VERSION_CONFLICTS_SQL = """
SELECT loan_id, count(DISTINCT recorded_at) AS n_versions,
       arg_min_null(returned_date, recorded_at) AS first_returned_date,
       arg_max_null(returned_date, recorded_at) AS latest_returned_date
FROM loans GROUP BY loan_id HAVING count(DISTINCT recorded_at) >= 2
"""

CODE_LIST_LOOKUP_GAPS_SQL = """
WITH uses AS (
    SELECT 'profession' AS list_name, profession_id AS code FROM professionals
    UNION ALL SELECT 'district', district_id FROM professionals
    UNION ALL SELECT 'insurer', insurer_id FROM professionals
    UNION ALL SELECT 'contract', contract_id FROM professionals
    UNION ALL SELECT 'sector', sector_id FROM companies
    UNION ALL SELECT 'programme', programme_id FROM students
)
SELECT u.list_name, CAST(u.code AS INTEGER) AS code, count(*) AS n_rows
FROM uses u
WHERE u.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_lists c WHERE c.list_name = u.list_name AND c.code = u.code)
GROUP BY 1, 2
"""

TENANT_CONTACT_QUALITY_SQL = f"""
WITH c AS (
    SELECT count(*) AS n_all,
           count(*) FILTER (WHERE mobile IS NULL) AS mobile_missing,
           count(*) FILTER (WHERE mobile < 100000000) AS mobile_short,
           count(*) FILTER (WHERE mobile >= 1000000000) AS mobile_long,
           count(*) FILTER (WHERE paternal IS NULL OR trim(paternal) = '') AS paternal_missing,
           count(*) FILTER (WHERE maternal IS NULL OR trim(maternal) = '') AS maternal_missing,
           count(*) FILTER (WHERE address IS NULL OR trim(address) = '') AS address_missing,
           count(*) FILTER (WHERE length(trim(address)) > {LONG_ADDRESS}) AS address_too_long,
           count(*) FILTER (WHERE income IS NULL) AS income_missing
    FROM tenants
)
SELECT problem, n_tenants,
       CASE WHEN n_all = 0 THEN NULL
            ELSE CAST((n_tenants * 20000 + n_all) // (2 * n_all) AS DECIMAL(38,0)) * 0.01
       END AS pct_of_tenants
FROM c UNPIVOT (n_tenants FOR problem IN (mobile_missing, mobile_short, mobile_long,
    paternal_missing, maternal_missing, address_missing, address_too_long, income_missing))
"""
