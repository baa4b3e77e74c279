"""Reports on when engagements run: utilisation, competing engagements and fees earned per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.operators import daily_cover
from talonario.sources import read_table


def _new_year(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def professional_utilisation(engagements: DataFrame) -> DataFrame:
    """Days worked, engagements in parallel and longest idle stretch per professional and year.

    An engagement covers every day from start to end and is split at New Year. Open engagements, those
    that end before they start and those without a professional are left out; repeated rows count once.
    """
    rows = engagements.where("professional_id is not null and end_date >= start_date") \
        .select("engagement_id", "professional_id", "start_date", "end_date").distinct()
    by_year = rows.select("professional_id", "start_date", "end_date", F.explode(F.sequence(
        F.year("start_date"), F.year("end_date"))).alias("year")).select(
        "professional_id", "year", F.greatest("start_date", _new_year(F.col("year"))).alias("start"),
        F.least("end_date", F.date_sub(_new_year(F.col("year") + 1), 1)).alias("end"))
    runs = daily_cover(by_year, ["professional_id", "year"], "start", "end") \
        .withColumn("days", F.datediff(F.coalesce("until", _new_year(F.col("year") + 1)), "day"))
    idle_before = F.datediff(F.min("day"), _new_year(F.col("year")))
    return runs.groupBy("professional_id", "year").agg(
        F.sum(F.col("n") * F.col("days")).alias("engagement_days"),
        F.sum(F.when(F.col("n") > 0, F.col("days"))).cast("int").alias("busy_days"),
        F.max("n").cast("int").alias("max_parallel"),
        F.greatest(idle_before, F.max(F.when(F.col("n") == 0, F.col("days")).otherwise(0)))
        .alias("longest_gap"))


def competing_engagements(engagements: DataFrame, companies: DataFrame) -> DataFrame:
    """Pairs of same-sector companies that one professional worked for at the same time.

    Columns: ``professional_id, company_a < company_b, sector_id``, the number of pairs of engagements
    that share a day, and the first and last day that any pair shares (null while both go on).

    Pairs are counted, not listed: the starts and ends at each company become one dated list of at most
    two entries per calendar day. The lists of two companies are merged, and every start adds the
    engagements that run at the other company on that day.
    """
    rows = engagements.where("professional_id is not null and (end_date is null or "
                             "end_date >= start_date)") \
        .select("engagement_id", "professional_id", "company_id", "start_date", "end_date").distinct()
    # An engagement stops on the day after its end; stops come before the starts of the same day.
    events = rows.select("professional_id", "company_id", F.explode(F.array(
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("kind")),
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("kind")))).alias("e")) \
        .where("e.day is not null").groupBy("professional_id", "company_id", "e").agg(
        F.count("*").alias("n"))
    lists = events.groupBy("professional_id", "company_id").agg(
        F.collect_list(F.struct("e.day", "e.kind", "n")).alias("events"),
        F.min("e.day").alias("since"),
        F.when(F.sum(F.col("e.kind") * F.col("n")) == 0, F.max("e.day")).alias("until"))
    placed = lists.join(companies.where("sector_id is not null").select("company_id", "sector_id"),
                        "company_id")
    a = placed.select("professional_id", "sector_id", *[F.col(c).alias(f"{c}_a") for c in lists.columns[1:]])
    b = placed.select("professional_id", "sector_id", *[F.col(c).alias(f"{c}_b") for c in lists.columns[1:]])
    pairs = a.join(b, ["professional_id", "sector_id"]).where(
        "company_id_a < company_id_b and (until_b is null or since_a < until_b) "
        "and (until_a is null or since_b < until_a)")
    merged = F.expr("""aggregate(
        array_sort(concat(transform(events_a, e -> struct(e.day, e.kind, e.n as a, 0L as b)),
                          transform(events_b, e -> struct(e.day, e.kind, 0L as a, e.n as b)))),
        struct(0L as a, 0L as b, 0L as n_pairs, cast(null as date) as first, cast(null as date) as last),
        (s, e) -> struct(
            s.a + e.kind * e.a as a, s.b + e.kind * e.b as b,
            s.n_pairs + if(e.kind = 1, e.a * s.b + e.b * s.a, 0L) as n_pairs,
            coalesce(s.first, if(e.kind = 1 and e.a * s.b + e.b * s.a > 0, e.day, null)) as first,
            if(e.kind = -1 and s.a > 0 and s.b > 0, date_sub(e.day, 1), s.last) as last))""")
    return pairs.select("professional_id", F.col("company_id_a").alias("company_a"),
                        F.col("company_id_b").alias("company_b"), "sector_id", merged.alias("m")) \
        .where("m.n_pairs > 0").select(
        "professional_id", "company_a", "company_b", "sector_id", "m.n_pairs",
        F.col("m.first").alias("first_shared_day"),
        F.expr("if(m.a > 0 and m.b > 0, null, m.last)").alias("last_shared_day"))


def earned_fees_by_month(engagements: DataFrame) -> DataFrame:
    """Fees per company in the months in which the work was done, evenly over an engagement's days.

    What is earned by the end of a month is rounded, and a month earns the growth of that amount, so the
    months of an engagement always add up to its fee. Left out are unknown fees, open engagements and
    those that end before they start; repeated rows count once.
    """
    rows = engagements.where("fee is not null and end_date >= start_date") \
        .select("engagement_id", "company_id", "fee", "start_date", "end_date").distinct()
    months = rows.withColumn("month", F.explode(F.expr(
        "sequence(trunc(start_date, 'month'), trunc(end_date, 'month'), interval 1 month)")))
    days = "cast(datediff(end_date, start_date) + 1 as decimal(10, 0))"

    def earned(last_day: str) -> str:
        passed = f"greatest(datediff(least({last_day}, end_date), start_date) + 1, 0)"
        return f"cast(round(cast(fee as decimal(20, 0)) * {passed} / {days}, 0) as bigint)"

    return months.groupBy("company_id", "month").agg(
        F.count("*").alias("n_engagements"),
        F.sum(F.expr(f"{earned('last_day(month)')} - {earned('date_sub(month, 1)')}"))
        .alias("earned_fees"))


# -- jobs over a folder of tables ----------------------------------------------------------------

def run_professional_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return professional_utilisation(read_table(spark, folder, "engagements"))


def run_competing_engagements(spark: SparkSession, folder: str) -> DataFrame:
    return competing_engagements(read_table(spark, folder, "engagements"),
                                 read_table(spark, folder, "companies"))


def run_earned_fees_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return earned_fees_by_month(read_table(spark, folder, "engagements"))


# -- the same reports in SQL, for checking against an independent engine ------------------------

PROFESSIONAL_UTILISATION_SQL = """
WITH worked AS (
    SELECT professional_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT engagement_id, professional_id, start_date, end_date FROM engagements
          WHERE professional_id IS NOT NULL AND end_date >= start_date)
), days AS (
    SELECT professional_id, year(day) AS year, day, count(*) AS n FROM worked GROUP BY ALL
), gaps AS (
    SELECT *, day - coalesce(lag(day) OVER w, make_date(year, 1, 1) - 1) - 1 AS before,
           make_date(year, 12, 31) - day AS after
    FROM days WINDOW w AS (PARTITION BY professional_id, year ORDER BY day)
)
SELECT professional_id, CAST(year AS INTEGER) AS year, CAST(sum(n) AS BIGINT) AS engagement_days,
       CAST(count(*) AS INTEGER) AS busy_days, CAST(max(n) AS INTEGER) AS max_parallel,
       CAST(greatest(max(before), min(after)) AS INTEGER) AS longest_gap
FROM gaps GROUP BY 1, 2
"""

COMPETING_ENGAGEMENTS_SQL = """
WITH e AS (
    SELECT DISTINCT engagement_id, professional_id, company_id, sector_id, e.start_date,
           coalesce(end_date, DATE '9999-12-31') AS end_date
    FROM engagements e JOIN companies c USING (company_id)
    WHERE professional_id IS NOT NULL AND sector_id IS NOT NULL
      AND (end_date IS NULL OR end_date >= e.start_date)
)
SELECT a.professional_id, a.company_id AS company_a, b.company_id AS company_b, a.sector_id,
       count(*) AS n_pairs, min(greatest(a.start_date, b.start_date)) AS first_shared_day,
       nullif(max(least(a.end_date, b.end_date)), DATE '9999-12-31') AS last_shared_day
FROM e a JOIN e b ON a.professional_id = b.professional_id AND a.sector_id = b.sector_id
 AND a.company_id < b.company_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY ALL
"""

EARNED_FEES_BY_MONTH_SQL = """
WITH e AS (
    SELECT DISTINCT engagement_id, company_id, fee, start_date, end_date FROM engagements
    WHERE fee IS NOT NULL AND end_date >= start_date
), m AS (
    SELECT *, CAST(unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))
                   AS DATE) AS month, end_date - start_date + 1 AS days FROM e
), p AS (
    SELECT *, greatest(least(last_day(month), end_date) - start_date + 1, 0) AS now,
           greatest(month - start_date, 0) AS before FROM m
), r AS (
    SELECT *, sign(fee) * ((2 * abs(fee) * now + days) // (2 * days))
              - sign(fee) * ((2 * abs(fee) * before + days) // (2 * days)) AS earned FROM p
)
SELECT company_id, month, count(*) AS n_engagements, CAST(sum(earned) AS BIGINT) AS earned_fees
FROM r GROUP BY company_id, month
"""
