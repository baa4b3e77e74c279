"""Library reports: stock control per book, late-return fines and loan versions.

Loans are recorded in versions: a correction of the return date is a new row with a later
``recorded_at``. Reports about loans as they stand take each loan's latest version; reports
about what was recorded in a period count every row, as the stock table does.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talonario.functions import (date_text, join_parts, percent_text, peso_text, round_ratio,
                                 scaled_text, year_of, year_range)
from talonario.operators import code_names, latest_versions, with_sequence_ids
from talonario.plans import defaults
from talonario.session import run_folder
from talonario.sinks import VersionedTable
from talonario.sinks.tables import create_table_as, publish_view
from talonario.sources import read_table, schema_of
from talonario.sources.tables import table_path

STOCK_COLUMNS = ["control_id", "book_id", "title", "total_copies", "on_loan", "available",
                 "loan_pct", "critical_stock"]
STOCK_DDL = """control_id bigint, period_year int, book_id bigint, title string, total_copies bigint,
    on_loan bigint, available bigint, loan_pct string, critical_stock string"""


def copies_per_book(book_copies: DataFrame) -> DataFrame:
    """Number of copies held per book."""
    return book_copies.groupBy("book_id").agg(F.count(F.lit(1)).alias("total_copies"))


def critical_stock(available: Column) -> Column:
    """``S`` when more than two copies are available, else ``N``."""
    return F.when(available > 2, F.lit("S")).otherwise(F.lit("N"))


def loan_percentage(on_loan: Column, total_copies: Column) -> Column:
    """``100 x loans / copies`` rounded to two places as text with ``%``; just ``%`` with no copies."""
    pct = round_ratio(on_loan * 100, total_copies, scale=2)
    return F.when(total_copies == 0, F.lit("%")).otherwise(F.concat(scaled_text(pct), F.lit("%")))


def book_stock(books: DataFrame, book_copies: DataFrame, loans: DataFrame, year: int,
               employees: Sequence[int]) -> DataFrame:
    """Stock rows of the books some listed employee lent in ``year`` (by loan start), unnumbered.

    ``on_loan`` counts every loan row of the book starting that year, by any employee.
    """
    per_book = loans.where(year_range(F.col("start_date"), year)) \
        .groupBy("book_id").agg(
            F.count(F.lit(1)).alias("on_loan"),
            F.count_if(F.col("employee_id").isin(*employees)).alias("_by_listed")) \
        .where(F.col("_by_listed") > 0)
    rows = per_book.join(books.select("book_id", "title"), "book_id") \
        .join(copies_per_book(book_copies), "book_id", "left") \
        .withColumn("total_copies", F.coalesce(F.col("total_copies"), F.lit(0)).cast("long"))
    available = F.col("total_copies") - F.col("on_loan")
    return rows.select(
        "book_id", "title", "total_copies", "on_loan", available.alias("available"),
        loan_percentage(F.col("on_loan"), F.col("total_copies")).alias("loan_pct"),
        critical_stock(available).alias("critical_stock"))


def book_stock_control(books: DataFrame, book_copies: DataFrame, loans: DataFrame,
                       as_of: date | None, employees: Sequence[int], start: int = 1) -> DataFrame:
    """The stock table of two years before ``as_of``, numbered from ``start`` in book order."""
    rows = book_stock(books, book_copies, loans, year_of(as_of) - 2, employees)
    return with_sequence_ids(rows, "book_id", "control_id", start=start).select(*STOCK_COLUMNS)


def late_fine_rows(loans: DataFrame, students: DataFrame, code_lists: DataFrame, books: DataFrame,
                   as_of: date | None, daily_rate: Decimal) -> DataFrame:
    """Late-returned loans due two years before ``as_of``, with exact fines and rebates.

    Columns hold typed values (``f`` is the exact fine); the view formats them.
    """
    late = loans.where(year_range(F.col("due_date"), year_of(as_of) - 2)
                       & (F.col("returned_date") > F.col("due_date")))
    # Distinct rebate agreements: an agreement loaded twice is one agreement.
    rebates = F.broadcast(code_lists.where(F.col("list_name") == "fine_rebate")
                          .select(F.col("code").alias("programme_id"), F.col("pct")).distinct())
    rows = late.join(students.select("student_id", "given", "paternal", "programme_id"),
                     "student_id") \
        .join(code_names(code_lists, "programme", "programme", "programme_id"), "programme_id") \
        .join(books.select("book_id", "title", "price"), "book_id") \
        .join(rebates, "programme_id", "left")
    days = F.datediff("returned_date", "due_date")
    f = F.col("price").cast("decimal(18,0)") * F.lit(daily_rate) * days.cast("decimal(10,0)")
    pct = F.coalesce(F.col("pct"), F.lit(Decimal("0")).cast("decimal(5,2)"))
    return rows.select(
        "loan_id", "student_id", "book_id", "title", "price", "due_date", "returned_date",
        "programme",
        join_parts(F.col("given"), " ", F.col("paternal")).alias("student"),
        days.alias("days_late"), f.alias("_f"), pct.alias("_pct"))


def late_return_fines(loans: DataFrame, students: DataFrame, code_lists: DataFrame,
                      books: DataFrame, as_of: date | None, daily_rate: Decimal) -> DataFrame:
    """Fine per late loan due two years ago, less the programme's rebate; latest returns first."""
    rows = late_fine_rows(loans, students, code_lists, books, as_of, daily_rate)
    final = F.col("_f") - F.col("_f") * F.col("_pct") / F.lit(100)
    return rows.orderBy(F.col("returned_date").desc_nulls_last()).select(
        "loan_id", "student", "programme", "book_id", "price",
        date_text(F.col("due_date")).alias("due_date"),
        date_text(F.col("returned_date")).alias("returned_date"),
        "days_late",
        F.round(F.col("_f"), 0).cast("long").alias("fine"),
        percent_text(F.col("_pct")).alias("rebate_pct"),
        F.round(final, 0).cast("long").alias("final_fine"))


def late_fine_notices(loans: DataFrame, students: DataFrame, code_lists: DataFrame,
                      books: DataFrame, as_of: date | None, daily_rate: Decimal) -> DataFrame:
    """One notice per student that lists the fines of their late loans, with the total due.

    The loans are those of :func:`late_return_fines`, each billed once: at its latest version and
    at its programme's largest rebate. Lines run from the latest return to the earliest, then by
    loan, and hold loan, title, due and return date, days late, fine, rebate and final fine. The
    total adds up the final fines as printed; an unknown fine prints as empty text and adds nothing.
    """
    current = latest_versions(
        loans.select("loan_id", "book_id", "student_id", "due_date", "returned_date",
                     "recorded_at"), ["loan_id"], "recorded_at")
    codes = code_lists.groupBy("list_name", "code").agg(F.max("name").alias("name"),
                                                        F.max("pct").alias("pct"))
    final = F.round(F.col("_f") - F.col("_f") * F.col("_pct") / F.lit(100), 0).cast("long")
    line = F.concat_ws(
        ";", "loan_id", F.coalesce("title", F.lit("")), date_text(F.col("due_date")),
        date_text(F.col("returned_date")), "days_late", peso_text(F.col("_f")),
        percent_text(F.col("_pct")), peso_text(final))
    lines = F.array_sort(F.collect_list(F.struct(
        (-F.unix_date("returned_date")).alias("latest_first"), "loan_id", line.alias("line"))))
    return late_fine_rows(current, students, codes, books, as_of, daily_rate) \
        .groupBy("student_id", "student", "programme").agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.array_join(lines["line"], "\n").alias("notice"),
            peso_text(F.coalesce(F.sum(final), F.lit(0))).alias("total_due"))


def late_fines_by_programme(fines: DataFrame) -> DataFrame:
    """Rows and fine totals per programme, from the rows of :func:`late_return_fines`."""
    return fines.groupBy("programme").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("fine").alias("total_fine"),
        F.sum("final_fine").alias("total_final_fine"))


def late_fines_by_student(loans: DataFrame, books: DataFrame, daily_rate: Decimal) -> DataFrame:
    """Late loans, fines and worst delay per student, each loan at its latest version."""
    needed = loans.select("loan_id", "student_id", "book_id", "due_date", "returned_date",
                          "recorded_at")
    rows = latest_versions(needed, ["loan_id"], "recorded_at") \
        .where(F.col("returned_date") > F.col("due_date")) \
        .join(books.select("book_id", "price"), "book_id", "left")
    days = F.datediff("returned_date", "due_date")
    fine = F.round(F.col("price").cast("decimal(18,0)") * F.lit(daily_rate)
                   * days.cast("decimal(10,0)"), 0).cast("long")
    return rows.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_late_loans"),
        F.sum(fine).alias("total_fine"),
        F.max(days).alias("max_days_late"))


def open_overdue_loans(loans: DataFrame, as_of: date) -> DataFrame:
    """Loans not returned and past due on ``as_of``, as recorded by the end of that day."""
    # Midnight after ``as_of`` as a wall-clock stamp, like ``recorded_at``: no time zone applies.
    day_after = F.lit(as_of + timedelta(days=1)).cast("timestamp_ntz")
    recorded = loans.where(F.col("recorded_at") < day_after)
    current = latest_versions(recorded, ["loan_id"], "recorded_at")
    day = F.lit(as_of)
    return current.where(F.col("returned_date").isNull() & (F.col("start_date") <= day)
                         & (F.col("due_date") < day)) \
        .select("loan_id", "book_id", "student_id", "employee_id", "due_date",
                F.datediff(day, F.col("due_date")).alias("days_overdue"))


def employee_loan_activity(loans: DataFrame) -> DataFrame:
    """Loans, distinct students, late returns and open loans per employee and start year."""
    needed = loans.select("loan_id", "student_id", "employee_id", "start_date", "due_date",
                          "returned_date", "recorded_at")
    current = latest_versions(needed, ["loan_id"], "recorded_at")
    return current.groupBy("employee_id", F.year("start_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_distinct("student_id").alias("n_students"),
        F.count_if(F.col("returned_date") > F.col("due_date")).alias("n_late"),
        F.count_if(F.col("returned_date").isNull()).alias("n_open"))


def book_utilisation_by_year(loans: DataFrame, book_copies: DataFrame) -> DataFrame:
    """Distinct loans per book and start year against the copies held."""
    per = loans.groupBy("book_id", F.year("start_date").alias("year")) \
        .agg(F.count_distinct("loan_id").alias("n_loans"))
    rows = per.join(copies_per_book(book_copies), "book_id", "left") \
        .withColumn("total_copies", F.coalesce(F.col("total_copies"), F.lit(0)).cast("long"))
    return rows.select("book_id", "year", "n_loans", "total_copies",
                       (F.col("n_loans").cast("double")
                        / F.nullif(F.col("total_copies"), F.lit(0)).cast("double"))
                       .alias("loans_per_copy"))


def book_stock_by_year(books: DataFrame, book_copies: DataFrame, loans: DataFrame) -> DataFrame:
    """Copies, loan rows, availability and stock flag of every lent book in every start year."""
    per = loans.groupBy(F.year("start_date").alias("year"), "book_id") \
        .agg(F.count(F.lit(1)).alias("on_loan"))
    rows = per.join(copies_per_book(book_copies), "book_id", "left") \
        .join(books.select("book_id", "title"), "book_id", "left") \
        .withColumn("total_copies", F.coalesce(F.col("total_copies"), F.lit(0)).cast("long"))
    available = F.col("total_copies") - F.col("on_loan")
    return rows.select("year", "book_id", "title", "total_copies", "on_loan",
                       available.alias("available"), critical_stock(available).alias("critical_stock"))


def programme_late_return_rate(loans: DataFrame, students: DataFrame,
                               code_lists: DataFrame) -> DataFrame:
    """Returned loans, late returns and their share per degree programme and year of due date.

    Each loan counts at its latest version; loans not returned yet are left out. Loans are
    counted per student and year before meeting the students, so the join sees one row per
    student and year; a programme code missing from its code list keeps a null name.
    """
    needed = loans.select("loan_id", "student_id", "due_date", "returned_date", "recorded_at")
    returned = latest_versions(needed, ["loan_id"], "recorded_at") \
        .where(F.col("returned_date").isNotNull() & F.col("due_date").isNotNull())
    per_student = returned.groupBy("student_id", F.year("due_date").alias("year")).agg(
        F.count(F.lit(1)).alias("_returned"),
        F.count_if(F.col("returned_date") > F.col("due_date")).alias("_late"))
    rows = per_student.join(students.select("student_id", "programme_id"), "student_id") \
        .join(code_names(code_lists, "programme", "programme", "programme_id"), "programme_id",
              "left")
    per = rows.groupBy("programme_id", "programme", "year").agg(
        F.sum("_returned").alias("n_returned"), F.sum("_late").alias("n_late"))
    return per.select("programme_id", "programme", "year", "n_returned", "n_late",
                      round_ratio(F.col("n_late") * 100, F.col("n_returned"), scale=2)
                      .alias("late_pct"))


def copy_acquisitions_by_year(book_copies: DataFrame) -> DataFrame:
    """Copies acquired per year, the distinct books they belong to, and the books whose first
    dated copy arrived that year.

    Copies with no acquisition date are left out. Every copy row counts, as in the stock
    figures. Both figures are aggregates with partial combining before their shuffles, and
    their small per-year results are joined on the year.
    """
    dated = book_copies.where(F.col("acquired_date").isNotNull()) \
        .select("book_id", F.year("acquired_date").alias("year"))
    per_year = dated.groupBy("year").agg(F.count(F.lit(1)).alias("n_copies"),
                                         F.count_distinct("book_id").alias("n_books"))
    first = dated.where(F.col("book_id").isNotNull()).groupBy("book_id") \
        .agg(F.min("year").alias("year")) \
        .groupBy("year").agg(F.count(F.lit(1)).alias("n_first_copies"))
    return per_year.join(first, "year", "left").select(
        "year", "n_copies", "n_books",
        F.coalesce(F.col("n_first_copies"), F.lit(0)).alias("n_first_copies"))


def merge_loan_versions(current: VersionedTable, batch: DataFrame) -> int:
    """Upsert a batch of loan versions into the current-state table, keyed by ``loan_id``.

    A stored version is replaced only by a later one, so merging the same rows again, or the
    same rows in batches in any order, gives the same table. The merged state is written to a
    new folder and published by one commit.
    """
    merged = latest_versions(current.read().unionByName(batch.select(*current.schema.fieldNames())),
                             ["loan_id"], "recorded_at")
    return current.overwrite(merged)


# -- jobs over a folder of tables ----------------------------------------------------------------

def run_book_stock_control(spark: SparkSession, folder: str, as_of: date = defaults.AS_OF,
                           employees: Sequence[int] = defaults.LENDING_EMPLOYEES,
                           root: str | None = None) -> DataFrame:
    """Create the numbered stock table under ``root`` or in a new place, and return it as stored.

    The run fails if ``root`` has the table already.
    """
    rows = book_stock_control(read_table(spark, folder, "books"),
                              read_table(spark, folder, "book_copies"),
                              read_table(spark, folder, "loans"), as_of, employees)
    path = f"{(root or run_folder(spark, 'book_stock_control')).rstrip('/')}/stock"
    return create_table_as(rows, path).orderBy("control_id")


STOCK_RUNS = (date(2022, 6, 15), date(2023, 6, 15), date(2024, 6, 15))


def run_book_stock_control_continue(spark: SparkSession, folder: str,
                                    runs: Sequence[date] = STOCK_RUNS,
                                    employees: Sequence[int] = defaults.LENDING_EMPLOYEES,
                                    root: str | None = None) -> DataFrame:
    """Add the stock rows of each of ``runs`` to the table under ``root``, or to a new one.

    Control ids go on from the largest stored one. Each run is one commit, and days that the table has
    already are left as they are, so a job that stopped half-way can be started again.
    """
    books = read_table(spark, folder, "books")
    copies = read_table(spark, folder, "book_copies")
    loans = read_table(spark, folder, "loans")
    root = root or f"{run_folder(spark, 'book_stock_control_continue')}/stock"
    table = VersionedTable(spark, root, StructType.fromDDL(STOCK_DDL))
    for as_of in runs:
        number, state = table.head()
        if as_of.isoformat() in state["parts"]:
            continue
        start = int(table.read().agg(F.max("control_id")).first()[0] or 0) + 1
        rows = book_stock_control(books, copies, loans, as_of, employees, start=start) \
            .withColumn("period_year", F.lit(as_of.year - 2))
        table.commit(number, {as_of.isoformat(): table.write_folder(rows)})
    return table.read().orderBy("control_id")


def late_return_fines_view_sql(folder: str, as_of: date | None, daily_rate: Decimal,
                               today: str = "current_date()", loans: str | None = None) -> str:
    """:func:`late_return_fines` as Spark SQL over the files of ``folder``.

    Without ``as_of`` the year is that of ``today``, evaluated whenever the view is read. ``loans`` is
    the location of the loans when they lie elsewhere.
    """
    year = str(as_of.year) if as_of else f"year({today})"
    table = {t: f"parquet.`{table_path(folder, t)}`"
             for t in ("loans", "students", "code_lists", "books")}
    if loans:
        table["loans"] = f"parquet.`{loans}`"
    return f"""
        WITH codes AS (SELECT DISTINCT list_name, code, name, pct FROM {table["code_lists"]}),
        late AS (
            SELECT loan_id, book_id, student_id, due_date, returned_date,
                   datediff(returned_date, due_date) AS days_late
            FROM {table["loans"]}
            WHERE due_date >= make_date({year} - 2, 1, 1) AND due_date < make_date({year} - 1, 1, 1)
              AND returned_date > due_date
        ), fines AS (
            SELECT late.*, concat(coalesce(s.given, ''), ' ', coalesce(s.paternal, '')) AS student,
                   p.name AS programme, b.price,
                   CAST(b.price AS DECIMAL(20, 0)) * CAST({daily_rate} AS DECIMAL(9, 6)) * days_late
                       AS fine,
                   coalesce(r.pct, CAST(0 AS DECIMAL(5, 2))) AS pct
            FROM late JOIN {table["students"]} s USING (student_id)
            JOIN codes p ON p.list_name = 'programme' AND p.code = s.programme_id
            JOIN {table["books"]} b ON b.book_id = late.book_id
            LEFT JOIN codes r ON r.list_name = 'fine_rebate' AND r.code = s.programme_id
        )
        SELECT loan_id, student, programme, book_id, price,
               date_format(due_date, 'dd/MM/yyyy') AS due_date,
               date_format(returned_date, 'dd/MM/yyyy') AS returned_date, days_late,
               CAST(round(fine, 0) AS BIGINT) AS fine,
               concat(regexp_replace(CAST(pct AS STRING), r'\\.?0*$', ''), '%') AS rebate_pct,
               CAST(round(fine - fine * pct / 100, 0) AS BIGINT) AS final_fine
        FROM fines ORDER BY fines.returned_date DESC NULLS LAST"""


def run_late_return_fines(spark: SparkSession, folder: str, as_of: date | None = defaults.AS_OF,
                          daily_rate: Decimal = defaults.DAILY_FINE_RATE,
                          view: str = "late_return_fines") -> DataFrame:
    """Publish the fines as a view, dropping an earlier one first, and return the view."""
    return publish_view(spark, late_return_fines_view_sql(folder, as_of, daily_rate), view)


def run_late_fine_notices(spark: SparkSession, folder: str, as_of: date | None = defaults.AS_OF,
                          daily_rate: Decimal = defaults.DAILY_FINE_RATE) -> DataFrame:
    return late_fine_notices(
        read_table(spark, folder, "loans"), read_table(spark, folder, "students"),
        read_table(spark, folder, "code_lists"), read_table(spark, folder, "books"), as_of,
        daily_rate)


def run_late_fines_by_programme(spark: SparkSession, folder: str,
                                as_of: date = defaults.AS_OF) -> DataFrame:
    return late_fines_by_programme(late_return_fines(
        read_table(spark, folder, "loans"), read_table(spark, folder, "students"),
        read_table(spark, folder, "code_lists"), read_table(spark, folder, "books"), as_of,
        defaults.DAILY_FINE_RATE))


def run_late_fines_by_student(spark: SparkSession, folder: str,
                              daily_rate: Decimal = defaults.DAILY_FINE_RATE) -> DataFrame:
    return late_fines_by_student(read_table(spark, folder, "loans"),
                                 read_table(spark, folder, "books"), daily_rate)


def run_open_overdue_loans(spark: SparkSession, folder: str,
                           as_of: date = defaults.AS_OF) -> DataFrame:
    return open_overdue_loans(read_table(spark, folder, "loans"), as_of)


def run_employee_loan_activity(spark: SparkSession, folder: str) -> DataFrame:
    return employee_loan_activity(read_table(spark, folder, "loans"))


def run_book_utilisation_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return book_utilisation_by_year(read_table(spark, folder, "loans"),
                                    read_table(spark, folder, "book_copies"))


def run_book_stock_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return book_stock_by_year(read_table(spark, folder, "books"),
                              read_table(spark, folder, "book_copies"),
                              read_table(spark, folder, "loans"))


def run_programme_late_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return programme_late_return_rate(read_table(spark, folder, "loans"),
                                      read_table(spark, folder, "students"),
                                      read_table(spark, folder, "code_lists"))


def run_copy_acquisitions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return copy_acquisitions_by_year(read_table(spark, folder, "book_copies"))


def run_loans_current_version(spark: SparkSession, folder: str,
                              root: str | None = None) -> DataFrame:
    """Merge all loan versions into the current-state table under ``root``, or into a new one."""
    root = root or f"{run_folder(spark, 'loans_current')}/loans"
    table = VersionedTable(spark, root, schema_of("loans"))
    merge_loan_versions(table, read_table(spark, folder, "loans"))
    return table.read()


# -- the same reports in SQL, for checking against an independent engine ------------------------

_Y2 = defaults.AS_OF.year - 2


def _stock_sql(year: int) -> str:
    return f"""
WITH per AS (
    SELECT book_id, count(*) AS on_loan FROM loans
    WHERE start_date >= DATE '{year}-01-01' AND start_date < DATE '{year + 1}-01-01'
    GROUP BY book_id
    HAVING count(*) FILTER (WHERE employee_id IN (150, 180, 190)) > 0
), c AS (SELECT book_id, count(*) AS n FROM book_copies GROUP BY book_id),
rows AS (
    SELECT p.book_id, b.title, coalesce(c.n, 0) AS total_copies, p.on_loan,
           coalesce(c.n, 0) - p.on_loan AS available
    FROM per p JOIN books b ON b.book_id = p.book_id LEFT JOIN c ON c.book_id = p.book_id
)
SELECT row_number() OVER (ORDER BY book_id) AS control_id, book_id, title, total_copies, on_loan,
       available,
       CASE WHEN total_copies = 0 THEN '%' ELSE
           regexp_replace(regexp_replace(regexp_replace(
               CAST(round(CAST(on_loan AS DECIMAL(20,0)) * 100 / total_copies, 2) AS DECIMAL(38,2))::VARCHAR,
               '(\\.[0-9]*?)0+$', '\\1'), '\\.$', ''), '^0\\.', '.') || '%' END AS loan_pct,
       CASE WHEN available > 2 THEN 'S' ELSE 'N' END AS critical_stock
FROM rows"""


BOOK_STOCK_CONTROL_SQL = _stock_sql(_Y2)

BOOK_STOCK_CONTROL_CONTINUE_SQL = """
WITH runs AS (""" + "\nUNION ALL\n".join(
    f"SELECT {d.year - 2} AS period_year, * FROM ({_stock_sql(d.year - 2)})" for d in STOCK_RUNS) + """)
SELECT CAST(row_number() OVER (ORDER BY period_year, control_id) AS BIGINT) AS control_id,
       CAST(period_year AS INTEGER) AS period_year, book_id, title, total_copies, on_loan, available,
       loan_pct, critical_stock
FROM runs
"""

def fine_rows_sql(year: int) -> str:
    return f"""
SELECT l.loan_id, coalesce(s.given, '') || ' ' || coalesce(s.paternal, '') AS student,
       pr.name AS programme, l.book_id, b.price, l.due_date, l.returned_date,
       CAST(l.returned_date - l.due_date AS INTEGER) AS days_late,
       b.price * 0.03 * (l.returned_date - l.due_date) AS f,
       coalesce(r.pct, 0) AS pct
FROM loans l
JOIN students s ON s.student_id = l.student_id
JOIN (SELECT DISTINCT * FROM code_lists) pr ON pr.list_name = 'programme' AND pr.code = s.programme_id
JOIN books b ON b.book_id = l.book_id
LEFT JOIN (SELECT DISTINCT * FROM code_lists) r ON r.list_name = 'fine_rebate' AND r.code = s.programme_id
WHERE l.due_date >= DATE '{year}-01-01' AND l.due_date < DATE '{year + 1}-01-01'
  AND l.returned_date > l.due_date
"""


_FINE_ROWS = fine_rows_sql(_Y2)

LATE_RETURN_FINES_SQL = f"""
SELECT loan_id, student, programme, book_id, price, strftime(due_date, '%d/%m/%Y') AS due_date,
       strftime(returned_date, '%d/%m/%Y') AS returned_date, days_late,
       CAST(round(f) AS BIGINT) AS fine,
       regexp_replace(regexp_replace(CAST(CAST(pct AS DECIMAL(38,2)) AS VARCHAR),
           '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') || '%' AS rebate_pct,
       CAST(round(f - f * pct / 100) AS BIGINT) AS final_fine
FROM ({_FINE_ROWS})
"""

LATE_FINES_BY_PROGRAMME_SQL = f"""
SELECT programme, count(*) AS n_rows, CAST(sum(fine) AS BIGINT) AS total_fine,
       CAST(sum(final_fine) AS BIGINT) AS total_final_fine
FROM (SELECT programme, round(f) AS fine, round(f - f * pct / 100) AS final_fine FROM ({_FINE_ROWS}))
GROUP BY programme
"""

_LATEST = """(SELECT * FROM loans QUALIFY row_number() OVER (PARTITION BY loan_id
    ORDER BY recorded_at DESC) = 1)"""

LATE_FINES_BY_STUDENT_SQL = f"""
SELECT l.student_id, count(*) AS n_late_loans,
       CAST(sum(round(b.price * 0.03 * (l.returned_date - l.due_date))) AS BIGINT) AS total_fine,
       CAST(max(l.returned_date - l.due_date) AS INTEGER) AS max_days_late
FROM {_LATEST} l LEFT JOIN books b ON b.book_id = l.book_id
WHERE l.returned_date > l.due_date
GROUP BY l.student_id
"""


def _peso_sql(value: str) -> str:
    return (f"coalesce(CASE WHEN {value} < 0 THEN '-$' ELSE '$' END || "
            f"replace(format('{{:,}}', CAST(abs({value}) AS BIGINT)), ',', '.'), '')")


LATE_FINE_NOTICES_SQL = f"""
WITH codes AS (
    SELECT list_name, code, max(name) AS name, max(pct) AS pct FROM code_lists GROUP BY ALL
), fines AS (
    SELECT l.*, b.title, coalesce(s.given, '') || ' ' || coalesce(s.paternal, '') AS student,
           p.name AS programme, coalesce(r.pct, 0) AS pct,
           b.price * 0.03 * (l.returned_date - l.due_date) AS f
    FROM {_LATEST} l
    JOIN students s ON s.student_id = l.student_id
    JOIN codes p ON p.list_name = 'programme' AND p.code = s.programme_id
    JOIN books b ON b.book_id = l.book_id
    LEFT JOIN codes r ON r.list_name = 'fine_rebate' AND r.code = s.programme_id
    WHERE year(l.due_date) = {_Y2} AND l.returned_date > l.due_date
), billed AS (
    SELECT *, round(f) AS fine, round(f - f * pct / 100) AS final_fine FROM fines
)
SELECT student_id, student, programme, count(*) AS n_loans,
       string_agg(concat_ws(';', loan_id, title, strftime(due_date, '%d/%m/%Y'),
           strftime(returned_date, '%d/%m/%Y'), returned_date - due_date, {_peso_sql("fine")},
           regexp_replace(regexp_replace(CAST(CAST(pct AS DECIMAL(38,2)) AS VARCHAR),
               '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') || '%', {_peso_sql("final_fine")}),
           chr(10) ORDER BY returned_date DESC, loan_id) AS notice,
       {_peso_sql("coalesce(sum(final_fine), 0)")} AS total_due
FROM billed GROUP BY student_id, student, programme
"""

OPEN_OVERDUE_LOANS_SQL = f"""
SELECT loan_id, book_id, student_id, employee_id, due_date,
       CAST(DATE '{defaults.AS_OF}' - due_date AS INTEGER) AS days_overdue
FROM (SELECT * FROM loans WHERE recorded_at < TIMESTAMP '{defaults.AS_OF + timedelta(days=1)} 00:00:00'
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC) = 1)
WHERE returned_date IS NULL AND start_date <= DATE '{defaults.AS_OF}'
  AND due_date < DATE '{defaults.AS_OF}'
"""

EMPLOYEE_LOAN_ACTIVITY_SQL = f"""
SELECT employee_id, CAST(year(start_date) AS INTEGER) AS year, count(*) AS n_loans,
       count(DISTINCT student_id) AS n_students,
       count(*) FILTER (WHERE returned_date > due_date) AS n_late,
       count(*) FILTER (WHERE returned_date IS NULL) AS n_open
FROM {_LATEST} GROUP BY 1, 2
"""

BOOK_UTILISATION_BY_YEAR_SQL = """
WITH c AS (SELECT book_id, count(*) AS n FROM book_copies GROUP BY book_id)
SELECT l.book_id, CAST(year(l.start_date) AS INTEGER) AS year, count(DISTINCT l.loan_id) AS n_loans,
       coalesce(max(c.n), 0) AS total_copies,
       CAST(count(DISTINCT l.loan_id) AS DOUBLE) / nullif(coalesce(max(c.n), 0), 0) AS loans_per_copy
FROM loans l LEFT JOIN c ON c.book_id = l.book_id
GROUP BY 1, 2
"""

PROGRAMME_LATE_RETURN_RATE_SQL = f"""
WITH r AS (SELECT * FROM {_LATEST} WHERE returned_date IS NOT NULL AND due_date IS NOT NULL),
per AS (
    SELECT s.programme_id, n.name AS programme, CAST(year(r.due_date) AS INTEGER) AS year,
           count(*) AS n_returned, count(*) FILTER (WHERE r.returned_date > r.due_date) AS n_late
    FROM r JOIN students s ON s.student_id = r.student_id
    LEFT JOIN (SELECT DISTINCT code, name FROM code_lists WHERE list_name = 'programme') n
           ON n.code = s.programme_id
    GROUP BY 1, 2, 3
)
SELECT *, CAST((n_late * 20000 + n_returned) // (2 * n_returned) AS DECIMAL(38,0)) * 0.01 AS late_pct
FROM per
"""

COPY_ACQUISITIONS_BY_YEAR_SQL = """
WITH d AS (SELECT book_id, CAST(year(acquired_date) AS INTEGER) AS year
           FROM book_copies WHERE acquired_date IS NOT NULL),
f AS (SELECT year, count(*) AS n FROM (
          SELECT book_id, min(year) AS year FROM d WHERE book_id IS NOT NULL GROUP BY book_id)
      GROUP BY year),
p AS (SELECT year, count(*) AS n_copies, count(DISTINCT book_id) AS n_books FROM d GROUP BY year)
SELECT p.year, p.n_copies, p.n_books, coalesce(f.n, 0) AS n_first_copies
FROM p LEFT JOIN f ON f.year = p.year
"""

BOOK_STOCK_BY_YEAR_SQL = """
WITH c AS (SELECT book_id, count(*) AS n FROM book_copies GROUP BY book_id),
per AS (SELECT CAST(year(start_date) AS INTEGER) AS year, book_id, count(*) AS on_loan
        FROM loans GROUP BY 1, 2)
SELECT p.year, p.book_id, b.title, coalesce(c.n, 0) AS total_copies, p.on_loan,
       coalesce(c.n, 0) - p.on_loan AS available,
       CASE WHEN coalesce(c.n, 0) - p.on_loan > 2 THEN 'S' ELSE 'N' END AS critical_stock
FROM per p LEFT JOIN c ON c.book_id = p.book_id LEFT JOIN books b ON b.book_id = p.book_id
"""

LOANS_CURRENT_VERSION_SQL = f"SELECT * FROM {_LATEST}"
