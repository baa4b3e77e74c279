"""Reports that steer the library's collection: copies to buy and books read by the same students."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talonario.operators import daily_cover, latest_versions
from talonario.plans.library import copies_per_book
from talonario.sources import read_table

BOOKS_AT_ONCE = 1000  # books of one student that a task pairs with the others
PAIRS_AT_ONCE = 1 << 19  # pairs of books that a task counts
SUGGESTIONS = 5


def book_purchase_plan(loans: DataFrame, books: DataFrame, book_copies: DataFrame) -> DataFrame:
    """Copies to buy of each book so that its busiest day could have been served, and their cost.

    Each loan counts at its latest version, from its start to its return, both days included, or without
    end. Loans returned before they start are left out. The cost is null when the price is unknown.
    """
    current = latest_versions(loans.select("loan_id", "book_id", "start_date", "returned_date",
                                           "recorded_at"), ["loan_id"], "recorded_at")
    taken = current.where("returned_date is null or returned_date >= start_date")
    peaks = daily_cover(taken, ["book_id"], "start_date", "returned_date").groupBy("book_id").agg(
        F.max(F.struct("n", (-F.unix_date("day")).alias("minus_day"))).alias("peak"))
    rows = peaks.join(copies_per_book(book_copies), "book_id", "left") \
        .join(books.select("book_id", "price"), "book_id", "left")
    copies = F.coalesce(F.col("total_copies"), F.lit(0)).cast("long")
    to_buy = F.greatest(F.col("peak.n") - copies, F.lit(0))
    return rows.select("book_id", F.col("peak.n").alias("peak_loans"),
                       F.date_from_unix_date(-F.col("peak.minus_day")).alias("peak_day"),
                       copies.alias("total_copies"), to_buy.alias("copies_to_buy"),
                       (to_buy * F.col("price")).alias("cost"))


def books_borrowed_together(loans: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` other books that share most borrowers with each book, ties to the smaller id.

    The pairs of books are counted first, and dealt to so many tasks that each gets about
    ``PAIRS_AT_ONCE`` of them. Each pair of a student's books is then made once, in a task that adds up
    its counts before passing them on. The books of a very active student are dealt into shares, each of
    which is paired with the books after it, so no task has to pair them all.
    """
    readers = loans.where("student_id is not null").groupBy("student_id").agg(
        F.array_sort(F.collect_set("book_id")).alias("books"))
    n = readers.agg(F.sum(F.expr("size(books) * (size(books) - 1D) / 2"))).first()[0]
    tasks = math.ceil((n or 1) / PAIRS_AT_ONCE)
    dealt = readers.where("size(books) > 1").withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("books"), F.lit(BOOKS_AT_ONCE)))) \
        .withColumn("task", F.pmod(F.xxhash64("student_id", "start"), F.lit(tasks)).cast("int")) \
        .repartitionById(tasks, "task")
    one = dealt.select("task", "books", "start",
                       F.posexplode(F.slice("books", F.col("start"), BOOKS_AT_ONCE)).alias("at", "a"))
    pairs = one.select("task", "a", F.explode(F.slice("books", F.col("start") + F.col("at") + 1,
                                                      F.size("books"))).alias("b")) \
        .groupBy("task", "a", "b").agg(F.count("*").alias("n"))
    both = pairs.select(F.explode(F.expr("array(struct(a as book_id, b as other_book_id), "
                                         "struct(b as book_id, a as other_book_id))")).alias("p"), "n") \
        .select("p.*", "n").repartition(tasks, "book_id") \
        .groupBy("book_id", "other_book_id").agg(F.sum("n").alias("shared_borrowers"))
    order = Window.partitionBy("book_id").orderBy(F.desc("shared_borrowers"), "other_book_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("book_id", "rank", "other_book_id", "shared_borrowers")


# -- jobs over a folder of tables ----------------------------------------------------------------

def run_book_purchase_plan(spark: SparkSession, folder: str) -> DataFrame:
    return book_purchase_plan(read_table(spark, folder, "loans"), read_table(spark, folder, "books"),
                              read_table(spark, folder, "book_copies"))


def run_books_borrowed_together(spark: SparkSession, folder: str, k: int = SUGGESTIONS) -> DataFrame:
    return books_borrowed_together(read_table(spark, folder, "loans"), k)


# -- the same reports in SQL, for checking against an independent engine ------------------------

BOOK_PURCHASE_PLAN_SQL = """
WITH l AS (
    SELECT book_id, start_date, coalesce(returned_date, (SELECT max(start_date) FROM loans)) AS last
    FROM (SELECT * FROM loans QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY recorded_at DESC) = 1)
    WHERE returned_date IS NULL OR returned_date >= start_date
), d AS (
    SELECT book_id, CAST(unnest(generate_series(start_date, last, INTERVAL 1 DAY)) AS DATE) AS day FROM l
), p AS (
    SELECT book_id, day, count(*) AS n FROM d GROUP BY book_id, day
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, day) = 1
), c AS (SELECT book_id, count(*) AS n FROM book_copies GROUP BY book_id)
SELECT p.book_id, p.n AS peak_loans, p.day AS peak_day, coalesce(c.n, 0) AS total_copies,
       greatest(p.n - coalesce(c.n, 0), 0) AS copies_to_buy,
       greatest(p.n - coalesce(c.n, 0), 0) * b.price AS cost
FROM p LEFT JOIN c ON c.book_id = p.book_id LEFT JOIN books b ON b.book_id = p.book_id
"""

BOOKS_BORROWED_TOGETHER_SQL = f"""
WITH l AS (SELECT DISTINCT student_id, book_id FROM loans),
p AS (SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared_borrowers
      FROM l a JOIN l b ON a.student_id = b.student_id AND a.book_id <> b.book_id GROUP BY ALL)
SELECT book_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_book_id, shared_borrowers
FROM p WINDOW w AS (PARTITION BY book_id ORDER BY shared_borrowers DESC, other_book_id)
QUALIFY row_number() OVER w <= {SUGGESTIONS}
"""
