"""Physical plans: date ranges reach the scan, no Python runs per row, ids need no single task."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from talonario.operators import latest_versions, with_sequence_ids
from talonario.plans import consulting, library, payroll, rental, tiers
from talonario.sources import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_is_pushed_to_the_scan(spark, sf001):
    report = consulting.month_fees_vs_salary(read_table(spark, sf001, "professionals"),
                                             read_table(spark, sf001, "engagements"),
                                             consulting.defaults.AS_OF, 3)
    plan = plan_of(report)
    assert "PushedFilters: [IsNotNull(end_date), GreaterThanOrEqual(end_date,2023-03-01), " \
           "LessThan(end_date,2023-04-01)" in plan
    assert "ReadSchema: struct<professional_id:bigint,fee:bigint,end_date:date>" in plan


def test_no_python_in_any_report(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in
         ("tenants", "staff", "professionals", "engagements", "companies", "code_lists",
          "salary_bands", "books", "book_copies", "loans", "students")}
    reports = [
        rental.tenant_income_bands(t["tenants"], 0, 10 ** 9),
        rental.staff_salary_summary(t["staff"], 0),
        payroll.payroll_statement(t["professionals"], t["code_lists"], t["salary_bands"]),
        tiers.company_tiers(t["companies"], t["engagements"], consulting.defaults.AS_OF),
        library.late_return_fines(t["loans"], t["students"], t["code_lists"], t["books"],
                                  consulting.defaults.AS_OF, consulting.defaults.DAILY_FINE_RATE),
    ]
    for df in reports:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_sequence_ids_match_a_global_numbering(spark):
    # Keys made up for the test: sparse, unordered, spread over many partitions.
    keys = spark.range(0, 5000).select(((F.col("id") * 7919) % 100003).alias("k")).distinct()
    reference = keys.withColumn("m", F.row_number().over(Window.orderBy("k")))
    for parts in (None, 1, 7, 64):
        ours = with_sequence_ids(keys, "k", "n", start=1, parts=parts)
        joined = ours.join(reference, "k")
        assert joined.where(F.col("n") != F.col("m")).count() == 0
        assert joined.count() == keys.count()
        assert ours.select("n").distinct().count() == keys.count()


def test_sequence_ids_continue_from_a_start(spark):
    # Keys made up for the test: one dense run and one far outlier.
    keys = spark.range(0, 300).unionByName(spark.range(10 ** 12, 10 ** 12 + 1)) \
        .withColumnRenamed("id", "k")
    ours = with_sequence_ids(keys, "k", "n", start=41, parts=5)
    got = sorted((r["k"], r["n"]) for r in ours.collect())
    assert got == [(k, 41 + i) for i, k in enumerate(sorted(r["k"] for r in keys.collect()))]


def test_sequence_ids_range_partition_the_rows(spark):
    keys = spark.range(0, 1000).withColumnRenamed("id", "k")
    ours = with_sequence_ids(keys, "k", "n", parts=4)
    counts = ours.groupBy(F.spark_partition_id().alias("p")).count().collect()
    # The rows stay spread over the range partitions; none is gathered into one task.
    assert len(counts) == 4


def test_latest_versions_match_a_brute_force_choice(spark):
    # Versions made up for the test: one hot key with many copies, null stamps and ties.
    rows = [(1, i % 5, None if i % 7 == 0 else i % 11) for i in range(3000)]
    rows += [(2, 9, None), (2, 8, None), (3, 4, 6), (3, 4, 6), (4, None, 1), (4, 2, 1)]
    df = spark.createDataFrame(rows, "k long, v long, t long")
    got = sorted(tuple(r) for r in latest_versions(df, ["k"], "t").collect())

    def rank(r):
        # Stamped rows first, then the latest stamp, then the greatest values.
        return (r[2] is not None, r[2] if r[2] is not None else 0,
                r[1] is not None, r[1] if r[1] is not None else 0)
    expected = sorted(max((r for r in rows if r[0] == k), key=rank) for k in {r[0] for r in rows})
    assert got == expected
    plan = plan_of(latest_versions(df, ["k"], "t"))
    assert "Window" not in plan and "partial_max" in plan


def test_sequence_ids_of_no_rows_and_one_row(spark):
    none = spark.range(0).withColumnRenamed("id", "k")
    assert with_sequence_ids(none, "k", "n", start=5).count() == 0
    one = spark.createDataFrame([(42,)], "k long")
    assert [tuple(r) for r in with_sequence_ids(one, "k", "n", start=5).collect()] == [(42, 5)]
