"""Sketch-based estimates stay inside their error bounds, checked against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from talonario.plans import approx
from talonario.sources import read_table


def within(e, d, rel):
    return abs(e - d) <= rel * d + 1


def test_distinct_borrowers(spark, sf001):
    loans = read_table(spark, sf001, "loans")
    est = approx.approx_distinct_borrowers_per_book(loans)
    exact = loans.groupBy("book_id").agg(F.count_distinct("student_id").alias("d"),
                                         F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "book_id").collect()
    assert len(rows) == exact.count() and all(r.n_rows == r.n for r in rows)
    assert all(within(r.est_borrowers, r.d, 0.15) for r in rows)
    assert sum(within(r.est_borrowers, r.d, 0.05) for r in rows) >= 0.95 * len(rows)


def test_distinct_professionals_per_company(spark, sf001):
    eng = read_table(spark, sf001, "engagements")
    est = approx.approx_distinct_professionals_per_company(eng)
    exact = eng.groupBy("company_id").agg(F.count_distinct("professional_id").alias("d"))
    rows = est.join(exact, "company_id").collect()
    assert len(rows) == exact.count()
    assert all(within(r.est_professionals, r.d, 0.15) for r in rows)
    assert sum(within(r.est_professionals, r.d, 0.05) for r in rows) >= 0.95 * len(rows)


def test_monthly_active(spark, sf001):
    eng = read_table(spark, sf001, "engagements").where("professional_id IS NOT NULL AND "
                                                        "end_date IS NOT NULL")
    est = approx.approx_monthly_active_professionals(eng)
    exact = eng.groupBy(F.year("end_date").alias("year"), F.month("end_date").alias("month")) \
        .agg(F.count_distinct("professional_id").alias("d"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, ["year", "month"]).collect()
    assert len(rows) == exact.count()
    assert all(within(r.est_professionals, r.d, 0.03) and r.n_rows == r.n for r in rows)


def test_fee_quantiles(spark, sf001):
    eng = read_table(spark, sf001, "engagements")
    comp = read_table(spark, sf001, "companies")
    est = {r.sector_id: r for r in approx.approx_fee_quantiles_by_sector(eng, comp).collect()}
    fees = eng.where("fee IS NOT NULL").join(comp, "company_id").select("sector_id", "fee")
    by_sector = {}
    for r in fees.collect():
        by_sector.setdefault(r.sector_id, []).append(r.fee)
    assert set(est) == set(by_sector)
    for sector, values in by_sector.items():
        values.sort()
        n = len(values)
        assert est[sector].n_fees == n
        for q, got in ((0.5, est[sector].fee_p50), (0.9, est[sector].fee_p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_heavy_hitters(spark, sf001):
    eng = read_table(spark, sf001, "engagements")
    n = eng.count()
    counts = {r.company_id: r["count"] for r in eng.groupBy("company_id").count().collect()}
    got = {r.company_id: r.est_rows for r in approx.approx_heavy_hitter_companies(eng).collect()}
    for company, c in counts.items():
        if c >= 0.01 * n:
            assert company in got and abs(got[company] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert company not in got


def test_company_without_professionals_counts_none(spark):
    rows = spark.createDataFrame([(1, None), (2, 5), (2, 5), (2, None), (2, 6)],
                                 "company_id long, professional_id long")
    got = approx.approx_distinct_professionals_per_company(rows).collect()
    assert sorted(map(tuple, got)) == [(1, 0), (2, 2)]
