"""Interval, collection and client reports on small tables, worked out by hand or by plain loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np

from talonario.operators import daily_cover, exact_quartiles
from talonario.plans import clients, closing, collection, letting, rental, workload
from tests.test_reports import table

D, T = dt.date, dt.datetime


def engagement(i, professional, company, start, end, fee=10, recorded=T(2020, 1, 1)):
    return {"engagement_id": i, "professional_id": professional, "company_id": company, "fee": fee,
            "start_date": start, "end_date": end, "recorded_at": recorded}


def test_daily_cover_of_open_and_touching_intervals(spark):
    rows = spark.createDataFrame([(1, D(2020, 1, 1), D(2020, 1, 3)), (1, D(2020, 1, 4), D(2020, 1, 4)),
                                  (1, D(2020, 1, 3), None), (2, D(2020, 1, 1), D(2020, 1, 1))],
                                 "k int, a date, b date")
    got = daily_cover(rows, ["k"], "a", "b").where("k = 1").orderBy("day").collect()
    assert [(r.day.day, r.until and r.until.day, r.n) for r in got] == [
        (1, 3, 1), (3, 4, 2), (4, 5, 2), (5, None, 1)]


def test_utilisation_over_three_years(spark):
    rows = [engagement(1, 7, 1, D(2019, 12, 30), D(2021, 1, 2)), engagement(2, 7, 1, D(2020, 2, 1), D(2020, 2, 10)),
            engagement(3, 7, 1, D(2021, 3, 1), None), engagement(4, 7, 1, D(2021, 3, 2), D(2021, 3, 1)),
            engagement(5, None, 1, D(2021, 3, 2), D(2021, 3, 3))]
    got = workload.professional_utilisation(table(spark, "engagements", rows + rows[:2])).orderBy("year").collect()
    assert [tuple(r) for r in got] == [(7, 2019, 2, 2, 1, 363), (7, 2020, 376, 366, 2, 0),
                                       (7, 2021, 2, 2, 1, 363)]


def test_competing_engagements_of_one_very_busy_professional(spark):
    """10,000 engagements are 25 million pairs, which are counted from a short list of days."""
    day = [D(2020, 1, 1) + dt.timedelta(days=i) for i in range(101)]
    rows = [engagement(i, 1, i % 2 + 1, day[i % 100], day[i % 100 + 1]) for i in range(10_000)]
    companies = table(spark, "companies", [{"company_id": c, "sector_id": s} for c, s in
                                           ((1, 5), (2, 5), (3, None), (4, 6))])
    spans = Counter((r["company_id"], r["start_date"], r["end_date"]) for r in rows)
    pairs = sum(n * m for (c, s, e), n in spans.items() for (o, t, f), m in spans.items()
                if c == 1 and o == 2 and s <= f and t <= e)
    rows += [engagement(20_000 + c, 1, c, day[0], None) for c in (3, 4)]
    row, = workload.competing_engagements(table(spark, "engagements", rows), companies).collect()
    assert (row.company_a, row.company_b, row.sector_id, row.n_pairs) == (1, 2, 5, pairs)
    assert (row.first_shared_day, row.last_shared_day) == (day[1], day[99])


def test_competing_engagements_without_end(spark):
    companies = table(spark, "companies", [{"company_id": c, "sector_id": 5} for c in (1, 2, 3)])
    rows = [engagement(1, 1, 1, D(2020, 1, 1), None), engagement(2, 1, 2, D(2020, 2, 1), None),
            engagement(3, 1, 3, D(2020, 1, 5), D(2020, 1, 9)), engagement(4, 1, 2, D(2020, 1, 9), D(2020, 1, 9))]
    got = workload.competing_engagements(table(spark, "engagements", rows), companies).orderBy(
        "company_a", "company_b").collect()
    assert [tuple(r)[1:] for r in got] == [
        (1, 2, 5, 2, D(2020, 1, 9), None), (1, 3, 5, 1, D(2020, 1, 5), D(2020, 1, 9)),
        (2, 3, 5, 1, D(2020, 1, 9), D(2020, 1, 9))]


def test_earned_fees_add_up_to_the_fee(spark):
    rows = [engagement(1, 1, 1, D(2020, 1, 31), D(2020, 3, 1), 100), engagement(2, 1, 1, D(2020, 2, 1), D(2020, 2, 1), -5)]
    got = workload.earned_fees_by_month(table(spark, "engagements", rows)).orderBy("month").collect()
    assert [(r.month.month, r.n_engagements, r.earned_fees) for r in got] == [(1, 1, 3), (2, 2, 89), (3, 1, 3)]


def test_books_of_a_very_active_student_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(collection, "BOOKS_AT_ONCE", 10)
    random = np.random.default_rng(1)
    lent = {(1, b) for b in range(95)} | {(int(s), int(b)) for s, b in zip(random.integers(2, 30, 200),
                                                                           random.integers(0, 120, 200))}
    loans = table(spark, "loans", [{"student_id": s, "book_id": b} for s, b in lent] * 2)
    shared = Counter(pair for s in {s for s, _ in lent}
                     for pair in combinations(sorted(b for t, b in lent if t == s), 2))
    want = []
    for book in {b for _, b in lent}:
        own = sorted((-n, sum(p) - book) for p, n in shared.items() if book in p)[:5]
        want += [(book, rank, other, -n) for rank, (n, other) in enumerate(own, 1)]
    assert sorted(map(tuple, collection.books_borrowed_together(loans).collect())) == sorted(want)


def test_pairs_of_books_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(collection, "PAIRS_AT_ONCE", 20, raising=False)
    for students in (20, 60):
        loans = table(spark, "loans", [{"student_id": s, "book_id": 5 * s + b}
                                       for s in range(students) for b in range(5)])  # 10 pairs each
        got = collection.books_borrowed_together(loans)
        assert got.count() == students * 20
        assert got.rdd.getNumPartitions() == students * 10 // 20


def test_purchase_plan_with_open_and_same_day_loans(spark):
    def loan(i, start, returned, recorded=1):
        return {"loan_id": i, "book_id": 1, "start_date": start, "returned_date": returned,
                "recorded_at": T(2021, 1, recorded)}
    loans = [loan(1, D(2020, 1, 1), None), loan(2, D(2020, 1, 5), D(2020, 1, 5)), loan(3, D(2020, 1, 5), D(2020, 1, 1)),
             loan(4, D(2020, 1, 9), D(2020, 1, 20)), loan(4, D(2020, 1, 9), D(2020, 1, 8), 2)]
    books = table(spark, "books", [{"book_id": 1, "price": 7}])
    row, = collection.book_purchase_plan(table(spark, "loans", loans), books, table(spark, "book_copies", [])).collect()
    assert tuple(row) == (1, 2, D(2020, 1, 5), 0, 2, 14)


def test_exact_quartiles_when_one_group_holds_nearly_all(spark):
    random = np.random.default_rng(4)
    rows = [("A" if i % 10 else None, float(v)) for i, v in enumerate(random.lognormal(8, 1, 5000).round(1))]
    rows += [("B", 3.0), ("B", 3.0), ("C", -1.0), ("C", 0.0), ("C", 2.0)]
    got = {r.g: (r.q1, r.q3) for r in exact_quartiles(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    for group in {g for g, _ in rows}:
        own = sorted(v for g, v in rows if g == group)
        assert got[group] == (own[-(-len(own) // 4) - 1], own[-(-3 * len(own) // 4) - 1])


def test_rent_outliers(spark):
    rents = [100, 101, 102, 103, 104, 1000, 1]
    rows = table(spark, "properties", [{"property_id": i, "type_code": None, "rent": r, "area": Decimal(1)}
                                       for i, r in enumerate(rents)])
    got = rental.rent_outliers(rows).orderBy("property_id").collect()
    assert [(r.property_id, r.verdict) for r in got] == [(5, "high"), (6, "low")]


def test_company_that_returns_after_a_gap(spark):
    rows = [engagement(i, 1, 1, D(y, 1, 1), D(y, 2, 1), fee) for i, (y, fee) in
            enumerate([(2019, 5), (2020, None), (2022, 7), (2019, 5)])]
    companies = table(spark, "companies", [{"company_id": 1, "sector_id": None}])
    got = clients.company_churn_by_year(table(spark, "engagements", rows), companies).orderBy("year").collect()
    assert [tuple(r)[1:] for r in got] == [(2019, 1, 1, 0, 0, 0, 0), (2020, 1, 0, 1, 0, 0, 0),
                                           (2021, 0, 0, 0, 0, 1, 0), (2022, 1, 0, 0, 1, 0, 0)]


def test_restated_groups_with_nulls_pair_up(spark):
    companies = table(spark, "companies", [{"company_id": 1, "tax_id": "t", "name": "n"},
                                           {"company_id": 2, "tax_id": "u", "name": "m", "vat": 1000}])
    rows = [engagement(i, 1, 1, D(2023, 1, 1), D(2023, 2, 1), recorded=T(2023, 3, 1) if i < 40 else T(2024, 8, 1))
            for i in range(80)] + [engagement(100, 1, 2, D(2023, 1, 1), D(2023, 2, 1), recorded=T(2024, 8, 1))]
    got = {r.company_tax_id: r for r in clients.company_tier_restatements(
        companies, table(spark, "engagements", rows), D(2024, 6, 15)).collect()}
    assert (got["t"].old_monthly_engagements, got["t"].new_monthly_engagements, got["t"].refund_owed) == (3, 7, None)
    assert (got["u"].old_tier, got["u"].new_tier, got["u"].refund_owed) == (None, "CLIENTE POCO CONCURRIDO", 0)


def test_unrecorded_fees_grow_as_earlier_months_did(spark):
    rows = [engagement(i, 1, 1, e, e, fee, r) for i, (e, r, fee) in enumerate([
        (D(2024, 1, 5), T(2024, 1, 9), 100), (D(2024, 1, 5), T(2024, 2, 9), 50), (D(2024, 2, 5), T(2024, 2, 6), 80)])]
    got = closing.unrecorded_fees_estimate(table(spark, "engagements", rows), D(2024, 3, 20)).orderBy("month").collect()
    assert [(r.recorded_fees, r.expected_fees, r.unrecorded_fees) for r in got] == [(150, 150, 0), (80, 120, 40)]


def test_offers_grow_with_income(spark):
    tenants = table(spark, "tenants", [{"id_number": i, "income": 1000 * i, "mobile": 1} for i in range(1, 60)])
    random = np.random.default_rng(6)
    homes = [(i, "A", int(r), Decimal(int(a))) for i, (r, a) in enumerate(zip(random.integers(1, 20_000, 80), random.integers(1, 9, 80)))]
    properties = table(spark, "properties", [dict(zip(("property_id", "type_code", "rent", "area"), h)) for h in homes])
    want = []
    for i in range(1, 60):
        own = [h for h in homes if h[2] <= 300 * i]
        if own:
            best = min(own, key=lambda h: (-h[3], h[2], h[0]))
            want.append((i, "A", len(own), best[0], best[2], best[3]))
    got = letting.tenant_property_offers(tenants, properties, letting.RENT_SHARE).orderBy("id_number").collect()
    assert [tuple(r) for r in got] == want
