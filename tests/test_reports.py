"""Report rules on small tables built here, worked out by hand, with odd rows mixed in."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from talonario.plans import consulting, library, payroll, quality, rental, tiers
from talonario.sources import schema_of

D = dt.date
AS_OF = D(2024, 6, 15)


def table(spark, name, rows):
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_staff_mean_filtered_unrounded(spark):
    staff = table(spark, "staff", [
        {"staff_id": 1, "category_id": 1, "branch_id": 10, "salary": 100},
        {"staff_id": 2, "category_id": 1, "branch_id": 10, "salary": 101},
        {"staff_id": 3, "category_id": 2, "branch_id": None, "salary": 900},
        {"staff_id": 4, "category_id": 9, "branch_id": 50, "salary": None},
    ])
    # Mean 100.5 shows as 101 but does not reach 101.
    assert rental.staff_salary_summary(staff, 101).count() == 1
    rows = rental.staff_salary_summary(staff, 100).collect()
    assert [(r.category, r.branch, r.headcount, r.avg_salary) for r in rows] == [
        ("Supervisor", "Otra Sucursal", 0, 900), ("Gerente", "Sucursal Las Condes", 2, 101)]


def test_rent_per_area_mean_of_ratios_and_classes(spark):
    props = table(spark, "properties", [
        {"property_id": 1, "type_code": "B", "rent": 100000, "area": Decimal("10")},
        {"property_id": 2, "type_code": "B", "rent": 100000, "area": Decimal("100")},
        {"property_id": 3, "type_code": "C", "rent": 1000, "area": Decimal("1")},
        {"property_id": 4, "type_code": " C", "rent": 10000, "area": Decimal("1")},
    ])
    rows = {r.type_code: r for r in rental.rent_per_area_by_type(props, 1000).collect()}
    assert rows["B"].rent_per_m2 == 5500.0 and rows["B"].price_class == "Medio"
    assert rows["B"].avg_rent == 100000 and rows["B"].avg_area == Decimal("55.00")
    assert "C" not in rows                         # exactly 1000 is not above the minimum
    assert rows[" C"].type_label == "OTRO TIPO" and rows[" C"].price_class == "Medio"


def test_zero_area_fails(spark):
    props = table(spark, "properties", [{"property_id": 1, "type_code": "A", "rent": 5,
                                         "area": Decimal("0")}])
    with pytest.raises(PySparkException):
        rental.rent_per_area_by_type(props, 0).collect()


def _consulting(spark):
    pros = table(spark, "professionals", [
        {"professional_id": 1, "national_id": "1-9", "given": "ana", "paternal": "rojas",
         "maternal": None, "salary": 500000, "profession_id": 1, "district_id": 1},
        {"professional_id": 2, "national_id": "2-7", "given": "luis", "paternal": "soto",
         "maternal": "paz", "salary": 500000, "profession_id": 1, "district_id": 1},
        {"professional_id": 3, "national_id": "3-5", "given": "eva", "paternal": "mar",
         "maternal": "sol", "salary": 500000, "profession_id": 1, "district_id": 1},
        {"professional_id": 4, "national_id": "4-3", "given": "rui", "paternal": "paz",
         "maternal": "luz", "salary": None, "profession_id": 1, "district_id": 1},
        {"professional_id": 5, "national_id": "5-1", "given": "sin", "paternal": "mes",
         "maternal": "x", "salary": 500000, "profession_id": 1, "district_id": 1},
    ])
    comps = table(spark, "companies", [
        {"company_id": 10, "sector_id": 3, "tax_id": "t10", "name": "Banco"},
        {"company_id": 20, "sector_id": 4, "tax_id": "t20", "name": "Tienda"},
        {"company_id": 30, "sector_id": 5, "tax_id": "t30", "name": "Otra"},
    ])
    ts = dt.datetime(2023, 4, 1)
    rows = [
        # professional 1: banking 100, retail 200 and 300, other 900, all in March 2023
        (1, 1, 10, 100, D(2023, 3, 1)), (2, 1, 20, 200, D(2023, 3, 2)),
        (3, 1, 20, 300, D(2023, 3, 3)), (4, 1, 30, 900, D(2023, 3, 4)),
        # professional 2: only banking; March fees total exactly 1000000
        (5, 2, 10, 1000000, D(2023, 3, 10)),
        # professional 3: March fees all null
        (6, 3, 10, None, D(2023, 3, 11)),
        # professional 4: null salary
        (7, 4, 10, 5, D(2023, 3, 12)),
        # April fees for the summary: 100, 101 and null; one on 1 May does not count
        (8, 5, 30, 100, D(2023, 4, 1)), (9, 5, 30, 101, D(2023, 4, 30)),
        (10, 5, 30, None, D(2023, 4, 15)), (11, 5, 30, 999, D(2023, 5, 1)),
        # no professional
        (12, None, 10, 7, D(2023, 3, 5)),
    ]
    engs = table(spark, "engagements", [
        {"engagement_id": e, "professional_id": p, "company_id": c, "fee": f,
         "start_date": d - dt.timedelta(days=5), "end_date": d, "recorded_at": ts}
        for e, p, c, f, d in rows])
    codes = table(spark, "code_lists", [
        {"list_name": "profession", "code": 1, "name": "Abogado"},
        {"list_name": "district", "code": 1, "name": "Centro"},
        {"list_name": "district", "code": 1, "name": "Centro"},   # loaded twice
    ])
    return pros, comps, engs, codes


def test_dual_sector_fees(spark):
    pros, comps, engs, _ = _consulting(spark)
    rows = consulting.dual_sector_fees(pros, engs, comps).collect()
    assert [tuple(r) for r in rows] == [(1, "rojas , ana", 1, 100, 2, 500, 3, 600)]


def test_monthly_fee_summary_counts_null_fees(spark):
    pros, _, engs, codes = _consulting(spark)
    rows = consulting.monthly_fee_summary(pros, engs, codes, AS_OF, 4).collect()
    assert [tuple(r)[4:] for r in rows] == [(3, 201, 101, 100, 101)]


def test_salary_raise_rules(spark):
    pros, _, engs, _ = _consulting(spark)
    raised = {r.professional_id: r.salary
              for r in consulting.salary_raise(pros, engs, AS_OF, 3, 1000000).collect()}
    # 600 in fees (10%), exactly the threshold (15%), all fees null (15%), null salary, no match.
    assert raised == {1: 550000, 2: 575000, 3: 575000, 4: None, 5: 500000}
    again = consulting.salary_raise(consulting.salary_raise(pros, engs, AS_OF, 3, 1000000),
                                    engs, AS_OF, 3, 1000000)
    assert {r.professional_id: r.salary for r in again.collect()}[1] == 605000


def test_multi_year_compounds_with_rounding(spark):
    pros, _, engs, _ = _consulting(spark)
    rows = {r.professional_id: (r.salary, r.years_raised) for r in
            consulting.salary_raise_multi_year(pros, engs, 2024, 2024, 3, 1000000).collect()}
    assert rows[1] == (550000, 1) and rows[5] == (500000, 0) and rows[4] == (None, 1)


def test_raises_of_three_years_round_every_year(spark):
    # Rows made up for the test: 1005 -> 1105.5 -> 1106 -> 1271.9 -> 1272 -> 1399.2 -> 1399, which
    # would be 1398 if rounded only once; the second professional has no fees in the middle year.
    pros = table(spark, "professionals", [{"professional_id": i, "salary": 1005} for i in (1, 2)])
    engs = table(spark, "engagements", [
        {"engagement_id": i, "professional_id": p, "fee": fee, "end_date": D(year, 3, 31)}
        for i, (p, year, fee) in enumerate([(1, 2023, 10), (1, 2021, 10), (1, 2022, 2000000),
                                            (2, 2021, 10), (2, 2023, 10)])])
    rows = consulting.salary_raise_multi_year(pros, engs, 2022, 2024, 3, 1000000).collect()
    assert sorted(map(tuple, rows)) == [(1, 1399, 3), (2, 1217, 2)]


def _library(spark, loans_rows, copies_per_book):
    books = table(spark, "books", [{"book_id": b, "title": f"t{b}", "price": 10020}
                                   for b in (1, 2, 3, 4)])
    copies, cid = [], 0
    for b, n in copies_per_book.items():
        for _ in range(n):
            cid += 1
            copies.append({"copy_id": cid, "book_id": b})
    loans = table(spark, "loans", loans_rows)
    return books, table(spark, "book_copies", copies), loans


def _loan(i, book, emp, start, returned=None, due_days=7, rec=None, student=1):
    return {"loan_id": i, "book_id": book, "student_id": student, "employee_id": emp,
            "start_date": start, "due_date": start + dt.timedelta(days=due_days),
            "returned_date": returned, "recorded_at": rec or dt.datetime(2022, 12, 31)}


def test_book_stock_rules(spark):
    s = D(2022, 5, 1)
    loans = [_loan(1, 1, 150, s), _loan(2, 2, 180, s), _loan(3, 3, 190, s), _loan(4, 3, 110, s),
             _loan(5, 4, 110, s), _loan(6, 4, 110, s)]
    books, copies, loans = _library(spark, loans, {1: 3, 2: 4})
    rows = library.book_stock_control(books, copies, loans, AS_OF, (150, 180, 190)).collect()
    got = [(r.control_id, r.book_id, r.available, r.loan_pct, r.critical_stock, r.on_loan)
           for r in rows]
    # Book 4 was lent only by employee 110, so it is not listed.
    assert sorted(got) == [(1, 1, 2, "33.33%", "N", 1), (2, 2, 3, "25%", "S", 1),
                           (3, 3, -2, "%", "N", 2)]


def test_late_fine_rebate_from_unrounded_fine(spark):
    due_start = D(2022, 3, 1)
    loans = [_loan(1, 1, 150, due_start, returned=due_start + dt.timedelta(days=8)),
             _loan(2, 1, 150, due_start, returned=due_start + dt.timedelta(days=7)),
             _loan(3, 1, 150, due_start, returned=None)]
    books, _, loans = _library(spark, loans, {})
    students = table(spark, "students", [{"student_id": 1, "given": "ana", "paternal": None,
                                          "programme_id": 7}])
    codes = table(spark, "code_lists", [
        {"list_name": "programme", "code": 7, "name": "Mecánica"},
        {"list_name": "fine_rebate", "code": 7, "pct": Decimal("50.00")}])
    rows = library.late_return_fines(loans, students, codes, books, AS_OF,
                                     Decimal("0.03")).collect()
    # price 10020, one day late: fine 300.6 shows 301; half of it, 150.3, shows 150.
    assert [(r.loan_id, r.student, r.days_late, r.fine, r.rebate_pct, r.final_fine)
            for r in rows] == [(1, "ana ", 1, 301, "50%", 150)]


def _bands(spark, extra=()):
    rows = [{"band_id": 1, "lo": 0, "hi": 2000, "pct": Decimal("10.00")}] + list(extra)
    return table(spark, "salary_bands", rows)


def _payroll_people(spark, salaries):
    pros = table(spark, "professionals", [
        {"professional_id": i, "national_id": f"{i}-0", "given": "o'higgins", "paternal": "ana",
         "maternal": None, "salary": s, "commission_rate": r, "profession_id": 1,
         "insurer_id": 1, "contract_id": 3}
        for i, (s, r) in enumerate(salaries, 1)])
    codes = table(spark, "code_lists", [
        {"list_name": "profession", "code": 1, "name": "Abogado"},
        {"list_name": "insurer", "code": 1, "name": "Vida"},
        {"list_name": "contract", "code": 3, "name": "Plazo fijo"}])
    return pros, codes


def test_payroll_total_rounds_unrounded_parts(spark):
    pros, codes = _payroll_people(spark, [(1005, Decimal("0.1000")), (5000, None)])
    rows = {r.national_id: r for r in payroll.payroll_statement(pros, codes, _bands(spark)).collect()}
    first = rows["1-0"]
    assert (first.commission, first.fee, first.transport_bonus, first.total_pay) == \
        (101, 101, 60000, 61206)
    assert first.full_name == "O'Higgins Ana "
    second = rows["2-0"]
    assert second.commission_rate == Decimal("0.0000") and second.fee is None \
        and second.total_pay is None


def test_payroll_two_bands_fail(spark):
    pros, codes = _payroll_people(spark, [(1500, None)])
    bands = _bands(spark, [{"band_id": 2, "lo": 1000, "hi": 3000, "pct": Decimal("5.00")}])
    with pytest.raises(PySparkException):
        payroll.payroll_statement(pros, codes, bands).collect()
    checks = payroll.salary_band_overlap_check(bands).collect()
    assert [tuple(r) for r in checks] == [(1, 2, 1000, 2000, "overlap")]


def test_company_tier_rules(spark):
    counts = [29, 30, 53, 54, 65, 66, 77, 78]
    comps = table(spark, "companies", [
        {"company_id": i, "sector_id": 1, "tax_id": f"t{i}", "name": f"c{i:02d}", "vat": 1050,
         "start_date": D(2023, 12, 31)} for i in range(len(counts))])
    engs = []
    eid = 0
    for company, n in enumerate(counts):
        for _ in range(n):
            eid += 1
            engs.append({"engagement_id": eid, "professional_id": 1, "company_id": company,
                         "fee": 1, "start_date": D(2023, 1, 1), "end_date": D(2023, 6, 1),
                         "recorded_at": dt.datetime(2023, 6, 2)})
    rows = tiers.company_tiers(comps, table(spark, "engagements", engs), D(2024, 1, 1)).collect()
    assert [r.monthly_engagements for r in rows] == [2, 3, 4, 5, 5, 6, 6, 7]
    assert rows[3].vat_refund == 53 and rows[0].years_active == 1
    assert [r.promotion for r in rows][-2:] == ["1 ASESORIA 40% DE DESCUENTO", "1 ASESORIA GRATIS"]
    assert rows[4].tier == "CLIENTE" and rows[5].tier == "CLIENTE PREMIUM"


def test_latest_loan_version_wins(spark):
    s = D(2021, 1, 4)
    rows = [_loan(1, 1, 150, s, returned=None, rec=dt.datetime(2021, 1, 4)),
            _loan(1, 1, 150, s, returned=s + dt.timedelta(days=9), rec=dt.datetime(2021, 3, 1)),
            _loan(1, 1, 150, s, returned=s + dt.timedelta(days=9), rec=dt.datetime(2021, 3, 1))]
    books, _, loans = _library(spark, rows, {})
    fines = library.late_fines_by_student(loans, books, Decimal("0.03")).collect()
    assert [tuple(r) for r in fines] == [Row(1, 1, round(10020 * 0.03 * 2), 2)]
    overdue = library.open_overdue_loans(loans, D(2021, 2, 1)).collect()
    assert [r.days_overdue for r in overdue] == [21]


def test_fee_corrections_netted_per_company_year(spark):
    # Rows made up for the test: a correction, a repeated row, a null fee and an open engagement.
    e = table(spark, "engagements", [
        {"engagement_id": 1, "company_id": 7, "fee": 1000, "end_date": D(2023, 2, 1)},
        {"engagement_id": 2, "company_id": 7, "fee": -300, "end_date": D(2023, 5, 1)},
        {"engagement_id": 2, "company_id": 7, "fee": -300, "end_date": D(2023, 5, 1)},
        {"engagement_id": 3, "company_id": 7, "fee": None, "end_date": D(2023, 6, 1)},
        {"engagement_id": 4, "company_id": 7, "fee": 2000, "end_date": D(2024, 1, 1)},
        {"engagement_id": 5, "company_id": 8, "fee": -5, "end_date": None},
        {"engagement_id": 6, "company_id": 9, "fee": -1, "end_date": D(2022, 1, 1)},
        {"engagement_id": 7, "company_id": 10, "fee": 3, "end_date": D(2022, 1, 1)},
        {"engagement_id": 8, "company_id": 10, "fee": -1, "end_date": D(2022, 3, 1)},
    ])
    rows = sorted((tuple(r) for r in consulting.fee_corrections_by_company(e).collect()))
    assert rows == [
        (7, 2023, 4, 2, 1000, -600, 400, Decimal("60.00")),
        (9, 2022, 1, 1, 0, -1, -1, None),
        (10, 2022, 2, 1, 3, -1, 2, Decimal("33.33")),
    ]


def test_tenant_contact_problems_counted_once_each(spark):
    # Tenants made up for the test.
    t = table(spark, "tenants", [
        {"id_number": 1, "paternal": "Soto", "maternal": "Díaz", "address": "Calle 1",
         "income": 1, "mobile": 912345678},
        {"id_number": 2, "paternal": "Soto", "maternal": None, "address": " " + "x" * 301,
         "income": None, "mobile": 12345678},
        {"id_number": 3, "paternal": "  ", "maternal": "  ", "address": " " + "y" * 300 + " ",
         "income": 2, "mobile": None},
        {"id_number": 4, "paternal": "Rojas", "maternal": "Paz", "address": None, "income": 3,
         "mobile": 9123456789},
    ])
    got = {r.problem: (r.n_tenants, r.pct_of_tenants)
           for r in quality.tenant_contact_quality(t).collect()}
    assert got == {
        "mobile_missing": (1, Decimal("25.00")), "mobile_short": (1, Decimal("25.00")),
        "mobile_long": (1, Decimal("25.00")), "paternal_missing": (1, Decimal("25.00")),
        "maternal_missing": (2, Decimal("50.00")), "address_missing": (1, Decimal("25.00")),
        "address_too_long": (1, Decimal("25.00")), "income_missing": (1, Decimal("25.00")),
    }
    empty = quality.tenant_contact_quality(t.limit(0)).collect()
    assert {r.problem: (r.n_tenants, r.pct_of_tenants) for r in empty}["mobile_short"] == (0, None)


def test_copy_acquisitions_first_copies_and_undated(spark):
    # Copies made up for the test: a repeated row, an undated copy and a copy of no book.
    copies = table(spark, "book_copies", [
        {"copy_id": 1, "book_id": 10, "acquired_date": D(2020, 1, 5)},
        {"copy_id": 2, "book_id": 10, "acquired_date": D(2021, 3, 1)},
        {"copy_id": 2, "book_id": 10, "acquired_date": D(2021, 3, 1)},
        {"copy_id": 3, "book_id": 11, "acquired_date": D(2021, 7, 1)},
        {"copy_id": 4, "book_id": 12, "acquired_date": None},
        {"copy_id": 5, "book_id": None, "acquired_date": D(2022, 1, 1)},
    ])
    rows = sorted(tuple(r) for r in library.copy_acquisitions_by_year(copies).collect())
    assert rows == [(2020, 1, 1, 1), (2021, 3, 2, 1), (2022, 1, 0, 0)]


def test_company_activity_keeps_rows_without_company(spark):
    # Rows made up for the test: a repeated engagement, a null company and a null professional.
    e = table(spark, "engagements", [
        {"engagement_id": 1, "professional_id": 7, "company_id": 3, "fee": 5, "end_date": D(2023, 1, 9)},
        {"engagement_id": 1, "professional_id": 7, "company_id": 3, "fee": 5, "end_date": D(2023, 1, 9)},
        {"engagement_id": 2, "professional_id": None, "company_id": 3, "fee": None,
         "end_date": D(2023, 1, 20)},
        {"engagement_id": 3, "professional_id": 8, "company_id": None, "fee": 4, "end_date": D(2023, 1, 2)},
    ])
    rows = sorted((tuple(r) for r in consulting.company_activity_by_month(e).collect()),
                  key=repr)
    assert rows == sorted([(3, 2023, 1, 3, 2, 1, 10), (None, 2023, 1, 1, 1, 1, 4)], key=repr)


def test_programme_late_return_rate_uses_latest_versions(spark):
    # Loans, students and codes made up for the test: a corrected return, an open loan and
    # a programme code missing from its list.
    loans = table(spark, "loans", [
        {"loan_id": 1, "student_id": 1, "due_date": D(2022, 3, 1), "returned_date": D(2022, 3, 5),
         "recorded_at": dt.datetime(2022, 3, 5)},
        {"loan_id": 1, "student_id": 1, "due_date": D(2022, 3, 1), "returned_date": D(2022, 2, 28),
         "recorded_at": dt.datetime(2022, 6, 1)},
        {"loan_id": 2, "student_id": 1, "due_date": D(2022, 4, 1), "returned_date": D(2022, 4, 9),
         "recorded_at": dt.datetime(2022, 4, 9)},
        {"loan_id": 3, "student_id": 2, "due_date": D(2022, 4, 1), "returned_date": None,
         "recorded_at": dt.datetime(2022, 3, 20)},
        {"loan_id": 4, "student_id": 2, "due_date": D(2023, 1, 1), "returned_date": D(2023, 1, 2),
         "recorded_at": dt.datetime(2023, 1, 2)},
    ])
    students = table(spark, "students", [{"student_id": 1, "programme_id": 5},
                                         {"student_id": 2, "programme_id": 77}])
    codes = table(spark, "code_lists", [{"list_name": "programme", "code": 5, "name": "Derecho"}])
    rows = sorted(tuple(r) for r in library.programme_late_return_rate(loans, students, codes)
                  .collect())
    assert rows == [(5, "Derecho", 2022, 2, 1, Decimal("50.00")),
                    (77, None, 2023, 1, 1, Decimal("100.00"))]


def test_fee_concentration_ties_corrections_and_unnamed_fees(spark):
    # Rows made up for the test: a repeated row, a tie, fees without a professional, and netted fees.
    fees = [(1, 7, 5, 100), (1, 7, 5, 100), (2, 7, 4, 60), (3, 7, 4, 40), (4, 7, None, 300),
            (5, 8, None, 10), (6, 9, 1, 50), (7, 9, 2, -20), (8, 10, 1, 50), (9, 10, 2, -50),
            (10, 11, 1, None)]
    e = table(spark, "engagements", [
        {"engagement_id": i, "company_id": c, "professional_id": p, "fee": f,
         "end_date": D(2023, 2, 1)} for i, c, p, f in fees])
    rows = sorted(map(tuple, consulting.professional_fee_concentration(e).collect()))
    assert rows == [(7, 2023, 500, 4, 100, 0.2), (8, 2023, 10, None, None, None),
                    (9, 2023, 30, 1, 50, 50 / 30), (10, 2023, 0, 1, 50, None)]


def test_late_fine_notice_bills_each_loan_once(spark):
    # Rows made up for the test: a corrected return date, two rebates of one programme, no price.
    s = D(2022, 5, 1)
    loans = [_loan(1, 1, 150, s, D(2022, 5, 30), rec=dt.datetime(2022, 6, 1)),
             _loan(1, 1, 150, s, D(2022, 5, 10), rec=dt.datetime(2022, 7, 1)),
             _loan(2, 2, 150, s, D(2022, 5, 12)), _loan(3, 9, 150, s, D(2022, 5, 12)),
             _loan(4, 3, 150, s, D(2022, 5, 8)), _loan(5, 9, 150, s, D(2022, 5, 9), student=2)]
    books, _, loans = _library(spark, loans, {})
    books = books.unionAll(table(spark, "books", [{"book_id": 9, "title": "free"}]))
    students = table(spark, "students", [
        {"student_id": i, "given": "Ana", "paternal": "Rojas", "programme_id": 1} for i in (1, 2)])
    codes = table(spark, "code_lists", [
        {"list_name": "programme", "code": 1, "name": "Law"},
        {"list_name": "fine_rebate", "code": 1, "pct": Decimal("10")},
        {"list_name": "fine_rebate", "code": 1, "pct": Decimal("12.5")}])
    got = sorted(map(tuple, library.late_fine_notices(
        loans, students, codes, books, D(2024, 6, 15), Decimal("0.03")).collect()))
    assert got == [
        (1, "Ana Rojas", "Law", 3, "2;t2;08/05/2022;12/05/2022;4;$1.202;12.5%;$1.052\n"
                                   "3;free;08/05/2022;12/05/2022;4;;12.5%;\n"
                                   "1;t1;08/05/2022;10/05/2022;2;$601;12.5%;$526", "$1.578"),
        (2, "Ana Rojas", "Law", 1, "5;free;08/05/2022;09/05/2022;1;;12.5%;", "$0")]
