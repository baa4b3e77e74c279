"""Column expressions on small rows built here, including odd ones (nulls, halves, stray spaces)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from talonario.functions import (date_text, grouped_id, join_parts, peso_text, phone_text,
                                 round_ratio, scaled_text, title_case)
from talonario.plans.rental import expected_check_digit, income_band


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_title_case_runs(spark):
    got = one(spark, title_case(F.col("s")),
              [("ana-maría o'higgins ",), ("  DE-LA rosa",), ("ñuñoa 3B",), (None,), ("",)],
              "s string")
    assert got == ["Ana-María O'Higgins ", "  De-La Rosa", "Ñuñoa 3b", None, ""]


def test_join_parts_keeps_separators(spark):
    got = one(spark, join_parts(F.col("a"), " ", F.col("b"), " ", F.col("c")),
              [("ana", "rojas", None), (None, None, None)], "a string, b string, c string")
    assert got == ["ana rojas ", "  "]


def test_grouped_id_and_phone(spark):
    assert one(spark, grouped_id(F.col("n"), F.col("c")), [(12345678, "K"), (999, "k")],
               "n bigint, c string") == ["12.345.678-K", "999-k"]
    assert one(spark, phone_text(F.col("m")), [(12345678,), (1234567890,), (912345678,)],
               "m bigint") == ["01-234-5678", "12-345-6789", "91-234-5678"]


def test_income_bands_at_edges(spark):
    rows = [(500001,), (500000,), (400000,), (399999,), (200000,), (199999,)]
    assert one(spark, income_band(F.col("i")), rows, "i bigint") == \
        ["TRAMO 1", "TRAMO 2", "TRAMO 2", "TRAMO 3", "TRAMO 3", "TRAMO 4"]
    # A fraction between the bands falls through to the last one.
    assert one(spark, income_band(F.col("i")), [(Decimal("399999.5"),)], "i decimal(10,1)") == \
        ["TRAMO 4"]


def test_round_ratio_halves_away_from_zero(spark):
    rows = [(5, 2), (-5, 2), (7, 2), (201, 2), (1, 3), (2, 3), (-1, 3), (10, 0), (None, 2)]
    assert one(spark, round_ratio(F.col("a"), F.col("b")), rows, "a bigint, b bigint") == \
        [3, -3, 4, 101, 0, 1, 0, None, None]
    assert one(spark, round_ratio(F.col("a") * 100, F.col("b"), 2), [(1, 3), (2, 3)],
               "a bigint, b bigint") == [Decimal("33.33"), Decimal("66.67")]


def test_scaled_text(spark):
    rows = [(Decimal("12.50"),), (Decimal("25.00"),), (Decimal("0.50"),), (Decimal("0"),),
            (Decimal("150"),), (Decimal("33.33"),), (Decimal("100.10"),)]
    assert one(spark, scaled_text(F.col("d")), rows, "d decimal(10,2)") == \
        ["12.5", "25", ".5", "0", "150", "33.33", "100.1"]


def test_date_text(spark):
    import datetime as dt
    assert one(spark, date_text(F.col("d")), [(dt.date(2022, 3, 9),)], "d date") == ["09/03/2022"]


@pytest.mark.parametrize("number,digit", [(12345678, "5"), (11111111, "1"), (6263046, "9"),
                                          (22222222, "2"), (10000013, "K"), (10000004, "0")])
def test_check_digit(spark, number, digit):
    assert one(spark, expected_check_digit(F.col("n")), [(number,)], "n bigint") == [digit]


def test_peso_text(spark):
    rows = [(Decimal(v) if v else None,) for v in
            ("1234567", "-1234.5", "0", "-0.4", "0.5", "999.5", None)]
    assert one(spark, peso_text(F.col("v")), rows, "v decimal(12,2)") == [
        "$1.234.567", "-$1.235", "$0", "$0", "$1", "$1.000", ""]
