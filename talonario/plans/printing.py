"""Printed reports: the reports that show money as text, line by line in their order."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.functions import grouped_decimal, join_parts, peso_text
from talonario.operators import with_sequence_ids
from talonario.plans import consulting, defaults, library, rental
from talonario.sources import load

MONEY = {"income", "avg_salary", "avg_rent", "rent_per_m2", "fees_banking", "fees_retail",
         "fees_total", "price", "fine", "final_fine"}
GROUPED = {"avg_area"}


def printed_line(rows: DataFrame, columns: list[str]) -> Column:
    """The columns as text joined by ``;``: money in pesos, areas with grouped digits, null as nothing."""
    texts = [peso_text(F.col(c)) if c in MONEY else grouped_decimal(F.col(c)) if c in GROUPED
             else F.col(c).cast("string") for c in columns]
    return join_parts(*[part for text in texts for part in (";", text)][1:])


def numbered_lines(reports: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """``report, line_no, line`` of several reports, each with the value that its rows are sorted by.

    Values are numbers, smallest first, or text. Rows with equal values go by line. All reports are
    numbered together, and then each from its own first line, so no report has to fit into one task.
    """
    lines = None
    for name, (rows, order) in reports.items():
        shown = [c for c in rows.columns if c != "exact_avg"]
        is_text = dict(rows.select(order.alias("o")).dtypes)["o"] == "string"
        number = F.lit(None) if is_text else order
        own = rows.select(F.lit(name).alias("report"), number.cast("decimal(38,18)").alias("number"),
                          (order if is_text else F.lit(None)).cast("string").alias("text"),
                          printed_line(rows, shown).alias("line"))
        lines = own if lines is None else lines.unionByName(own)
    numbered = with_sequence_ids(lines, ["report", "number", "text", "line"], "id")
    first = numbered.groupBy("report").agg(F.min("id").alias("first"))  # one row per report
    return numbered.join(F.broadcast(first), "report") \
        .select("report", (F.col("id") - F.col("first") + 1).alias("line_no"), "line")


def printed_reports(t: dict[str, DataFrame], as_of: date | None, min_income: int, max_income: int,
                    min_avg: Decimal | int) -> DataFrame:
    """The five reports with printed money, as numbered lines."""
    fines = library.late_return_fines(t["loans"], t["students"], t["code_lists"], t["books"], as_of,
                                      defaults.DAILY_FINE_RATE)
    return numbered_lines({
        "tenant_income_bands": (
            rental.tenant_income_bands(t["tenants"], min_income, max_income), F.col("full_name")),
        "staff_salary_summary": (
            rental.staff_salary_groups(t["staff"], min_avg), -F.col("exact_avg")),
        "rent_per_area_by_type": (
            rental.rent_per_area_by_type(t["properties"], defaults.MIN_RENT_RATIO),
            -F.col("rent_per_m2")),
        "dual_sector_fees": (
            consulting.dual_sector_fees(t["professionals"], t["engagements"], t["companies"]),
            F.col("professional_id")),
        "late_return_fines": (fines, -F.unix_date(F.to_date("returned_date", "dd/MM/yyyy"))),
    })


def run_printed_reports(spark: SparkSession, folder: str, as_of: date | None = defaults.AS_OF,
                        min_income: int = defaults.MIN_INCOME, max_income: int = defaults.MAX_INCOME,
                        min_avg: Decimal | int = defaults.MIN_AVG_SALARY) -> DataFrame:
    tables = load(spark, folder, "tenants", "staff", "properties", "professionals", "engagements",
                  "companies", "loans", "students", "code_lists", "books")
    return printed_reports(tables, as_of, min_income, max_income, min_avg)


# -- the same report in SQL, for checking against an independent engine --------------------------

def _lines_sql(name: str, sql: str, columns: str, order: str) -> str:
    texts = []
    for c in columns.split():
        if c in MONEY:
            value = f"CAST(round({c}) AS BIGINT)"
            texts.append(f"CASE WHEN {value} < 0 THEN '-$' ELSE '$' END || "
                         f"replace(format('{{:,}}', abs({value})), ',', '.')")
        elif c in GROUPED:
            texts.append(f"regexp_replace(translate(format('{{:,.2f}}', CAST({c} AS DOUBLE)), ',.', '.,'), "
                         "'^0,', ',')")
        else:
            texts.append(f"CAST({c} AS VARCHAR)")
    line = " || ';' || ".join(f"coalesce({t}, '')" for t in texts)
    return f"""SELECT '{name}' AS report, row_number() OVER (ORDER BY {order}, line) AS line_no, line
FROM (SELECT *, {line} AS line FROM ({sql}))"""


PRINTED_REPORTS_SQL = "\nUNION ALL\n".join(_lines_sql(*report) for report in [
    ("tenant_income_bands", rental.TENANT_INCOME_BANDS_SQL,
     "national_id full_name address income mobile income_band", "full_name"),
    ("staff_salary_summary", rental.STAFF_SALARY_SUMMARY_SQL.replace(
        "SELECT category_id", "SELECT avg(salary) AS exact, category_id"),
     "category_id category headcount branch_id branch avg_salary", "exact DESC"),
    ("rent_per_area_by_type", rental.RENT_PER_AREA_BY_TYPE_SQL,
     "type_code type_label n_properties avg_rent avg_area rent_per_m2 price_class", "rent_per_m2 DESC"),
    ("dual_sector_fees", consulting.DUAL_SECTOR_FEES_SQL,
     "professional_id professional n_banking fees_banking n_retail fees_retail n_total fees_total",
     "professional_id"),
    ("late_return_fines", library.LATE_RETURN_FINES_SQL,
     "loan_id student programme book_id price due_date returned_date days_late fine rebate_pct final_fine",
     "strptime(returned_date, '%d/%m/%Y') DESC")])
