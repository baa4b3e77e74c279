"""Declared schemas of the operational tables, as Spark DDL strings.

Rental: tenants, staff, properties. Consulting: professionals, companies, engagements.
Library: books, book_copies, students, loans. Fixed code tables: code_lists, salary_bands.
"""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

SCHEMAS: dict[str, str] = {
    "tenants": "id_number bigint, check_digit string, given string, paternal string, "
               "maternal string, address string, income bigint, mobile bigint",
    "staff": "staff_id bigint, category_id int, branch_id int, salary bigint",
    "properties": "property_id bigint, type_code string, rent bigint, area decimal(12,2)",
    "professionals": "professional_id bigint, national_id string, given string, paternal string, "
                     "maternal string, salary bigint, commission_rate decimal(5,4), "
                     "profession_id int, district_id int, insurer_id int, contract_id int",
    "companies": "company_id bigint, sector_id int, tax_id string, name string, vat bigint, "
                 "start_date date",
    "engagements": "engagement_id bigint, professional_id bigint, company_id bigint, fee bigint, "
                   "start_date date, end_date date, recorded_at timestamp_ntz",
    "books": "book_id bigint, title string, price bigint",
    "book_copies": "copy_id bigint, book_id bigint, acquired_date date",
    "students": "student_id bigint, given string, paternal string, programme_id int",
    "loans": "loan_id bigint, book_id bigint, student_id bigint, employee_id int, "
             "start_date date, due_date date, returned_date date, recorded_at timestamp_ntz",
    "code_lists": "list_name string, code int, name string, pct decimal(5,2)",
    "salary_bands": "band_id int, lo bigint, hi bigint, pct decimal(5,2)",
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name``."""
    parsed = _parse_datatype_string(SCHEMAS[name])
    assert isinstance(parsed, StructType)
    return parsed
