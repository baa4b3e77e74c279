"""Column expressions shared by the reports. All of them are native Spark expressions."""

from talonario.functions.dates import month_of_year_range, year_of, year_range
from talonario.functions.labels import decode, first_match
from talonario.functions.amounts import (exact_ratio, grouped_decimal, percent_text, peso_text,
                                         round_ratio, scaled_text)
from talonario.functions.text import (
    date_text,
    grouped_id,
    join_parts,
    phone_text,
    title_case,
)

__all__ = [
    "date_text", "decode", "exact_ratio", "first_match", "grouped_decimal", "grouped_id",
    "join_parts", "month_of_year_range", "percent_text", "peso_text", "phone_text", "round_ratio", "scaled_text", "title_case", "year_of",
    "year_range",
]
