"""Text layout: names, national ids, phone numbers and dates as the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters and digits, or a run of anything else. Title case works run by run.
_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def join_parts(*parts: Column | str) -> Column:
    """Concatenate columns and literal separators, a null part counting as empty text.

    Strings are literal separators; pass columns as ``F.col``. The separators stay even when
    the part beside them is null, so ``join_parts(a, " ", b)`` with a null ``b`` ends in a space.
    """
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p, F.lit("")) for p in parts]
    return F.concat(*cols)


def title_case(text: Column) -> Column:
    """Upper-case the first character of each run of letters and digits, lower-case the rest.

    Every other character, spaces included, is kept as it is, so ``o'higgins  ana-maría`` becomes
    ``O'Higgins  Ana-María``. Null stays null.
    """
    runs = F.regexp_extract_all(text, F.lit(_RUNS), 0)
    capped = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                  F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def grouped_id(number: Column, check: Column) -> Column:
    """``12345678`` and ``K`` as ``12.345.678-K``: thousands grouped by dots, then the check character."""
    grouped = F.translate(F.format_number(number, 0), ",", ".")
    return F.concat(grouped, F.lit("-"), check)


def phone_text(number: Column) -> Column:
    """A phone number as nine characters shown 2-3-4: zero-padded on the left, or cut to nine."""
    digits = F.lpad(number.cast("string"), 9, "0")
    return F.concat_ws("-", F.substring(digits, 1, 2), F.substring(digits, 3, 3),
                       F.substring(digits, 6, 4))


def date_text(day: Column) -> Column:
    """A date as day/month/year text, ``31/12/2022``."""
    return F.date_format(day, "dd/MM/yyyy")
