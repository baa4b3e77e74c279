"""Exact rounding and number text.

Money is whole pesos and rates are decimals, so every amount is computed in integer or decimal
arithmetic and rounded once, halves away from zero. Means are rounded from their exact sum and
count, never from a floating-point average.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands of an exact quotient. Dividing two decimal(20,0) values keeps 18 fractional digits,
# so a quotient of counts below 10^18 is never rounded across a half.
_WHOLE = "decimal(20,0)"


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of two integers as a decimal with 18 fractional digits.

    A zero denominator gives null instead of an error.
    """
    den = denominator.cast(_WHOLE)
    return numerator.cast(_WHOLE) / F.nullif(den, F.lit(0).cast(_WHOLE))


def round_ratio(numerator: Column, denominator: Column, scale: int = 0) -> Column:
    """``numerator / denominator`` of two integers rounded to ``scale`` places, halves away from zero.

    With ``scale=0`` the result is a long; otherwise a decimal with that many places. Null when
    either side is null or the denominator is zero.
    """
    rounded = F.round(exact_ratio(numerator, denominator), scale)
    return rounded.cast("long") if scale == 0 else rounded.cast(f"decimal(38,{scale})")


def peso_text(value: Column) -> Column:
    """An amount in whole pesos with grouped digits: ``$1.234.567`` or ``-$1.235``.

    Decimals are rounded first, halves away from zero. An unknown amount is empty text.
    """
    pesos = F.round(value, 0).cast("long")
    sign = F.when(pesos < 0, "-$").otherwise("$")
    return F.coalesce(F.concat(sign, F.translate(F.format_number(F.abs(pesos), 0), ",", ".")),
                      F.lit(""))


def scaled_text(value: Column) -> Column:
    """A decimal as text without trailing zeros, a trailing point or a leading zero before it.

    ``12.50`` prints ``12.5``, ``25.00`` prints ``25``, ``0.50`` prints ``.5`` and ``0`` prints ``0``.
    """
    text = value.cast("decimal(38,2)").cast("string")
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    text = F.regexp_replace(text, r"\.$", "")
    return F.regexp_replace(text, r"^(-?)0\.", "$1.")


def grouped_decimal(value: Column) -> Column:
    """A decimal with grouped digits and two places: ``1.234,50``, and ``,50`` below 1."""
    text = F.translate(F.format_number(value.cast("decimal(38,2)"), 2), ",.", ".,")
    return F.regexp_replace(text, "^(-?)0,", "$1,")


def percent_text(value: Column) -> Column:
    """A percentage without trailing zeros: ``12.5%``, ``0.5%``, ``0%``."""
    text = value.cast("decimal(38,2)").cast("string")
    return F.concat(F.regexp_replace(text, r"\.?0*$", ""), F.lit("%"))
