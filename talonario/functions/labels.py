"""Labels: decoding codes into names and placing values in threshold bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(code: Column, mapping: Mapping[Any, str], default: str) -> Column:
    """The label of ``code`` in ``mapping``; ``default`` for any other value and for null."""
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == F.lit(key), F.lit(label)) if expr is None else \
            expr.when(code == F.lit(key), F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def first_match(cases: Sequence[tuple[Column, Any]], default: Any) -> Column:
    """The value of the first true condition, else ``default``; an unknown condition is not true."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, F.lit(value)) if expr is None else \
            expr.when(condition, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
