"""Fixed code tables of the trip data and expressions that label codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment-type codes of the trip records and their labels (code 0 has none).
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Rate codes of the trip records and their descriptions (99 means unknown).
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
]


def _label(key: Column, table: list[tuple[int, str]]) -> Column:
    expr = None
    for code, label in table:
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def cast_code(col: Column | str) -> Column:
    """Recast a double code to int, truncating toward zero.

    Null, NaN and values outside the int range become null rather than
    failing the job or saturating.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def payment_label(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return _label(c, PAYMENT_TYPES)


def rate_description(col: Column | str) -> Column:
    """Description of a (double) rate code after truncation toward zero."""
    c = F.col(col) if isinstance(col, str) else col
    return _label(cast_code(c), RATE_CODES)
