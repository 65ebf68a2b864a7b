"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from tripyard.functions.codes import (
    PAYMENT_TYPES,
    RATE_CODES,
    cast_code,
    payment_label,
    rate_description,
)
from tripyard.functions.timekeys import (
    date_range_days,
    iso_weekday,
    minute_key,
    seconds_between,
    shift_years,
    shift_years_py,
    truncate_ntz,
    validate_window,
)

__all__ = [
    "PAYMENT_TYPES",
    "RATE_CODES",
    "cast_code",
    "date_range_days",
    "iso_weekday",
    "minute_key",
    "payment_label",
    "rate_description",
    "seconds_between",
    "shift_years",
    "shift_years_py",
    "truncate_ntz",
    "validate_window",
]
