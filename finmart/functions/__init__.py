"""Column-level helpers built only from Spark expressions, so they stay inside generated code."""

from finmart.functions.dates import (
    fte_year_hours,
    month_key,
    month_label,
    period_bounds,
    split_month_key,
    year_fraction,
)
from finmart.functions.finance import format_finance, ledger_category

__all__ = [
    "fte_year_hours",
    "format_finance",
    "month_key",
    "month_label",
    "period_bounds",
    "split_month_key",
    "year_fraction",
]
