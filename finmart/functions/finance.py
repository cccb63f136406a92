"""Ledger category choice and accounting-style money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ledger_category(spend: Column | str = "spend_category", revenue: Column | str = "revenue_category") -> Column:
    """The one category a ledger row is reported under.

    The spend category, unless it is exactly ``''``, in which case the revenue category. A NULL
    spend category stays NULL (it does not fall back), and nothing is trimmed.
    """
    s = F.col(spend) if isinstance(spend, str) else spend
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    return F.when(s == F.lit(""), r).otherwise(s)


def format_finance(amount: Column | str) -> Column:
    """Accounting text: ``$1,234`` or ``($1,234)``, rounded half to even to whole dollars."""
    a = F.col(amount) if isinstance(amount, str) else amount
    rounded = F.bround(a, 0)
    body = F.concat(F.lit("$"), F.format_number(F.abs(rounded), 0))
    return F.when(rounded < 0, F.concat(F.lit("("), body, F.lit(")"))).otherwise(body)
