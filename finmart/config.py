"""Report settings: the clock, calendar anchors and the constants every report depends on.

No operator reads the wall clock. ``as_of`` is the explicit "today" of a report run, and every
other constant that shapes a number is a field here so that a caller can change it.
"""

from __future__ import annotations

import dataclasses
import datetime as dt


@dataclasses.dataclass(frozen=True)
class Settings:
    # The report run's "today"; the current year of contracted hours and named periods hang on it.
    as_of: dt.date = dt.date(2024, 12, 20)
    # Date up to which contracted (agency) hours are booked; only its month counts.
    contracted_cutoff: dt.date = dt.date(2024, 11, 30)
    # Month picked for single-month views (hours for one month, the year-to-date ledger filter).
    selected_month: dt.date = dt.date(2024, 6, 1)
    # Named relative period for trend views.
    period: str = "12 Months"

    # Pay periods lie on a 14-day grid through this Saturday; pay date is start + 20 days.
    pay_anchor: dt.date = dt.date(2022, 12, 17)
    pay_period_days: int = 14
    pay_date_offset: int = 20

    # Hours in one FTE-year. Leap years get the smaller figure, as the source system does.
    fte_hours_leap_year: int = 2080
    fte_hours_common_year: int = 2088
    # Hours of one FTE used to turn an hours gap into an FTE variance.
    labor_fte_hours: float = 2080.0

    # Statement prefixes behind the revenue, expense and salary measures.
    revenue_prefixes: tuple[str, ...] = (
        "Operating Revenue|Patient Service Revenue",
        "Operating Revenue|Other Operating Revenue",
    )
    expense_total_hier: str = "Total Operating Expenses"
    salary_prefixes: tuple[str, ...] = ("Operating Expenses|Salaries and Wages",)

    # KPI bands on the absolute variance in percent.
    yellow_threshold: float = 5.0
    red_threshold: float = 10.0

    # Staffing calculator defaults, used where a request leaves a parameter empty.
    std_fte_hours: float = 2080.0
    std_salary_per_hour: float = 37.06
    percent_productive_hours: float = 0.884423297881127
    default_budget_volume: int = 16500
    default_budget_fte: float = 32.0
    reimbursement_per_unit: float = 370.0
    reimbursement_share: float = 0.507

    @property
    def as_of_month(self) -> dt.date:
        return self.as_of.replace(day=1)

    @property
    def current_year(self) -> int:
        return self.as_of.year


DEFAULT_SETTINGS = Settings()
