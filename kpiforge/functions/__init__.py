"""Column expressions shared by every job: exact money, percentages, calendar keys."""

from kpiforge.functions.calendar import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    fiscal_period,
    in_calendar,
    month_start,
)
from kpiforge.functions.money import MONEY, line_amount, money, pct, growth_pct

__all__ = [
    "CALENDAR_END",
    "CALENDAR_START",
    "MONEY",
    "date_key",
    "fiscal_period",
    "growth_pct",
    "in_calendar",
    "line_amount",
    "money",
    "month_start",
    "pct",
]
