"""Column rules of the snapshots: defaults, fallbacks, flags and keys.

Each function returns a native Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffscope.functions.calendar import academic_year, age_on
from staffscope.settings import DEFAULT, Settings


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_label(col: Column | str, default: str) -> Column:
    """The label, or ``default`` ('None', 'District') when it is missing."""
    return F.coalesce(_col(col), F.lit(default))


def district_fallback(parent: Column | str, own: Column | str) -> Column:
    """The parent organization's value, or the organization's own when the parent's is NULL."""
    return F.coalesce(_col(parent), _col(own))


def open_position_key(removed: Column | str, requisition: Column | str) -> Column:
    """The requisition number while a posting is open, else NULL, so open postings can be distinct-counted."""
    return F.when(_col(removed).isNull(), _col(requisition))


def exit_year(end: Column | str, year: Column | str, settings: Settings = DEFAULT) -> Column:
    """``year`` when the raw end date falls in that school year (July turnover), else NULL."""
    y = _col(year)
    return F.when(_col(end).isNotNull() & (academic_year(end, settings.school_year_month) == y), y)


def new_hire_flag(begin: Column | str, year: Column | str, settings: Settings = DEFAULT) -> Column:
    """'New Hire' when the assignment begins in that school year (July turnover), else NULL."""
    return F.when(academic_year(begin, settings.school_year_month) == _col(year), F.lit("New Hire"))


def near_retirement_flag(birth: Column | str, year: Column | str, settings: Settings = DEFAULT) -> Column:
    """'Near Retirement' when aged at least the retirement age on 1 July after the school year starts."""
    on = F.make_date(_col(year) + 1, F.lit(7), F.lit(1))
    return F.when(age_on(birth, on) >= settings.retirement_age, F.lit("Near Retirement"))


def last_academic_year(end: Column | str, as_of, settings: Settings = DEFAULT) -> Column:
    """School year (July turnover) of the end date, or of ``as_of`` when the end is NULL."""
    return academic_year(F.coalesce(_col(end), F.lit(as_of)), settings.school_year_month)


def effective_end(end: Column | str, as_of, clamp: bool) -> Column:
    """The end date with NULL filled by ``as_of``; with ``clamp`` future ends are capped at ``as_of``."""
    filled = F.coalesce(_col(end), F.lit(as_of))
    return F.least(filled, F.lit(as_of)) if clamp else filled
