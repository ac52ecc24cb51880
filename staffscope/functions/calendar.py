"""Column expressions for school years, academic months and ages.

All functions build native Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order (January first).
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def academic_year(d: Column | str, start_month: int) -> Column:
    """Start year of the academic year holding ``d`` when years begin in ``start_month``."""
    d = _col(d)
    return (F.year(d) - (F.month(d) < F.lit(start_month)).cast("int")).cast("int")


def academic_year_of(d: date, start_month: int) -> int:
    """Python twin of :func:`academic_year` for driver-side parameters."""
    return d.year - (1 if d.month < start_month else 0)


def school_year_label(y: Column | str) -> Column:
    """'2023-2024' for 2023; NULL stays NULL."""
    y = _col(y)
    return F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string"))


def academic_month_number(d: Column | str, start_month: int = 8) -> Column:
    """Position of ``d``'s month in a year starting in ``start_month`` (1..12)."""
    d = _col(d)
    return (((F.month(d) - start_month + 12) % 12) + 1).cast("int")


def calendar_month_of(number: Column | str, start_month: int = 8) -> Column:
    """Calendar month (1..12) of an academic month number."""
    n = _col(number)
    return (((n - 1 + start_month - 1) % 12) + 1).cast("int")


def month_name(month: Column | str) -> Column:
    """Full English month name of a calendar month number."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, m.cast("int"))


def yyyymmdd(d: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_on(birth: Column | str, on: Column | str) -> Column:
    """Completed years between ``birth`` and ``on``."""
    return ((yyyymmdd(on) - yyyymmdd(birth)) / 10000).cast("int")
