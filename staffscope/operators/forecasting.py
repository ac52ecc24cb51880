"""Forecasting yearly counts by the method that did best on past years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Years before a forecast year that the methods look at.
YEARS_SEEN = 4


def _methods(before: list[Column], growth: Column) -> dict[str, Column]:
    """Forecasts from the values one, two, ... years before, and the growth of all groups together.

    A group too young for a method is forecast as it last was.
    """
    last = before[0]
    return {
        "as last year": last,
        "last change again": F.when(before[1] > 0, 2 * last - before[1]).otherwise(last),
        "half of the last change": F.when(before[1] > 0, last + (last - before[1]) / 2).otherwise(last),
        "mean change of three years": F.when(before[3] > 0, last + (last - before[3]) / 3).otherwise(last),
        "growth of all": last * growth,
    }


def forecast_next_year(history: DataFrame, keys: list[str], tests: int = 3) -> DataFrame:
    """(keys, Latest, Forecast, Method) of every group of ``history``.

    ``history`` has one row per group and year: ``x``, 0 for the latest year and
    negative before, and ``y``, the count; missing years count as 0. Each method
    forecasts the last ``tests`` years from the years before them. The one with the
    smallest sum of absolute errors over all groups makes the forecast. Groups are
    reduced to one map of years each, so nothing is joined and no group is fitted on
    its own.
    """
    # One row per year comes to the driver.
    totals = {r.x: r.y for r in history.groupBy("x").agg(F.sum("y").cast("double").alias("y")).collect()}

    def growth(year: int) -> float:
        return totals[year - 1] / totals[year - 2] if totals.get(year - 1) and totals.get(year - 2) else 1.0

    series = history.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("x", F.col("y").cast("double")))).alias("series"))

    def value(year: int) -> Column:
        return F.coalesce(F.element_at("series", F.lit(year)), F.lit(0.0))

    def forecasts(year: int) -> dict[str, Column]:
        found = _methods([value(year - back) for back in range(1, YEARS_SEEN + 1)], F.lit(growth(year)))
        return {name: F.greatest(f, F.lit(0.0)) for name, f in found.items()}

    # Only years with two known ones before them can tell the methods apart.
    tested = [year for year in range(1 - tests, 1) if year - 2 in totals]
    best = "as last year"
    if tested:
        errors = series.agg(*[sum(F.sum(F.abs(forecasts(year)[name] - value(year))) for year in tested).alias(name)
                              for name in forecasts(1)]).first().asDict()
        best = min(errors, key=errors.get)
    return series.select(*keys, value(0).cast("bigint").alias("Latest"), forecasts(1)[best].alias("Forecast"), F.lit(best).alias("Method"))
