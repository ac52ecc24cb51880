"""Approximate reports stay within their stated error of exact counts and ranks."""

from conftest import sf_dir
from helpers import rows_of_sql
from staffscope.plans import staff_reports, student_reports, vacancy_reports
from staffscope.plans.reference_sql import reference_sql


def _within(approx, exact):
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_distinct_staff(spark):
    folder = sf_dir("0.01")
    exact = {(r[0], r[1]): r[2] for r in rows_of_sql(folder, reference_sql("near_retirement_by_district"))}
    got = {(r[0], r[1]): r[2] for r in
           staff_reports.approx_distinct_staff_by_district_year(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_student_headcount(spark):
    folder = sf_dir("0.01")
    exact = {(r[0], r[1]): r[3] for r in rows_of_sql(folder, reference_sql("student_headcount_by_campus_year"))}
    got = {(r[0], r[1]): r[2] for r in student_reports.approx_student_headcount_by_campus(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    lo = values.index(reported) + 1
    hi = n - values[::-1].index(reported)
    tol = 0.01 * n + 1
    return lo - tol <= q * n <= hi + tol


def test_approx_vacancy_quantiles(spark):
    folder = sf_dir("0.01")
    from staffscope.plans.context import Context
    from staffscope.plans.vacancy_reports import _closed_durations
    groups = {}
    for r in _closed_durations(Context(spark, folder)).select("LEAId", "SchoolYearStart", "__d").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in vacancy_reports.approx_vacancy_duration_quantiles(spark, folder).collect():
        values = groups[(r["LEAId"], r["SchoolYearStart"])]
        assert r["Postings"] == len(values)
        assert _rank_ok(values, r["P50Days"], 0.5) and _rank_ok(values, r["P90Days"], 0.9)
