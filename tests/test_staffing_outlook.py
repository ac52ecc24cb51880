"""Forecasts of students and staff, tested one year back. All people are made up for the test."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from extract_builder import write_extract
from staffscope.operators.forecasting import forecast_next_year
from staffscope.plans import student_reports
from staffscope.plans.context import Context
from staffscope.plans.expansions import build_staff_assignment_years
from staffscope.plans.staffing_outlook import enrollment_forecast, hiring_plan_next_year, yearly_students

TS = datetime(2024, 1, 1)
BACK, NEXT = date(2025, 1, 31), date(2026, 1, 31)


def series(spark, **groups):
    rows = [(name, x - len(values) + 1, y) for name, values in groups.items() for x, y in enumerate(values) if y]
    return spark.createDataFrame(rows, "name string, x int, y long")


@pytest.mark.parametrize(("groups", "method", "forecasts"), [
    ({"a": [50, 60, 70, 80, 90, 100], "b": [90, 80, 70, 60, 50, 40]}, "last change again", {"a": 110, "b": 30}),
    ({"a": [100, 110, 100, 110, 100, 110], "b": [50, 50, 50, 50, 50, 50]}, "as last year", {"a": 110, "b": 50}),
    ({"a": [100, 200, 400, 800, 1600], "b": [1, 2, 4, 8, 16]}, "growth of all", {"a": 3200, "b": 32}),
    ({"a": [7], "b": [3]}, "as last year", {"a": 7, "b": 3}),
])
def test_the_best_method_of_past_years_is_used(spark, groups, method, forecasts):
    rows = forecast_next_year(series(spark, **groups), ["name"]).collect()
    assert {r.Method for r in rows} == {method} and {r.name: round(r.Forecast, 6) for r in rows} == forecasts


def test_students_are_counted_up_to_the_same_day(spark, tmp_path):
    def stay(student, entry, leave=None):
        return (student, 5, entry, leave, None, TS)
    folder = write_extract(spark, str(tmp_path), enrollment=[
        stay(1, date(2022, 8, 1), date(2023, 6, 30)), stay(1, date(2023, 8, 1)), stay(2, date(2023, 3, 1)), stay(3, date(2024, 3, 11)),
        stay(4, date(2022, 9, 1), date(2023, 7, 1)), stay(5, date(2023, 9, 1), date(2023, 8, 1)), stay(6, date(2024, 3, 10), date(2030, 1, 1))])
    found = {r.x: r.y for r in yearly_students(Context(spark, folder, date(2024, 3, 10)), "SchoolId").collect()}
    # Students 1, 2, 4, 5 and 6; the year before 1, 2 and 4. That 5 left before entering, but in this school year, does not matter.
    assert found == {0: 5, -1: 3}


def test_enrollment_forecast_beats_last_years_number(spark):
    """The error over all schools is below that of repeating last year's full headcount."""
    folder = sf_dir("0.1")
    came = {r.SchoolId: r.y for r in yearly_students(Context(spark, folder, NEXT), "SchoolId").where("x = 0").collect()}
    forecast = {r.SchoolId: r.ForecastStudents for r in enrollment_forecast(spark, folder, BACK).collect()}
    last = {r.SchoolId: r.Students for r in
            student_reports.student_headcount_by_campus_year(spark, folder, BACK).where("SchoolYearStart = 2024").collect()}

    def error(guess):
        return sum(abs(guess.get(s, 0) - came.get(s, 0)) for s in guess.keys() | came.keys())
    assert error(forecast) < error(last)
    assert sum(forecast.values()) == pytest.approx(sum(came.values()), rel=0.05)


def test_long_enrollment_counts_in_the_current_year(spark, tmp_path):
    folder = write_extract(spark, str(tmp_path), enrollment=[(1, 5, date(2010, 9, 1), None, None, datetime(2026, 1, 31))])
    row = enrollment_forecast(spark, folder).first()
    assert tuple(row) == (5, 2026, 1, 1.0, "as last year")


def test_plan_one_year_back(spark):
    folder = sf_dir("0.1")
    plan = hiring_plan_next_year(spark, folder, BACK).collect()
    group = ["LEAId", "StaffClassificationDescriptorId", "StaffUSI"]
    before, after = (build_staff_assignment_years(c).where(F.col("SchoolYearStart") == year).join(c.org_dim, "EducationOrganizationId").select(*group).distinct()
                     for c, year in ((Context(spark, folder, BACK), 2024), (Context(spark, folder, NEXT), 2025)))
    assert sum(r.CurrentStaff for r in plan) == before.count() > 1000
    assert sum(r.ExpectedStaying for r in plan) == pytest.approx(before.join(after, group, "left_semi").count(), rel=0.1)
    students = sum({r.LEAId: r.ExpectedStudents for r in plan}.values())
    came = yearly_students(Context(spark, folder, NEXT), "LEAId").where("x = 0").agg(F.sum("y")).first()[0]
    assert students == pytest.approx(came, rel=0.1)
    for r in plan:
        needed = r.CurrentStaff * r.ExpectedStudents / r.CurrentStudents if r.CurrentStudents else r.CurrentStaff
        assert 0 <= r.ExpectedStaying <= r.CurrentStaff and r.StaffNeeded == pytest.approx(needed)
        assert r.ToHire == pytest.approx(max(needed - r.ExpectedStaying, 0))


def test_plan_without_past_years_or_rows(spark, tmp_path):
    orgs = [(1, "District", "LocalEducationAgency", None, None, TS)]
    first = write_extract(spark, str(tmp_path / "new"), edorg=orgs, staff_assignment=[(7, 1, 20, date(2023, 8, 1), None, "Post", TS)])
    assert [tuple(r) for r in hiring_plan_next_year(spark, first, date(2024, 1, 1)).collect()] == [(1, 20, 1, 0, 0.0, 1.0, 1.0, 0.0)]
    assert hiring_plan_next_year(spark, write_extract(spark, str(tmp_path / "none"), edorg=orgs), date(2024, 1, 1)).isEmpty()
