"""Student retention per school on hand-worked enrollments.

All students, schools and dates below are made up for the test.
"""

from datetime import date, datetime

from extract_builder import write_extract
from staffscope.plans import student_reports
from staffscope.plans.context import Context

AS_OF = date(2025, 1, 15)  # current school year 2024-2025, not reported
TS = datetime(2020, 1, 1)

ORGS = [
    (100, "North", "LocalEducationAgency", None, None, TS),
    (200, "South", "LocalEducationAgency", None, None, TS),
    (101, "Oak", "School", 100, [], TS),
    (102, "Elm", "School", 100, [], TS),
    (201, "Ash", "School", 200, [], TS),
]


def enrolled(student, school, year, open_end=False):
    return (student, school, date(year, 8, 20), None if open_end else date(year + 1, 6, 1), None, TS)


ENROLLMENTS = [
    enrolled(1, 101, 2022), enrolled(1, 101, 2023),                      # stays at the school
    enrolled(2, 101, 2022), enrolled(2, 102, 2023),                      # moves within the district
    enrolled(3, 101, 2022), enrolled(3, 201, 2023), enrolled(3, 101, 2023),  # best place counts
    enrolled(4, 101, 2022), enrolled(4, 999, 2023),                      # moves to an unknown school
    enrolled(5, 999, 2022), enrolled(5, 999, 2023),                      # unknown school, same id
    enrolled(6, 201, 2023, open_end=True),                               # still enrolled
]


def test_student_retention_by_school(spark, tmp_path):
    folder = write_extract(spark, str(tmp_path / "extract"), edorg=ORGS, enrollment=ENROLLMENTS)
    got = {tuple(r) for r in student_reports.build_student_retention_by_school(Context(spark, folder, AS_OF)).collect()}
    assert got == {
        (101, 2022, 4, 2, 1, 1, 0, 0.5),
        (101, 2023, 2, 0, 0, 0, 2, 0.0),
        (102, 2023, 1, 0, 0, 0, 1, 0.0),
        (201, 2023, 2, 1, 0, 0, 1, 0.5),
        (999, 2022, 1, 1, 0, 0, 0, 1.0),
        (999, 2023, 2, 0, 0, 0, 2, 0.0),
    }
