"""Credential expiry per district on hand-worked rows.

All people, organizations and credentials below are made up for the test.
"""

from datetime import date, datetime

from extract_builder import write_extract
from staffscope.plans import staff_reports
from staffscope.plans.context import Context

AS_OF = date(2025, 1, 15)  # current school year 2024-2025
TS = datetime(2020, 1, 1)

DESCRIPTORS = [
    (20, "uri://x/StaffClassificationDescriptor", "Teacher", "Teacher", "Teacher"),
    (40, "uri://x/TeachingCredentialDescriptor", "Std", "Standard", "Standard"),
    (41, "uri://x/TeachingCredentialDescriptor", "Prov", "Provisional", "Provisional"),
]

ORGS = [
    (100, "North", "LocalEducationAgency", None, None, TS),
    (200, "South", "LocalEducationAgency", None, None, TS),
    (101, "Oak", "School", 100, [], TS),
    (201, "Ash", "School", 200, [], TS),
]

ASSIGNMENTS = [
    (1, 101, 20, date(2020, 8, 1), None, "Teacher", TS),
    (2, 101, 20, date(2020, 8, 1), None, "Teacher", TS),
    (2, 201, 20, date(2024, 8, 1), None, "Teacher", TS),        # in two districts this year
    (3, 101, 20, date(2015, 8, 1), date(2023, 6, 30), "Teacher", TS),  # left before this year
]

CREDENTIALS = [
    (1, "C1", 40, date(2020, 1, 1), date(2025, 6, 30)),   # this school year, after the as-of date
    (1, "C2", 41, date(2020, 1, 1), date(2025, 1, 1)),    # already expired
    (1, "C3", 40, date(2020, 1, 1), date(2025, 7, 1)),    # next school year
    (2, "C4", 40, date(2020, 1, 1), date(2029, 6, 30)),   # last year of the horizon
    (2, "C5", 41, date(2020, 1, 1), date(2030, 7, 1)),    # beyond the horizon
    (2, "C6", 99, date(2020, 1, 1), date(2026, 3, 1)),    # unknown credential type
    (2, "C7", 40, date(2020, 1, 1), None),                # no expiry
    (3, "C8", 40, date(2020, 1, 1), date(2025, 6, 1)),    # not a current staff member
]


def test_expiring_credentials_per_district(spark, tmp_path):
    folder = write_extract(spark, str(tmp_path / "extract"), descriptor=DESCRIPTORS, edorg=ORGS,
                           staff_assignment=ASSIGNMENTS, staff_credential=CREDENTIALS)
    got = {tuple(r) for r in staff_reports.build_credential_expiry_by_district(Context(spark, folder, AS_OF)).collect()}
    assert got == {
        (100, "Standard", 2024, 0, 1, 1),
        (100, "Standard", 2025, 1, 1, 1),
        (100, "Standard", 2028, 4, 1, 1),
        (200, "Standard", 2028, 4, 1, 1),
        (100, "None", 2025, 1, 1, 1),
        (200, "None", 2025, 1, 1, 1),
    }
