"""Hand-worked cases of the school-year, flag, vacancy-month and retention rules.

All people, organizations and postings below are made up for the test.
"""

from datetime import date, datetime

import pytest

from extract_builder import write_extract
from staffscope.functions.calendar import academic_year_of
from staffscope.plans import expansions, snapshots

AS_OF = date(2025, 1, 15)
TS = datetime(2020, 1, 1)

DESCRIPTORS = [
    (1, "uri://x/SchoolCategoryDescriptor", "High School", "High School", "High School"),
    (10, "uri://x/RaceDescriptor", "White", "White", "White"),
    (11, "uri://x/RaceDescriptor", "Asian", "Asian", "Asian"),
    (20, "uri://x/StaffClassificationDescriptor", "Teacher", "Teacher", "Teacher"),
    (33, "uri://x/AcademicSubjectDescriptor", "Mathematics", "Mathematics", "Mathematics"),
]

ORGS = [
    (100, "North", "LocalEducationAgency", None, None, TS),
    (200, "South", "LocalEducationAgency", None, None, TS),
    (101, "Oak", "School", 100, [1], TS),
    (102, "Elm", "School", 100, [], TS),
    (201, "Ash", "School", 200, None, TS),
    (202, "Oak", "School", 200, [1], TS),
    (300, "Lone", "School", None, [1], TS),
]


def assignment(staff, org, begin, end):
    return (staff, org, 20, begin, end, "Teacher", TS)


def staff_row(staff, birth=date(1970, 1, 1)):
    return (staff, f"S{staff}", "First", None, "Last", birth, None, TS)


def years_of(df, staff):
    return sorted(r["SchoolYearStart"] for r in df.where(f"StaffUSI = {staff}").collect())


@pytest.fixture(scope="module")
def staff_extract(spark, tmp_path_factory):
    cases = {
        1: (date(2021, 8, 15), date(2023, 5, 31)),
        2: (date(2022, 2, 1), date(2022, 6, 30)),
        3: (date(2021, 8, 15), date(2022, 7, 1)),
        4: (date(2022, 6, 15), None),
        5: (date(2022, 6, 5), date(2022, 6, 25)),
        6: (date(2023, 8, 15), date(2027, 6, 30)),
        7: (date(2025, 3, 1), None),
        8: (date(1980, 8, 15), None),
    }
    rows = [assignment(s, 101, b, e) for s, (b, e) in cases.items()]
    folder = str(tmp_path_factory.mktemp("staff"))
    write_extract(spark, folder, descriptor=DESCRIPTORS, edorg=ORGS, staff_assignment=rows,
                  staff=[staff_row(s) for s in cases])
    return folder


@pytest.mark.parametrize("staff,expected", [
    (1, [2021, 2022]), (2, [2021]), (3, [2021, 2022]), (4, [2022, 2023, 2024]), (5, []),
    (6, [2023, 2024]), (7, [2024]), (8, [2016, 2017, 2018, 2019, 2020]),
])
def test_staff_years_expansion(spark, staff_extract, staff, expected):
    say = expansions.staff_assignment_years(spark, staff_extract, AS_OF)
    assert years_of(say, staff) == expected


@pytest.mark.parametrize("staff,hire,exit_", [
    (1, 2021, 2022), (2, 2021, 2021), (3, 2021, 2022), (4, None, None), (6, 2023, None), (7, 2024, None),
])
def test_new_hire_and_exit_years(spark, staff_extract, staff, hire, exit_):
    rows = expansions.staff_assignment_years(spark, staff_extract, AS_OF).where(f"StaffUSI = {staff}").collect()
    hires = [r["SchoolYearStart"] for r in rows if r["NewHire"]]
    exits = [r["SchoolYearStart"] for r in rows if r["ExitsThisYear"]]
    assert hires == ([hire] if hire else [])
    assert exits == ([exit_] if exit_ else [])


def test_student_years(spark, tmp_path):
    enrollments = [
        (1, 101, date(2022, 6, 15), None, None, TS),
        (2, 101, date(2022, 7, 1), date(2023, 6, 30), None, TS),
        (3, 101, date(2023, 8, 15), date(2027, 6, 30), None, TS),
        (4, 101, date(2008, 8, 15), None, None, TS),
    ]
    folder = write_extract(spark, str(tmp_path), descriptor=DESCRIPTORS, edorg=ORGS, enrollment=enrollments)
    sey = expansions.student_enrollment_years(spark, folder, AS_OF)
    got = {s: sorted(r["SchoolYearStart"] for r in sey.where(f"StudentUSI = {s}").collect()) for s in range(1, 5)}
    assert got == {1: [2021, 2022, 2023, 2024], 2: [2022], 3: [2023, 2024, 2025, 2026],
                   4: [2016, 2017, 2018, 2019, 2020]}


def test_vacancy_months(spark, tmp_path):
    def posting(req, posted, removed):
        return (101, req, 20, "Teacher", posted, removed, None, [33], TS)
    postings = [
        posting("A", date(2023, 8, 1), None), posting("B", date(2023, 7, 31), None),
        posting("C", date(2023, 11, 10), date(2024, 2, 5)), posting("D", date(2023, 6, 10), date(2023, 9, 5)),
        posting("E", date(2022, 10, 10), date(2023, 11, 5)), posting("F", None, None),
    ]
    folder = write_extract(spark, str(tmp_path), descriptor=DESCRIPTORS, edorg=ORGS, open_position=postings)
    vm = snapshots.vacancy_months(spark, folder)
    sessions = {}
    for r in vm.collect():
        sessions.setdefault(r["RequisitionNumber"], []).append((r["SchoolYear"], r["Session"]))
    assert len(sessions["A"]) == 12 and {y for y, _ in sessions["A"]} == {"2023-2024"}
    assert sessions["B"] == [("2022-2023", "July")]
    assert sorted(s for _, s in sessions["C"]) == sorted(["November", "December", "January", "February"])
    assert "D" not in sessions
    assert sorted(s for _, s in sessions["E"]) == ["November", "October"]
    assert len(sessions["F"]) == 12 and {y for y, _ in sessions["F"]} == {None}


@pytest.mark.parametrize("later,exits,expected", [
    ([(101, 2022)], False, "RetainedDistrictAndSchool"),
    ([(101, 2022)], True, "RetainedDistrictAndSchool"),
    ([(202, 2022)], True, "RetainedDistrictAndSchool"),
    ([(102, 2022)], True, "RetainedDistrictNotSchool"),
    ([(201, 2022)], True, "NoLongerInDistrict"),
    ([(101, 2023)], True, "NoLongerInCounty"),
    ([(999, 2022)], True, "NoLongerInCounty"),
    ([(102, 2022), (201, 2022)], True, "RetainedDistrictNotSchool"),
])
def test_retention_status(spark, tmp_path, later, exits, expected):
    end = date(2022, 5, 31) if exits else date(2022, 8, 20)
    rows = [assignment(1, 101, date(2021, 8, 15), end)]
    rows += [assignment(1, org, date(y, 8, 20), date(y + 1, 5, 1)) for org, y in later]
    folder = write_extract(spark, str(tmp_path), descriptor=DESCRIPTORS, edorg=ORGS, staff_assignment=rows,
                           staff=[staff_row(1)])
    ret = expansions.staff_year_retention(spark, folder, AS_OF)
    got = {r["RetentionStatus"] for r in ret.where("EducationOrganizationId = 101 AND SchoolYearStart = 2021")
           .where(f"BeginDate = DATE'2021-08-15'").collect()}
    assert got == {expected}


def test_unknown_organization_then_known_is_error(spark, tmp_path):
    rows = [assignment(1, 999, date(2021, 8, 15), date(2022, 5, 31)),
            assignment(1, 101, date(2022, 8, 20), None)]
    folder = write_extract(spark, str(tmp_path), descriptor=DESCRIPTORS, edorg=ORGS, staff_assignment=rows)
    ret = expansions.staff_year_retention(spark, folder, AS_OF).where("SchoolYearStart = 2021").collect()
    assert [r["RetentionStatus"] for r in ret] == ["ERROR"]


def test_near_retirement_boundary(spark, tmp_path):
    rows = [assignment(s, 101, date(2023, 8, 15), None) for s in (1, 2, 3)]
    people = [staff_row(1, date(1968, 7, 1)), staff_row(2, date(1968, 7, 2)), staff_row(3, None)]
    folder = write_extract(spark, str(tmp_path), descriptor=DESCRIPTORS, edorg=ORGS, staff_assignment=rows,
                           staff=people)
    sy = snapshots.staff_years(spark, folder, AS_OF).where("SchoolYearStart = 2023")
    got = {r["TeacherID"]: r["NearRetirement"] for r in sy.collect()}
    assert got == {1: "Near Retirement", 2: None, 3: None}


def test_staff_snapshot_multiplicity_and_fallbacks(spark, tmp_path):
    rows = [assignment(1, 300, date(2023, 8, 15), date(2024, 5, 31))]
    subjects = [(1, 300, 33), (1, 300, 20)]
    creds = [(1, "C1", 20, date(2020, 1, 1), None), (1, "C2", 33, date(2020, 1, 1), None)]
    addresses = [(300, 1, "1.0", "2.0"), (300, 2, "3.0", "4.0")]
    folder = write_extract(spark, str(tmp_path), descriptor=DESCRIPTORS, edorg=ORGS, staff_assignment=rows,
                           staff=[staff_row(1)], staff_subject=subjects, staff_credential=creds,
                           edorg_address=addresses, staff_race=[(1, 10), (1, 10)])
    sy = snapshots.staff_years(spark, folder, AS_OF).collect()
    # two subjects x two credentials x two own addresses x (own addresses again as the district's)
    assert len(sy) == 16
    assert {r["District"] for r in sy} == {"Lone"}
    assert {r["RaceEthnic"] for r in sy} == {"White"}


def test_same_day_enrollments_multiply(spark, tmp_path):
    enrollments = [(1, 101, date(2022, 8, 20), date(2023, 5, 30), None, TS),
                   (1, 201, date(2022, 8, 20), date(2023, 5, 30), None, TS)]
    folder = write_extract(spark, str(tmp_path), descriptor=DESCRIPTORS, edorg=ORGS, enrollment=enrollments,
                           student_race=[(1, 100, 10), (1, 101, 11)])
    rows = snapshots.student_years(spark, folder, AS_OF).collect()
    assert len(rows) == 4
    assert sorted(r["SchoolId"] for r in rows) == [101, 101, 201, 201]
    labels = {r["SchoolId"]: r["RaceEthnic"] for r in rows}
    assert labels == {101: "White", 201: "None"}


def test_python_academic_year():
    assert academic_year_of(date(2025, 6, 30), 7) == 2024
    assert academic_year_of(date(2025, 7, 1), 7) == 2025


def test_strict_retention_fails_on_several_next_year_rows(spark, tmp_path):
    rows = [assignment(1, 101, date(2021, 8, 15), date(2022, 5, 31)),
            assignment(1, 102, date(2022, 8, 20), None), assignment(1, 201, date(2022, 8, 20), None)]
    folder = write_extract(spark, str(tmp_path), descriptor=DESCRIPTORS, edorg=ORGS, staff_assignment=rows,
                           staff=[staff_row(1)])
    relaxed = snapshots.staff_years(spark, folder, AS_OF).where("SchoolYearStart = 2021").collect()
    assert {r["RetentionStatus"] for r in relaxed} == {"RetainedDistrictNotSchool"}
    with pytest.raises(Exception, match="several rows the following year"):
        snapshots.staff_years(spark, folder, AS_OF, strict=True).collect()
