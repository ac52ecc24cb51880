"""Coverage reports against a count day by day. All people and schools are made up for the test."""

from datetime import date, datetime, timedelta
from random import Random

import pytest

from extract_builder import write_extract
from staffscope.plans.coverage import credential_coverage_gaps, substitute_coverage_by_school

AS_OF = date(2024, 3, 10)
FIRST = date(2023, 12, 20)
TS = datetime(2023, 1, 1)
DESCRIPTORS = [(20, "uri://x/StaffClassificationDescriptor", "Teacher", "Teacher", "Teacher"),
               (21, "uri://x/StaffClassificationDescriptor", "Nurse", "Nurse", "Nurse")]
ORGS = [(100, "North", "LocalEducationAgency", None, None, TS), (101, "Oak", "School", 100, None, TS),
        (102, "Elm", "School", 100, None, TS)]


def some_day(random, span=90):
    return FIRST + timedelta(days=random.randrange(span))


def days(begin, end):
    return [begin + timedelta(days=i) for i in range((end - begin).days + 1)]


@pytest.fixture(scope="module")
def rows():
    """Assignments and credentials with ties, one-day and reversed spans, open ends and unknown people."""
    random = Random(5)
    assignments, credentials = {}, []
    for staff in range(1, 25):
        for _ in range(random.randrange(1, 3)):
            begin = some_day(random)
            end = random.choice([None, begin, begin + timedelta(days=random.randrange(-2, 40))])
            key = (staff, random.choice([100, 101, 102, 999]), random.choice([20, 20, 20, 21]), begin)
            assignments[key] = (*key, end, "Post", TS)
        for n in range(random.choice([0, 1, 3])):
            begin = some_day(random)
            credentials.append((staff, f"C{n}", 20, begin, random.choice([None, begin + timedelta(days=random.randrange(-1, 30))])))
    return list(assignments.values()), credentials


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory, rows):
    return write_extract(spark, str(tmp_path_factory.mktemp("coverage")), descriptor=DESCRIPTORS, edorg=ORGS,
                         staff_assignment=rows[0], staff_credential=rows[1])


def teaching(assignments):
    return [a for a in assignments if a[2] == 20 and (a[4] is None or a[4] >= a[3])]


def test_credential_gaps_match_single_days(spark, extract, rows):
    expected = set()
    for staff, org, kind, begin, end, *_ in teaching(rows[0]):
        own = [(c[3], c[4] or date.max) for c in rows[1] if c[0] == staff]
        free = [d for d in days(begin, min(end or AS_OF, AS_OF)) if not any(a <= d <= b for a, b in own)]
        starts = [d for d in free if d - timedelta(days=1) not in free]
        stops = [d for d in free if d + timedelta(days=1) not in free]
        expected |= {(staff, org, kind, begin, a, b, (b - a).days + 1, bool(own)) for a, b in zip(starts, stops, strict=True)}
    found = [tuple(r) for r in credential_coverage_gaps(spark, extract, AS_OF).collect()]
    assert expected and set(found) == expected and len(found) == len(expected)


def test_substitute_days_match_single_days(spark, extract, rows):
    expected = {}
    for school in (101, 102):
        here = [a for a in teaching(rows[0]) if a[1] == school]
        for day in days(FIRST, AS_OF):
            if any(a[4] and a[4] < day and not any(b is not a and a[4] <= b[3] <= day for b in here) for a in here):
                key = (school, day.replace(day=1))
                expected[key] = expected.get(key, 0) + 1
    found = {(r["SchoolId"], r["Month"]): r["UncoveredDays"] for r in substitute_coverage_by_school(spark, extract, AS_OF).collect()}
    assert expected and found == expected


def test_empty_tables_give_no_rows(spark, tmp_path):
    folder = write_extract(spark, str(tmp_path), descriptor=DESCRIPTORS, edorg=ORGS)
    assert credential_coverage_gaps(spark, folder, AS_OF).isEmpty()
    assert substitute_coverage_by_school(spark, folder, AS_OF).isEmpty()
