"""Career paths, adjusted retention and teacher shortage. People, schools and postings are made up for the test."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby
from random import Random

import pytest

from conftest import sf_dir
from extract_builder import write_extract
from staffscope.plans.adjusted_retention import adjusted_retention_by_campus
from staffscope.plans.careers import career_paths
from staffscope.plans.context import Context
from staffscope.plans.expansions import build_classified_years
from staffscope.plans.shortage import teacher_shortage_areas
from staffscope.plans.staff_reports import retention_rates_by_campus

AS_OF = date(2024, 3, 10)
TS = datetime(2023, 1, 1)
JOBS = {20: "Aide", 21: "Teacher", 22: "Principal", 23: "Teacher"}


def test_career_paths_equal_following_each_person(spark, tmp_path):
    pick = Random(3)
    rows = {}
    for _ in range(500):
        begin = date(2000, 1, 1) + timedelta(days=400 * pick.randrange(24))
        key = (pick.randrange(150), pick.choice([1, 2]), pick.choice([20, 21, 21, 22, 23, 99]), begin)
        rows[key] = (*key, pick.choice([None, begin, begin - timedelta(days=1), begin + timedelta(days=300)]), "Job", TS)
    folder = write_extract(spark, str(tmp_path), descriptor=[(i, "x", job, job, job) for i, job in JOBS.items()], staff_assignment=list(rows.values()))
    careers = defaultdict(list)
    for person, _, kind, begin, end, *_ in rows.values():
        if begin <= AS_OF and not (end and end < begin):
            careers[person].append((begin, kind))
    days = defaultdict(list)
    for steps in careers.values():
        path = [(job, next(same)[0]) for job, same in groupby(sorted(steps), lambda step: JOBS.get(step[1], "Unknown"))]
        days[tuple(job for job, _ in path)].append((path[-1][1] - path[0][1]).days)
    found = career_paths(spark, folder, AS_OF).collect()
    assert {tuple(r.Path): (r.Staff, r.MedianDays) for r in found} == {p: (len(d), sorted(d)[(len(d) - 1) // 2]) for p, d in days.items()}
    assert len(found) == len(days) > 20


def test_adjusted_retention_equals_averaging_over_people(spark):
    folder = sf_dir("0.01")
    ctx = Context(spark, folder)
    people = defaultdict(list)
    for r in build_classified_years(ctx).where(f"SchoolYearStart < {ctx.current_school_year}").collect():
        people[r.EducationOrganizationId, r.SchoolYearStart, r.StaffUSI].append(r)
    kinds, stayed = {}, {}
    for key, rows in people.items():
        kinds[key] = (key[1], min(r.StaffClassificationDescriptorId for r in rows), any(r.NewHire for r in rows), any(r.NearRetirement for r in rows))
        stayed[key] = any(r.RetentionStatus == "RetainedDistrictAndSchool" for r in rows)
    of_kind, expected = defaultdict(list), defaultdict(float)
    for key, kind in kinds.items():
        of_kind[kind].append(stayed[key])
    for key, kind in kinds.items():
        expected[key[:2]] += sum(of_kind[kind]) / len(of_kind[kind])
    found = adjusted_retention_by_campus(spark, folder).collect()
    assert {tuple(r)[:2]: r.ExpectedStayed for r in found} == {k: pytest.approx(v) for k, v in expected.items()}
    rates = {tuple(r)[:2]: (r.Staff, r.SameSchool) for r in retention_rates_by_campus(spark, folder).collect()}
    assert all((r.Staff, r.Stayed) == rates[tuple(r)[:2]] for r in found)
    assert all(r.RetentionIndex == (pytest.approx(r.Stayed / r.ExpectedStayed) if r.ExpectedStayed else None) for r in found)


def test_shortage_of_one_district(spark, tmp_path):
    kinds = [(20, "x", "Teacher"), (21, "x", "Nurse"), (40, "x", "Art"), (41, "x", "Latin"), (60, "x", "Emergency"), (61, "x", "Standard"),
             (70, "x", "Filled"), (71, "x", "Not Filled")]
    orgs = [(1, "District", "LocalEducationAgency", None, None, TS), (2, "Oak", "School", 1, None, TS), (3, "Elm", "School", 1, None, TS)]
    jobs = [(person, org, kind, date(2023, 8, 1), None, "Job", TS) for person, org, kind in
            [(1, 2, 20), (1, 3, 20), (2, 2, 20), (3, 2, 20), (4, 2, 20), (5, 2, 21), (6, 3, 20), (7, 99, 20), (8, 3, 20)]]
    # The eighth person teaches at one school and has a subject at another only.
    teach = [(person, org, 40) for person, org in [(1, 2), (1, 3), (2, 2), (3, 2), (4, 2), (5, 2), (6, 3), (7, 99), (8, 2)]] + [(1, 2, 999)]
    held = [(1, "a", 61, date(2020, 1, 1), None), (2, "b", 60, date(2020, 1, 1), None), (3, "c", 61, date(2020, 1, 1), date(2023, 6, 30)),
            (4, "d", None, date(2020, 1, 1), date(2023, 7, 1))]
    postings = [(2, f"R{n}", kind, "Post", posted, removed, result, subjects, TS) for n, (kind, posted, removed, result, subjects) in enumerate([
        (20, date(2023, 8, 1), None, None, [40, 40, 41]), (20, date(2023, 9, 1), date(2023, 10, 1), 71, [40]), (20, date(2023, 9, 1), date(2023, 10, 1), 70, [40]),
        (21, date(2023, 9, 1), None, None, [40]), (20, date(2024, 3, 11), None, None, [40]), (20, date(2023, 7, 31), date(2024, 3, 11), None, [41]),
        (20, date(2014, 7, 1), None, None, [41]), (20, None, None, None, [41])])]
    folder = write_extract(spark, str(tmp_path), edorg=orgs, descriptor=[(*k, k[2], k[2]) for k in kinds], staff_assignment=jobs, staff_subject=teach,
                           staff_credential=held, open_position=postings)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in teacher_shortage_areas(spark, folder, AS_OF).collect()}
    # Of five art teachers, one has only an emergency credential, one an expired one, one none.
    assert found == {(1, "Art", 2023): (5, 3, 2, pytest.approx(5 / 7)), (1, "Latin", 2023): (0, 0, 1, 1.0), (1, "Latin", 2022): (0, 0, 1, 1.0)}
