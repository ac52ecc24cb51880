"""Survival curves and restated counts against counts day by day. All rows are made up for the test."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import pytest

from extract_builder import write_extract
from staffscope.plans.posting_survival import vacancy_survival_curves
from staffscope.plans.restated_counts import restated_counts, staff_counts_as_then_known

AS_OF = date(2024, 3, 10)
TS = datetime(2024, 1, 1)
LOG = ("ChangeId long, StaffUSI long, EducationOrganizationId long, StaffClassificationDescriptorId long, BeginDate date, "
       "EndDate date, ChangeKind string, RecordedAt timestamp")


def test_survival_equals_following_every_posting(spark, tmp_path):
    pick = Random(2)
    orgs = [(1, "D", "LocalEducationAgency", None, None, TS), (2, "S", "School", 1, None, TS), (3, "E", "LocalEducationAgency", None, None, TS)]
    kinds = [(20, "x", "Teacher", "T", "T"), (21, "x", "Nurse", "N", "N")]
    postings = []
    for number in range(400):
        posted = pick.choice([None] + [AS_OF - timedelta(days=n) for n in range(-3, 40)])
        removed = pick.choice([None, (posted or AS_OF) + timedelta(days=pick.randrange(-2, 25))])
        postings.append((pick.choice([1, 2, 3, 99]), f"R{number}", pick.choice([20, 21, 77]), "Post", posted, removed, None, None, TS))
    folder = write_extract(spark, str(tmp_path), edorg=orgs, descriptor=kinds, open_position=postings)
    groups = defaultdict(list)
    for org, _, kind, _, posted, removed, *_ in postings:
        if posted and posted <= AS_OF and not (removed and removed < posted):
            ended = removed is not None and removed <= AS_OF
            groups[{1: 1, 2: 1, 3: 3}.get(org), {20: "Teacher", 21: "Nurse"}.get(kind)].append((((removed if ended else AS_OF) - posted).days, ended))
    expected = {}
    for key, seen in groups.items():
        share = 1.0
        for day in range(60):
            ended, at_risk = sum(e and d == day for d, e in seen), sum(d >= day for d, _ in seen)
            if ended:
                share *= 1 - ended / at_risk
                expected[(*key, day)] = (at_risk, ended, pytest.approx(share, abs=1e-12))
    found = vacancy_survival_curves(spark, folder, AS_OF).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected) > 50


def test_restated_counts_equal_replaying_the_log(spark):
    pick = Random(6)
    log = []
    for change in range(900):
        begin = date(2023, 1, 1) + timedelta(days=30 * pick.randrange(14))
        end = pick.choice([None, begin + timedelta(days=pick.randrange(-5, 300)), date(2023, 5, 31), date(2023, 6, 30)])
        recorded = pick.choice([datetime(2023, 4, 30, 23, 59, 59), datetime(2023, 5, 1), datetime(2022, 12, 1) + timedelta(hours=pick.randrange(14_000))])
        log.append((change, pick.randrange(60), pick.randrange(3), 20, begin, end, pick.choice(["Added", "Changed", "Changed", "Deleted"]), recorded))
    months = [date(2023 + m // 12, m % 12 + 1, 1) for m in range(1, 15)]

    def in_force(day, until):
        states = {}
        for row in sorted(log, key=lambda r: (r[7], r[0])):
            if row[7] < until:
                states[row[1:5]] = row
        return {(r[2], r[1]) for r in states.values() if r[6] != "Deleted" and r[4] <= day and (r[5] is None or r[5] >= day)}

    expected = {}
    for month, following in zip(months, months[1:]):
        day = following - timedelta(days=1)
        then, now = in_force(day, datetime(following.year, following.month, 1)), in_force(day, datetime.max)
        for org in {o for o, _ in then | now}:
            one, two = ({s for o, s in side if o == org} for side in (then, now))
            expected[org, month] = (len(one), len(two), len(two - one), len(one - two))
    found = restated_counts(spark.createDataFrame(log, LOG).repartition(4), months[0], months[-2]).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected) > 30


def test_default_months(spark, tmp_path):
    rows = [(1, 5, 9, 20, date(2020, 1, 1), None, "Added", datetime(2020, 1, 1)), (2, 6, 9, 20, date(2024, 1, 31), None, "Added", datetime(2024, 1, 31, 8))]
    spark.createDataFrame(rows, LOG).write.parquet(f"{tmp_path}/staff_assignment_log.parquet")
    found = {r.Month: tuple(r)[2:] for r in staff_counts_as_then_known(spark, str(tmp_path)).collect()}
    assert len(found) == 24 and min(found) == date(2022, 2, 1)
    assert found[date(2024, 1, 1)] == (2, 2, 0, 0) and found[date(2023, 12, 1)] == (1, 1, 0, 0)
