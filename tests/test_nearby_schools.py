"""Nearest staffed schools against measuring the way to every school. All rows are made up for the test."""

from datetime import date, datetime
from math import asin, cos, radians, sin, sqrt
from random import Random

import pytest

from extract_builder import write_extract
from staffscope.plans.nearby_schools import nearest_schools, nearest_staffed_schools, places

TS = datetime(2024, 1, 1)
DAY = date(2024, 1, 1)


def way(a, b):
    """Haversine distance in km of two (latitude, longitude)."""
    (p, m), (q, n) = (tuple(map(radians, x)) for x in (a, b))
    return 2 * 6371 * asin(min(1, sqrt(sin((q - p) / 2) ** 2 + cos(p) * cos(q) * sin((n - m) / 2) ** 2)))


def test_equals_trying_every_school(spark):
    pick = Random(5)
    spots = {}
    for org in range(240):
        centre = pick.choice([(31.0, -97.0), (31.0, -97.0), (-16.5, 179.99), (89.9, 10.0), (0.0, 0.0)])
        width = pick.choice([0.001, 0.05, 0.05, 5])
        spots[org] = [(max(-90, min(90, centre[0] + pick.gauss(0, width))), (centre[1] + pick.gauss(0, width) + 180) % 360 - 180)
                      for _ in range(pick.choice([0, 1, 1, 2]))]
    spots[7] = spots[8] = [(31.0, -97.0)]
    addresses = [(org, 50, f" {lat:.9f}", f"{lon:.9f}\t") for org, at in spots.items() for lat, lon in at]
    located = places(spark.createDataFrame(addresses, "EducationOrganizationId long, AddressTypeDescriptorId long, Latitude string, Longitude string"),
                     spark.createDataFrame([(50, "Physical")], "DescriptorId long, CodeValue string"))
    staffed = [(org, subject, 1 + org % 3) for org in spots for subject in ("Art", "Mathematics", "Latin")
               if pick.random() < {"Art": 0.9, "Mathematics": 0.3, "Latin": 0.01}[subject]]
    wanted = [(org, subject) for org in range(0, 240, 3) for subject in ("Art", "Mathematics", "Latin", "Dance")]
    found = nearest_schools(spark.createDataFrame(wanted, "OrganizationId long, Subject string"),
                            spark.createDataFrame(staffed, "SchoolId long, Subject string, Teachers long"), located, 4).collect()
    expected = {}
    for org, subject in wanted:
        ways = sorted((round(min(way(a, b) for a in spots[org] for b in spots[school]), 3), school, teachers)
                      for school, taught, teachers in staffed if taught == subject and school != org and spots[org] and spots[school])
        for rank, (km, school, teachers) in enumerate(ways[:4], 1):
            expected[org, subject, rank] = (school, teachers, pytest.approx(km, abs=0.0011))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected) > 400


def test_who_counts_as_teacher_and_place(spark, tmp_path):
    orgs = [(1, "District", "LocalEducationAgency", None, None, TS)] + [(n, f"S{n}", "School", 1, None, TS) for n in range(2, 9)]
    kinds = [(20, "x", "Teacher", "T", "T"), (40, "x", "Art", "A", "A"), (41, "y", "Art", "A", "A"), (50, "x", "Physical", "P", "P"), (51, "x", "Mailing", "M", "M")]
    addresses = [(2, 50, "31.0", "-97.0"), (3, 50, "31.1", "-97.0"), (4, 51, "31.0", "-97.0"), (5, 50, "", None), (6, 50, "91", "0"),
                 (7, 50, "31.2", "-97.0"), (8, 50, "1e1", "x"), (1, 50, "31.0", "-97.0")]
    jobs = [(s, org, 20, date(2020, 8, 1), end, "Job", TS) for s, org, end in
            [(1, 3, None), (2, 3, date(2023, 6, 1)), (3, 4, None), (4, 5, None), (5, 6, None), (6, 7, None), (7, 1, None), (8, 2, None), (9, 8, None)]]
    teach = [(s, org, 40) for s, org in [(1, 3), (2, 3), (3, 4), (4, 5), (5, 6), (7, 1), (8, 2), (9, 8)]] + [(1, 3, 41), (6, 7, 41), (6, 3, 40)]
    postings = [(2, "R1", 20, "Post", DAY, None, None, [40, 41, 40, 99], TS), (2, "closed", 20, "Post", DAY, DAY, None, [40], TS),
                (5, "nowhere", 20, "Post", DAY, None, None, [40], TS), (2, "none", 20, "Post", DAY, None, None, None, TS)]
    folder = write_extract(spark, str(tmp_path), edorg=orgs, descriptor=kinds, edorg_address=addresses, staff_assignment=jobs,
                           staff_subject=teach, open_position=postings)
    found = nearest_staffed_schools(spark, folder, DAY).collect()
    assert sorted(tuple(r) for r in found) == [(2, "R1", "Art", 1, 3, 1, 11.119), (2, "R1", "Art", 2, 7, 1, 22.239)]
