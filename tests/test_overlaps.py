"""Overlapping assignments against a brute-force pairing of every person's assignments.

All people and organizations below are made up for the test.
"""

import itertools
import random
from datetime import date, datetime, timedelta

from extract_builder import write_extract
from staffscope.plans import audits

TS = datetime(2020, 1, 1)
FAR = date(9999, 12, 31)


def brute_force(rows):
    valid = [r for r in rows if r[4] is None or r[4] >= r[3]]
    out = set()
    for x, y in itertools.combinations(valid, 2):
        if x[0] != y[0] or x[1] == y[1]:
            continue
        if x[3] <= (y[4] or FAR) and y[3] <= (x[4] or FAR):
            a, b = sorted([x, y], key=lambda r: (r[1], r[2], r[3]))
            end = min(a[4] or FAR, b[4] or FAR)
            out.add((a[0], a[1], a[2], a[3], b[1], b[2], b[3], max(a[3], b[3]), None if end == FAR else end))
    return out


def test_overlaps_match_brute_force(spark, tmp_path):
    rng = random.Random(7)
    rows = []
    # One person with a long, dense history across many organizations, plus a few ordinary people.
    for i in range(300):
        begin = date(1990, 1, 1) + timedelta(days=rng.randrange(0, 35 * 365))
        end = None if rng.random() < 0.1 else begin + timedelta(days=rng.randrange(-30, 3 * 365))
        rows.append((1, 100 + rng.randrange(12), 20 + rng.randrange(2), begin, end, "Teacher", TS))
    for staff in range(2, 30):
        for _ in range(rng.randrange(1, 5)):
            begin = date(2015, 1, 1) + timedelta(days=rng.randrange(0, 3000))
            end = None if rng.random() < 0.3 else begin + timedelta(days=rng.randrange(0, 900))
            rows.append((staff, 100 + rng.randrange(4), 20, begin, end, "Teacher", TS))
    # Same-day starts at two organizations, a zero-length range, an open range and an inverted range.
    rows += [(50, 100, 20, date(2020, 8, 1), date(2021, 6, 30), "Teacher", TS),
             (50, 101, 20, date(2020, 8, 1), None, "Teacher", TS),
             (50, 102, 20, date(2021, 6, 30), date(2021, 6, 30), "Teacher", TS),
             (50, 103, 20, date(2021, 1, 1), date(2020, 1, 1), "Teacher", TS)]
    # Keep one version per natural key, as the current-state table does.
    current = {}
    for r in rows:
        current[(r[0], r[1], r[2], r[3])] = r
    folder = write_extract(spark, str(tmp_path / "extract"), staff_assignment=list(current.values()))
    got = {tuple(r) for r in audits.overlapping_assignments(spark, folder).collect()}
    want = brute_force(list(current.values()))
    assert len(want) > 100
    assert got == want
