"""Withholding small counts. All headcounts are made up for the test."""

import random
from collections import defaultdict
from itertools import combinations_with_replacement

import pytest

from staffscope.plans.public_release import withhold_small_counts

SCHEMA = "Campus string, District string, SchoolYear string, RaceEthnic string, TypeOf string, People bigint"


def release(spark, groups, min_size=10):
    """The released groups by campus: {label: (People, Withheld, GroupTotal)}."""
    rows = [(campus, None, "2023-2024", f"r{i}", "Staff", n) for campus, values in groups.items() for i, n in enumerate(values)]
    out = defaultdict(dict)
    for r in withhold_small_counts(spark.createDataFrame(rows, SCHEMA).repartition(3), min_size).collect():
        out[r.Campus][r.RaceEthnic] = (r.People, r.Withheld, r.GroupTotal)
    return out


@pytest.mark.parametrize(("values", "withheld", "total"), [
    ([30, 12, 50], [], 92),
    ([30, 3, 50], [0, 1], 83),          # the 3 alone would be the total less the others
    ([4, 5, 50, 20], [0, 1, 3], 79),    # 4 and 5 sum to 9 only
    ([4, 6, 50], [0, 1], 60),
    ([12, 3, 12], [0, 1], 27),          # equal values: the first label goes
    ([3], [0], None),
    ([2, 3], [0, 1], None),
    ([10], [], 10),
])
def test_hand_worked_groups(spark, values, withheld, total):
    found = release(spark, {None: values})[None]
    assert [i for i in range(len(values)) if found[f"r{i}"][1]] == withheld
    assert all(found[f"r{i}"] == (None if i in withheld else n, i in withheld, total) for i, n in enumerate(values))


def test_no_withheld_value_can_be_worked_out(spark):
    """For each withheld value, another set of counts would have given the same public rows and total."""
    pick = random.Random(4)
    groups = {f"c{n}": [pick.choice([1, 2, 4, 7, 9, 10, 11, 25]) for _ in range(pick.randrange(1, 5))] for n in range(150)}
    found = release(spark, groups)
    for campus, values in groups.items():
        hidden = [n for i, n in enumerate(values) if found[campus][f"r{i}"][1]]
        total = found[campus]["r0"][2]
        if not hidden or total is None:
            assert not hidden or sum(values) < 10
            continue
        left = total - sum(n for n, _, _ in found[campus].values() if n)
        assert left == sum(hidden) >= 10
        worlds = [w for w in combinations_with_replacement(range(1, left), len(hidden)) if sum(w) == left and min(w) < 10]
        assert len(hidden) > 1 and len(worlds) > 1


def test_other_sizes_and_empty_table(spark):
    assert not any(w for _, w, _ in release(spark, {"a": [3, 4]}, 3)["a"].values())
    assert release(spark, {"a": [3, 4, 90]}, 50)["a"] == {"r0": (None, True, 97), "r1": (None, True, 97), "r2": (None, True, 97)}
    assert withhold_small_counts(spark.createDataFrame([], SCHEMA)).isEmpty()
