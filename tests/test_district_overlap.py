"""Estimated staff in common against exact sets."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from extract_builder import write_extract
from staffscope.plans.context import Context
from staffscope.plans.district_overlap import SKETCH_SIZE, district_staff_overlap, staff_overlap, summarize_district_years
from staffscope.plans.expansions import build_staff_assignment_years


def test_any_years_from_stored_summaries(spark, tmp_path):
    folder = sf_dir("0.1")
    ctx = Context(spark, folder)
    rows = (build_staff_assignment_years(ctx).join(ctx.org_dim.select("EducationOrganizationId", "LEAId"), "EducationOrganizationId")
            .select("LEAId", "SchoolYearStart", "StaffUSI").distinct().collect())
    summaries = summarize_district_years(spark, folder, target=str(tmp_path))
    assert summaries.count() == len({r[:2] for r in rows})
    last = max(r.SchoolYearStart for r in rows)
    for first, to in ((None, None), (last - 3, last - 1), (last, None), (None, last - 20)):
        staff = {}
        for district, year, person in rows:
            if (first is None or year >= first) and (to is None or year <= to):
                staff.setdefault(district, set()).add(person)
        found = {(r.LEAId_a, r.LEAId_b): tuple(r)[2:] for r in staff_overlap(summaries, first, to).collect()}
        assert set(found) == set(combinations(sorted(staff), 2))
        for (a, b), (in_a, in_b, both) in found.items():
            assert in_a == pytest.approx(len(staff[a]), rel=0.05, abs=2) and in_b == pytest.approx(len(staff[b]), rel=0.05, abs=2)
            assert abs(both - len(staff[a] & staff[b])) <= max(2, 0.05 * len(staff[a] | staff[b]))


def test_large_districts_stay_within_the_error(spark):
    people = spark.range(300_000).selectExpr("id", "explode(filter(array(1L, 2L), d -> id % 3 != d)) as LEAId")
    sketches = people.groupBy("LEAId", F.lit(2020).alias("SchoolYearStart")).agg(F.theta_sketch_agg("id", SKETCH_SIZE).alias("Staff"))
    [row] = staff_overlap(sketches).collect()
    assert row.ApproxStaff_a == pytest.approx(200_000, rel=0.05) and row.ApproxBoth == pytest.approx(100_000, abs=15_000)


def test_no_staff(spark, tmp_path):
    folder = write_extract(spark, str(tmp_path / "in"))
    assert district_staff_overlap(spark, folder, target=str(tmp_path / "out")).collect() == []
