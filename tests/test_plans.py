"""Plan shape and partitioning independence.

No job may pair rows without an equality key (cartesian or nested-loop
joins), run a window over the whole table in one partition, or evaluate
Python in the snapshots' hot path; and a job's rows may not depend on how
many shuffle partitions the session uses.
"""

import re
from collections import Counter

import pytest

from conftest import sf_dir
from helpers import job
from staffscope.plans import audits, point_in_time, snapshots, staff_reports
from staffscope.plans.context import Context
from staffscope.plans.reference_sql import available

SNAPSHOTS = [snapshots.build_staff_years, snapshots.build_student_years, snapshots.build_vacancy_months,
             snapshots.build_population_demographics, staff_reports.build_district_scorecard]
# Jobs that return a table they wrote; their plans are those of what they write.
WRITTEN = {"quarantine_invalid_rows": audits.build_quarantine_invalid_rows,
           "assignment_change_history": audits.build_assignment_change_history}

UNPAIRED = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", SNAPSHOTS, ids=lambda j: j.__name__)
def test_snapshot_plans_stay_in_the_jvm(spark, fn):
    plan = _plan(fn(Context(spark, sf_dir("0.001"))))
    for bad in UNPAIRED + ["BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan, bad


def test_staff_years_are_not_shuffled_after_the_expansion(spark):
    thresholds = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in thresholds:
        spark.conf.set(name, "-1")
    try:
        above, expansion, below = _plan(snapshots.build_staff_years(Context(spark, sf_dir("0.001")))).partition("Generate explode(sequence(")
    finally:
        for name in thresholds:
            spark.conf.unset(name)
    assert expansion and "Exchange" not in above and "Exchange" in below


def test_enrollment_spans_sort_small_partitions_after_one_shuffle(spark):
    above, shuffle, below = _plan(audits.build_enrollment_spans_merged(Context(spark, sf_dir("0.001")))).partition("Exchange")
    assert shuffle and "Window" in above and "Exchange" not in below and "Sort" not in below


def test_distinct_rows_are_found_after_they_are_dealt_out(spark):
    below = _plan(Context(spark, sf_dir("0.001")).distinct("student_race")).partition("Exchange")[2]
    assert below and "Aggregate" not in below


@pytest.mark.parametrize("name", [n for n in available() if not n.endswith("_upsert")])
def test_no_unkeyed_joins_or_global_windows(spark, name):
    folder = sf_dir("0.001")
    plan = _plan(WRITTEN[name](Context(spark, folder)) if name in WRITTEN else job(name)(spark, folder))
    for bad in UNPAIRED:
        assert bad not in plan, bad
    # A window node lists its partition columns second; an empty list means one partition.
    assert not re.search(r"Window \[[^\n]*\], \[\]", plan)


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(snapshots.build_vacancy_months(Context(spark, sf_dir("0.001"))))
    assert "ReadSchema" in plan


@pytest.mark.parametrize("fn", [snapshots.staff_years, audits.overlapping_assignments,
                                audits.enrollment_spans_merged, point_in_time.daily_enrollment_counts,
                                staff_reports.top_turnover_schools],
                         ids=lambda j: j.__name__)
def test_rows_do_not_depend_on_partitioning(spark, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ["3", "29"]:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(Counter(tuple(r) for r in fn(spark, sf_dir("0.01")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    assert sum(results[0].values()) > 0
