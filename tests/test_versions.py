"""The upsert merge depends only on the set of rows: any increments, any order."""

import random

from conftest import sf_dir
from helpers import rows_of_spark
from staffscope.operators.versions import current_versions, merge_versions
from staffscope.plans import current


def _increments(df, parts, seed):
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // parts)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def test_incremental_merge_equals_full_merge(spark):
    for table in ["staff_assignment", "enrollment", "open_position"]:
        raw = spark.read.parquet(f"{sf_dir('0.001')}/{table}.parquet")
        want = rows_of_spark(current_versions(raw, table))
        state = None
        for chunk in _increments(raw, 4, seed=len(table)):
            state = merge_versions(state, spark.createDataFrame(chunk, raw.schema), table)
            state = spark.createDataFrame(state.collect(), raw.schema)
        assert rows_of_spark(state) == want, table


def test_late_older_version_never_wins(spark):
    from datetime import date, datetime
    schema = "StaffUSI bigint, EducationOrganizationId bigint, StaffClassificationDescriptorId bigint, " \
             "BeginDate date, EndDate date, PositionTitle string, LastModifiedDate timestamp_ntz"
    newer = (1, 2, 3, date(2020, 8, 1), date(2021, 6, 1), "B", datetime(2021, 7, 1))
    older = (1, 2, 3, date(2020, 8, 1), None, "A", datetime(2020, 9, 1))
    state = merge_versions(None, spark.createDataFrame([newer], schema), "staff_assignment")
    state = merge_versions(state, spark.createDataFrame([older, older], schema), "staff_assignment")
    assert [tuple(r) for r in state.collect()] == [newer]


def test_tie_prefers_open_end_then_greatest_title(spark):
    from datetime import date, datetime
    schema = "StaffUSI bigint, EducationOrganizationId bigint, StaffClassificationDescriptorId bigint, " \
             "BeginDate date, EndDate date, PositionTitle string, LastModifiedDate timestamp_ntz"
    at = datetime(2021, 7, 1)
    rows = [(1, 2, 3, date(2020, 8, 1), date(2021, 6, 1), "Z", at),
            (1, 2, 3, date(2020, 8, 1), None, None, at),
            (1, 2, 3, date(2020, 8, 1), None, "A", at)]
    out = merge_versions(None, spark.createDataFrame(rows, schema), "staff_assignment").collect()
    assert [tuple(r) for r in out] == [rows[2]]


def test_upsert_rerun_is_idempotent(spark, tmp_path):
    first = rows_of_spark(current.assignment_upsert(spark, sf_dir("0.001"), target=str(tmp_path)))
    second = rows_of_spark(current.assignment_upsert(spark, sf_dir("0.001"), target=str(tmp_path)))
    assert first == second
