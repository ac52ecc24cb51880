"""Streams equal the batch jobs whatever the batching; publishing is restartable."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root, sf_dir
from helpers import rows_of_spark
from staffscope.operators.versions import current_versions
from staffscope.plans import audits, publish, snapshots, vacancy_reports
from staffscope.sources.schemas import NATURAL_KEYS
from staffscope.sources.store import TableStore
from staffscope.streaming import changes


def _split(spark, folder, table, out, parts, seed):
    (spark.read.parquet(f"{folder}/{table}.parquet").orderBy(F.rand(seed)).repartition(parts)
     .write.parquet(out))
    return out


def test_assignment_stream_equals_upsert_and_survives_restart(spark, tmp_path):
    folder = sf_dir("0.001")
    src = _split(spark, folder, "staff_assignment", str(tmp_path / "src"), 4, 1)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    staged = tmp_path / "staged"
    staged.mkdir()
    # First run sees half the files, as if stopped there; the rerun sees all.
    for f in files[:2]:
        os.link(os.path.join(src, f), staged / f)
    changes.assignment_change_stream(spark, folder, target=str(tmp_path / "job"), source=str(staged), max_files=1)
    for f in files[2:]:
        os.link(os.path.join(src, f), staged / f)
    got = changes.assignment_change_stream(spark, folder, target=str(tmp_path / "job"), source=str(staged),
                                           max_files=1)
    want = current_versions(spark.read.parquet(f"{folder}/staff_assignment.parquet"), "staff_assignment")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_replaced_extract_is_read_anew(spark, tmp_path):
    """Progress goes on while files are added, and starts again once the extract is another one."""
    rows = spark.read.parquet(f"{sf_dir('0.001')}/staff_assignment.parquet").limit(9).collect()
    schema, path = spark.read.parquet(f"{sf_dir('0.001')}/staff_assignment.parquet").schema, f"{tmp_path}/staff_assignment.parquet"

    def streamed(part, mode):
        spark.createDataFrame(part, schema).coalesce(1).write.mode(mode).parquet(path)
        return rows_of_spark(changes.assignment_change_stream(spark, str(tmp_path)))

    def current(part):
        return rows_of_spark(current_versions(spark.createDataFrame(part, schema), "staff_assignment"))
    assert streamed(rows[:3], "overwrite") == current(rows[:3])
    assert streamed(rows[3:5], "append") == current(rows[:5])
    assert streamed(rows[5:], "overwrite") == current(rows[5:])


def test_vacancy_stream_equals_batch(spark, tmp_path):
    folder = sf_dir("0.001")
    src = _split(spark, folder, "open_position", str(tmp_path / "src"), 3, 2)
    got = changes.vacancy_stream(spark, folder, target=str(tmp_path / "job"), source=src, max_files=1)
    assert rows_of_spark(got) == rows_of_spark(vacancy_reports.vacancy_counts_by_district_month(spark, folder))


def test_enrollment_stream_equals_batch(spark, tmp_path):
    folder = sf_dir("0.001")
    src = _split(spark, folder, "enrollment", str(tmp_path / "src"), 3, 3)
    got = changes.enrollment_event_stream(spark, folder, target=str(tmp_path / "job"), source=src, max_files=1)
    want = changes.school_enrollment_counts(
        current_versions(spark.read.parquet(f"{folder}/enrollment.parquet"), "enrollment"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_publish_twice_gives_same_tables(spark, tmp_path):
    folder = sf_dir("0.001")
    first = rows_of_spark(publish.publish_snapshots(spark, folder, target=str(tmp_path)))
    second = rows_of_spark(publish.publish_snapshots(spark, folder, target=str(tmp_path)))
    assert first == second
    store = TableStore(spark, str(tmp_path))
    assert len(store.committed_versions("staff_years")) == 2


def test_uncommitted_version_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write("t", spark.range(3))
    # A half-written later version: data files but no commit marker.
    broken = tmp_path / "t" / "v00000002-deadbeef0000"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not parquet")
    assert store.read("t").count() == 3


@pytest.mark.parametrize("folder", [sf_dir("0.001"), os.path.join(data_root(), "odd")], ids=os.path.basename)
def test_ingest_counts(spark, tmp_path, folder):
    summary = {r["table_name"]: r for r in publish.ingest_raw_extracts(spark, folder, target=str(tmp_path)).collect()}
    assert len(summary) == 12
    invalid = {}
    for r in audits.quarantine_invalid_rows(spark, folder).select("source_table", "row_key").distinct().collect():
        invalid[r["source_table"]] = invalid.get(r["source_table"], 0) + 1
    for table, row in summary.items():
        raw = spark.read.parquet(f"{folder}/{table}.parquet")
        assert row["rows_read"] == raw.count(), table
        assert row["rows_distinct"] == raw.distinct().count(), table
        if table in NATURAL_KEYS:
            assert row["rows_current"] == current_versions(raw, table).count(), table
        else:
            assert row["rows_current"] == raw.distinct().count(), table
        assert row["rows_invalid"] == invalid.get(table, 0), table


def test_snapshot_views_answer_sql(spark):
    folder = sf_dir("0.001")
    names = publish.register_snapshot_views(spark, folder)
    assert names == ["staff_years", "student_years", "vacancy_months", "population_demographics"]
    from staffscope.plans import snapshots
    via_sql = spark.sql("SELECT * FROM population_demographics")
    assert rows_of_spark(via_sql) == rows_of_spark(snapshots.population_demographics(spark, folder))
    assert spark.sql("SELECT count(*) FROM staff_years").first()[0] == snapshots.staff_years(spark, folder).count()


def test_fused_month_expansion_equals_branch_union(spark):
    from staffscope.operators.sets import union_vacancy_months
    from staffscope.plans.expansions import expand_closed_months, expand_open_months, expand_posting_months
    postings = spark.read.parquet(f"{sf_dir('0.01')}/open_position.parquet").select(
        "EducationOrganizationId", "RequisitionNumber", "DatePosted", "DatePostingRemoved")
    fused = expand_posting_months(postings)
    branches = union_vacancy_months(expand_open_months(postings), expand_closed_months(postings))
    assert rows_of_spark(fused) == rows_of_spark(branches)


@pytest.mark.parametrize("job, name", [
    (snapshots.student_years, "student_years"), (snapshots.vacancy_months, "vacancy_months"),
    (snapshots.population_demographics, "population_demographics"),
    (audits.quarantine_invalid_rows, "quarantine_invalid_rows"), (audits.assignment_change_history, "assignment_change_history")])
def test_results_are_published_under_their_names(spark, tmp_path, job, name):
    folder = sf_dir("0.001")
    rows = rows_of_spark(job(spark, folder, target=str(tmp_path)))
    assert rows and rows_of_spark(spark.table(name)) == rows
    job(spark, folder, target=str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert len(store.committed_versions(name)) == 2
    assert rows_of_spark(store.read(name)) == rows
