"""What changed between two refreshes of the published datasets. All rows are made up for the test."""

from collections import Counter
from datetime import date, datetime

from conftest import sf_dir
from extract_builder import write_extract
from helpers import rows_of_spark
from staffscope.plans import publish, snapshots
from staffscope.sources.store import TableStore


def test_bags_of_rows(spark):
    def bag(*rows):
        return spark.createDataFrame(list(rows), "SchoolYear string, Name string")
    before = bag(("a", "x"), ("a", "x"), ("a", None), (None, "x"))
    after = bag(("a", "x"), ("a", None), ("a", None), ("a", None), ("b", "y"))
    found = {r.SchoolYear: tuple(r)[1:] for r in publish.row_changes(before, after).collect()}
    assert found == {"a": (3, 4, 2, 1), "b": (0, 1, 1, 0), None: (1, 0, 0, 1)}


def test_copies_can_count_once_and_nulls_keep_their_column(spark):
    schema = "SchoolYear string, Name string, Other string"
    before = spark.createDataFrame([("a", "x", None), ("a", "x", None), ("a", "y", "y")], schema)
    after = spark.createDataFrame([("a", None, "x"), ("a", "y", "y"), ("a", "y", "y")], schema)
    assert [tuple(r) for r in publish.row_changes(before, after, once=True).collect()] == [("a", 2, 2, 1, 1)]


def test_whole_rows_are_not_shuffled(spark):
    rows = spark.createDataFrame([("a", "x")], "SchoolYear string, Name string")
    plan = publish.row_changes(rows, rows)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("Name#" in line for line in exchanges)


def test_late_records_show_as_changes(spark, tmp_path):
    """One assignment was ended late, another entered late; a third was recorded after both refreshes."""
    old, late, future = datetime(2023, 9, 1), datetime(2024, 2, 10, 23, 59), datetime(2024, 4, 1)
    begin = date(2022, 8, 1)
    rows = [(1, 10, 20, begin, None, "a", old), (1, 10, 20, begin, date(2023, 6, 30), "a", late), (2, 10, 20, begin, None, "b", late),
            (3, 10, 20, begin, None, "c", future)]
    folder = write_extract(spark, str(tmp_path / "in"), staff_assignment=rows)
    target = str(tmp_path / "out")
    found = {(r.dataset, r.SchoolYear): tuple(r)[2:] for r in
             publish.published_dataset_changes(spark, folder, date(2024, 2, 9), date(2024, 2, 10), target).collect()}
    assert found == {("staff_years", "2022-2023"): (1, 2, 2, 1), ("staff_years", "2023-2024"): (1, 1, 1, 1),
                     ("population_demographics", "2022-2023"): (1, 2, 1, 0), ("population_demographics", "2023-2024"): (1, 1, 1, 1)}
    assert {r.TeacherID for r in spark.table("staff_years").collect()} == {1, 2}


def test_equal_dates_give_no_changes(spark, tmp_path):
    folder = sf_dir("0.001")
    rows = publish.published_dataset_changes(spark, folder, date(2026, 1, 31), date(2026, 1, 31), str(tmp_path)).collect()
    assert {r.dataset for r in rows} == {"staff_years", "student_years", "vacancy_months", "population_demographics"}
    assert all(r.RowsBefore == r.RowsAfter and r.RowsAdded == r.RowsRemoved == 0 for r in rows)


def test_stacked_roster_equals_the_one_from_the_extracts(spark, tmp_path):
    folder = sf_dir("0.001")
    counts = publish.publish_snapshots(spark, folder, target=str(tmp_path)).collect()
    roster = rows_of_spark(TableStore(spark, str(tmp_path)).read("population_demographics").select(*snapshots.DEMOGRAPHICS_COLUMNS))
    assert roster == rows_of_spark(snapshots.population_demographics(spark, folder, target=str(tmp_path / "own")))
    assert Counter(r[3] for r in roster.elements()) == {r.SchoolYear: r.row_count for r in counts if r.dataset == "population_demographics"}


def test_datasets_are_written_without_another_shuffle(spark, tmp_path, monkeypatch):
    plans, write = {}, TableStore.write

    def watched(self, table, df, partition_by=None):
        plans[table] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, table, df, partition_by)
    monkeypatch.setattr(TableStore, "write", watched)
    publish.publish_snapshots(spark, sf_dir("0.001"), target=str(tmp_path))
    assert len(plans) == 4 and not any(p.startswith("Rebalance") for p in plans.values())
