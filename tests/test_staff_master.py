"""Merging staff records. All people are made up for the test."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from conftest import sf_dir
from extract_builder import write_extract
from staffscope.plans.audits import staff_identity_clusters
from staffscope.plans.staff_master import staff_master_merge
from staffscope.sources.store import TableStore

BORN = date(1980, 5, 1)


def changed(day):
    return datetime(2024, 1, day)


@pytest.fixture(scope="module")
def merged(spark, tmp_path_factory):
    """Records 5, 9 and 2 are one person: 5 and 9 share a name, 9 and 2 a credential; 1 holds one too, but is no staff row."""
    staff = [(5, "u5", "ANA ", None, "Ruiz", BORN, Decimal("3.00"), changed(1)), (9, "u9", "Ana", "M", "ruiz", BORN, None, changed(7)),
             (2, "u2", "Anna", "Q", "Ruiz-Lee", None, Decimal("4.50"), changed(7)), (3, "u3", "Bo", None, "Li", None, None, changed(2))]
    begin = date(2020, 8, 1)
    assignments = [(5, 10, 20, begin, None, "old", changed(1)), (9, 10, 20, begin, date(2023, 6, 1), "new", changed(5)),
                   (2, 11, 20, begin, None, "other", changed(3)), (77, 10, 20, begin, None, "nobody", changed(3))]
    folder = write_extract(
        spark, str(tmp_path_factory.mktemp("people")), staff=staff, staff_assignment=assignments,
        staff_race=[(5, 1), (9, 1), (2, 6), (3, 1)], staff_subject=[(5, 10, 30), (2, 10, 30)],
        staff_credential=[(9, "C1", 40, begin, None), (2, "C1", 40, begin, None), (1, "C1", 40, begin, None), (77, "C9", 40, begin, None)])
    target = str(tmp_path_factory.mktemp("master"))
    rows = {r.StaffUSI: tuple(r)[1:] for r in staff_master_merge(spark, folder, target).collect()}
    return rows, TableStore(spark, target), folder


def test_chain_becomes_one_person(merged):
    """Each field is the latest known; of the two rows changed last the smaller id counts."""
    assert merged[0] == {1: ("Anna", "Q", "Ruiz-Lee", BORN, Decimal("4.50"), 3, 2, 1), 3: ("Bo", None, "Li", None, None, 1, 0, 0)}


def test_facts_move_to_the_master_id(merged):
    def rows(table):
        return sorted(tuple(r) for r in merged[1].read_part("master", table).collect())
    assert rows("replaced_ids") == [(2, 1), (5, 1), (9, 1)]
    assert [r[:2] + r[5:6] for r in rows("staff_assignment")] == [(1, 10, "new"), (1, 11, "other"), (77, 10, "nobody")]
    assert rows("staff_race") == [(1, 1), (1, 6), (3, 1)] and rows("staff_subject") == [(1, 10, 30)]
    assert [r[:2] for r in rows("staff_credential")] == [(1, "C1"), (77, "C9")]


def test_rerun_replaces_all_tables_together(spark, merged):
    _, store, folder = merged
    staff_master_merge(spark, folder, store.root)
    assert len(store.committed_versions("master")) == 2


def test_every_record_ends_in_its_cluster(spark, tmp_path):
    folder = sf_dir("0.01")
    master = {r.StaffUSI: r.ClusterId for r in staff_identity_clusters(spark, folder).collect()}
    staff = [r.StaffUSI for r in spark.read.parquet(f"{folder}/staff.parquet").collect()]
    rows = staff_master_merge(spark, folder, str(tmp_path)).collect()
    assert {r.StaffUSI for r in rows} == {master.get(s, s) for s in staff} and len(rows) < len(staff)
    assert sum(r.StaffRecords for r in rows) == len(staff)
