"""Forecasts against brute-force arithmetic; models against held-out baselines."""

import random
from datetime import date, datetime

import numpy as np

from conftest import sf_dir
from extract_builder import write_extract
from helpers import rows_of_sql
from staffscope.plans import forecasts
from staffscope.plans.context import Context
from staffscope.plans.reference_sql import reference_sql


def test_staff_exit_model_finds_an_effect_of_age(spark, tmp_path):
    """Made-up staff: those aged 60 or more leave within the year with chance 0.6, others with 0.05."""
    pick = random.Random(1)
    people, assignments = [], []
    for person in range(1_500):
        born, begin = pick.randint(1945, 1990), pick.randint(2012, 2024)
        end = next((y for y in range(begin + 1, 2026) if pick.random() < (0.6 if y - born >= 60 else 0.05)), None)
        people.append((person, str(person), "A", None, "B", date(born, 3, 1), None, datetime(2026, 1, 31)))
        assignments.append((person, 5, None, date(begin, 8, 1), end and date(end, 6, 15), None, datetime(2026, 1, 31)))
    folder = write_extract(spark, str(tmp_path), staff=people, staff_assignment=assignments)
    rows = forecasts.staff_exit_model(spark, folder).collect()
    assert {r.StaffUSI for r in rows} == {a[0] for a in assignments if a[4] is None}
    assert rows[0].HoldoutAUC > 0.7
    risk = lambda old: np.mean([r.ExitRisk for r in rows if (people[r.StaffUSI][5].year <= 1965) == old])
    assert risk(True) > 2 * risk(False)


def test_staff_exit_features_ignore_later_dates(spark, tmp_path):
    """Two made-up people differ only in what happens after the as-of day of the year seen."""
    rows = [(1, 5, None, date(2020, 8, 1), date(2023, 6, 1), None, datetime(2026, 1, 31)),
            (2, 5, None, date(2020, 8, 1), None, None, datetime(2026, 1, 31)),
            (2, 6, None, date(2023, 3, 1), None, None, datetime(2026, 1, 31))]
    seen = forecasts.staff_year_features(Context(spark, write_extract(spark, str(tmp_path), staff_assignment=rows)))
    one, two = seen.where("SchoolYearStart = 2022").drop("StaffUSI", "label").collect()
    assert one == two
    assert {(r.StaffUSI, r.label) for r in seen.where("SchoolYearStart = 2022").collect()} == {(1, 1.0), (2, 0.0)}


def test_vacancy_duration_model_beats_the_median(spark):
    """How long a posting of the recruiting system stays open depends on the features."""
    ctx = Context(spark, sf_dir("0.01"))
    rows = forecasts.build_vacancy_duration_model(ctx).collect()
    open_now = ctx.current("open_position").where("DatePostingRemoved is null and DatePosted is not null")
    assert len(rows) == open_now.count()
    assert rows[0].Model == "gradient_boosted_trees"
    assert rows[0].HoldoutMAE < 0.95 * rows[0].BaselineMAE
    assert all(r.PredictedDays >= 0 for r in rows) and len({r.PredictedDays for r in rows}) > 10


def test_vacancy_duration_model_deals_postings_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(forecasts, "POSTINGS_PER_TASK", 500)
    seen = []
    fit = forecasts.Pipeline.fit
    monkeypatch.setattr(forecasts.Pipeline, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    forecasts.build_vacancy_duration_model(Context(spark, sf_dir("0.01")))
    assert min(seen) > 1


def test_flow_projection_starts_at_current_staff(spark):
    folder = sf_dir("0.01")
    ctx = Context(spark, folder)
    y0 = ctx.current_school_year
    current = {}
    for r in rows_of_sql(folder, reference_sql("near_retirement_by_district")):
        if r[1] == y0 and r[0] is not None:
            current[r[0]] = r[2]
    got = {r["LEAId"]: r["ProjectedStaff"]
           for r in forecasts.build_staff_flow_projection(ctx).where("YearsAhead = 0").collect()}
    assert got == {k: float(v) for k, v in current.items()}
