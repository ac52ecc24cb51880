"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

import os

import pytest

from conftest import data_root, sf_dir
from helpers import assert_same, job
from staffscope.plans.reference_sql import available, reference_sql


def folders():
    out = [sf_dir("0.01")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, tmp_path, name, folder):
    fn = job(name)
    kwargs = {"target": str(tmp_path / "store")} if name.endswith("_upsert") else {}
    assert_same(fn(spark, folder, **kwargs), folder, reference_sql(name))
