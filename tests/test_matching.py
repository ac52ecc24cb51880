"""Name normalization, duplicate pairs and identity clusters against brute force."""

import itertools
import os
from collections import Counter
from datetime import date, datetime

import pytest

from conftest import data_root, sf_dir
from extract_builder import write_extract
from staffscope.functions.text import normalize_name, normalize_text
from staffscope.operators.graph import connected_components
from staffscope.plans import audits


def test_normalize_text_rules():
    decomposed = "José"  # made-up name written with a combining accent
    assert normalize_text("  ANNA   marie ") == "anna marie"
    assert normalize_text(decomposed) == normalize_text("José")
    assert normalize_text("José") != normalize_text("Jose")
    assert normalize_text("STRASSE") == normalize_text("straße")
    assert normalize_text(None) is None


def test_normalize_name_column_matches_python(spark):
    values = ["  Ana\tMaria ", "Óscar", "ÉMILE", None, "x" * 5000]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_name("v")).collect()]
    assert got == [normalize_text(v) for v in values]


@pytest.mark.parametrize("folder", [sf_dir("0.01"), os.path.join(data_root(), "odd")], ids=os.path.basename)
def test_duplicate_candidates_brute_force(spark, folder):
    staff = spark.read.parquet(f"{folder}/staff.parquet").collect()
    key = {}
    for r in staff:
        if r["BirthDate"] is not None:
            key.setdefault((normalize_text(r["FirstName"]), normalize_text(r["LastSurname"]), r["BirthDate"]),
                           set()).add(r["StaffUSI"])
    want = []
    for (first, last, birth), ids in key.items():
        for a, b in itertools.combinations(sorted(ids), 2):
            want.append((a, b, first, last, birth))
    got = [tuple(r) for r in audits.staff_duplicate_candidates(spark, folder).collect()]
    assert Counter(got) == Counter(want)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_connected_components_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, j) for j in range(101, 130)]
    edges = chain + star + [(200, 201), (201, 200), (300, 300)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    want = {v: c for v, c in _union_find([e for e in edges if e[0] != e[1]]).items()}
    assert got == want


@pytest.mark.parametrize("folder", [sf_dir("0.01"), os.path.join(data_root(), "odd")], ids=os.path.basename)
def test_identity_clusters_brute_force(spark, folder):
    pairs = [(r["StaffUSI_a"], r["StaffUSI_b"]) for r in audits.staff_duplicate_candidates(spark, folder).collect()]
    creds = spark.read.parquet(f"{folder}/staff_credential.parquet").collect()
    holders = {}
    for r in creds:
        if r["CredentialIdentifier"] is not None:
            holders.setdefault(r["CredentialIdentifier"], set()).add(r["StaffUSI"])
    for ids in holders.values():
        pairs += list(itertools.combinations(sorted(ids), 2))
    comp = _union_find(pairs)
    sizes = {}
    for v, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    want = {(v, c, sizes[c]) for v, c in comp.items() if sizes[c] >= 2}
    got = {tuple(r) for r in audits.staff_identity_clusters(spark, folder).collect()}
    assert got == want


def test_one_large_name_group(spark, tmp_path):
    """A third of the staff share one name and birth date (spelled several ways);
    two of the others are chained to it through a shared credential."""
    ts = datetime(2020, 1, 1)
    spellings = ["Ana Lima", "  ANA   LIMA ", "ana lima"]
    staff = []
    for i in range(1, 301):
        first, last = (spellings[i % 3].split() if i <= 100 else (f"P{i}", f"Q{i}"))
        birth = date(1980, 1, 1) if i <= 100 else date(1970, 1, 1 + i % 28)
        staff.append((i, f"S{i}", first, None, last, birth, None, ts))
    # Made-up credential identifiers: 150 shares one with 7, 151 shares one with 150.
    creds = [(7, "X1", None, date(2020, 1, 1), None), (150, "X1", None, date(2020, 1, 1), None),
             (150, "X2", None, date(2020, 1, 1), None), (151, "X2", None, date(2020, 1, 1), None)]
    folder = write_extract(spark, str(tmp_path / "extract"), staff=staff, staff_credential=creds)
    pairs = audits.staff_duplicate_candidates(spark, folder)
    assert pairs.count() == 100 * 99 // 2
    clusters = {r["StaffUSI"]: (r["ClusterId"], r["ClusterSize"])
                for r in audits.staff_identity_clusters(spark, folder).collect()}
    assert set(clusters) == set(range(1, 101)) | {150, 151}
    assert set(clusters.values()) == {(1, 102)}
