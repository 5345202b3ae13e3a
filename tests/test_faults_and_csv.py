"""Fault injection against a brute-force ordering, the combined rehearsal,
and CSV round trips through the weekly splitter and the batch reader."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from gatehouse.contracts import CONTRACTS
from gatehouse.operators import faults
from gatehouse.plans import rehearsal
from gatehouse.plans.warehouse import Warehouse
from gatehouse.sources.csv_batches import read_batch
from gatehouse.sources.landing import Landing
from tests.conftest import data_root


@pytest.fixture(scope="module")
def land(spark):
    return Landing(spark, os.path.join(data_root(), "sf0.01"))


def _md5_order(rows, columns):
    def key(r):
        return hashlib.md5("|".join("" if r[c] is None else r[c] for c in columns).encode()).hexdigest()
    return sorted(rows, key=key)


def test_missing_required_blanks_first_fifth(spark, land):
    cols = CONTRACTS["patients"].columns
    batch = land.raw("patients").filter("run_id = '2024-01-01'")
    rows = [r.asDict() for r in batch.collect()]
    out = faults.fault_missing_required(batch, cols)
    k = max(1, len(rows) // 5)
    expected_blank = {tuple(r[c] for c in cols) for r in _md5_order(rows, cols)[:k]}
    got = [r.asDict() for r in out.collect()]
    assert len(got) == len(rows)
    blanked = [r for r in got if r["birthdate"] == ""]
    assert len(blanked) == k
    originals = {tuple(r[c] for c in cols): r for r in rows}
    for r in blanked:
        match = [o for key, o in originals.items()
                 if all(key[i] == r[c] for i, c in enumerate(cols) if c != "birthdate")]
        assert any(tuple(m[c] for c in cols) in expected_blank for m in match)


def test_bad_ids_duplicates_chronology_truncation(spark, land):
    org = land.raw("organizations").filter("run_id = '2024-01-01'")
    cols = CONTRACTS["organizations"].columns
    first3 = _md5_order([r.asDict() for r in org.collect()], cols)[:3]
    bad = {r["id"]: r["name"] for r in faults.fault_bad_id_format(org, cols).collect()
           if r["id"].startswith("not-a-uuid-")}
    assert bad == {f"not-a-uuid-{i}": first3[i]["name"] for i in range(min(3, len(first3)))}
    prov = land.raw("providers").filter("run_id = '2024-01-01'")
    n = prov.count()
    assert faults.fault_duplicate_ids(prov, CONTRACTS["providers"].columns).count() == n + min(3, n)
    enc = land.raw("encounters").filter("run_id = '2024-01-01' AND bad_line IS NULL").drop("bad_line")
    changed = faults.fault_bad_chronology(enc, CONTRACTS["encounters"].columns)
    assert changed.filter(F.col("stop") == "1900-01-01").count() == min(3, enc.count())
    pat = land.raw("patients").filter("run_id = '2024-01-01'")
    one = faults.fault_truncated(pat, CONTRACTS["patients"].columns).collect()
    first = _md5_order([r.asDict() for r in pat.collect()], CONTRACTS["patients"].columns)[0]
    assert len(one) == 1 and one[0].asDict() == first
    empty = pat.limit(0)
    assert faults.fault_missing_required(empty, CONTRACTS["patients"].columns).count() == 0


def test_default_rehearsal_verdicts(spark, land, tmp_path):
    out = {r["dataset"]: (r["run_id"], r["status"], list(r["failed_checks"])) for r in rehearsal.rehearse(
        land, Warehouse(spark, str(tmp_path / "wh")), "2024-01-01").collect()}
    assert out["patients"] == ("rehearsal", "REJECTED", ["mandatory_fields"])
    assert out["organizations"] == ("rehearsal", "REJECTED", ["id_format"])
    assert {out[d][1] for d in ("providers", "encounters", "conditions")} == {"SKIPPED"}
    assert out["payers"][1] == "VALID"


def test_reader_keeps_ragged_lines_and_own_header(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    # Made-up file contents for the test, one ragged line and a quoted comma.
    (folder / "a.csv").write_text('Id,NAME\n1,"Smith, Ann"\n2\n3,  padded  \n4,""\n5,\n')
    (folder / "b.csv").write_text("Id,NAME,EXTRA\n6,Bo,x\n")
    (folder / "empty.csv").write_text("")
    df = read_batch(spark, str(folder))
    rows = {r["Id"] or r["bad_line"]: r for r in df.collect()}
    assert rows["1"]["NAME"] == "Smith, Ann"
    assert rows["2"]["bad_line"] == "2" and rows["2"]["NAME"] is None
    assert rows["3"]["NAME"] == "  padded  "
    assert rows["4"]["NAME"] == "" and rows["5"]["NAME"] is None
    assert rows["6"]["EXTRA"] == "x"
    assert df.filter("bad_line IS NOT NULL").count() == 1


def test_positions_with_a_large_group_of_copies(spark):
    """Many identical rows (made up for the test) still get distinct, gap-free
    positions, spread over several partitions."""
    rows = [("r1", "same", "x")] * 300 + [("r1", f"id{i}", "y") for i in range(50)]
    batch = spark.createDataFrame(rows, "run_id string, id string, name string")
    placed = faults.hash_positions(batch, ["id", "name"])
    positions = sorted(r["_pos"] for r in placed.collect())
    assert positions == list(range(350))
