"""Delivered files whose values hold line breaks, cut into many splits. File
contents are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from gatehouse.sources.csv_batches import read_batch


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=end).writerows(rows)


def test_values_with_breaks_quotes_and_commas_survive(spark, tmp_path, small_splits):
    rng = random.Random(2)
    pieces = ['"', '""', ",", "\n", "\n\n", "\r\n", "é", " x ", "word", '",', '\n"', ",\n"]
    rows = [[f"id{k}", "".join(rng.choices(pieces, k=rng.choice([1, 2, 5, 300 if k % 40 == 0 else 3]))), "end"] for k in range(300)]
    write(tmp_path / "a.csv", [["Id", "NOTE", "LAST"], *rows[:200]])
    write(tmp_path / "b.csv", [["Id", "NOTE", "LAST"], *rows[200:]], end="\r\n")
    found = read_batch(spark, str(tmp_path))
    assert found.filter("bad_line IS NOT NULL").count() == 0
    assert sorted((r.Id, r.NOTE, r.LAST) for r in found.collect()) == sorted(map(tuple, rows))
    lines = spark.read.text(str(tmp_path / "a.csv"))
    assert lines.rdd.getNumPartitions() > 5


def test_stray_and_unclosed_quotes_spoil_only_their_lines(spark, tmp_path, small_splits):
    good = [f"{k},plain" for k in range(200)]
    body = ["Id,NOTE", *good[:50], '900,5" pipe', *good[50:100], '901,"two', 'lines"', "", "902", *good[100:130], '903,x,"cut', *good[130:150], '904,x,"cut',
            *good[150:170], '905,"open', *good[170:]]
    (tmp_path / "a.csv").write_text("\n".join(body) + "\n")
    found = {r.Id or r.bad_line: r for r in read_batch(spark, str(tmp_path)).collect()}
    assert {k for k, r in found.items() if r.NOTE == "plain"} == {str(k) for k in range(200)}
    assert found["900"].NOTE == '5" pipe' and found["901"].NOTE == "two\nlines" and found["902"].bad_line == "902"
    assert {'903,x,"cut', '904,x,"cut'} <= set(found) and len(found) == 206
