"""Merging what micro-batches stored: nothing is lost or doubled, whenever it stops."""

from __future__ import annotations

import os
import shutil

from gatehouse.streaming import parts

SCHEMA = "n bigint"


def put(spark, store: str, part: str, *values: int) -> None:
    spark.createDataFrame([(v,) for v in values], SCHEMA).repartition(3).write.mode("overwrite").parquet(f"{store}/{part}")


def values(spark, store: str) -> list[int]:
    return sorted(r[0] for r in parts.read_parts(spark, store, SCHEMA).collect())


def test_merges_replays_and_broken_merges(spark, scratch):
    store = f"{scratch}/counts"
    assert values(spark, store) == []
    for k in range(5):
        put(spark, store, f"batch={k}", k, k, 10 + k)
    whole = values(spark, store)
    os.makedirs(f"{scratch}/_checkpoint/commits")
    for k in range(4):
        open(f"{scratch}/_checkpoint/commits/{k}", "w").close()

    before = parts.stored_files(spark, scratch, {"counts": SCHEMA})
    parts.compact_stores(spark, scratch, {"counts": SCHEMA})
    assert values(spark, store) == whole and parts.stored_files(spark, scratch, {"counts": SCHEMA}) < before
    # The batch that the stream hasn't committed is left alone and may be written again.
    assert sorted(map(os.path.basename, parts.replaced_parts(spark, store))) == [f"batch={k}" for k in range(4)]
    put(spark, store, "batch=4", 4, 4, 14)
    put(spark, store, "batch=3", 3, 3, 13)
    assert values(spark, store) == whole

    # A merge that stopped before its list of parts was written doesn't count, and the next one replaces it.
    shutil.copytree(f"{store}/_merged/1/rows", f"{store}/_merged/2/rows")
    assert values(spark, store) == whole
    assert parts.merge_parts(spark, store, SCHEMA, lambda part: True)
    assert values(spark, store) == whole and len(parts.read_parts(spark, store, SCHEMA).inputFiles()) == 1
    assert not parts.merge_parts(spark, store, SCHEMA, lambda part: True)
    put(spark, store, "batch=5", 99)
    assert values(spark, store) == [*whole, 99]


def test_parts_named_for_runs_keep_their_run(spark, scratch):
    schema = "run_id string, n bigint"
    rows = spark.createDataFrame([("2024-01-08", 1), ("2024-01-15", 2), ("a:b", 3)], schema)
    rows.write.partitionBy("run_id").parquet(f"{scratch}/results")
    parts.merge_parts(spark, f"{scratch}/results", schema, lambda part: True)
    assert sorted(map(tuple, parts.read_parts(spark, f"{scratch}/results", schema).collect())) == sorted(map(tuple, rows.collect()))
