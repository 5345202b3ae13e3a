"""Gate rehearsal: copy a clean run under a new run id, corrupt chosen
datasets with chosen faults, and show the verdicts the gate gives the copy.

The copy is written as a landing folder of its own (batches, schedule and
listing under the new run id), so the source run is never touched.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.contracts import CONTRACTS
from gatehouse.operators import faults
from gatehouse.operators.checks import BatchChecks
from gatehouse.operators.delivery import DROP_ROOT
from gatehouse.operators.gate import pre_load_gate
from gatehouse.plans.warehouse import Warehouse
from gatehouse.sources.landing import Landing

# The combined rehearsal: blank mandatory values in patients and malformed
# ids in organizations.
DEFAULT_PLAN = {"patients": "missing_required", "organizations": "bad_id_format"}
REHEARSAL_RUN = "rehearsal"


def copy_run(landing: Landing, source_run: str, new_run: str, plan: Mapping[str, str],
             drop_root: str = DROP_ROOT) -> dict[str, DataFrame]:
    """Landing tables of the corrupted copy (lazy)."""
    tables: dict[str, DataFrame] = {}
    for name, contract in CONTRACTS.items():
        batch = landing.raw(name).filter(F.col("run_id") == source_run)
        fault = plan.get(name)
        if fault:
            batch = faults.FAULTS[fault](batch, contract.columns)
        tables[contract.raw_table] = batch.withColumn("run_id", F.lit(new_run))
    tables["delivery_schedule"] = (landing.schedule.filter(F.col("run_id") == source_run)
                                   .withColumn("run_id", F.lit(new_run)))
    prefix = f"{drop_root.rstrip('/')}/"
    old, new = f"{prefix}{source_run}/", f"{prefix}{new_run}/"
    tables["delivery_files"] = (landing.files.filter(F.col("path").startswith(old))
                                .withColumn("path", F.concat(F.lit(new), F.expr(f"substring(path, {len(old) + 1})"))))
    return tables


def rehearse(landing: Landing, warehouse: Warehouse, source_run: str,
             plan: Mapping[str, str] = DEFAULT_PLAN, new_run: str = REHEARSAL_RUN) -> DataFrame:
    root = warehouse.path("landing_copy")
    for name, df in copy_run(landing, source_run, new_run, plan).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    copy = Landing(landing.spark, root)
    return pre_load_gate(BatchChecks(copy.raws(), copy.schedule, copy.files))
