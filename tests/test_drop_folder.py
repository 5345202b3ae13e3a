"""Listing a real drop folder (files made up for the test) and judging it."""

import datetime as dt
import os

from pyspark.sql import functions as F

from gatehouse.operators import delivery
from gatehouse.sources.drop_folder import list_drop_folder
from gatehouse.sources.landing import SCHEDULE_SCHEMA


def test_listing_feeds_the_sla_check(spark, scratch):
    run = os.path.join(scratch, "weekly", "2024-01-01")
    os.makedirs(os.path.join(run, "archive"))
    with open(os.path.join(run, "payers_20240101.csv"), "w") as f:
        f.write("Id,NAME\n")
    open(os.path.join(run, "patients_20240101.csv"), "w").close()          # zero bytes
    with open(os.path.join(run, "encounters_20240101.csv.part"), "w") as f:
        f.write("Id,START\n")
    on_time = dt.datetime(2024, 1, 8, 6, 30, tzinfo=dt.timezone.utc).timestamp()
    for name in os.listdir(run):
        os.utime(os.path.join(run, name), (on_time, on_time))
    listing = list_drop_folder(spark, os.path.join(scratch, "weekly"),
                               strip_prefix="file:" + os.path.join(scratch, "weekly"),
                               path_prefix="/drop/weekly")
    entries = {r["file_name"]: r for r in listing.collect()}
    assert entries["archive"]["is_dir"] and entries["archive"]["header_line"] is None
    assert entries["payers_20240101.csv"]["header_line"] == "Id,NAME"
    assert entries["patients_20240101.csv"]["size_bytes"] == 0
    schedule = spark.createDataFrame(
        [("2024-01-01", d, f"{d}_*.csv", dt.datetime(2024, 1, 8, 6, 0), 60)
         for d in ("payers", "patients", "encounters")], SCHEDULE_SCHEMA)
    sla = {r["dataset"]: r["status"] for r in delivery.delivery_sla_check(schedule, listing).collect()}
    assert sla == {"payers": "ON_TIME", "patients": "ON_TIME", "encounters": "SLA_MISSED"}
    assert listing.filter(F.col("path").startswith("/drop/weekly/2024-01-01/")).count() == 4
