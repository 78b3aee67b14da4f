"""Repeating an upsert or a deploy creates nothing."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from saldo.plans import jobs
from saldo.tables import read_table


def test_redeploy_creates_nothing(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    files = read_table(spark, d, "job_files")
    listing = read_table(spark, d, "job_listing")
    snap = jobs.workspace_snapshot_after_deploy(files, listing)
    # The snapshot as a listing: one row per name, listed in name order.
    as_listing = snap.select(
        "job_id", F.struct(F.col("name"), F.lit(None).cast("long")
                           .alias("max_concurrent_runs")).alias("settings"),
        F.col("name"), F.lit(None).cast("timestamp_ntz").alias("created_time"),
        F.lit("x").alias("creator_user_name"),
        F.row_number().over(Window.orderBy("name")).cast("long")
        .alias("list_seq"))
    result = jobs.deploy_job_definitions(files, as_listing)
    assert result.where("action = 'create'").count() == 0
    ids = {r.name: r.job_id for r in snap.collect()}
    assert all(ids[r.name] == r.job_id for r in result.collect())
