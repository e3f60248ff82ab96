"""Physical plans: no Python in ingest, no nested-loop geo join, pushdown, no 720-way expansion."""

import os

import tables
from footfall.plans import metrics
from footfall.plans.common import visits


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_runs_in_the_jvm_with_a_hash_range_join(spark):
    p = plan(visits(spark, tables.data_dir("sf0.001")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "BroadcastHashJoin" in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(metrics.product_pv_5s(spark, tables.data_dir("sf0.001")))
    scan = [line for line in p.splitlines() if "action_log" in line and "ReadSchema" in line]
    assert scan and "key:" not in scan[0]


def test_hourly_window_does_not_expand_rows_per_window(spark):
    p = plan(metrics.product_uv_1h_exact(spark, tables.data_dir("sf0.001")))
    assert "Expand" not in p
    assert os.path.isdir(tables.data_dir("sf0.001"))
