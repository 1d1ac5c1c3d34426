"""Physical-plan properties: pushdown, pruning, no shuffles in row-level layers, no Python."""

from __future__ import annotations

import pytest

from fleetlake.ml import jobs as model_jobs
from fleetlake.operators.present import to_gold
from fleetlake.plans import indicator_jobs, layer_jobs
from fleetlake.plans.layers import to_silver
from fleetlake.schemas import TELEMETRY


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_gold_transforms_do_not_shuffle(spark, tables_dir):
    layer_jobs.bronze_telemetry(spark, tables_dir)
    bronze = spark.read.table("spark_catalog.default.telemetry_bronze")
    for df in (to_silver(bronze, TELEMETRY), to_gold(to_silver(bronze, TELEMETRY))):
        text = plan_text(df)
        assert "Exchange" not in text
        assert "WholeStageCodegen" in text or "*(" in text


def test_heatmap_scan_is_pruned_and_filtered(spark, tables_dir):
    df = indicator_jobs.fault_heatmap(spark, tables_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "telemetry_readings" in line]
    assert scans
    main = [s for s in scans if "unit_id" in s]
    assert main and all("_corrupt_record" not in s for s in main)
    assert any("IsNotNull(unit_id)" in s for s in main)


@pytest.mark.parametrize(
    "job",
    [
        layer_jobs.gold_telemetry,
        indicator_jobs.fault_heatmap,
        indicator_jobs.energy_efficiency,
        indicator_jobs.maintenance_risk,
        indicator_jobs.duplicate_payload_counts,
        model_jobs.classification_report,
        model_jobs.shapley_values,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation_in_plans(spark, tables_dir, job):
    text = plan_text(job(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_no_cartesian_products(spark, tables_dir):
    for job in (indicator_jobs.energy_efficiency, model_jobs.shapley_values, layer_jobs.silver_telemetry):
        text = plan_text(job(spark, tables_dir))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_heatmap_reads_only_the_columns_it_uses(spark, tables_dir):
    text = plan_text(indicator_jobs.fault_heatmap(spark, tables_dir))
    main = [line for line in text.splitlines() if "FileScan parquet" in line and "unit_id" in line]
    assert main
    for line in main:
        schema = line.split("ReadSchema:")[1]
        assert "power_draw" not in schema and "fault_code" not in schema and "_corrupt_record" not in schema
