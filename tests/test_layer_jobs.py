"""Layer jobs and row-level operators against their reference SQL."""

from __future__ import annotations

import pytest

from fleetlake.plans import layer_jobs as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.bronze_telemetry, jobs.BRONZE_TELEMETRY_SQL),
    (jobs.bronze_maintenance, jobs.BRONZE_MAINTENANCE_SQL),
    (jobs.bronze_vehicle_usage, jobs.BRONZE_VEHICLE_USAGE_SQL),
    (jobs.bronze_weather, jobs.BRONZE_WEATHER_SQL),
    (jobs.bronze_energy_costs, jobs.BRONZE_ENERGY_COSTS_SQL),
    (jobs.silver_telemetry, jobs.SILVER_TELEMETRY_SQL),
    (jobs.silver_maintenance, jobs.SILVER_MAINTENANCE_SQL),
    (jobs.silver_vehicle_usage, jobs.SILVER_VEHICLE_USAGE_SQL),
    (jobs.silver_weather, jobs.SILVER_WEATHER_SQL),
    (jobs.silver_energy_costs, jobs.SILVER_ENERGY_COSTS_SQL),
    (jobs.gold_telemetry, jobs.GOLD_TELEMETRY_SQL),
    (jobs.gold_maintenance, jobs.GOLD_MAINTENANCE_SQL),
    (jobs.gold_vehicle_usage, jobs.GOLD_VEHICLE_USAGE_SQL),
    (jobs.gold_weather, jobs.GOLD_WEATHER_SQL),
    (jobs.gold_energy_costs, jobs.GOLD_ENERGY_COSTS_SQL),
    (jobs.refresh_all_layers, jobs.REFRESH_ALL_LAYERS_SQL),
    (jobs.gold_sql, jobs.GOLD_VIEW_COUNTS_SQL),
    (jobs.table_overwrite, jobs.TABLE_OVERWRITE_SQL),
    (jobs.table_scan, jobs.TABLE_SCAN_SQL),
    (jobs.row_counts, jobs.ROW_COUNTS_SQL),
    (jobs.union_batches, jobs.UNION_BATCHES_SQL),
    (jobs.path_lineage, jobs.PATH_LINEAGE_SQL),
    (jobs.normalize_timestamp, jobs.NORMALIZE_TIMESTAMP_SQL),
    (jobs.drop_empty_rows, jobs.DROP_EMPTY_ROWS_SQL),
    (jobs.filter_labelled, jobs.FILTER_LABELLED_SQL),
    (jobs.select_features, jobs.SELECT_FEATURES_SQL),
    (jobs.drop_incomplete_rows, jobs.DROP_INCOMPLETE_ROWS_SQL),
    (jobs.split_timestamp, jobs.SPLIT_TIMESTAMP_SQL),
    (jobs.reorder_columns, jobs.REORDER_COLUMNS_SQL),
    (jobs.fault_label, jobs.FAULT_LABEL_SQL),
    (jobs.format_date, jobs.FORMAT_DATE_SQL),
    (jobs.format_time, jobs.FORMAT_TIME_SQL),
    (jobs.stringify_columns, jobs.STRINGIFY_COLUMNS_SQL),
    (jobs.fill_unknown, jobs.FILL_UNKNOWN_SQL),
    (jobs.round_measures, jobs.ROUND_MEASURES_SQL),
    (jobs.quarantine_malformed_telemetry, jobs.QUARANTINE_MALFORMED_TELEMETRY_SQL),
    (jobs.bronze_retention, jobs.BRONZE_RETENTION_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, job, query):
    assert_same_rows(job(spark, tables_dir), tables_dir, query)


@pytest.mark.parametrize("job,query", CASES[:15], ids=[c[0].__name__ for c in CASES[:15]])
def test_layers_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), odd_dir, query)


def test_gold_views_follow_table_rewrites(spark, small_dir, tables_dir):
    jobs.gold_sql(spark, small_dir)
    small = spark.sql("SELECT count(*) AS n FROM weather_gold").first().n
    jobs.gold_weather(spark, tables_dir)
    larger = spark.sql("SELECT count(*) AS n FROM weather_gold").first().n
    assert larger == jobs.gold_weather(spark, tables_dir).count() and larger > small
