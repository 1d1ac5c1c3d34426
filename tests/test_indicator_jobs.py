"""Indicator, quality and export jobs against reference SQL and their laws."""

from __future__ import annotations

import json

import pytest

from fleetlake.plans import export_jobs, indicator_jobs
from fleetlake.plans.layer_jobs import SILVER_ENERGY_COSTS_SQL, SILVER_MAINTENANCE_SQL, SILVER_TELEMETRY_SQL
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (indicator_jobs.fault_heatmap, indicator_jobs.FAULT_HEATMAP_SQL),
    (indicator_jobs.energy_efficiency, indicator_jobs.ENERGY_EFFICIENCY_SQL),
    (indicator_jobs.maintenance_risk, indicator_jobs.MAINTENANCE_RISK_SQL),
    (indicator_jobs.duplicate_payload_counts, indicator_jobs.DUPLICATE_PAYLOAD_COUNTS_SQL),
    (indicator_jobs.landing_lag_by_day, indicator_jobs.LANDING_LAG_BY_DAY_SQL),
    (indicator_jobs.timestamp_parse_failures, indicator_jobs.TIMESTAMP_PARSE_FAILURES_SQL),
    (indicator_jobs.label_agreement, indicator_jobs.LABEL_AGREEMENT_SQL),
    (indicator_jobs.usage_by_route, indicator_jobs.USAGE_BY_ROUTE_SQL),
    (indicator_jobs.hourly_weather, indicator_jobs.HOURLY_WEATHER_SQL),
    (indicator_jobs.unit_daily_summary, indicator_jobs.UNIT_DAILY_SUMMARY_SQL),
    (indicator_jobs.fault_weather_hourly, indicator_jobs.FAULT_WEATHER_HOURLY_SQL),
    (indicator_jobs.provider_price_daily, indicator_jobs.PROVIDER_PRICE_DAILY_SQL),
    (export_jobs.flatten_changes, export_jobs.FLATTEN_CHANGES_SQL),
    (export_jobs.export_plan_changes, export_jobs.EXPORT_PLAN_CHANGES_SQL),
    (export_jobs.csv_export, export_jobs.CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, job, query):
    assert_same_rows(job(spark, tables_dir), tables_dir, query)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_on_odd_rows(spark, odd_dir, job, query):
    assert_same_rows(job(spark, odd_dir), odd_dir, query)


def test_sensor_percentiles_are_members_within_rank_error(spark, tables_dir):
    got = indicator_jobs.approx_sensor_percentiles(spark, tables_dir).collect()
    cols, silver = duckdb_rows(tables_dir, SILVER_TELEMETRY_SQL)
    values: dict[tuple[str, str], list[float]] = {}
    for r in silver:
        rec = dict(zip(cols, r))
        if rec["unit_id"] is None:
            continue
        for m in ("temperature", "vibration", "power_draw"):
            v = rec[m]
            if v is not None and v == v:
                values.setdefault((rec["unit_id"], m), []).append(v)
    assert {(r.unit_id, r.measure) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r.unit_id, r.measure)])
        n = len(vals)
        assert r.n == n
        assert r.p50 <= r.p95 <= r.p99
        for q, p in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert p in vals
            lo = vals.index(p) + 1
            hi = n - vals[::-1].index(p)
            # Some rank the value holds lies within 0.01 n of q n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_json_lines_sink_round_trip(spark, tables_dir):
    got = export_jobs.json_lines_sink(spark, tables_dir)
    assert all(p.startswith("landing/2026/03/16/maintenance/maintenance_") for p in
               [r.file_path for r in got.select("file_path").distinct().collect()])
    query = (
        "SELECT unit_id, strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, fault_code, description, "
        f"technician FROM ({SILVER_MAINTENANCE_SQL}) s"
    )
    assert_same_rows(got, tables_dir, query, columns=["unit_id", "timestamp", "fault_code", "description", "technician"])


def test_json_array_sink_files_hold_one_array_each(spark, tables_dir):
    got = export_jobs.json_array_sink(spark, tables_dir)
    paths = [r.file_path for r in got.select("file_path").distinct().collect()]
    assert 1 <= len(paths) <= 8
    for p in paths:
        with open(p.removeprefix("file:"), encoding="utf-8") as fh:
            doc = json.load(fh)
        assert isinstance(doc, list) and doc
    query = (
        "SELECT strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, provider, cost_per_kwh "
        f"FROM ({SILVER_ENERGY_COSTS_SQL}) s"
    )
    assert_same_rows(got, tables_dir, query, columns=["timestamp", "provider", "cost_per_kwh"])


def test_json_array_sink_refuses_to_replace_files(spark, tmp_path):
    from fleetlake.sources.sinks import write_json_arrays

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    folder = str(tmp_path / "arrays")
    written = write_json_arrays(df, folder, 2, stem="batch")
    assert sum(r.n_records for r in written.collect()) == 3
    with pytest.raises(FileExistsError):
        write_json_arrays(df, folder, 2, stem="batch")


def test_json_lines_sink_appends_new_files(spark, tmp_path):
    import datetime as dt

    from fleetlake.sources.sinks import write_landing

    # Made-up maintenance rows for the test, including non-ASCII text.
    df = spark.createDataFrame(
        [("TU_1", dt.datetime(2026, 3, 1, 12, 0, 0, 123456), 1, "brake check - São Paulo café", "Zoë Ñúñez")],
        "unit_id string, timestamp timestamp, fault_code int, description string, technician string",
    )
    root = str(tmp_path)
    fixed = dt.datetime(2026, 3, 16, 8, 30, 0)
    first = write_landing(df, root, "maintenance", dt.date(2026, 3, 16), now=fixed).collect()
    second = write_landing(df, root, "maintenance", dt.date(2026, 3, 16), now=fixed).collect()
    names = {r.file_path for r in first} | {r.file_path for r in second}
    assert len(names) == len(first) + len(second)
    lines = spark.read.text(f"{root}/landing/2026/03/16/maintenance").collect()
    assert len(lines) == 2
    assert '"timestamp":"2026-03-01T12:00:00.123456"' in lines[0].value
    assert "São Paulo café" in lines[0].value


def test_landing_sink_writes_the_requested_number_of_files(spark, tmp_path):
    import datetime as dt

    from fleetlake.sources.sinks import write_landing

    df = spark.range(100).selectExpr("CAST(id AS STRING) AS unit_id")
    written = write_landing(df, str(tmp_path), "vehicle_usage", dt.date(2026, 3, 16), files=5).collect()
    assert len(written) == 5 and sum(r.n_records for r in written) == 100
    assert all("/landing/2026/03/16/vehicle_usage/vehicle_usage_" in r.file_path for r in written)
