"""Operators on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.labels import fault_label
from fleetlake.functions.paths import lineage_columns
from fleetlake.functions.timestamps import parse_timestamp
from fleetlake.operators import clean, indicators, nested, present
from fleetlake.operators.versions import first_versions, latest_versions
from fleetlake.plans.layers import run_pipeline, to_silver
from fleetlake.schemas import TELEMETRY

UTC = dt.timezone.utc


def test_drop_empty_rows_treats_nan_as_missing_and_empty_text_as_value(spark):
    df = spark.createDataFrame(
        [(float("nan"), None), (None, None), (None, ""), (1.0, None)], "x double, s string"
    )
    out = clean.drop_empty_rows(df).collect()
    assert [(r.x, r.s) for r in out] == [(None, ""), (1.0, None)]


def test_parse_timestamp_forms(spark):
    texts = [
        ("1704164645678", dt.datetime(2024, 1, 2, 3, 4, 5, 678000)),
        ("2024-01-02T03:04:05.678901", dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
        ("2024-01-02 03:04:05", dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02T03:04:05.5", dt.datetime(2024, 1, 2, 3, 4, 5, 500000)),
        ("oops", None),
        ("1704164645678901234", None),
        ("", None),
        ("NaT", None),
        ("2026-02-30T25:61:00", None),
        ("02/01/2024 03:04:05", None),
        ("2024-01-02", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r.p for r in df.select(F.date_format(parse_timestamp("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("p")).collect()]
    want = [w.strftime("%Y-%m-%d %H:%M:%S.%f") if w else None for _, w in texts]
    assert got == want


@pytest.mark.parametrize(
    "t,v,label",
    [(85, 70, 0), (85.01, 70, 1), (85, 70.01, 1), (90, 80, 1), (90.01, 0, 2), (0, 80.01, 2),
     (None, 81, 2), (None, None, 0), (float("nan"), 81, 2), (float("nan"), float("nan"), 0), (95, -999.0, 2)],
)
def test_fault_label_thresholds(spark, t, v, label):
    df = spark.createDataFrame([(None if t is None else float(t), None if v is None else float(v))], "temperature double, vibration double")
    assert df.select(fault_label().alias("l")).first().l == label


def test_gold_rendering(spark):
    rows = [
        (dt.datetime(2024, 1, 2, 23, 59, 59, 999999, tzinfo=UTC), 75.0, "x", 2),
        (None, None, "", None),
        (dt.datetime(2024, 3, 4, 5, 6, 7, tzinfo=UTC), float("nan"), None, 0),
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp, m double, t string, c int")
    out = present.to_gold(df)
    assert out.columns == ["date", "time", "m", "t", "c"]
    assert [tuple(r) for r in out.collect()] == [
        ("02/01/2024", "23:59:59", "75.0", "x", "2"),
        ("unknown", "unknown", "unknown", "", "unknown"),
        ("04/03/2024", "05:06:07", "NaN", "unknown", "0"),
    ]


def test_split_and_reorder_are_no_ops_without_their_columns(spark):
    df = spark.createDataFrame([(1, "a")], "date int, Timestamp string")
    assert present.split_timestamp(df).columns == ["date", "Timestamp"]
    assert present.move_to_front(df).columns == ["date", "Timestamp"]


def test_flatten_changes_edge_cases(spark):
    # Made-up change-set documents for the test.
    schema = (
        "doc_id bigint, resource_changes array<struct<type string, name string, address string, "
        "action_reason string, change struct<actions array<string>>>>"
    )
    docs = [
        (1, [("t", "n", "a", None, (["create", "delete"],))]),
        (2, [("t", "n", "a", "r", ([],))]),
        (3, None),
        (4, []),
        (5, [("t", None, "a", None, None)]),
        (6, [("t", "n", "a", "why", (["update", "update"],)), None]),
    ]
    out = nested.flatten_changes(spark.createDataFrame(docs, schema)).collect()
    assert sorted(tuple(r) for r in out) == [
        (1, "create", "t", "n", "a", ""),
        (1, "delete", "t", "n", "a", ""),
        (6, "update", "t", "n", "a", "why"),
        (6, "update", "t", "n", "a", "why"),
    ]


@pytest.mark.parametrize(
    "path,domain,day,name",
    [
        ("landing/2024/01/02/maintenance/maintenance_logs_03-04-05.json", "maintenance", dt.date(2024, 1, 2), "maintenance_logs_03-04-05.json"),
        ("s3/bucket/landing/2026/03/05/telemetry/t.json", "telemetry", dt.date(2026, 3, 5), "t.json"),
        ("landing/2026/02/30/telemetry/t.json", None, None, None),
        ("plans/2026/03/10/plan.json", None, None, None),
        ("landing/2026/03/05/t.json", None, None, None),
    ],
)
def test_path_lineage(spark, path, domain, day, name):
    df = spark.createDataFrame([(path,)], "source_file string").withColumns(lineage_columns())
    r = df.first()
    assert (r.domain, r.landing_date, r.file_name) == (domain, day, name)


def test_version_selection(spark):
    t1, t2, t3 = (dt.datetime(2026, 3, d, tzinfo=UTC) for d in (1, 2, 3))
    rows = [("a", t1, 0), ("a", t1, 1), ("a", t2, 0), ("b", t3, 0), ("b", t3, 0), ("c", t1, 0), ("c", t3, 0)]
    df = spark.createDataFrame(rows, "source_file string, file_modified timestamp, record_no int")
    latest = sorted((r.source_file, r.file_modified.day) for r in latest_versions(df).collect())
    first = sorted((r.source_file, r.file_modified.day) for r in first_versions(df).collect())
    assert latest == [("a", 2), ("b", 3), ("b", 3), ("c", 3)]
    assert first == [("a", 1), ("a", 1), ("b", 3), ("b", 3), ("c", 1)]


def test_silver_drops_empty_and_malformed_lines_keeps_duplicates(spark):
    # Made-up bronze rows for the test, including a deliberately broken line.
    rows = [
        ("f", "TU_1", "1704164645678", 80.0, 50.0, 100.0, 0, None),
        ("f", "TU_1", "1704164645678", 80.0, 50.0, 100.0, 0, None),
        ("f", None, None, None, None, None, None, None),
        ("f", None, None, None, None, None, None, "{broken"),
        ("f", None, None, float("nan"), None, None, None, None),
        ("f", "", None, None, None, None, None, None),
    ]
    bronze = spark.createDataFrame(
        rows,
        "source_file string, unit_id string, timestamp string, temperature double, vibration double, "
        "power_draw double, fault_code int, _corrupt_record string",
    )
    silver = to_silver(bronze, TELEMETRY)
    assert silver.columns == TELEMETRY.payload_columns
    assert silver.count() == 3


def test_energy_efficiency_prices_and_unpriced_hours(spark):
    def ts(h, m=0):
        return dt.datetime(2026, 3, 5, h, m, tzinfo=UTC)

    telemetry = spark.createDataFrame(
        [("TU_1", ts(10), 100.0), ("TU_1", ts(10, 30), 50.0), ("TU_1", ts(11), 30.0), ("TU_1", ts(12), float("nan"))],
        "unit_id string, timestamp timestamp, power_draw double",
    )
    prices = spark.createDataFrame(
        [(ts(10, 5), 0.1), (ts(10, 40), 0.2), (ts(12), 0.5)], "timestamp timestamp, cost_per_kwh double"
    )
    usage = spark.createDataFrame([("TU_1", ts(9), 2.5), ("TU_1", ts(15), None)], "unit_id string, timestamp timestamp, usage_hours double")
    r = indicators.energy_efficiency(telemetry, prices, usage).first()
    # hour 10: 75 kWh at 0.15 = 11.25; hour 11: 30 kWh unpriced; hour 12 has no usable reading
    assert (r.kwh, r.cost, r.unpriced_hours, r.usage_hours) == (105.0, 11.25, 1, 2.5)
    assert r.kwh_per_usage_hour == pytest.approx(42.0)


def test_maintenance_risk_zones(spark):
    # Made-up maintenance logs for the test.
    def ts(d, h):
        return dt.datetime(2026, 3, d, h, tzinfo=UTC)

    logs = spark.createDataFrame(
        [
            ("A", ts(15, 23), 0), ("A", ts(15, 10), 2),      # recent, last code 0 -> low
            ("B", ts(15, 18), 1), ("B", ts(15, 18), None),   # 6 h ago -> medium
            ("C", ts(15, 1), 0),                              # 23 h ago -> high
            ("D", ts(15, 22), 2), ("D", ts(16, 5), 0),        # after as_of ignored; code 2 -> high
        ],
        "unit_id string, timestamp timestamp, fault_code int",
    )
    out = {r.unit_id: r for r in indicators.maintenance_risk(logs, dt.datetime(2026, 3, 16), 4.0).collect()}
    assert {u: r.risk_zone for u, r in out.items()} == {"A": "low", "B": "medium", "C": "high", "D": "high"}
    assert out["A"].max_gap_hours == pytest.approx(13.0) and out["C"].max_gap_hours is None
    assert out["B"].n_logs == 2 and out["B"].last_fault_code == 1 and out["B"].max_gap_hours == 0.0


def test_refresh_isolates_a_failing_domain(spark, small_dir):
    from fleetlake.plans.layers import landed_records
    from fleetlake.schemas import DOMAINS

    sources = {n: (lambda d=d: landed_records(spark, small_dir, d)) for n, d in DOMAINS.items()}
    sources["weather"] = lambda: landed_records(spark, os.path.join(small_dir, "missing"), DOMAINS["weather"])
    report = {(r.domain, r.layer): (r.status, r.n_rows) for r in run_pipeline(spark, sources).collect()}
    assert report[("weather", "bronze")] == ("failed", None)
    assert report[("weather", "silver")] == ("skipped", None)
    assert report[("weather", "gold")] == ("skipped", None)
    assert all(s == "ok" and n is not None for (d, _), (s, n) in report.items() if d != "weather")


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "b string, k int")
    out = indicators.union_batches([a, b])
    assert out.columns == ["k", "a", "b"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "x", None), (2, None, "y"), (2, None, "y")], key=repr)


def test_maintenance_gaps_match_brute_force_with_a_hot_unit(spark):
    import random

    from fleetlake.operators.indicators import maintenance_risk

    # Made-up logs: one hot unit with many entries over several days, and two quiet units.
    rng = random.Random(7)
    start = dt.datetime(2026, 3, 10, tzinfo=UTC)
    rows = []
    for unit, n in (("TU_7", 3000), ("TU_1", 12), ("TU_2", 1)):
        for _ in range(n):
            t = start + dt.timedelta(seconds=rng.randrange(0, 5 * 24 * 3600))
            rows.append((unit, t, rng.choice([0, 1, 2, None])))
    rows.append(("TU_7", rows[0][1], 2))
    df = spark.createDataFrame(rows, "unit_id string, timestamp timestamp, fault_code int")
    as_of = dt.datetime(2026, 3, 16)
    got = {r.unit_id: r for r in maintenance_risk(df, as_of, 4.0).collect()}
    for unit in ("TU_7", "TU_1", "TU_2"):
        times = sorted(t for u, t, _ in rows if u == unit)
        gaps = [(b - a).total_seconds() / 3600 for a, b in zip(times, times[1:])]
        want_gap = max(gaps) if gaps else None
        r = got[unit]
        assert r.n_logs == len(times)
        assert (r.max_gap_hours is None) == (want_gap is None)
        if want_gap is not None:
            assert r.max_gap_hours == pytest.approx(want_gap, abs=1e-9)
        codes = [c for u, t, c in rows if u == unit and t == times[-1] and c is not None]
        assert r.last_fault_code == (max(codes) if codes else None)
