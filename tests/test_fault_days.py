"""The daily fault table: updates equal a recount, also after one that was cut off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import fault_days
from fleetlake.sources.tables import read_table

SCHEMA = "source_file string, file_modified timestamp, record_no int, unit_id string, timestamp string, temperature double, vibration double"
MARCH = 1_772_323_200_000  # 2026-03-01 UTC in milliseconds
DAY = 86_400_000


def readings(*files: int):
    """Made-up readings: each file touches two days, has a later version, and some rows without unit or time."""
    rows = []
    for f in files:
        path = f"landing/2026/03/0{f}/telemetry/{f}.json"
        for i in range(6):
            unit = [None, " tu_1", "TU_2"][i % 3] if f != 4 else None
            at = "oops" if i == 4 else str(MARCH + f * DAY + i * DAY // 5)
            rows.append((path, dt.datetime(2026, 3, f), i, unit, at, [95.0, 86.0, float("nan")][(i + f) % 3], None))
        rows.append((path, dt.datetime(2026, 3, f + 1), 0, "TU_1", str(MARCH), 99.0, 99.0))
    return rows


@pytest.fixture
def own_tables(monkeypatch, request):
    for name in ("DAYS_TABLE", "FILES_TABLE", "BATCH_TABLE"):
        monkeypatch.setattr(fault_days, name, f"{getattr(fault_days, name)}_{abs(hash(request.node.name)) % 10**8}")


def table(spark):
    return {tuple(r) for r in read_table(spark, fault_days.DAYS_TABLE).select("unit_id", "day", *fault_days.COUNTS).collect()}


def recount(spark, rows):
    firsts = [r for r in rows if r[2] != 0 or r[1].day == int(r[0][-6])]
    counted = fault_days.count_by_file(spark.createDataFrame(firsts, SCHEMA)).where("day is not null")
    return {tuple(r) for r in counted.groupBy("unit_id", "day").agg(*[F.sum(c) for c in fault_days.COUNTS]).collect()}


def test_updates_equal_a_recount(spark, own_tables):
    first = fault_days.update_fault_days(spark, spark.createDataFrame(readings(1, 2), SCHEMA))
    assert first.count() == len(table(spark)) > 0
    rows = readings(1, 2, 3, 4, 5)
    changed = {(r.unit_id, r.day): r for r in fault_days.update_fault_days(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert table(spark) == recount(spark, rows)
    assert dt.date(2026, 3, 2) not in {day for _, day in changed}
    assert any(r.n_new < r.n_readings for r in changed.values())
    before = table(spark)
    assert fault_days.update_fault_days(spark, spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert table(spark) == before


@pytest.mark.parametrize("fails", ["replace_partitions", "write_table"])
def test_an_update_that_was_cut_off_is_finished(spark, own_tables, monkeypatch, fails):
    fault_days.update_fault_days(spark, spark.createDataFrame(readings(1), SCHEMA))
    rows = readings(1, 2, 3)

    def cut_off(*args, **kwargs):
        if fails == "write_table" and kwargs.get("mode") != "append":
            return write(*args, **kwargs)
        raise RuntimeError("made-up failure")

    write = fault_days.write_table
    with monkeypatch.context() as patch:
        patch.setattr(fault_days, fails, cut_off)
        with pytest.raises(RuntimeError, match="made-up"):
            fault_days.update_fault_days(spark, spark.createDataFrame(rows, SCHEMA))
    fault_days.update_fault_days(spark, spark.createDataFrame(rows, SCHEMA))
    assert table(spark) == recount(spark, rows)
