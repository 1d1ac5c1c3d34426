"""Corrected landing files and the live fleet board, on small made-up readings."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlake.plans import corrections
from fleetlake.schemas import ENERGY_COSTS, TELEMETRY
from fleetlake.sources.landing import with_lineage
from fleetlake.sources.tables import read_layer, read_table, write_layer, write_table
from fleetlake.streaming import fleet_status

NAN = float("nan")
MARCH = 1_772_323_200_000  # 2026-03-01 UTC in milliseconds


def version(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, day)


def prices(path: str, day: int, *costs: float | None) -> list[tuple]:
    return [(path, version(day), i, "2026-03-01T00:00:00", "North", cost) for i, cost in enumerate(costs)]


@pytest.fixture
def own_database(spark):
    """Layer tables of their own, so that other tests' tables stay as they are."""
    before = spark.conf.get("spark.fleetlake.database", "default")
    spark.conf.set("spark.fleetlake.database", "corrections_test")
    yield
    spark.conf.set("spark.fleetlake.database", before)


def layers(spark) -> list[list[str]]:
    return [sorted(map(repr, read_layer(spark, "energy_costs", layer).collect())) for layer in ("bronze", "silver", "gold")]


@pytest.mark.parametrize("cut_off", [None, "_log_versions", "write_layer"])
def test_corrected_files_replace_their_records_only(spark, own_database, monkeypatch, cut_off):
    one, two, undated, new = "landing/2026/03/01/energy_costs/a.json", "landing/2026/03/01/energy_costs/b.json", "odd.json", "landing/2026/03/02/energy_costs/c.json"
    old = prices(one, 1, 0.1, 0.1, NAN, None) + prices(two, 1, 0.5) + prices(undated, 1, 0.7)
    later = prices(one, 2, 9.9) + prices(one, 3, NAN, 0.1, 0.2, None, None) + prices(undated, 2, 0.7) + prices(new, 4, 0.3)
    landed = {"energy_costs": spark.createDataFrame(old + later, ENERGY_COSTS.record_schema)}
    write_layer(with_lineage(spark.createDataFrame(old, ENERGY_COSTS.record_schema)), "energy_costs", "bronze")
    log = [(path, "energy_costs", version(1), version(1), n) for path, n in ((one, 4), (two, 1), (undated, 1), ("gone.json", 5))]
    write_table(spark.createDataFrame(log, "source_file string, domain string, file_modified timestamp, ingested_at timestamp, n_rows long"), "bronze_file_log")
    if cut_off:
        def fail(*_):
            raise RuntimeError("made-up failure")

        with monkeypatch.context() as patch:
            patch.setattr(corrections, cut_off, fail)
            with pytest.raises(RuntimeError, match="made-up"):
                corrections.reload_corrected_files(spark, landed)

    report = {r.source_file: tuple(r)[1:] for r in corrections.reload_corrected_files(spark, landed).collect()}
    assert report == {one: ("energy_costs", version(1), version(3), 4, 5, 1, 2), undated: (None, version(1), version(2), 1, 1, 0, 0)}
    held = {(r.source_file, r.file_modified, r.record_no) for r in read_layer(spark, "energy_costs", "bronze").collect()}
    assert held == {(one, version(3), i) for i in range(5)} | {(two, version(1), 0), (undated, version(2), 0)}
    assert read_layer(spark, "energy_costs", "silver").count() == read_layer(spark, "energy_costs", "gold").count() == 7
    logged = {r.source_file: (r.file_modified, r.n_rows) for r in read_table(spark, "bronze_file_log").collect()}
    assert logged == {one: (version(3), 5), two: (version(1), 1), undated: (version(2), 1), "gone.json": (version(1), 5)}

    before = layers(spark)
    assert corrections.reload_corrected_files(spark, landed).isEmpty()
    assert layers(spark) == before


def readings(seed: int) -> list[tuple]:
    """Made-up readings of three units: ties, repeated rows, missing units and times, faults up to the hour's edge."""
    draw = random.Random(seed)
    rows = []
    for i in range(120):
        unit = draw.choice(["TU_1", " tu_1", "TU_2", "tu_3 ", None])
        at = draw.choice([str(MARCH + draw.randrange(30) * 600_000), "2026-03-01 04:00:00", "oops", None])
        rows.append((f"f{i % 8}.json", version(1 + i % 3), i, unit, at, draw.choice([95.0, 86.0, 20.0, NAN, None]), 10.0, float(i), 0, None))
    return rows


def expected_board(rows: list[tuple]) -> set[tuple]:
    units: dict[str, list[tuple]] = {}
    for path, modified, no, unit, at, temperature, vibration, power, *_ in rows:
        if unit is None or at in (None, "oops"):
            continue
        seen = version(1) + dt.timedelta(milliseconds=int(at) - MARCH) if at.isdigit() else dt.datetime(2026, 3, 1, 4)
        status = 2 if temperature == 95.0 else 1 if temperature == 86.0 else 0
        units.setdefault(unit.strip().upper(), []).append((seen, modified, path, no, str(temperature), vibration, power, status))
    board = set()
    for unit, seen in units.items():
        last = max(seen, key=lambda r: r[:4])
        board.add((unit, last[0], *last[4:], sum(r[7] > 0 and r[0] > last[0] - dt.timedelta(hours=1) for r in seen)))
    return board


def test_board_is_the_same_in_any_order_and_after_repeated_triggers(spark):
    rows, table = readings(seed=1), "made_up_board"
    files = [[r for r in rows if r[0] == f"f{i}.json"] for i in range(8)]
    random.Random(1).shuffle(files)

    def shown() -> set[tuple]:
        return {(r[0], r[1], str(r[2]), *r[3:]) for r in read_table(spark, table).collect()}

    for trigger_no in range(4):
        batch = spark.createDataFrame(files[2 * trigger_no] + files[2 * trigger_no + 1], TELEMETRY.record_schema)
        for _ in range(1 + trigger_no % 2):  # every other trigger runs again, as after a failure
            fleet_status.update_board(spark, batch, trigger_no, "first", table)
        assert shown() == expected_board([r for f in files[: 2 * trigger_no + 2] for r in f])
    fleet_status.update_board(spark, spark.createDataFrame(files[0], TELEMETRY.record_schema), 0, "started anew", table)
    assert shown() == expected_board(files[0])
