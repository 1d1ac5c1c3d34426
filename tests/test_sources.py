"""Readers, the landing-file record reader and the streaming ingest on small made-up files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetlake.plans.layers import to_silver
from fleetlake.schemas import MAINTENANCE, TELEMETRY
from fleetlake.sources import landing
from fleetlake.sources.ingest import append_new_files, expire_bronze
from fleetlake.sources.landing import LANDING_ROOT_KEY, read_json, read_landing, read_landing_files
from fleetlake.sources.tables import read_table, replace_partitions, write_table

# All file contents below are made up for the tests.
LINES = '{"unit_id": "TU_1", "timestamp": "2026-03-05T01:00:00", "fault_code": 1}\n' \
        '{"unit_id": "TU_2", "timestamp": "2026-03-05T02:00:00", "fault_code": 0}\n' \
        '{"unit_id": "TU_3", "timestamp": "2026-03-05T03:00:00", "fault_code": 2}\n'
ONE_LINE_ARRAY = '[{"unit_id": "TU_1"}, {"unit_id": "TU_2"}, {"unit_id": "TU_3"}]\n'
PRETTY_ARRAY = '[\n  {\n    "unit_id": "TU_1"\n  },\n  {\n    "unit_id": "TU_2"\n  },\n  {\n    "unit_id": "TU_3"\n  }\n]\n'


def _write(path, text, when=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if when is not None:
        ts = when.timestamp()
        os.utime(path, (ts, ts))


def test_line_and_array_framing(spark, tmp_path):
    _write(str(tmp_path / "lines" / "a.json"), LINES)
    _write(str(tmp_path / "array" / "a.json"), ONE_LINE_ARRAY)
    _write(str(tmp_path / "pretty" / "a.json"), PRETTY_ARRAY)
    schema = MAINTENANCE.payload
    assert read_json(spark, str(tmp_path / "lines"), schema=schema).count() == 3
    assert read_json(spark, str(tmp_path / "array"), schema=schema).count() == 3
    assert read_json(spark, str(tmp_path / "pretty"), schema=schema, multiline=True).count() == 3
    inferred = read_json(spark, str(tmp_path / "lines"))
    assert dict(inferred.dtypes)["fault_code"] == "bigint"


def test_recursive_scan_skips_marker_files(spark, tmp_path):
    _write(str(tmp_path / "landing/2026/03/05/maintenance/m_01-00-00.json"), LINES)
    _write(str(tmp_path / "landing/2026/03/05/maintenance/_init.txt"), "folder marker\n")
    _write(str(tmp_path / "landing/_init.txt"), "folder marker\n")
    df = read_json(spark, str(tmp_path), schema=MAINTENANCE.payload, recursive=True, glob="*.json")
    assert df.count() == 3


def test_landing_day_scan_reads_only_chosen_days(spark, tmp_path):
    root = str(tmp_path)
    _write(f"{root}/landing/2026/03/05/maintenance/m_1.json", LINES)
    _write(f"{root}/landing/2026/03/06/maintenance/m_2.json", LINES)
    _write(f"{root}/landing/2026/03/06/telemetry/t_2.json", "{}\n")
    spark.conf.set(LANDING_ROOT_KEY, root)
    one_day = read_landing(spark, MAINTENANCE, [dt.date(2026, 3, 6)])
    assert one_day.count() == 3
    assert {r.source_file for r in one_day.select("source_file").collect()} == {"landing/2026/03/06/maintenance/m_2.json"}
    assert read_landing(spark, MAINTENANCE).count() == 6
    assert read_landing(spark, MAINTENANCE, [dt.date(2026, 3, 9)]).count() == 0


def test_bronze_from_files_keeps_positions_and_silver_drops_empty_and_broken(spark, tmp_path):
    root = str(tmp_path)
    text = '{"unit_id": "TU_1", "timestamp": "1772711119023", "temperature": 70.5}\n{}\n{broken\n'
    _write(f"{root}/landing/2026/03/05/telemetry/t_01-00-00.json", text)
    records = read_landing_files(spark, root, TELEMETRY)
    rows = sorted(records.collect(), key=lambda r: r.record_no)
    assert [r.record_no for r in rows] == [0, 1, 2]
    assert rows[2]._corrupt_record == "{broken" and rows[1]._corrupt_record is None
    assert rows[0].source_file == "landing/2026/03/05/telemetry/t_01-00-00.json"
    assert to_silver(records, TELEMETRY).count() == 1


def test_batch_record_numbers_survive_many_splits(spark, tmp_path):
    root = str(tmp_path)
    # Made-up lines for the test; blank lines are not records.
    lines = [f'{{"unit_id": "TU_{i}", "temperature": {i}.5}}' for i in range(400)]
    text = "\n".join(lines[:200]) + "\n\n" + "\r\n".join(lines[200:]) + "\n"
    _write(f"{root}/landing/2026/03/05/telemetry/big.json", text)
    _write(f"{root}/landing/2026/03/05/telemetry/small.json", lines[0] + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        records = read_landing_files(spark, root, TELEMETRY)
        assert records.rdd.getNumPartitions() > 5
        got = sorted((r.source_file, r.record_no, r.unit_id) for r in records.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = [(s, n, u) for s, n, u in got if s.endswith("big.json")]
    assert [n for _, n, _ in big] == list(range(400))
    assert all(u == f"TU_{n}" for _, n, u in big)
    assert [(n, u) for s, n, u in got if s.endswith("small.json")] == [(0, "TU_0")]


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from fleetlake.sources.sinks import read_csv, write_csv

    # Made-up text values for the test.
    rows = [
        ("a,b", ' "quoted" ', "line\nbreak"),
        ("  lead", "trail  ", ""),
        ("café", "Ünïcode", "x"),
    ]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string")
    path = str(tmp_path / "export")
    write_csv(df, path, ["c3", "c1", "c2"])
    back = read_csv(spark, path, ["c3", "c1", "c2"])
    assert back.columns == ["c3", "c1", "c2"]
    assert sorted(map(tuple, back.collect())) == sorted((c3, c1, c2) for c1, c2, c3 in rows)
    header = next(f for f in os.listdir(path) if f.endswith(".csv"))
    with open(os.path.join(path, header), encoding="utf-8") as fh:
        assert fh.readline().strip() == "c3,c1,c2"


def test_bronze_retention_drops_whole_days_and_keeps_undated_rows(spark):
    from fleetlake.sources.ingest import append_new_files, expire_bronze
    from fleetlake.sources.tables import write_table

    # Made-up bronze keys for the test, one with a path outside the landing layout.
    rows = [
        ("landing/2026/03/01/telemetry/a.json", 0, dt.date(2026, 3, 1)),
        ("landing/2026/03/08/telemetry/b.json", 0, dt.date(2026, 3, 8)),
        ("landing/2026/03/09/telemetry/c.json", 0, dt.date(2026, 3, 9)),
        ("elsewhere/d.json", 0, None),
    ]
    df = spark.createDataFrame(rows, "source_file string, record_no int, landing_date date")
    write_table(df, "retention_probe", partition_by=("landing_date",))
    kept = expire_bronze(spark, "retention_probe", dt.date(2026, 3, 16), 7)
    want = {("landing/2026/03/09/telemetry/c.json", 0, dt.date(2026, 3, 9)), ("elsewhere/d.json", 0, None)}
    assert {tuple(r) for r in kept.collect()} == want
    again = expire_bronze(spark, "retention_probe", dt.date(2026, 3, 16), 7)
    assert {tuple(r) for r in again.collect()} == want


def test_failed_replacement_keeps_the_table(spark):
    write_table(spark.createDataFrame([(1,), (2,)], "x int"), "replace_probe")
    broken = spark.range(4).select(F.raise_error(F.lit("made-up failure")).cast("int").alias("x"))
    with pytest.raises(Exception, match="made-up failure"):
        write_table(broken, "replace_probe")
    assert sorted(r.x for r in read_table(spark, "replace_probe").collect()) == [1, 2]
    write_table(spark.createDataFrame([(3,)], "x int"), "replace_probe")
    write_table(spark.createDataFrame([(4,)], "x int"), "replace_probe", mode="append")
    assert sorted(r.x for r in read_table(spark, "replace_probe").collect()) == [3, 4]


def test_expired_day_stays_gone_when_a_late_row_arrives(spark):
    schema = "source_file string, record_no int, landing_date date"
    old, new = dt.date(2026, 3, 1), dt.date(2026, 3, 14)
    rows = [("a", 0, old), ("a", 1, old), ("b", 0, new)]
    write_table(spark.createDataFrame(rows, schema), "late_probe", partition_by=("landing_date",))
    assert expire_bronze(spark, "late_probe", dt.date(2026, 3, 16), 7).count() == 1
    write_table(spark.createDataFrame([("late", 0, old)], schema), "late_probe", partition_by=("landing_date",), mode="append")
    assert {r.source_file for r in read_table(spark, "late_probe").collect()} == {"b", "late"}


def test_landing_files_may_hold_arrays(spark, tmp_path):
    folder = tmp_path / "landing/2026/03/05/telemetry"
    folder.mkdir(parents=True)
    # made-up readings in every framing, one of them malformed
    records = [f'{{"temperature": {i}.5}}' for i in range(3)]
    (folder / "one line.json").write_text("[" + ", ".join(records) + "]")
    (folder / "lines.json").write_text("\n".join([*records, "{oops"]))
    (folder / "array.json").write_text("[\n" + ",\n".join(records) + "\n]\n")
    (folder / "values.json").write_text(json.dumps([json.loads(r) for r in records], indent=3))
    (folder / "arrays.json").write_text(f"[{records[0]}]\n[{records[1]}, {records[2]}]\n")
    (folder / "brackets.json").write_text("\n".join(["[", records[1], "", records[2], "]"]))
    stream = read_landing_files(spark, str(tmp_path), TELEMETRY, stream=True)
    query = stream.writeStream.format("memory").queryName("framings").trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "state")).start()
    query.awaitTermination()
    for found in (read_landing_files(spark, str(tmp_path), TELEMETRY), spark.table("framings")):
        got = {}
        for r in found.collect():
            got.setdefault(r.source_file.rsplit("/", 1)[1], []).append((r.record_no, r.temperature, r._corrupt_record))
        whole = [(0, 0.5, None), (1, 1.5, None), (2, 2.5, None)]
        assert {name: sorted(rows) for name, rows in got.items()} == {
            "one line.json": whole, "array.json": whole, "values.json": whole, "arrays.json": whole,
            "lines.json": [*whole, (3, None, "{oops")],
            # Not an array, as a comma is missing: every line is a record.
            "brackets.json": [(0, None, "["), (1, 1.5, None), (2, 2.5, None), (3, None, "]")],
        }


def test_array_files_may_have_odd_names(spark, tmp_path):
    text = '[\n{"unit_id": "TU_1"},\n{"unit_id": "TU_2"}\n]'
    for name in ("a [1] + b*.json", "a 1.json", "{x,y}?.json"):
        _write(f"{tmp_path}/landing/2026/03/05/telemetry/{name}", text)
    found = read_landing_files(spark, str(tmp_path), TELEMETRY).groupBy("source_file").count().collect()
    assert {(r.source_file.rsplit("/", 1)[1], r["count"]) for r in found} == {("a [1] + b*.json", 2), ("a 1.json", 2), ("{x,y}?.json", 2)}


def test_first_ingest_needs_no_tables(spark):
    # Made-up readings in two versions of one file.
    rows = [("landing/2026/03/05/telemetry/a.json", dt.datetime(2026, 3, 5, hour), 0, "TU_1") for hour in (2, 3)]
    incoming = spark.createDataFrame(rows, "source_file string, file_modified timestamp, record_no int, unit_id string")
    added = append_new_files(spark, incoming, "telemetry", "first_ingest_bronze", "first_ingest_log")
    assert [r.file_modified for r in added.collect()] == [dt.datetime(2026, 3, 5, 2)]
    assert append_new_files(spark, incoming, "telemetry", "first_ingest_bronze", "first_ingest_log").count() == 0
    assert read_table(spark, "first_ingest_bronze").count() == 1


def test_replaced_partitions_leave_the_others(spark):
    day = dt.date(2026, 3, 1)
    schema = "n int, day date"
    write_table(spark.createDataFrame([(1, day), (2, None), (3, dt.date(2026, 3, 2))], schema), "partition_probe", partition_by=("day",))
    replace_partitions(spark.createDataFrame([(10, day), (20, None), (40, dt.date(2026, 3, 4))], schema), "partition_probe", "day")
    assert {r.n for r in read_table(spark, "partition_probe").collect()} == {10, 20, 3, 40}
    write_table(spark.createDataFrame([(5, day), (6, None)], schema), "partition_probe", partition_by=("day",))
    assert {(r.n, r.day) for r in read_table(spark, "partition_probe").collect()} == {(5, day), (6, None)}


def test_whole_files_have_their_path_decoded_once_not_per_record(spark, tmp_path):
    folder = tmp_path / "landing/2026/03/02/telemetry"
    folder.mkdir(parents=True)
    (folder / "a b.json").write_text('{"unit_id": "made up"}\n[{"unit_id": "x"}, {"unit_id": "y"}]\n')
    files = spark.read.format("text").option("wholetext", True).load(str(folder))
    records = landing._whole_file_lines(files, str(tmp_path))
    assert [(r.source_file[-8:], r.record_no) for r in records.collect()] == [("a b.json", i) for i in range(3)]
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("UrlCodec")  # an upper line works on the rows of the lower ones


def test_a_record_is_parsed_once_however_many_columns_are_filtered(spark, tmp_path):
    _write(f"{tmp_path}/landing/2026/03/05/telemetry/a.json", LINES + "{}\n")
    records = to_silver(read_landing_files(spark, str(tmp_path), TELEMETRY), TELEMETRY)
    assert sorted(r.unit_id for r in records.collect()) == ["TU_1", "TU_2", "TU_3"]
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json(StructField(unit_id") == 1
