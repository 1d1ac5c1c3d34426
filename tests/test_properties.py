"""Property tests of the column functions on generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.functions.paths import lineage_columns
from fleetlake.functions.timestamps import parse_timestamp

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2999, 12, 31))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=40))
def test_parse_timestamp_never_raises(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select(parse_timestamp("s").alias("p")).collect()
    assert len(out) == len(texts)


@SETTINGS
@given(st.lists(instants, min_size=1, max_size=20), st.sampled_from(["T", " "]), st.integers(0, 6))
def test_iso_text_round_trips(spark, values, sep, digits):
    def iso(v: dt.datetime) -> tuple[str, dt.datetime]:
        frac = f"{v.microsecond:06d}"[:digits]
        text = v.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + (f".{frac}" if digits else "")
        return text, v.replace(microsecond=int(frac.ljust(6, "0")) if digits else 0)

    pairs = [iso(v) for v in values]
    df = spark.createDataFrame([(t,) for t, _ in pairs], "s string")
    got = [r.p for r in df.select(F.date_format(parse_timestamp("s"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("p")).collect()]
    assert got == [w.strftime("%Y-%m-%d %H:%M:%S.%f") for _, w in pairs]


@SETTINGS
@given(st.lists(st.integers(0, 99_999_999_999_999), min_size=1, max_size=20))
def test_epoch_millis_round_trip(spark, millis):
    df = spark.createDataFrame([(str(m),) for m in millis], "s string")
    got = [r.m for r in df.select(F.unix_millis(parse_timestamp("s")).alias("m")).collect()]
    assert got == millis


segment = st.text(alphabet="abcXYZ_-0123456789", min_size=1, max_size=8)


@SETTINGS
@given(st.lists(segment, max_size=3), st.dates(min_value=dt.date(1000, 1, 1)), segment, segment)
def test_lineage_of_generated_landing_paths(spark, prefix, day, domain, name):
    path = "/".join([*prefix, "landing", day.strftime("%Y/%m/%d"), domain, name + ".json"])
    r = spark.createDataFrame([(path,)], "source_file string").withColumns(lineage_columns()).first()
    assert (r.domain, r.landing_date, r.file_name) == (domain, day, name + ".json")
