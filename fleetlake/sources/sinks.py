"""Writing landing files and exports.

Landing producers name their files ``<domain>_HH-MM-SS[_i].json`` inside a
dated domain folder, while Spark names its files ``part-...``.  The writers
below let Spark write text files to a hidden folder beside the target and then
rename them through Spark's own file system, so they work on every store that
Spark reaches, and a failed job leaves no visible file.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
WRITE_RESULT_SCHEMA = "file_path string, n_records long"


def json_line(columns: Sequence[str]) -> Column:
    """One JSON object per row with its non-null fields; timestamps as ISO with microseconds."""
    return F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in columns]),
        {"timestampFormat": ISO_MICROS, "timestampNTZFormat": ISO_MICROS},
    )


def file_system(spark: SparkSession, folder: str):
    """Spark's file system for ``folder``, and the path class that goes with it."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark._jsc.hadoopConfiguration()), path


def existing_names(spark: SparkSession, folder: str) -> set[str]:
    fs, path = file_system(spark, folder)
    return {f.getPath().getName() for f in fs.listStatus(path(folder))} if fs.exists(path(folder)) else set()


def _as_array(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's lines as the lines of one JSON array; no lines give no array."""
    held = None
    for batch in batches:
        if len(batch):
            lines = batch["line"].tolist()
            before = ["["] if held is None else [held + ","]
            yield pd.DataFrame({"line": [*before, *[line + "," for line in lines[:-1]]]})
            held = lines[-1]
    if held is not None:
        yield pd.DataFrame({"line": [held, "]"]})


def _write_named_files(lines: DataFrame, folder: str, stem: str, suffix: str, as_array: bool) -> DataFrame:
    spark = lines.sparkSession
    hidden = f"{folder.rstrip('/')}/.{stem}-{uuid.uuid4().hex}"
    (lines.mapInPandas(_as_array, "line string") if as_array else lines).write.text(hidden)
    counts = spark.read.text(hidden).groupBy(F.col("_metadata.file_name").alias("name")).count().orderBy("name")
    fs, path = file_system(spark, folder)
    written = []
    for i, row in enumerate(counts.collect()):  # one row per file
        target = f"{folder.rstrip('/')}/{stem}_{i}{suffix}"
        if not fs.rename(path(f"{hidden}/{row['name']}"), path(target)):
            raise OSError(f"{target} could not be written")
        written.append((target, row["count"] - 2 * as_array))
    fs.delete(path(hidden), True)  # made above; holds only markers now
    return spark.createDataFrame(written, WRITE_RESULT_SCHEMA)


def _free_stem(spark: SparkSession, folder: str, domain: str, now: dt.datetime) -> str:
    taken = existing_names(spark, folder)
    while True:
        stem = f"{domain}_{now:%H-%M-%S}"
        if not any(n.startswith(stem) for n in taken):
            return stem
        now += dt.timedelta(seconds=1)


def write_landing(
    df: DataFrame,
    root: str,
    domain: str,
    day: dt.date,
    now: dt.datetime | None = None,
    files: int | None = None,
) -> DataFrame:
    """Append ``df`` as JSON-lines files under ``<root>/landing/YYYY/MM/DD/<domain>/``.

    Files are named ``<domain>_HH-MM-SS_<i>.json`` after the run time, one per
    partition (or ``files`` of them, rows spread evenly), and never replace
    existing files.  Returns the written files and their record counts.
    """
    folder = f"{root.rstrip('/')}/landing/{day:%Y/%m/%d}/{domain}"
    stem = _free_stem(df.sparkSession, folder, domain, now or dt.datetime.now(dt.timezone.utc))
    lines = df.select(json_line(df.columns).alias("line"))
    if files:
        lines = lines.repartition(files)
    return _write_named_files(lines, folder, stem, ".json", as_array=False)


def write_json_arrays(df: DataFrame, folder: str, buckets: int, stem: str = "batch") -> DataFrame:
    """Write ``df`` as at most ``buckets`` files, each holding one JSON array.

    Rows are spread evenly over the buckets (a round-robin repartition, which
    Spark makes deterministic for retries); each bucket streams its rows into
    its file, so no bucket is ever held in memory whole.  Empty buckets write
    no file.  Size ``buckets`` with the input.  Files already in ``folder``
    are never replaced: a stem that is in use is refused.
    """
    if any(n.startswith(f"{stem}_") for n in existing_names(df.sparkSession, folder)):
        raise FileExistsError(f"{folder} already holds files named {stem}_*")
    lines = df.select(json_line(df.columns).alias("line")).repartition(buckets)
    return _write_named_files(lines, folder, stem, ".json", as_array=True)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Export ``df`` as a CSV folder with a header line and a fixed column order.

    Fields with commas, quotes or line breaks are quoted; white space is kept.
    The folder must not exist yet: an export never replaces earlier files.
    """
    cols = list(columns) if columns else df.columns
    df.select([F.col(f"`{c}`") for c in cols]).write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an exported CSV folder back as text; empty fields come back as empty text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns])
