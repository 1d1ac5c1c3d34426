"""Reading landing data.

Landing files are JSON: one record per line as producers write them, or a
whole-file (possibly pretty-printed) array.  Readers always take a declared
schema - inference costs an extra pass over the data and guesses different
types on different days - and keep malformed lines as raw text in
``_corrupt_record`` instead of failing or silently dropping them.

Landed records that were already read with file lineage (``source_file``,
``file_modified``, ``record_no``) are read with ``read_records``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from fleetlake.functions.paths import lineage_columns
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.schemas import CORRUPT_COLUMN, LINEAGE, Domain
from fleetlake.sources.staging import staged

LANDING_ROOT_KEY = "spark.fleetlake.landingRoot"
# File age up to which a stream still reads a file.
ANY_AGE = "36500d"


def read_records(spark: SparkSession, path: str, domain: Domain) -> DataFrame:
    """Landed records of ``domain`` (lineage plus payload) from Parquet, with the declared schema."""
    return spark.read.schema(domain.record_schema).parquet(path)


def with_lineage(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``domain``, ``landing_date`` and ``file_name`` derived from the path."""
    return df.withColumns(lineage_columns(path_col))


def bronze_schema(domain: Domain) -> StructType:
    """Schema of a bronze row read from a landing file: the record, its raw text if malformed, and its path lineage."""
    return StructType(
        [
            *LINEAGE,
            *domain.file_schema.fields,
            StructField("domain", StringType()),
            StructField("landing_date", DateType()),
            StructField("file_name", StringType()),
        ]
    )


def _json_reader(
    reader: DataFrameReader,
    schema: StructType | None,
    multiline: bool,
    recursive: bool,
    glob: str | None,
) -> DataFrameReader:
    r = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    if schema is not None:
        r = r.schema(schema)
    if multiline:
        r = r.option("multiLine", True)
    if recursive:
        r = r.option("recursiveFileLookup", True)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r


def read_json(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | None = None,
    multiline: bool = False,
    recursive: bool = False,
    glob: str | None = None,
) -> DataFrame:
    """Read JSON landing files.

    Line mode (the default) reads one record per line; a line holding an array
    of objects gives one row per element.  ``multiline=True`` reads whole-file,
    pretty-printed arrays.  ``recursive`` finds files at any depth; ``glob``
    filters file names (``*.json`` skips marker files).
    """
    reader = _json_reader(spark.read, schema, multiline, recursive, glob)
    return reader.json(path if isinstance(path, str) else list(path))


def _bare_path(root: str) -> str:
    """``root`` without a URI scheme or authority, ending in ``/``."""
    m = re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*(/.*)$", root) or re.match(
        r"^[a-zA-Z][a-zA-Z0-9+.-]*:(/.*)$", root
    )
    path = m.group(1) if m else root
    return path.rstrip("/") + "/"


def relative_path(root: str, column: str = "_metadata.file_path") -> Column:
    """A file path relative to ``root``, whatever scheme the file system reports."""
    marker = _bare_path(root)
    plain = f"url_decode(replace({column}, '+', '%2B'))"  # Spark reports a space as %20
    return F.expr(f"substring({plain}, instr({plain}, '{marker}') + {len(marker)})")


def landing_glob(root: str, domain: str, days: Sequence[dt.date] | None = None) -> str:
    """Glob of a domain's landing folders, for all days or the given landing days."""
    if days:
        alternatives = ",".join(sorted({d.strftime("%Y/%m/%d") for d in days}))
        return f"{root.rstrip('/')}/landing/{{{alternatives}}}/{domain}/"
    return f"{root.rstrip('/')}/landing/[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/{domain}/"


def read_landing(
    spark: SparkSession,
    domain: Domain,
    days: Sequence[dt.date] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Read one domain's JSON-lines landing files for the chosen landing days.

    The storage root comes from ``spark.fleetlake.landingRoot`` unless given;
    credentials for object stores are session configuration too, so nothing
    here is tied to one store.  Only the listed day folders are listed and
    read.  Returns ``source_file`` (relative to the root), the payload columns
    and ``_corrupt_record``; no matching folder gives an empty frame.
    """
    root = root or spark.conf.get(LANDING_ROOT_KEY)
    schema = domain.file_schema
    try:
        df = read_json(spark, landing_glob(root, domain.name, days), schema=schema, glob="*.json")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        empty = StructType([StructField("source_file", StringType())] + list(schema.fields))
        return spark.createDataFrame([], empty)
    return df.select(
        relative_path(root).alias("source_file"), *[F.col(f"`{c}`") for c in schema.fieldNames()]
    )


def _as_pattern(file_path: str) -> str:
    """A path as ``_metadata.file_path`` shows it, such that a reader finds just this file."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file_path))


def _elements(text: Column) -> Column:
    """The JSON texts of an array's elements; null for other text."""
    return F.when(F.trim(text).startswith("["), F.from_json(text, "array<string>"))


def _records_of_line(line: Column) -> Column:
    """The records of a non-blank line: the elements of an array, else the line as it stands."""
    return F.coalesce(_elements(line), F.array(line))


def _spans_lines(first: Column, last: Column) -> Column:
    """Whether a file with these first and last non-blank lines may hold one array over several lines."""
    return F.ltrim(first).startswith("[") & F.rtrim(last).endswith("]") & _elements(first).isNull()


def _parse_lines(located: DataFrame, domain: Domain) -> DataFrame:
    """``source_file, file_modified, record_no, _line`` to landing records with lineage columns.

    The parsed record comes out of a generator (``inline``), whose columns later
    filters can only refer to: after a plain projection, each column that a
    filter names would parse the line again.
    """
    parsed = F.from_json(
        "_line",
        domain.file_schema,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
    )
    return located.select("source_file", "file_modified", F.col("record_no").cast("int"), F.inline(F.array(parsed)))


def _whole_file_lines(files: DataFrame, root: str) -> DataFrame:
    """Whole landing files (one row each) to one row per record with its position."""
    split = F.filter(F.split(F.col("value"), r"\r?\n"), lambda line: F.trim(line) != "")
    # The path is decoded and the text split here, once per file: a generator's output is not computed again where it is used.
    located = files.select(
        relative_path(root).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        "value",
        F.explode(F.array(split)).alias("_lines"),
    )
    lines = F.col("_lines")
    holds_arrays = F.exists(lines, lambda line: F.trim(line).startswith("["))
    by_line = F.when(holds_arrays, F.flatten(F.transform(lines, _records_of_line))).otherwise(lines)
    array = F.when(_spans_lines(F.get(lines, F.lit(0)), F.get(lines, F.size(lines) - 1)), _elements(F.col("value")))
    return located.select("source_file", "file_modified", F.posexplode(F.coalesce(array, by_line)).alias("record_no", "_line"))


def _split_lines(lines: DataFrame, root: str) -> DataFrame:
    """Lines read split by split to one row per record with its position in the file.

    Within one split the lines arrive in file order, so a record's position
    follows from the numbers of records in the file's earlier splits and in
    the split's earlier lines.  The per-split table has one row per split (a
    file of many GB has a few dozen), is built by a small aggregate and
    window, and joins back after a size check.  Its first and last lines also
    tell the files that hold one array over several lines; only those are read
    again, each as a whole.
    """
    spark = lines.sparkSession
    kept = lines.where(F.trim("value") != "").select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        "value",
        F.monotonically_increasing_id().alias("_seq"),
    )
    records = kept.select("_path", "_block", "file_modified", F.explode(_records_of_line(F.col("value"))).alias("_line"))
    records = records.withColumn("_seq", F.monotonically_increasing_id())
    counted = records.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first_seq"))
    ends = kept.groupBy("_path", "_block").agg(F.min_by("value", "_seq").alias("_top"), F.max_by("value", "_seq").alias("_bottom"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_path")
    splits = staged(
        counted.join(ends, ["_path", "_block"]).select(
            F.col("_path").alias("_s_path"),
            relative_path(root, "_path").alias("source_file"),  # decoded once per split, not for each record
            F.col("_block").alias("_s_block"),
            "_first_seq",
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
            _spans_lines(F.min_by("_top", "_block").over(whole), F.max_by("_bottom", "_block").over(whole)).alias("_is_array"),
        ),
        "landing-splits",
    )
    # File paths, which Spark's own listing holds on the driver too.
    arrays = [row[0] for row in splits.where("_is_array").select("_s_path").distinct().collect()]
    if arrays:
        files = spark.read.format("text").option("wholetext", True).load([_as_pattern(path) for path in arrays])
        parsed = _whole_file_lines(files, root)
    by_line = broadcast_if_small(splits.where("not _is_array"))
    joined = records.join(by_line, (records["_path"] == by_line["_s_path"]) & (records["_block"] == by_line["_s_block"]))
    numbered = joined.select(
        "source_file",
        "file_modified",
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq")).alias("record_no"),
        "_line",
    )
    return numbered.unionByName(parsed) if arrays else numbered


def read_landing_files(
    spark: SparkSession, root: str, domain: Domain, stream: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landing records of ``domain`` with lineage, read from the JSON files themselves.

    A file holds a record per line or one JSON array, on one line or over
    many; its framing changes no value.  Every record keeps its 0-based
    position in the file (``record_no``) and is parsed with the declared
    schema, a malformed line leaving its raw text in ``_corrupt_record``.
    ``file_modified`` is the file's modification time as the store reports
    it.  A batch read numbers lines split by split, so a large file is read
    by many tasks; an array over several lines is read by one.  With ``stream=True`` the records arrive as a Structured
    Streaming source that takes each path once - a later rewrite of a seen
    path is not read again - and never skips old files; there each file,
    which arrives whole within one trigger, is read by one task.  A stream's
    file names must be free of the characters ``[]{}*?``, over which Spark's
    streaming source stumbles.
    """
    path = landing_glob(root, domain.name)
    if stream:
        # A stream outlives files that vanish or can't be read; Spark logs which ones it leaves out.
        reader = spark.readStream.option("maxFileAge", ANY_AGE).option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        files = reader.format("text").option("wholetext", True).option("pathGlobFilter", "*.json").load(path)
        return _parse_lines(_whole_file_lines(files, root), domain)
    lines = spark.read.format("text").option("pathGlobFilter", "*.json").load(path)
    return _parse_lines(_split_lines(lines, root), domain)
