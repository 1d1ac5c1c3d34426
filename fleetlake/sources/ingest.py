"""Incremental bronze ingest and bronze retention.

Bronze is the history of what landed.  ``append_new_files`` adds only paths
the file log has not seen - the first version of a path wins, later rewrites
are ignored - and ``expire_bronze`` drops landing days that fell out of the
retention window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.paths import landing_date
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.landing import with_lineage
from fleetlake.sources.staging import staged
from fleetlake.sources.tables import qualified, read_table, write_table

FILE_LOG_TABLE = "bronze_file_log"
FILE_LOG_SCHEMA = "source_file string, domain string, file_modified timestamp, ingested_at timestamp, n_rows long"


def new_paths(incoming: DataFrame, file_log: DataFrame) -> DataFrame:
    """``new_file`` and ``first_version`` of the incoming paths that ``file_log`` lacks.

    Each path's first version is aggregated map-side, and paths in the log are
    removed with an anti join of two path lists, so no records are moved.
    """
    firsts = incoming.groupBy(F.col("source_file").alias("new_file")).agg(F.min("file_modified").alias("first_version"))
    return firsts.join(file_log.select(F.col("source_file").alias("new_file")), "new_file", "left_anti")


def records_of(incoming: DataFrame, paths: DataFrame) -> DataFrame:
    """Records of the given ``paths`` in their first version, with path lineage.

    The path list is broadcast when it is within the checked bound, so the
    records are not shuffled.
    """
    paths = broadcast_if_small(paths.select("new_file", "first_version"))
    same = (incoming["source_file"] == paths["new_file"]) & (incoming["file_modified"] == paths["first_version"])
    return with_lineage(incoming.join(paths, same, "left_semi"))


def _not_in_bronze(spark: SparkSession, paths: DataFrame, bronze_table: str) -> DataFrame:
    """Those of the ``paths`` that bronze does not hold yet.

    Bronze is partitioned by landing date, and a path's landing date comes
    from the path itself, so only the landing days of the paths are scanned
    (one small list per batch, read on the driver).
    """
    if not spark.catalog.tableExists(qualified(spark, bronze_table)):
        return paths
    days = [r[0] for r in paths.select(landing_date("new_file")).distinct().collect()]
    in_days = F.col("landing_date").isin([d for d in days if d is not None])
    if None in days:
        in_days = in_days | F.col("landing_date").isNull()
    held = read_table(spark, bronze_table).where(in_days).select(F.col("source_file").alias("new_file")).distinct()
    return paths.join(broadcast_if_small(held), "new_file", "left_anti")


def read_file_log(spark: SparkSession, log_table: str = FILE_LOG_TABLE) -> DataFrame:
    """The log of ingested files; empty before the first ingest."""
    if spark.catalog.tableExists(qualified(spark, log_table)):
        return read_table(spark, log_table)
    return spark.createDataFrame([], FILE_LOG_SCHEMA)


def append_new_files(
    spark: SparkSession,
    incoming: DataFrame,
    domain: str,
    bronze_table: str,
    log_table: str = FILE_LOG_TABLE,
) -> DataFrame:
    """Append unseen landing files to ``bronze_table`` and record them in the file log.

    Both tables are created by the first ingest.  The rows to append are first
    written to a fresh folder under the shared checkpoint folder; bronze and
    the log are appended from that copy, and the returned frame reads it, so
    the returned rows, the growth of bronze and the new log entries always
    agree.  A rerun over the same input appends nothing, and paths that bronze
    already holds - after a full rebuild, or a failure between the two appends
    - are neither appended nor returned.
    """
    unseen = staged(new_paths(incoming, read_file_log(spark, log_table)), "ingest-paths")
    added = staged(records_of(incoming, _not_in_bronze(spark, unseen, bronze_table)), "ingest")
    write_table(added, bronze_table, partition_by=("landing_date",), mode="append")
    files = added.groupBy("source_file", "file_modified").agg(F.count(F.lit(1)).alias("n_rows"))
    entries = files.select(
        "source_file",
        F.lit(domain).alias("domain"),
        "file_modified",
        F.current_timestamp().alias("ingested_at"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )
    write_table(entries, log_table, mode="append")
    return added


def expire_bronze(
    spark: SparkSession, table: str, as_of_date: dt.date, retention_days: int
) -> DataFrame:
    """Drop landing days before ``as_of_date - retention_days`` from a bronze table.

    Bronze is partitioned by ``landing_date``, so expiry drops whole day
    partitions from the catalog instead of rewriting the table.  Rows whose
    path named no landing date are never expired.  The partition list has one
    entry per landing day, which is why it can be read on the driver.  Returns
    the remaining rows' keys.
    """
    name = qualified(spark, table)
    cutoff = as_of_date - dt.timedelta(days=retention_days)
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        value = row[0].split("=", 1)[1]
        try:
            day = dt.date.fromisoformat(value)
        except ValueError:
            continue
        if day < cutoff:
            # Overwriting the day with nothing deletes its rows, so a late file brings back only its own.
            columns = ", ".join(f"CAST(null AS {kind})" for c, kind in spark.table(name).dtypes if c != "landing_date")
            partition = f"PARTITION (landing_date = DATE'{day}')"
            spark.sql(f"INSERT OVERWRITE TABLE {name} {partition} SELECT {columns} WHERE false")
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")
    return read_table(spark, table).select("source_file", "record_no", "landing_date")
