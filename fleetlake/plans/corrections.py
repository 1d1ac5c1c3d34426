"""Corrections: landing files that were rewritten after their ingest.

An incremental ingest keeps the first version of a file it sees.  When a
producer rewrites the file later, ``reload_corrected_files`` brings the layer
tables in line with the latest version and reports, per file, what changed.

The file log is updated last.  A reload that was cut off therefore finds the
same corrections again, and replacing a file's records twice gives the same
tables as replacing them once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import use_utc
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.operators.present import to_gold
from fleetlake.plans.layers import to_silver
from fleetlake.schemas import DOMAINS, LINEAGE_COLUMNS
from fleetlake.sources.ingest import FILE_LOG_TABLE, read_file_log
from fleetlake.sources.landing import with_lineage
from fleetlake.sources.staging import staged
from fleetlake.sources.tables import layer_table, qualified, read_layer, read_table, replace_partitions, write_layer, write_table

COUNTS = ("n_before", "n_after", "n_removed", "n_added")


def corrected_files(landed: Iterable[DataFrame], file_log: DataFrame) -> DataFrame:
    """``source_file``, ``old_version`` and ``new_version`` of the files whose latest version is later than the logged one."""
    latest = reduce(DataFrame.unionByName, [r.groupBy("source_file").agg(F.max("file_modified").alias("new_version")) for r in landed])
    latest = latest.groupBy("source_file").agg(F.max("new_version").alias("new_version"))
    logged = file_log.groupBy("source_file").agg(F.max("file_modified").alias("old_version"))
    return logged.join(latest, "source_file").where("new_version > old_version")


def versions_of(landed: DataFrame, corrected: DataFrame) -> DataFrame:
    """Records of both versions of the corrected files; ``is_new`` tells the later version's.

    The list of corrected files is broadcast within the checked bound, so the
    landed records are not shuffled.
    """
    files = broadcast_if_small(corrected.select(F.col("source_file").alias("_file"), "old_version", "new_version"))
    one_of_both = F.col("file_modified").isin(F.col("old_version"), F.col("new_version"))
    found = landed.join(files, (landed["source_file"] == files["_file"]) & one_of_both)
    return found.select(*landed.columns, (F.col("file_modified") == F.col("new_version")).alias("is_new"))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Per file: records before and after, and those that only one version has; copies pair off one to one."""
    record = [c for c in versions.columns if c not in (*LINEAGE_COLUMNS, "is_new")]
    copies = versions.groupBy("source_file", *record).agg(F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new"))
    return copies.groupBy("source_file").agg(
        F.sum("old").alias("n_before"),
        F.sum("new").alias("n_after"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("n_removed"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("n_added"),
    )


def _replace_in_bronze(spark: SparkSession, name: str, versions: DataFrame) -> None:
    """Put the new versions in the place of all records of their files; only their landing days are rewritten."""
    table = layer_table(name, "bronze")
    rows = with_lineage(versions.where("is_new").drop("is_new"))
    if spark.catalog.tableExists(qualified(spark, table)):
        files = staged(rows.select("source_file", "landing_date").distinct(), f"corrections-{name}")
        days = [r[0] for r in files.select("landing_date").distinct().collect()]  # one entry per landing day
        touched = F.col("landing_date").isin([d for d in days if d is not None])
        if None in days:
            touched = touched | F.col("landing_date").isNull()
        others = read_table(spark, table).where(touched).join(broadcast_if_small(files.select("source_file")), "source_file", "left_anti")
        rows = rows.unionByName(others)
    replace_partitions(rows, table, "landing_date")


def _log_versions(spark: SparkSession, file_log: DataFrame, report: DataFrame, log_table: str) -> None:
    """The file log with the reported files' new versions."""
    new = broadcast_if_small(report.select("source_file", "new_version", "n_after"))
    changed = F.col("new_version").isNotNull()
    entries = file_log.join(new, "source_file", "left").select(
        "source_file",
        "domain",
        F.coalesce("new_version", "file_modified").alias("file_modified"),
        F.when(changed, F.current_timestamp()).otherwise(F.col("ingested_at")).alias("ingested_at"),
        F.coalesce("n_after", "n_rows").alias("n_rows"),
    )
    write_table(entries, log_table)


def reload_corrected_files(spark: SparkSession, landed: Mapping[str, DataFrame], log_table: str = FILE_LOG_TABLE) -> DataFrame:
    """Bring the layer tables in line with files rewritten since their ingest; returns one row per such file.

    ``landed`` maps each domain to its landed records in all versions.  In
    bronze, only the corrected files' records are replaced.  Silver and gold
    carry no file names, so they are derived anew from bronze, for those
    domains whose records changed.  Versions between the logged and the latest
    one are ignored.  Without corrections nothing is written to the tables and
    no row returns.
    """
    use_utc(spark)
    file_log = read_file_log(spark, log_table)
    corrected = staged(corrected_files(landed.values(), file_log), "corrections")
    counts = []
    for name, records in landed.items():
        versions = staged(versions_of(records, corrected), f"corrections-{name}")
        changes = staged(compare_versions(versions), f"corrections-{name}")
        counts.append(changes)
        if not versions.where("is_new").isEmpty():
            _replace_in_bronze(spark, name, versions)
        if not changes.where("n_removed + n_added > 0").isEmpty():
            write_layer(to_silver(read_layer(spark, name, "bronze"), DOMAINS[name]), name, "silver")
            write_layer(to_gold(read_layer(spark, name, "silver")), name, "gold")
    per_file = reduce(DataFrame.unionByName, counts).groupBy("source_file").agg(*[F.sum(c).alias(c) for c in COUNTS])
    folder = F.nullif(F.regexp_extract("source_file", r"([^/]+)/[^/]*\z", 1), F.lit(""))
    report = corrected.join(per_file, "source_file").select("source_file", folder.alias("domain"), "old_version", "new_version", *COUNTS)
    report = staged(report, "corrections")
    if not report.isEmpty():
        _log_versions(spark, file_log, report, log_table)
    return report
