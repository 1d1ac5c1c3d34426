"""The daily fault table, kept current file by file.

The table holds one row per unit and UTC day.  New landing files are counted by
themselves and added to the days they touch, so an update reads the new files
and a few day partitions, never the whole history.  The result is the same as
that of a full recount.

An update survives being cut off anywhere: it first writes down what the new
files add (per file, under a batch name), then adds that to the days - each row
carries the batch that changed it last, so nothing is added twice - and lists
the files as counted at the end.  The next update finishes what it finds open.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.labels import fault_label
from fleetlake.functions.timestamps import parse_timestamp
from fleetlake.operators.history import unit_name
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.ingest import new_paths, records_of
from fleetlake.sources.staging import staged
from fleetlake.sources.tables import qualified, read_table, replace_partitions, write_table

DAYS_TABLE = "fault_days"
#: Files that the table counts.
FILES_TABLE = "fault_days_files"
#: What the latest batch of files adds, per file, unit and day.
BATCH_TABLE = "fault_days_batch"

COUNTS = ("n_readings", "n_faults", "n_critical")
DAYS_SCHEMA = "unit_id string, n_readings long, n_new long, n_faults long, n_critical long, batch string, day date"


def count_by_file(records: DataFrame) -> DataFrame:
    """Readings and faults per file, unit and UTC day; records without unit or time count under a null day."""
    at, fault = parse_timestamp("timestamp"), fault_label()
    dated = F.col("unit_id").isNotNull() & at.isNotNull()
    rows = records.select("source_file", F.when(dated, unit_name()).alias("unit_id"), F.when(dated, F.to_date(at)).alias("day"), fault.alias("fault"))
    return rows.groupBy("source_file", "unit_id", "day").agg(
        F.count("*").alias("n_readings"), F.count_if(F.col("fault") > 0).alias("n_faults"), F.count_if(F.col("fault") == 2).alias("n_critical")
    )


def _per_unit_day(by_file: DataFrame) -> DataFrame:
    return by_file.where("day is not null").groupBy("unit_id", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])


def rebuild_fault_days(spark: SparkSession, records: DataFrame) -> None:
    """Count all given records anew; the table then counts their files and no others."""
    by_file = staged(count_by_file(records), "fault-days")
    days = _per_unit_day(by_file).withColumns({"n_new": F.col("n_readings"), "batch": F.lit("rebuild")})
    write_table(days.select("unit_id", "n_readings", "n_new", "n_faults", "n_critical", "batch", "day"), DAYS_TABLE, partition_by=("day",))
    write_table(by_file.select("source_file").distinct(), FILES_TABLE)
    write_table(by_file.withColumn("batch", F.lit("rebuild")), BATCH_TABLE)


def _counted_files(spark: SparkSession) -> DataFrame:
    if spark.catalog.tableExists(qualified(spark, FILES_TABLE)):
        return read_table(spark, FILES_TABLE)
    return spark.createDataFrame([], "source_file string")


def _finish_batch(spark: SparkSession) -> None:
    """Add the batch at hand to the days it touches and list its files, as far as that has not been done."""
    if not spark.catalog.tableExists(qualified(spark, BATCH_TABLE)):
        return
    batch = read_table(spark, BATCH_TABLE)
    uncounted = staged(batch.select("source_file").distinct().join(_counted_files(spark), "source_file", "left_anti"), "fault-days")
    if uncounted.isEmpty():
        return
    name = batch.first()["batch"]
    added = staged(_per_unit_day(batch), "fault-days")
    if spark.catalog.tableExists(qualified(spark, DAYS_TABLE)):
        days = [row[0] for row in added.select("day").distinct().collect()]
        held = read_table(spark, DAYS_TABLE).where(F.col("day").isin(days))
    else:
        held = spark.createDataFrame([], DAYS_SCHEMA)
    new = added.select("unit_id", "day", *[F.col(c).alias(f"more_{c}") for c in COUNTS])
    rows = held.join(new, ["unit_id", "day"], "full")
    # A row that already carries this batch's name was changed before the update was cut off.
    open_ = F.col("more_n_readings").isNotNull() & ~F.col("batch").eqNullSafe(name)
    total = {c: F.coalesce(c, F.lit(0)) + F.when(open_, F.col(f"more_{c}")).otherwise(0) for c in COUNTS}
    merged = rows.select(
        "unit_id", total["n_readings"].alias("n_readings"), F.when(open_, F.col("more_n_readings")).otherwise(F.col("n_new")).alias("n_new"),
        total["n_faults"].alias("n_faults"), total["n_critical"].alias("n_critical"),
        F.when(open_, F.lit(name)).otherwise(F.col("batch")).alias("batch"), "day",
    )
    replace_partitions(merged, DAYS_TABLE, "day")
    write_table(uncounted, FILES_TABLE, mode="append")


def update_fault_days(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Count the files among ``records`` that the table does not count yet; returns the changed unit-days.

    Of each path, the first version counts.  ``n_new`` is the number of
    readings that the new files brought.  Without new files nothing changes and
    no row returns.  One update runs at a time.
    """
    _finish_batch(spark)
    paths = staged(new_paths(records, _counted_files(spark)), "fault-days")
    name = uuid.uuid4().hex
    if not paths.isEmpty():
        write_table(count_by_file(records_of(records, paths)).withColumn("batch", F.lit(name)), BATCH_TABLE)
        _finish_batch(spark)
    if not spark.catalog.tableExists(qualified(spark, DAYS_TABLE)):
        write_table(spark.createDataFrame([], DAYS_SCHEMA), DAYS_TABLE, partition_by=("day",))
    changed = read_table(spark, DAYS_TABLE).where(F.col("batch") == name)
    return changed.select("unit_id", "day", "n_readings", "n_new", "n_faults", "n_critical", (F.col("n_faults") / F.col("n_readings")).alias("fault_rate"))
