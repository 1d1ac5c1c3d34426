"""Export and landing-sink jobs.

Exports go to a fresh folder under the shared checkpoint folder (never over
earlier output) and are read back, so each job returns what a consumer of
the files would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import new_run_folder, use_utc
from fleetlake.operators.nested import CHANGE_COLUMNS
from fleetlake.operators.nested import flatten_changes as flatten
from fleetlake.operators.present import to_gold
from fleetlake.plans.layer_jobs import gold_sql_for, silver_frame
from fleetlake.schemas import ENERGY_COSTS, MAINTENANCE, VEHICLE_USAGE
from fleetlake.sources.landing import read_json, relative_path
from fleetlake.sources.sinks import read_csv, write_csv, write_json_arrays, write_landing

# Landing day of the maintenance export.
LANDING_EXPORT_DAY = dt.date(2026, 3, 16)
# Files of the energy-price array export.
ARRAY_BUCKETS = 8


def plan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/plan_documents.parquet")


def flatten_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per planned infrastructure change and action."""
    use_utc(spark)
    return flatten(plan_documents(spark, tables_dir))


def export_plan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export planned changes to CSV (header, fixed column order) and read the file back."""
    use_utc(spark)
    changes = flatten(plan_documents(spark, tables_dir), keep=())
    path = new_run_folder(spark, "exports") + "/plan_changes"
    write_csv(changes, path, CHANGE_COLUMNS)
    return read_csv(spark, path, CHANGE_COLUMNS)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export vehicle-usage gold to CSV and read it back as text."""
    use_utc(spark)
    gold = to_gold(silver_frame(spark, tables_dir, VEHICLE_USAGE))
    path = new_run_folder(spark, "exports") + "/vehicle_usage_gold"
    write_csv(gold, path, gold.columns)
    return read_csv(spark, path, gold.columns)


def json_lines_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land silver maintenance as JSON-lines files of one day and read the lines back as text."""
    use_utc(spark)
    root = new_run_folder(spark, "landing")
    silver = silver_frame(spark, tables_dir, MAINTENANCE)
    write_landing(silver, root, MAINTENANCE.name, LANDING_EXPORT_DAY)
    folder = f"{root}/landing/{LANDING_EXPORT_DAY:%Y/%m/%d}/{MAINTENANCE.name}"
    back = read_json(spark, folder, schema=MAINTENANCE.payload)
    return back.select(relative_path(root).alias("file_path"), *MAINTENANCE.payload_columns)


def json_array_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver energy prices as at most eight JSON-array files and read the elements back."""
    use_utc(spark)
    folder = new_run_folder(spark, "arrays")
    silver = silver_frame(spark, tables_dir, ENERGY_COSTS)
    write_json_arrays(silver, folder, ARRAY_BUCKETS, stem=ENERGY_COSTS.name)
    back = read_json(spark, folder, schema=ENERGY_COSTS.payload, multiline=True, glob="*.json")
    return back.select(F.col("_metadata.file_path").alias("file_path"), *ENERGY_COSTS.payload_columns)


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

FLATTEN_CHANGES_SQL = """
SELECT doc_id, action, rc.type AS resource_type, rc.name AS resource_name, rc.address AS address,
       coalesce(rc.action_reason, '') AS replace_reason
FROM (SELECT doc_id, rc, unnest(rc.change.actions) AS action
      FROM (SELECT doc_id, unnest(resource_changes) AS rc FROM plan_documents) d) a
"""

EXPORT_PLAN_CHANGES_SQL = f"""
SELECT coalesce(action, '') AS action, coalesce(resource_type, '') AS resource_type,
       coalesce(resource_name, '') AS resource_name, coalesce(address, '') AS address,
       replace_reason
FROM ({FLATTEN_CHANGES_SQL}) f
"""

CSV_EXPORT_SQL = gold_sql_for(VEHICLE_USAGE)
