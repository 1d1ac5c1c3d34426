"""Layer tables in the catalog.

Each domain has a bronze, a silver and a gold table named
``<domain>_<layer>``.  Tables are Parquet files under the lake root (see
``fleetlake.config``) registered in the session catalog, so a rerun replaces
them in place and other jobs - or SQL users - find them by name.

Bronze is partitioned by ``landing_date``: scans of chosen landing days read
only those folders, and retention drops whole expired days.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import lake_root
from fleetlake.sources.sinks import existing_names

DATABASE_KEY = "spark.fleetlake.database"
LAYERS = ("bronze", "silver", "gold")
#: Folder value of rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def database(spark: SparkSession) -> str:
    return spark.conf.get(DATABASE_KEY, None) or "default"


def qualified(spark: SparkSession, name: str) -> str:
    """Catalog name of a lake table (qualified, so temporary views never shadow it)."""
    return f"spark_catalog.{database(spark)}.{name}"


def layer_table(domain: str, layer: str) -> str:
    return f"{domain}_{layer}"


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{lake_root(spark)}/{database(spark)}/{name}/{uuid.uuid4().hex}"


def _partition(column: str, value: str) -> str:
    """A partition in SQL, from its value as folder names and partition lists show it."""
    value = unquote(value)
    return f"`{column}` = " + ("null" if value in (NULL_PARTITION, "null") else "'" + value.replace("'", "\\'") + "'")


def _switch_partitions(spark: SparkSession, target: str, folder: str, column: str) -> set[str]:
    """Point the partitions of ``target`` that ``folder`` holds to it, one after the other; returns them as SQL."""
    switched = set()
    for entry in sorted(e for e in existing_names(spark, folder) if e.startswith(f"{column}=")):
        spec = _partition(column, entry.partition("=")[2])
        spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}/{entry}'")
        spark.sql(f"ALTER TABLE {target} PARTITION ({spec}) SET LOCATION '{folder}/{entry}'")
        switched.add(spec)
    return switched


def replace_partitions(df: DataFrame, name: str, column: str) -> str:
    """Replace those partitions of table ``name`` that ``df`` has rows of; all others stay as they are.

    The rows are written in full first.  Then the catalog switches each
    partition to its new files, so a partition is never missing or half
    written; after a failure some may be new and some old, and a rerun with
    the same rows replaces them all.  A missing table is created.
    """
    spark, target = df.sparkSession, qualified(df.sparkSession, name)
    if not spark.catalog.tableExists(target):
        return write_table(df, name, partition_by=(column,))
    folder = _new_folder(spark, name)
    columns = [c for c in spark.table(target).columns if c != column]
    df.select(*columns, column).hint("rebalance", column).write.partitionBy(column).parquet(folder)
    _switch_partitions(spark, target, folder, column)
    spark.catalog.refreshTable(target)
    return target


def _same_layout(spark: SparkSession, target: str, df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Whether the table has the columns of ``df`` and is partitioned in the same way, by one column at most."""
    held = spark.catalog.listColumns(target)
    columns = [f for f in df.dtypes if f[0] not in partition_by] + [f for f in df.dtypes if f[0] in partition_by]
    return len(partition_by) < 2 and [(c.name, c.dataType) for c in held] == columns and [c.name for c in held if c.isPartition] == list(partition_by)


def write_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> str:
    """Create or replace (or append to) catalog table ``name``; returns its catalog name.

    Every version of a table has a folder of its own under
    ``<lake root>/<database>/<name>``.  A replacement is written in full
    before the catalog switches to it, so when a write fails, the table keeps
    its old rows.  While columns and partitioning stay the same, the table
    only changes its location, so its name never disappears; a partitioned
    table changes partition by partition.  Files of earlier versions are left
    to the store's own clean-up rules.
    """
    spark = df.sparkSession
    db = database(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.`{db}`")
    target = qualified(spark, name)
    exists = spark.catalog.tableExists(target)
    folder = _new_folder(spark, name)
    if partition_by:  # else every task writes a small file for every partition it has rows of
        df = df.hint("rebalance", *partition_by)
    if mode != "append" and exists and _same_layout(spark, target, df, partition_by):
        df.write.partitionBy(*partition_by).parquet(folder)
        if partition_by:
            new = _switch_partitions(spark, target, folder, partition_by[0])
            for row in spark.sql(f"SHOW PARTITIONS {target}").collect():
                spec = _partition(partition_by[0], row[0].partition("=")[2])
                if spec not in new:
                    spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({spec})")
        else:
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(target)
        return target
    written = target if mode == "append" else qualified(spark, f"{name}_{uuid.uuid4().hex}")
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if written != target or not exists:
        writer = writer.option("path", folder)
    writer.saveAsTable(written)
    if written != target:
        spark.sql(f"DROP TABLE IF EXISTS {target}")  # an external table: its files stay
        spark.sql(f"ALTER TABLE {written} RENAME TO {target.removeprefix('spark_catalog.')}")
    return target


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a lake table by name; ``columns`` restores a column order.

    The session's cached file listing of the table is refreshed first: a
    streaming query or another session may have replaced the table's files.
    """
    target = qualified(spark, name)
    if spark.catalog.tableExists(target):
        spark.catalog.refreshTable(target)
    df = spark.read.table(target)
    if columns:
        df = df.select([F.col(f"`{c}`") for c in columns])
    return df


def write_layer(df: DataFrame, domain: str, layer: str) -> str:
    """Create or replace the ``<domain>_<layer>`` table."""
    partition_by = ("landing_date",) if layer == "bronze" and "landing_date" in df.columns else ()
    return write_table(df, layer_table(domain, layer), partition_by=partition_by)


def read_layer(spark: SparkSession, domain: str, layer: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the ``<domain>_<layer>`` table."""
    return read_table(spark, layer_table(domain, layer), columns)


def register_gold(spark: SparkSession, domains: Sequence[str]) -> list[str]:
    """Expose each domain's gold table as SQL view ``<domain>_gold``; returns the view names.

    The views are defined by SQL text over the qualified table name, so each
    query resolves the table afresh and sees it as last rewritten.
    """
    names = []
    for domain in domains:
        view = layer_table(domain, "gold")
        target = qualified(spark, view)
        spark.catalog.refreshTable(target)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS SELECT * FROM {target}")
        names.append(view)
    return names
