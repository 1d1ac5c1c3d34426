"""Intermediate tables on the shared checkpoint folder.

Writing a step's rows and reading them back cuts the lineage: work that
several later steps need runs once, and a lost executor costs a reread of
files instead of a recomputation.  The folder is the one the cluster names in
``spark.checkpoint.dir``; its own clean-up rules apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlake.config import new_run_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
