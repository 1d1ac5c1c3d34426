"""Session settings the jobs rely on.

Every job works in UTC: event timestamps are parsed as UTC and rendered as UTC
dates, times and hours.  Output locations come from the session configuration
so that a cluster can point them at shared storage:

* ``spark.fleetlake.lakeRoot`` - folder holding the layer tables; defaults to
  ``spark.sql.warehouse.dir``.
* ``spark.checkpoint.dir`` - shared folder for checkpoints, stream state and
  scratch output of round-trip jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LAKE_ROOT_KEY = "spark.fleetlake.lakeRoot"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Make the session render and parse timestamps in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Largest generated method HotSpot compiles to machine code (its HugeMethodLimit).
JIT_METHOD_LIMIT = 8000
METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@contextmanager
def jit_sized_codegen(spark: SparkSession) -> Iterator[None]:
    """Let whole-stage code generation give up on methods the JIT would not compile.

    Jobs with wide per-row arithmetic (the Shapley explanations) can fuse into
    a generated method above HotSpot's limit, which then runs interpreted;
    with this limit Spark instead runs that stage with smaller, compiled
    per-expression code.  Other queries must not see it - some, like those that
    apply a model, only run as generated code - so jobs finish their work inside.
    """
    before = spark.conf.get(METHOD_LIMIT_KEY)
    spark.conf.set(METHOD_LIMIT_KEY, str(JIT_METHOD_LIMIT))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT_KEY, before)


def lake_root(spark: SparkSession) -> str:
    """Folder under which the layer tables live."""
    root = spark.conf.get(LAKE_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and stream state survive the loss of an executor"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fleetlake/{purpose}/{uuid.uuid4().hex}"
