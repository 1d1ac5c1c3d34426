"""Bronze, silver and gold layers of one domain, and the all-domain refresh.

* bronze - landed records of each path's latest version, values unchanged,
  plus ``domain``, ``landing_date`` and ``file_name`` from the path.
* silver - payload only, rows with no payload value dropped, ``timestamp``
  parsed to a UTC timestamp.  Nothing is trimmed, recased or deduplicated.
* gold - all-text presentation table (see ``fleetlake.operators.present``).

The transforms are narrow projections and filters: silver and gold never
shuffle, and the same functions apply to streaming frames.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlake.functions.timestamps import parse_timestamp
from fleetlake.operators.clean import drop_empty_rows
from fleetlake.operators.present import to_gold
from fleetlake.operators.versions import latest_versions
from fleetlake.schemas import DOMAINS, Domain
from fleetlake.sources.landing import read_records, with_lineage
from fleetlake.sources.tables import LAYERS, read_layer, write_layer

log = logging.getLogger(__name__)


def landed_records(spark: SparkSession, tables_dir: str, domain: Domain) -> DataFrame:
    """Every landed record version of ``domain`` from ``<tables_dir>/<table>.parquet``."""
    return read_records(spark, f"{tables_dir.rstrip('/')}/{domain.landing_table}.parquet", domain)


def to_bronze(records: DataFrame) -> DataFrame:
    """Latest version of each landing path, with path lineage; values as landed."""
    return with_lineage(latest_versions(records))


def to_silver(bronze: DataFrame, domain: Domain, keep: Sequence[str] = ()) -> DataFrame:
    """Payload columns of non-empty rows with a parsed timestamp.

    A row is empty when every payload column is null or NaN, judged before
    parsing; lineage and ``_corrupt_record`` do not count, so malformed and
    ``{}`` lines go.  ``keep`` names extra columns to carry along (row keys).
    """
    payload = domain.payload_columns
    kept = drop_empty_rows(bronze, subset=payload)
    cols = [*keep, *payload]
    return kept.select(
        [parse_timestamp("timestamp").alias("timestamp") if c == "timestamp" else F.col(c) for c in cols]
    )


STATUS_SCHEMA = StructType(
    [
        StructField("domain", StringType()),
        StructField("layer", StringType()),
        StructField("status", StringType()),
        StructField("n_rows", LongType()),
    ]
)


def run_pipeline(
    spark: SparkSession,
    sources: Mapping[str, Callable[[], DataFrame]],
    domains: Sequence[str] = tuple(DOMAINS),
    bronze: Callable[[DataFrame], DataFrame] = to_bronze,
) -> DataFrame:
    """Rebuild bronze, silver and gold of every domain; report each step.

    ``sources`` maps a domain to a function returning its landed records, and
    ``bronze`` turns these into bronze rows.
    Each layer replaces ``<domain>_<layer>`` and the next layer reads the table
    just written.  A failing step marks the domain's later layers
    ``skipped`` and never stops the other domains; its error is logged.  Row counts are observed
    while each table is written, so no table is read twice.
    """
    report: list[tuple[str, str, str, int | None]] = []
    for name in domains:
        domain = DOMAINS[name]
        build = {
            "bronze": lambda: bronze(sources[name]()),
            "silver": lambda: to_silver(read_layer(spark, name, "bronze"), domain),
            "gold": lambda: to_gold(read_layer(spark, name, "silver")),
        }
        failed = False
        for layer in LAYERS:
            if failed:
                report.append((name, layer, "skipped", None))
                continue
            try:
                written = Observation(f"{name}_{layer}_rows")
                write_layer(build[layer]().observe(written, F.count(F.lit(1)).alias("n")), name, layer)
                report.append((name, layer, "ok", int(written.get["n"])))
            except Exception:
                log.exception("%s of %s could not be built", layer, name)
                failed = True
                report.append((name, layer, "failed", None))
    return spark.createDataFrame(report, STATUS_SCHEMA)
