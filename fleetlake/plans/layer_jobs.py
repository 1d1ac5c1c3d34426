"""Jobs that build and inspect the bronze, silver and gold layers.

Each ``*_SQL`` constant states, in DuckDB SQL over the landed tables, what the
job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import use_utc
from fleetlake.functions.labels import fault_label as fault_label_col
from fleetlake.functions.measures import WEATHER_SCALES
from fleetlake.functions.measures import round_measures as round_measures_of
from fleetlake.functions.paths import lineage_columns
from fleetlake.functions.timestamps import display_date, display_time, parse_timestamp
from fleetlake.operators import clean, present
from fleetlake.operators.indicators import union_batches as concat_batches
from fleetlake.operators.quality import quarantine_malformed
from fleetlake.operators.versions import latest_versions
from fleetlake.plans import sql
from fleetlake.plans.layers import landed_records, run_pipeline, to_bronze, to_silver
from fleetlake.schemas import (
    DOMAINS,
    ENERGY_COSTS,
    FEATURES,
    LABEL,
    MAINTENANCE,
    TELEMETRY,
    VEHICLE_USAGE,
    WEATHER,
    Domain,
)
from fleetlake.sources.ingest import expire_bronze
from fleetlake.sources.tables import read_layer, read_table, register_gold, write_layer, write_table


def silver_frame(spark: SparkSession, tables_dir: str, domain: Domain, keep=()) -> DataFrame:
    """Silver rows of ``domain`` computed from the landed records (no table read)."""
    return to_silver(to_bronze(landed_records(spark, tables_dir, domain)), domain, keep)


def _publish(df: DataFrame, domain: Domain, layer: str) -> DataFrame:
    columns = df.columns
    write_layer(df, domain.name, layer)
    return read_layer(df.sparkSession, domain.name, layer, columns)


def build_bronze(spark: SparkSession, tables_dir: str, domain: Domain) -> DataFrame:
    """Write ``<domain>_bronze`` from the landed records and return its rows."""
    use_utc(spark)
    return _publish(to_bronze(landed_records(spark, tables_dir, domain)), domain, "bronze")


def build_silver(spark: SparkSession, tables_dir: str, domain: Domain) -> DataFrame:
    """Write ``<domain>_silver`` and return its rows."""
    use_utc(spark)
    return _publish(silver_frame(spark, tables_dir, domain), domain, "silver")


def build_gold(spark: SparkSession, tables_dir: str, domain: Domain) -> DataFrame:
    """Write ``<domain>_gold`` and return its rows."""
    use_utc(spark)
    return _publish(present.to_gold(silver_frame(spark, tables_dir, domain)), domain, "gold")


def bronze_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry landing records (latest file versions) with lineage, as ``telemetry_bronze``."""
    return build_bronze(spark, tables_dir, TELEMETRY)


def bronze_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance landing records with lineage, as ``maintenance_bronze``."""
    return build_bronze(spark, tables_dir, MAINTENANCE)


def bronze_vehicle_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle-usage landing records with lineage, as ``vehicle_usage_bronze``."""
    return build_bronze(spark, tables_dir, VEHICLE_USAGE)


def bronze_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather landing records with lineage, as ``weather_bronze``."""
    return build_bronze(spark, tables_dir, WEATHER)


def bronze_energy_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy-price landing records with lineage, as ``energy_costs_bronze``."""
    return build_bronze(spark, tables_dir, ENERGY_COSTS)


def silver_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, non-empty telemetry rows, as ``telemetry_silver``."""
    return build_silver(spark, tables_dir, TELEMETRY)


def silver_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, non-empty maintenance rows, as ``maintenance_silver``."""
    return build_silver(spark, tables_dir, MAINTENANCE)


def silver_vehicle_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, non-empty vehicle-usage rows, as ``vehicle_usage_silver``."""
    return build_silver(spark, tables_dir, VEHICLE_USAGE)


def silver_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, non-empty weather rows, as ``weather_silver``."""
    return build_silver(spark, tables_dir, WEATHER)


def silver_energy_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, non-empty energy-price rows, as ``energy_costs_silver``."""
    return build_silver(spark, tables_dir, ENERGY_COSTS)


def gold_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-text telemetry presentation table, as ``telemetry_gold``."""
    return build_gold(spark, tables_dir, TELEMETRY)


def gold_maintenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-text maintenance presentation table, as ``maintenance_gold``."""
    return build_gold(spark, tables_dir, MAINTENANCE)


def gold_vehicle_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-text vehicle-usage presentation table, as ``vehicle_usage_gold``."""
    return build_gold(spark, tables_dir, VEHICLE_USAGE)


def gold_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-text weather presentation table, as ``weather_gold``."""
    return build_gold(spark, tables_dir, WEATHER)


def gold_energy_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-text energy-price presentation table, as ``energy_costs_gold``."""
    return build_gold(spark, tables_dir, ENERGY_COSTS)


def refresh_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all fifteen layer tables; one status row per domain and layer."""
    use_utc(spark)
    sources = {
        name: (lambda d=domain: landed_records(spark, tables_dir, d)) for name, domain in DOMAINS.items()
    }
    return run_pipeline(spark, sources)


def gold_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the five gold tables as SQL views ``<domain>_gold``; report their row counts."""
    use_utc(spark)
    for domain in DOMAINS.values():
        write_layer(present.to_gold(silver_frame(spark, tables_dir, domain)), domain.name, "gold")
    views = register_gold(spark, list(DOMAINS))
    counts = [spark.sql(f"SELECT '{v}' AS view_name, count(*) AS n_rows FROM {v}") for v in views]
    return reduce(DataFrame.unionByName, counts)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the vehicle-usage records to ``vehicle_usage_bronze`` twice; reruns never accumulate."""
    use_utc(spark)
    records = landed_records(spark, tables_dir, VEHICLE_USAGE)
    for _ in range(2):
        write_layer(records, VEHICLE_USAGE.name, "bronze")
    return read_layer(spark, VEHICLE_USAGE.name, "bronze", records.columns)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the energy-price records as ``energy_costs_bronze`` and read them back by name."""
    use_utc(spark)
    records = landed_records(spark, tables_dir, ENERGY_COSTS)
    write_layer(records, ENERGY_COSTS.name, "bronze")
    return read_layer(spark, ENERGY_COSTS.name, "bronze")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per domain (latest file versions, malformed and repeated rows included)."""
    use_utc(spark)
    parts = [
        landed_records(spark, tables_dir, d).select(F.lit(name).alias("domain"), "source_file", "file_modified")
        for name, d in DOMAINS.items()
    ]
    latest = latest_versions(reduce(DataFrame.unionByName, parts), keys=("domain", "source_file"))
    counts = latest.groupBy("domain").agg(F.count(F.lit(1)).alias("n_rows"))
    # Every domain gets a row, 0 when it has no records; the count table has one row per domain.
    names = spark.createDataFrame([(d,) for d in DOMAINS], "domain string")
    out = names.join(F.broadcast(counts), "domain", "left")
    return out.select("domain", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows of the five domains in one frame, matched by column name."""
    use_utc(spark)
    return concat_batches([landed_records(spark, tables_dir, d) for d in DOMAINS.values()])


def path_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain, landing date and file name of every telemetry record's path."""
    use_utc(spark)
    records = landed_records(spark, tables_dir, TELEMETRY)
    return records.select("source_file", "file_modified", "record_no").withColumns(lineage_columns())


def normalize_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every telemetry record's raw timestamp text and its parsed UTC timestamp."""
    use_utc(spark)
    records = landed_records(spark, tables_dir, TELEMETRY)
    return records.select(
        "source_file", "file_modified", "record_no", "timestamp", parse_timestamp("timestamp").alias("parsed")
    )


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry records (all versions) with at least one payload value."""
    use_utc(spark)
    records = landed_records(spark, tables_dir, TELEMETRY)
    return clean.drop_empty_rows(records, subset=TELEMETRY.payload_columns)


def filter_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver telemetry rows that carry a fault label."""
    use_utc(spark)
    return clean.filter_labelled(silver_frame(spark, tables_dir, TELEMETRY), LABEL)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled silver telemetry projected onto the model features and label."""
    use_utc(spark)
    labelled = clean.filter_labelled(silver_frame(spark, tables_dir, TELEMETRY), LABEL)
    return clean.select_features(labelled, FEATURES, LABEL)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows without any null or NaN feature or label."""
    use_utc(spark)
    return clean.drop_incomplete_rows(select_features(spark, tables_dir))


def split_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver maintenance with ``timestamp`` replaced by date and time text."""
    use_utc(spark)
    return present.split_timestamp(silver_frame(spark, tables_dir, MAINTENANCE))


def reorder_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split maintenance table with date and time moved to the front."""
    use_utc(spark)
    return present.move_to_front(split_timestamp(spark, tables_dir))


def fault_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver telemetry with the threshold fault label."""
    use_utc(spark)
    return silver_frame(spark, tables_dir, TELEMETRY).withColumn("fault_label", fault_label_col())


def format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle-usage timestamps and their day-first date text."""
    use_utc(spark)
    silver = silver_frame(spark, tables_dir, VEHICLE_USAGE)
    return silver.select("timestamp", display_date("timestamp").alias("date_text"))


def format_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather timestamps and their 24-hour time text."""
    use_utc(spark)
    silver = silver_frame(spark, tables_dir, WEATHER)
    return silver.select("timestamp", display_time("timestamp").alias("time_text"))


def stringify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver energy prices with every column cast to text."""
    use_utc(spark)
    return present.stringify(silver_frame(spark, tables_dir, ENERGY_COSTS))


def fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stringified energy prices with every null replaced by ``unknown``."""
    use_utc(spark)
    return present.fill_unknown(stringify_columns(spark, tables_dir))


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver weather with each measure rounded half to even to its reporting precision."""
    use_utc(spark)
    return round_measures_of(silver_frame(spark, tables_dir, WEATHER), WEATHER_SCALES)


def quarantine_malformed_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry lines that were not valid JSON, kept in ``telemetry_quarantine``."""
    use_utc(spark)
    bronze = to_bronze(landed_records(spark, tables_dir, TELEMETRY))
    out = quarantine_malformed(bronze)
    write_table(out, "telemetry_quarantine")
    return read_table(spark, "telemetry_quarantine", out.columns)


# Report parameters of the retention job on the landed data set.
RETENTION_AS_OF = dt.date(2026, 3, 16)
RETENTION_DAYS = 7


def bronze_retention(
    spark: SparkSession,
    tables_dir: str,
    as_of_date: dt.date = RETENTION_AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Rebuild ``telemetry_bronze``, then drop landing days outside the retention window."""
    build_bronze(spark, tables_dir, TELEMETRY)
    return expire_bronze(spark, TELEMETRY.table("bronze"), as_of_date, retention_days)


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------


def _is_double(domain: Domain) -> dict[str, bool]:
    return {f.name: f.dataType.typeName() == "double" for f in domain.payload.fields}


def _versions(domain: Domain, versions: str) -> str:
    return sql.first(domain.landing_table) if versions == "first" else sql.latest(domain.landing_table)


def bronze_sql(domain: Domain, versions: str = "latest") -> str:
    """Bronze rows; ``versions`` picks each path's ``latest`` or ``first`` version."""
    cols = ", ".join(f.name for f in domain.record_schema.fields)
    return f"SELECT {cols}, {sql.lineage()} FROM {_versions(domain, versions)} t"


def silver_sql(domain: Domain, keep: str = "", versions: str = "latest") -> str:
    """Silver rows; ``keep`` is a select-list prefix such as ``'source_file, '``."""
    items = [sql.parse_ts("timestamp") + " AS timestamp" if c == "timestamp" else c for c in domain.payload_columns]
    where = sql.any_present(_is_double(domain))
    return f"SELECT {keep}{', '.join(items)} FROM {_versions(domain, versions)} t WHERE {where}"


def gold_sql_for(domain: Domain, versions: str = "latest") -> str:
    rest = [c for c in domain.payload_columns if c != "timestamp"]
    items = [
        "coalesce(strftime(timestamp, '%d/%m/%Y'), 'unknown') AS date",
        "coalesce(strftime(timestamp, '%H:%M:%S'), 'unknown') AS time",
    ] + [f"coalesce({sql.text(c, _is_double(domain)[c])}, 'unknown') AS {c}" for c in rest]
    return f"SELECT {', '.join(items)} FROM ({silver_sql(domain, versions=versions)}) s"


BRONZE_TELEMETRY_SQL = bronze_sql(TELEMETRY)
BRONZE_MAINTENANCE_SQL = bronze_sql(MAINTENANCE)
BRONZE_VEHICLE_USAGE_SQL = bronze_sql(VEHICLE_USAGE)
BRONZE_WEATHER_SQL = bronze_sql(WEATHER)
BRONZE_ENERGY_COSTS_SQL = bronze_sql(ENERGY_COSTS)
SILVER_TELEMETRY_SQL = silver_sql(TELEMETRY)
SILVER_MAINTENANCE_SQL = silver_sql(MAINTENANCE)
SILVER_VEHICLE_USAGE_SQL = silver_sql(VEHICLE_USAGE)
SILVER_WEATHER_SQL = silver_sql(WEATHER)
SILVER_ENERGY_COSTS_SQL = silver_sql(ENERGY_COSTS)
GOLD_TELEMETRY_SQL = gold_sql_for(TELEMETRY)
GOLD_MAINTENANCE_SQL = gold_sql_for(MAINTENANCE)
GOLD_VEHICLE_USAGE_SQL = gold_sql_for(VEHICLE_USAGE)
GOLD_WEATHER_SQL = gold_sql_for(WEATHER)
GOLD_ENERGY_COSTS_SQL = gold_sql_for(ENERGY_COSTS)

_LAYER_COUNTS = " UNION ALL ".join(
    f"SELECT '{d.name}' AS domain, '{layer}' AS layer, 'ok' AS status, "
    f"(SELECT count(*) FROM ({q})) AS n_rows"
    for d in DOMAINS.values()
    for layer, q in (("bronze", bronze_sql(d)), ("silver", silver_sql(d)), ("gold", gold_sql_for(d)))
)
REFRESH_ALL_LAYERS_SQL = _LAYER_COUNTS

GOLD_VIEW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{d.name}_gold' AS view_name, (SELECT count(*) FROM ({gold_sql_for(d)})) AS n_rows"
    for d in DOMAINS.values()
)

TABLE_OVERWRITE_SQL = "SELECT * FROM vehicle_usage"
TABLE_SCAN_SQL = "SELECT * FROM energy_prices"

ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{d.name}' AS domain, (SELECT count(*) FROM {sql.latest(d.landing_table)}) AS n_rows"
    for d in DOMAINS.values()
)

UNION_BATCHES_SQL = " UNION ALL BY NAME ".join(
    f"SELECT * FROM {d.landing_table}" for d in DOMAINS.values()
)

PATH_LINEAGE_SQL = f"SELECT source_file, file_modified, record_no, {sql.lineage()} FROM telemetry_readings"

NORMALIZE_TIMESTAMP_SQL = (
    f"SELECT source_file, file_modified, record_no, timestamp, {sql.parse_ts('timestamp')} AS parsed "
    f"FROM telemetry_readings"
)

DROP_EMPTY_ROWS_SQL = f"SELECT * FROM telemetry_readings WHERE {sql.any_present(_is_double(TELEMETRY))}"

FILTER_LABELLED_SQL = f"SELECT * FROM ({silver_sql(TELEMETRY)}) s WHERE fault_code IS NOT NULL"

SELECT_FEATURES_SQL = (
    f"SELECT temperature, vibration, power_draw, fault_code FROM ({silver_sql(TELEMETRY)}) s "
    f"WHERE fault_code IS NOT NULL"
)

DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT * FROM ({SELECT_FEATURES_SQL}) f WHERE "
    + " AND ".join(sql.not_missing(c, True) for c in FEATURES)
    + " AND fault_code IS NOT NULL"
)

SPLIT_TIMESTAMP_SQL = (
    f"SELECT unit_id, fault_code, description, technician, strftime(timestamp, '%d/%m/%Y') AS date, "
    f"strftime(timestamp, '%H:%M:%S') AS time FROM ({silver_sql(MAINTENANCE)}) s"
)

REORDER_COLUMNS_SQL = (
    f"SELECT date, time, unit_id, fault_code, description, technician FROM ({SPLIT_TIMESTAMP_SQL}) s"
)

FAULT_LABEL_SQL = f"SELECT *, {sql.fault_rule()} AS fault_label FROM ({silver_sql(TELEMETRY)}) s"

FORMAT_DATE_SQL = (
    f"SELECT timestamp, strftime(timestamp, '%d/%m/%Y') AS date_text FROM ({silver_sql(VEHICLE_USAGE)}) s"
)

FORMAT_TIME_SQL = f"SELECT timestamp, strftime(timestamp, '%H:%M:%S') AS time_text FROM ({silver_sql(WEATHER)}) s"

STRINGIFY_COLUMNS_SQL = (
    f"SELECT CAST(timestamp AS VARCHAR) AS timestamp, provider, {sql.text('cost_per_kwh', True)} AS cost_per_kwh "
    f"FROM ({silver_sql(ENERGY_COSTS)}) s"
)

FILL_UNKNOWN_SQL = (
    "SELECT coalesce(timestamp, 'unknown') AS timestamp, coalesce(provider, 'unknown') AS provider, "
    f"coalesce(cost_per_kwh, 'unknown') AS cost_per_kwh FROM ({STRINGIFY_COLUMNS_SQL}) s"
)


def _round(c: str, scale: int) -> str:
    return (
        f"CASE WHEN isnan({c}) THEN {c} ELSE "
        f"CAST(round_even(CAST({c} AS DECIMAL(38,10)), {scale}) AS DOUBLE) END AS {c}"
    )


ROUND_MEASURES_SQL = (
    "SELECT timestamp, "
    + ", ".join(_round(c, s) for c, s in WEATHER_SCALES.items())
    + f" FROM ({silver_sql(WEATHER)}) s"
)

QUARANTINE_MALFORMED_TELEMETRY_SQL = (
    "SELECT source_file, record_no, _corrupt_record AS raw_text, CAST(length(_corrupt_record) AS INTEGER) AS n_chars "
    f"FROM {sql.latest('telemetry_readings')} t WHERE _corrupt_record IS NOT NULL"
)

BRONZE_RETENTION_SQL = (
    f"SELECT source_file, record_no, landing_date FROM ({BRONZE_TELEMETRY_SQL}) b "
    f"WHERE landing_date IS NULL OR landing_date >= DATE '{RETENTION_AS_OF}' - INTERVAL {RETENTION_DAYS} DAY"
)
