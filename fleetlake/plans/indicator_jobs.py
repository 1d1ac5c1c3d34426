"""Indicator and data-quality jobs.

Each ``*_SQL`` constant states, in DuckDB SQL over the landed tables, what the
job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.config import use_utc
from fleetlake.functions.timestamps import parse_timestamp
from fleetlake.operators import indicators, quality
from fleetlake.operators.versions import latest_versions
from fleetlake.plans import sql
from fleetlake.plans.layer_jobs import silver_frame, silver_sql
from fleetlake.plans.layers import landed_records
from fleetlake.schemas import CORRUPT_COLUMN, DOMAINS, ENERGY_COSTS, MAINTENANCE, TELEMETRY, VEHICLE_USAGE, WEATHER
from fleetlake.sources.landing import with_lineage

# Report parameters of the maintenance-risk job on the landed data set.
RISK_AS_OF = dt.datetime(2026, 3, 16, 0, 0, 0)
RISK_DUE_HOURS = 4.0


def fault_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold-rule fault rate per unit and UTC hour of day.

    The heatmap keeps only readings with a unit, and such a reading is never
    an empty record, so silver's emptiness test (which reads every payload
    column) is implied; only the four columns the heatmap uses are scanned.
    """
    use_utc(spark)
    records = latest_versions(landed_records(spark, tables_dir, TELEMETRY))
    readings = records.where(F.col("unit_id").isNotNull()).select(
        "unit_id", parse_timestamp("timestamp").alias("timestamp"), "temperature", "vibration"
    )
    return indicators.fault_heatmap(readings)


def energy_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh, cost, unpriced hours and kWh per usage hour by unit and UTC day."""
    use_utc(spark)
    return indicators.energy_efficiency(
        silver_frame(spark, tables_dir, TELEMETRY),
        silver_frame(spark, tables_dir, ENERGY_COSTS),
        silver_frame(spark, tables_dir, VEHICLE_USAGE),
    )


def maintenance_risk(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = RISK_AS_OF,
    due_hours: float = RISK_DUE_HOURS,
) -> DataFrame:
    """Maintenance delay and risk zone per unit as of ``as_of`` (UTC)."""
    use_utc(spark)
    return indicators.maintenance_risk(silver_frame(spark, tables_dir, MAINTENANCE), as_of, due_hours)


def approx_sensor_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of each telemetry measure per unit."""
    use_utc(spark)
    return quality.sensor_percentiles(silver_frame(spark, tables_dir, TELEMETRY))


def _latest(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return latest_versions(landed_records(spark, tables_dir, DOMAINS[name]))


def duplicate_payload_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct payloads and repeated payloads per domain (latest file versions)."""
    use_utc(spark)
    parts = [quality.duplicate_payload_counts(_latest(spark, tables_dir, d), d) for d in DOMAINS]
    return reduce(DataFrame.unionByName, parts)


def _all_domains(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Latest-version records of all five domains, reduced to ``columns`` plus ``domain``.

    The domains are unioned first and their versions selected once, keyed by
    domain and path, so the report is one plan with one size check.
    """
    parts = []
    for name, dom in DOMAINS.items():
        records = landed_records(spark, tables_dir, dom)
        cols = [F.col(c) if c in records.columns else F.lit(None).cast("string").alias(c) for c in columns]
        parts.append(records.select(F.lit(name).alias("_domain"), "source_file", "file_modified", *cols))
    union = reduce(DataFrame.unionByName, parts)
    return latest_versions(union, keys=("_domain", "source_file"))


def landing_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival lag and late records per domain and landing day."""
    use_utc(spark)
    rows = with_lineage(_all_domains(spark, tables_dir, ["timestamp"]))
    return quality.landing_lag(rows.drop("domain").withColumnRenamed("_domain", "domain"), group=("domain",))


def timestamp_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unparseable timestamps per domain (latest file versions)."""
    use_utc(spark)
    rows = _all_domains(spark, tables_dir, ["timestamp", CORRUPT_COLUMN])
    counts = quality.timestamp_parse_failures(rows.withColumnRenamed("_domain", "domain"), group=("domain",))
    # Every domain gets a row, with zeros when it has no records.
    names = spark.createDataFrame([(d,) for d in DOMAINS], "domain string")
    out = names.join(F.broadcast(counts), "domain", "left")
    return out.select(
        "domain", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_rows", "n_null_text", "n_unparsed")]
    )


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit: how often the device fault code agrees with the threshold label."""
    use_utc(spark)
    return indicators.label_agreement(silver_frame(spark, tables_dir, TELEMETRY))


def usage_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage hours per UTC day, route and status."""
    use_utc(spark)
    return indicators.usage_by_route(silver_frame(spark, tables_dir, VEHICLE_USAGE))


def hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather readings summarised per UTC hour."""
    use_utc(spark)
    return indicators.hourly_weather(silver_frame(spark, tables_dir, WEATHER))


def unit_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and UTC day: readings, faults, kWh, cost, usage hours and maintenance logs."""
    use_utc(spark)
    return indicators.unit_daily_summary(
        silver_frame(spark, tables_dir, TELEMETRY),
        silver_frame(spark, tables_dir, ENERGY_COSTS),
        silver_frame(spark, tables_dir, VEHICLE_USAGE),
        silver_frame(spark, tables_dir, MAINTENANCE),
    )


def fault_weather_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet fault rate per UTC hour with that hour's weather."""
    use_utc(spark)
    return indicators.fault_weather_hourly(
        silver_frame(spark, tables_dir, TELEMETRY), silver_frame(spark, tables_dir, WEATHER)
    )


def provider_price_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean, minimum and maximum energy price per (normalised) provider."""
    use_utc(spark)
    return indicators.provider_price_daily(silver_frame(spark, tables_dir, ENERGY_COSTS))


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

def fault_heatmap_sql(versions: str = "latest") -> str:
    """Reference SQL of the rule-based heatmap over each path's latest or first version."""
    return f"""
SELECT unit_id, CAST(hour(timestamp) AS INTEGER) AS hour_of_day, count(*) AS n_readings,
       count(*) FILTER (WHERE lbl > 0) AS n_faults, count(*) FILTER (WHERE lbl = 2) AS n_critical,
       CAST(count(*) FILTER (WHERE lbl > 0) AS DOUBLE) / count(*) AS fault_rate
FROM (SELECT unit_id, timestamp, {sql.fault_rule()} AS lbl FROM ({silver_sql(TELEMETRY, versions=versions)}) s
      WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL) x
GROUP BY 1, 2
"""


FAULT_HEATMAP_SQL = fault_heatmap_sql()


def _units(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(28,10)) * 10000000000 AS HUGEINT)"


def _floor_div(a: str, b: str) -> str:
    return f"(({a}) - ((({a}) % ({b})) + ({b})) % ({b})) // ({b})"


def _usable(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})"


ENERGY_EFFICIENCY_SQL = f"""
WITH t AS ({silver_sql(TELEMETRY)}), p AS ({silver_sql(ENERGY_COSTS)}), u AS ({silver_sql(VEHICLE_USAGE)}),
h AS (SELECT unit_id, date_trunc('hour', timestamp) AS hour, sum({_units('power_draw')}) AS s, count(*) AS n
      FROM t WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL AND {_usable('power_draw')} GROUP BY 1, 2),
hk AS (SELECT unit_id, hour, {_floor_div('s', 'n * 10000')} AS kwh_u FROM h),
hp AS (SELECT date_trunc('hour', timestamp) AS hour, sum({_units('cost_per_kwh')}) AS ps, count(*) AS pn
       FROM p WHERE timestamp IS NOT NULL AND {_usable('cost_per_kwh')} GROUP BY 1),
c AS (SELECT hk.unit_id, CAST(hk.hour AS DATE) AS day, kwh_u,
             CASE WHEN pn IS NOT NULL THEN {_floor_div('kwh_u * ps', 'pn * 10000000000')} END AS cost_u,
             pn IS NULL AS unpriced
      FROM hk LEFT JOIN hp ON hk.hour = hp.hour),
d AS (SELECT unit_id, day, sum(kwh_u) AS kwh_u, coalesce(sum(cost_u), 0) AS cost_u,
             count(*) FILTER (WHERE unpriced) AS unpriced_hours FROM c GROUP BY 1, 2),
du AS (SELECT unit_id, CAST(timestamp AS DATE) AS day, sum({_units('usage_hours')}) AS uu
       FROM u WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL AND {_usable('usage_hours')} GROUP BY 1, 2)
SELECT d.unit_id, d.day, CAST(kwh_u AS DOUBLE) / 1e6 AS kwh, CAST(cost_u AS DOUBLE) / 1e6 AS cost,
       unpriced_hours, CAST(uu AS DOUBLE) / 1e10 AS usage_hours,
       CASE WHEN uu <> 0 THEN (CAST(kwh_u AS DOUBLE) / 1e6) / (CAST(uu AS DOUBLE) / 1e10) END AS kwh_per_usage_hour
FROM d LEFT JOIN du ON d.unit_id = du.unit_id AND d.day = du.day
"""

MAINTENANCE_RISK_SQL = f"""
WITH m AS (SELECT unit_id, timestamp, fault_code FROM ({silver_sql(MAINTENANCE)}) s
           WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL AND timestamp <= TIMESTAMP '{RISK_AS_OF}'),
g AS (SELECT unit_id, timestamp,
             epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY unit_id ORDER BY timestamp)) AS gap
      FROM m),
agg AS (SELECT unit_id, count(*) AS n_logs, max(gap) / 3.6e9 AS max_gap_hours, max(timestamp) AS last_ts
        FROM g GROUP BY 1),
lc AS (SELECT agg.unit_id, max(m.fault_code) AS last_code FROM agg JOIN m
       ON m.unit_id = agg.unit_id AND m.timestamp = agg.last_ts GROUP BY 1),
r AS (SELECT agg.unit_id, n_logs, CAST(max_gap_hours AS DOUBLE) AS max_gap_hours,
             (epoch_us(TIMESTAMP '{RISK_AS_OF}') - epoch_us(last_ts)) / 3.6e9 AS hours_since_last,
             CAST(last_code AS INTEGER) AS last_fault_code
      FROM agg JOIN lc ON agg.unit_id = lc.unit_id)
SELECT *, CASE WHEN hours_since_last > {2 * RISK_DUE_HOURS} OR last_fault_code = 2 THEN 'high'
               WHEN hours_since_last > {RISK_DUE_HOURS} OR last_fault_code = 1 THEN 'medium'
               ELSE 'low' END AS risk_zone
FROM r
"""


def _payload(name: str) -> str:
    d = DOMAINS[name]
    cols = d.payload_columns + (["_corrupt_record"] if d.has_corrupt_column else [])
    return ", ".join(cols)


DUPLICATE_PAYLOAD_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS domain, (SELECT count(*) FROM {sql.latest(d.landing_table)}) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT {_payload(n)} FROM {sql.latest(d.landing_table)})) AS n_distinct,
        (SELECT count(*) FROM {sql.latest(d.landing_table)})
          - (SELECT count(*) FROM (SELECT DISTINCT {_payload(n)} FROM {sql.latest(d.landing_table)})) AS n_repeated"""
    for n, d in DOMAINS.items()
)

LANDING_LAG_BY_DAY_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS domain, landing_date, count(*) AS n_rows, count(ev) AS n_timed,
        count(*) FILTER (WHERE CAST(ev AS DATE) < landing_date) AS n_late,
        max((epoch_us(file_modified) - epoch_us(ev)) / 3.6e9) AS max_lag_hours
     FROM (SELECT {sql.landing_date()} AS landing_date, file_modified, {sql.parse_ts('timestamp')} AS ev
           FROM {sql.latest(d.landing_table)} t) x
     WHERE landing_date IS NOT NULL GROUP BY landing_date"""
    for n, d in DOMAINS.items()
)

TIMESTAMP_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS domain, count(*) AS n_rows, count(*) FILTER (WHERE timestamp IS NULL) AS n_null_text,
        count(*) FILTER (WHERE timestamp IS NOT NULL AND {sql.parse_ts('timestamp')} IS NULL) AS n_unparsed
     FROM {sql.latest(d.landing_table)} t
     {'WHERE _corrupt_record IS NULL' if d.has_corrupt_column else ''}"""
    for n, d in DOMAINS.items()
)

LABEL_AGREEMENT_SQL = f"""
SELECT unit_id, count(*) AS n_labelled, count(*) FILTER (WHERE fault_code = r) AS n_agree,
       count(*) FILTER (WHERE fault_code > r) AS n_device_higher,
       count(*) FILTER (WHERE fault_code < r) AS n_device_lower,
       CAST(count(*) FILTER (WHERE fault_code = r) AS DOUBLE) / count(*) AS agreement
FROM (SELECT unit_id, fault_code, {sql.fault_rule()} AS r FROM ({silver_sql(TELEMETRY)}) s
      WHERE unit_id IS NOT NULL AND fault_code IS NOT NULL) x
GROUP BY unit_id
"""

USAGE_BY_ROUTE_SQL = f"""
SELECT CAST(timestamp AS DATE) AS day, route, lower(trim(status)) AS status, count(*) AS n_entries, count(DISTINCT unit_id) AS n_units,
       CAST(sum(CASE WHEN NOT isnan(usage_hours) THEN {_units('usage_hours')} END) AS DOUBLE) / 1e10 AS usage_hours
FROM ({silver_sql(VEHICLE_USAGE)}) s WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""

HOURLY_WEATHER_SQL = f"""
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS n_readings,
       CAST(sum(CASE WHEN NOT isnan(temperature_c) THEN {_units('temperature_c')} END) AS DOUBLE) / 1e10
         / count(CASE WHEN NOT isnan(temperature_c) THEN temperature_c END) AS mean_temperature_c,
       max(CASE WHEN NOT isnan(wind_speed_kmh) THEN wind_speed_kmh END) AS max_wind_speed_kmh,
       CAST(sum(CASE WHEN NOT isnan(precip_mm) THEN {_units('precip_mm')} END) AS DOUBLE) / 1e10 AS precip_mm
FROM ({silver_sql(WEATHER)}) s WHERE timestamp IS NOT NULL
GROUP BY 1
"""

UNIT_DAILY_SUMMARY_SQL = f"""
WITH t AS ({silver_sql(TELEMETRY)}),
f AS (SELECT unit_id, CAST(timestamp AS DATE) AS day, count(*) AS n_readings,
             count(*) FILTER (WHERE {sql.fault_rule()} > 0) AS n_faults,
             count(*) FILTER (WHERE {sql.fault_rule()} = 2) AS n_critical
      FROM t WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
e AS ({ENERGY_EFFICIENCY_SQL}),
u AS (SELECT unit_id, CAST(timestamp AS DATE) AS day,
             CAST(sum({_units('usage_hours')}) AS DOUBLE) / 1e10 AS usage_hours
      FROM ({silver_sql(VEHICLE_USAGE)}) v
      WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL AND {_usable('usage_hours')} GROUP BY 1, 2),
m AS (SELECT unit_id, CAST(timestamp AS DATE) AS day, count(*) AS n_logs
      FROM ({silver_sql(MAINTENANCE)}) l WHERE unit_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)
SELECT f.unit_id, f.day, n_readings, n_faults, n_critical, e.kwh, e.cost, u.usage_hours,
       coalesce(m.n_logs, 0) AS n_maintenance_logs
FROM f LEFT JOIN e ON f.unit_id = e.unit_id AND f.day = e.day
       LEFT JOIN u ON f.unit_id = u.unit_id AND f.day = u.day
       LEFT JOIN m ON f.unit_id = m.unit_id AND f.day = m.day
"""

FAULT_WEATHER_HOURLY_SQL = f"""
WITH h AS (SELECT date_trunc('hour', timestamp) AS hour, count(*) AS n_readings,
                  count(*) FILTER (WHERE {sql.fault_rule()} > 0) AS n_faults
           FROM ({silver_sql(TELEMETRY)}) t WHERE timestamp IS NOT NULL GROUP BY 1),
w AS ({HOURLY_WEATHER_SQL})
SELECT h.hour, h.n_readings, h.n_faults, CAST(h.n_faults AS DOUBLE) / h.n_readings AS fault_rate,
       w.mean_temperature_c, w.max_wind_speed_kmh, w.precip_mm
FROM h LEFT JOIN w ON h.hour = w.hour
"""

PROVIDER_PRICE_DAILY_SQL = f"""
SELECT lower(trim(regexp_replace(provider, '\\s+', ' ', 'g'))) AS provider, CAST(timestamp AS DATE) AS day,
       count(*) AS n_prices,
       CAST(sum({_units('cost_per_kwh')}) AS DOUBLE) / 1e10 / count(*) AS mean_price,
       min(cost_per_kwh) AS min_price, max(cost_per_kwh) AS max_price
FROM ({silver_sql(ENERGY_COSTS)}) p
WHERE provider IS NOT NULL AND timestamp IS NOT NULL AND {_usable('cost_per_kwh')}
GROUP BY 1, 2
"""
