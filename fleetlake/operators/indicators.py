"""Fleet indicators over typed (silver) tables.

All of them aggregate with partial (map-side) aggregation before any shuffle,
so a hot unit that owns a large share of the readings only adds work to the
map side, never a giant reduce task.  Where an indicator joins two inputs,
each side is aggregated to its grain first: producers resend overlapping
windows, so joining raw rows would multiply them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.labels import fault_label
from fleetlake.operators.joins import broadcast_if_small

MICROS_PER_HOUR = 3_600_000_000.0


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_HOUR)


def fault_heatmap(telemetry: DataFrame, prediction: str | None = None) -> DataFrame:
    """Fault rate per unit and UTC hour of day.

    ``prediction`` names a predicted-class column; without it the threshold
    label is the prediction.  Rows without unit or timestamp are left out.
    """
    pred = F.col(prediction) if prediction else fault_label()
    rows = telemetry.where(F.col("unit_id").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select("unit_id", F.hour("timestamp").alias("hour_of_day"), pred.alias("_pred"))
    out = rows.groupBy("unit_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("_pred") > 0).alias("n_faults"),
        F.count_if(F.col("_pred") == 2).alias("n_critical"),
    )
    return out.withColumn("fault_rate", F.col("n_faults") / F.col("n_readings"))


# Measures are summed as exact integers of 1e-10 units (the value's shortest
# decimal text), and hourly values are floored to integer millionths, so every
# figure is independent of the order in which rows arrive.
UNITS_PER_VALUE = 10_000_000_000
MILLIONTHS = 1_000_000


def _units(c: str) -> Column:
    """The value in 1e-10 units; null for values no sensor or price can have (from 1e18 on)."""
    return (F.col(c).try_cast("decimal(28,10)") * F.lit(UNITS_PER_VALUE)).cast("decimal(38,0)")


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of a / b for integral decimals and positive b."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def energy_efficiency(telemetry: DataFrame, prices: DataFrame, usage: DataFrame) -> DataFrame:
    """Energy, cost and energy per usage hour by unit and UTC day.

    ``power_draw`` is taken as kW, so a unit-hour's mean power is its kWh.  The
    hour's price is the mean of all prices quoted in that clock hour, any
    provider.  Hourly kWh and cost are floored to millionths before summing to
    the day.  The hourly price table has one row per clock hour - bounded by
    the covered time span, not by data volume - and is broadcast after its
    size is checked.
    """
    readings = telemetry.where(
        F.col("unit_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("power_draw").isNotNull()
        & ~F.isnan("power_draw")
    )
    hourly = readings.groupBy("unit_id", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum(_units("power_draw")).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    hourly = hourly.select(
        "unit_id",
        "hour",
        _floor_div(F.col("_sum"), F.col("_n") * F.lit(UNITS_PER_VALUE // MILLIONTHS)).alias("kwh_u"),
    )
    priced = prices.where(
        F.col("timestamp").isNotNull() & F.col("cost_per_kwh").isNotNull() & ~F.isnan("cost_per_kwh")
    )
    hour_price = priced.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.sum(_units("cost_per_kwh")).alias("_psum"), F.count(F.lit(1)).alias("_pn")
    )
    costed = hourly.join(broadcast_if_small(hour_price), "hour", "left").select(
        "unit_id",
        F.to_date("hour").alias("day"),
        "kwh_u",
        _floor_div(
            F.col("kwh_u").cast("decimal(38,0)") * F.col("_psum"), F.col("_pn") * F.lit(UNITS_PER_VALUE)
        ).alias("cost_u"),
        F.col("_pn").isNull().alias("_unpriced"),
    )
    daily = costed.groupBy("unit_id", "day").agg(
        F.sum("kwh_u").alias("kwh_u"),
        F.coalesce(F.sum("cost_u"), F.lit(0)).alias("cost_u"),
        F.count_if("_unpriced").alias("unpriced_hours"),
    )
    used = usage.where(
        F.col("unit_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("usage_hours").isNotNull()
        & ~F.isnan("usage_hours")
    )
    daily_usage = used.groupBy("unit_id", F.to_date("timestamp").alias("day")).agg(
        F.sum(_units("usage_hours")).alias("_usage_u")
    )
    out = daily.join(daily_usage, ["unit_id", "day"], "left")
    kwh = F.col("kwh_u") / F.lit(float(MILLIONTHS))
    usage_hours = F.col("_usage_u").cast("double") / F.lit(float(UNITS_PER_VALUE))
    return out.select(
        "unit_id",
        "day",
        kwh.alias("kwh"),
        (F.col("cost_u") / F.lit(float(MILLIONTHS))).alias("cost"),
        "unpriced_hours",
        usage_hours.alias("usage_hours"),
        F.when(F.col("_usage_u") != 0, kwh / usage_hours).alias("kwh_per_usage_hour"),
    )


def maintenance_risk(
    logs: DataFrame, as_of: dt.datetime | str, due_hours: float = 4.0
) -> DataFrame:
    """Maintenance delay and risk zone per unit as of ``as_of`` (UTC).

    The logs carry no due date, so the delay is the time since the unit's last
    log.  The largest gap between consecutive logs is computed in two stages:
    within each unit-hour (a window over a bounded slice of a unit's history)
    and between the unit's consecutive non-empty hours (a window over one row
    per unit-hour).  A unit with a huge log history is therefore never sorted
    in a single task.
    """
    as_of_col = F.lit(as_of).cast("timestamp")
    rows = logs.where(
        F.col("unit_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("timestamp") <= as_of_col)
    ).select("unit_id", "timestamp", "fault_code", F.date_trunc("hour", "timestamp").alias("_slot"))

    in_slot = Window.partitionBy("unit_id", "_slot").orderBy("timestamp")
    gaps = rows.withColumn("_gap", _hours_between(F.col("timestamp"), F.lag("timestamp").over(in_slot)))
    slots = gaps.groupBy("unit_id", "_slot").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.max("_gap").alias("_inner_gap"),
        F.max(F.struct("timestamp", "fault_code")).alias("_latest"),
    )
    by_slot = Window.partitionBy("unit_id").orderBy("_slot")
    slots = slots.withColumn(
        "_gap_before", _hours_between(F.col("_first"), F.lag("_last").over(by_slot))
    )
    per_unit = slots.groupBy("unit_id").agg(
        F.sum("_n").alias("n_logs"),
        F.greatest(F.max("_inner_gap"), F.max("_gap_before")).alias("max_gap_hours"),
        F.max("_latest").alias("_latest"),
    )
    since = _hours_between(as_of_col, F.col("_latest.timestamp"))
    last_code = F.col("_latest.fault_code")
    zone = (
        F.when((since > 2 * due_hours) | (last_code == 2), "high")
        .when((since > due_hours) | (last_code == 1), "medium")
        .otherwise("low")
    )
    return per_unit.select(
        "unit_id",
        "n_logs",
        F.col("max_gap_hours").cast("double").alias("max_gap_hours"),
        since.cast("double").alias("hours_since_last"),
        last_code.cast("int").alias("last_fault_code"),
        zone.alias("risk_zone"),
    )


def label_agreement(telemetry: DataFrame) -> DataFrame:
    """How often each unit's device fault codes agree with the threshold label.

    Labelled rows with a unit only.  Disagreements are label noise for the
    fault model, so they are broken down by direction.
    """
    rows = telemetry.where(F.col("unit_id").isNotNull() & F.col("fault_code").isNotNull())
    rows = rows.select("unit_id", "fault_code", fault_label().alias("_rule"))
    out = rows.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col("fault_code") == F.col("_rule")).alias("n_agree"),
        F.count_if(F.col("fault_code") > F.col("_rule")).alias("n_device_higher"),
        F.count_if(F.col("fault_code") < F.col("_rule")).alias("n_device_lower"),
    )
    return out.withColumn("agreement", F.col("n_agree") / F.col("n_labelled"))


def usage_by_route(usage: DataFrame) -> DataFrame:
    """Usage hours and entries per UTC day, route and status (in lower case, without outer spaces).

    Entries without a timestamp are left out; usage hours are summed exactly
    (null when no entry has hours).
    """
    rows = usage.where(F.col("timestamp").isNotNull())
    usable = F.when(~F.isnan("usage_hours"), _units("usage_hours"))
    status = F.lower(F.trim("status")).alias("status")
    out = rows.groupBy(F.to_date("timestamp").alias("day"), "route", status).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum(usable).alias("_hours_u"),
        F.countDistinct("unit_id").alias("n_units"),
    )
    return out.select(
        "day",
        "route",
        "status",
        "n_entries",
        "n_units",
        (F.col("_hours_u").cast("double") / F.lit(float(UNITS_PER_VALUE))).alias("usage_hours"),
    )


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Weather per UTC hour: readings, mean temperature, peak wind and total precipitation.

    Null and NaN measures are skipped; sums are exact.
    """
    rows = weather.where(F.col("timestamp").isNotNull())

    def ok(c: str) -> Column:
        return F.when(~F.isnan(c), F.col(c))

    out = rows.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.when(~F.isnan("temperature_c"), _units("temperature_c"))).alias("_t_u"),
        F.count(ok("temperature_c")).alias("_t_n"),
        F.max(ok("wind_speed_kmh")).alias("max_wind_speed_kmh"),
        F.sum(F.when(~F.isnan("precip_mm"), _units("precip_mm"))).alias("_p_u"),
    )
    return out.select(
        "hour",
        "n_readings",
        (F.col("_t_u").cast("double") / F.lit(float(UNITS_PER_VALUE)) / F.col("_t_n")).alias("mean_temperature_c"),
        "max_wind_speed_kmh",
        (F.col("_p_u").cast("double") / F.lit(float(UNITS_PER_VALUE))).alias("precip_mm"),
    )


def unit_daily_summary(
    telemetry: DataFrame, prices: DataFrame, usage: DataFrame, logs: DataFrame
) -> DataFrame:
    """One row per unit and UTC day with readings: faults, energy, cost, usage and maintenance.

    Each input is aggregated to (unit, day) on its own - map-side first - and
    only the aggregates are joined, so overlapping producer windows never
    multiply rows and no join sees raw records.
    """
    timed = telemetry.where(F.col("unit_id").isNotNull() & F.col("timestamp").isNotNull())
    label = fault_label()
    faults = timed.groupBy("unit_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(label > 0).alias("n_faults"),
        F.count_if(label == 2).alias("n_critical"),
    )
    energy = energy_efficiency(telemetry, prices, usage).select("unit_id", "day", "kwh", "cost")
    used = usage.where(
        F.col("unit_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("usage_hours").isNotNull()
        & ~F.isnan("usage_hours")
    )
    daily_usage = used.groupBy("unit_id", F.to_date("timestamp").alias("day")).agg(
        (F.sum(_units("usage_hours")).cast("double") / F.lit(float(UNITS_PER_VALUE))).alias("usage_hours")
    )
    maintained = logs.where(F.col("unit_id").isNotNull() & F.col("timestamp").isNotNull())
    daily_logs = maintained.groupBy("unit_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_maintenance_logs")
    )
    out = (
        faults.join(energy, ["unit_id", "day"], "left")
        .join(daily_usage, ["unit_id", "day"], "left")
        .join(daily_logs, ["unit_id", "day"], "left")
    )
    return out.select(
        "unit_id",
        "day",
        "n_readings",
        "n_faults",
        "n_critical",
        "kwh",
        "cost",
        "usage_hours",
        F.coalesce(F.col("n_maintenance_logs"), F.lit(0)).alias("n_maintenance_logs"),
    )


def fault_weather_hourly(telemetry: DataFrame, weather: DataFrame) -> DataFrame:
    """Fleet-wide fault rate per UTC hour beside that hour's weather summary.

    Hours with readings only; the weather columns are null for hours without
    weather readings.  Both sides are aggregated to one row per hour first.
    """
    timed = telemetry.where(F.col("timestamp").isNotNull())
    label = fault_label()
    hourly = timed.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(label > 0).alias("n_faults"),
    )
    hourly = hourly.withColumn("fault_rate", F.col("n_faults") / F.col("n_readings"))
    conditions = hourly_weather(weather).select("hour", "mean_temperature_c", "max_wind_speed_kmh", "precip_mm")
    return hourly.join(broadcast_if_small(conditions), "hour", "left")


def normalized_name(c: Column | str) -> Column:
    """Lower-case text with runs of white space collapsed and the ends trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def provider_price_daily(prices: DataFrame) -> DataFrame:
    """Mean, minimum and maximum price per provider and UTC day.

    Provider names are compared after normalising case and white space, since
    producers spell the same provider differently.  Null providers, null
    times and null or NaN prices are left out; the mean is exact.
    """
    rows = prices.where(
        F.col("provider").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("cost_per_kwh").isNotNull()
        & ~F.isnan("cost_per_kwh")
    )
    out = rows.groupBy(normalized_name("provider").alias("provider"), F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.sum(_units("cost_per_kwh")).alias("_sum_u"),
        F.min("cost_per_kwh").alias("min_price"),
        F.max("cost_per_kwh").alias("max_price"),
    )
    mean = F.col("_sum_u").cast("double") / F.lit(float(UNITS_PER_VALUE)) / F.col("n_prices")
    return out.select("provider", "day", "n_prices", mean.alias("mean_price"), "min_price", "max_price")


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name; missing columns are null and duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
