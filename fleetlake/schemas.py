"""Declared schemas of the five fleet domains.

Landing records carry three lineage columns (the file they came from, when that
version of the file was written, and the record's position in it) followed by
the producer's payload fields in producer order.  Bronze keeps the payload as
landed, with ``timestamp`` as raw text, because producers send both epoch
milliseconds and ISO text; silver parses it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE = (
    StructField("source_file", StringType()),
    StructField("file_modified", TimestampType()),
    StructField("record_no", IntegerType()),
)
LINEAGE_COLUMNS = tuple(f.name for f in LINEAGE)

# Columns derived from the source path (see fleetlake.functions.paths).
PATH_COLUMNS = ("domain", "landing_date", "file_name")

CORRUPT_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class Domain:
    """One fleet domain: its name, landing table and payload schema."""

    name: str
    landing_table: str
    payload: StructType
    has_corrupt_column: bool = False

    @property
    def payload_columns(self) -> list[str]:
        return [f.name for f in self.payload.fields]

    @property
    def record_schema(self) -> StructType:
        """Schema of a landing record: lineage, payload and, if kept, raw text."""
        fields = list(LINEAGE) + list(self.payload.fields)
        if self.has_corrupt_column:
            fields.append(StructField(CORRUPT_COLUMN, StringType()))
        return StructType(fields)

    @property
    def file_schema(self) -> StructType:
        """Schema of one JSON landing line: payload plus the malformed-line column."""
        return StructType(list(self.payload.fields) + [StructField(CORRUPT_COLUMN, StringType())])

    def table(self, layer: str) -> str:
        return f"{self.name}_{layer}"


TELEMETRY = Domain(
    "telemetry",
    "telemetry_readings",
    StructType(
        [
            StructField("unit_id", StringType()),
            StructField("timestamp", StringType()),
            StructField("temperature", DoubleType()),
            StructField("vibration", DoubleType()),
            StructField("power_draw", DoubleType()),
            StructField("fault_code", IntegerType()),
        ]
    ),
    has_corrupt_column=True,
)

MAINTENANCE = Domain(
    "maintenance",
    "maintenance_logs",
    StructType(
        [
            StructField("unit_id", StringType()),
            StructField("timestamp", StringType()),
            StructField("fault_code", IntegerType()),
            StructField("description", StringType()),
            StructField("technician", StringType()),
        ]
    ),
)

VEHICLE_USAGE = Domain(
    "vehicle_usage",
    "vehicle_usage",
    StructType(
        [
            StructField("unit_id", StringType()),
            StructField("timestamp", StringType()),
            StructField("route", StringType()),
            StructField("usage_hours", DoubleType()),
            StructField("status", StringType()),
        ]
    ),
)

WEATHER = Domain(
    "weather",
    "weather_obs",
    StructType(
        [
            StructField("timestamp", StringType()),
            StructField("temperature_c", DoubleType()),
            StructField("humidity_pct", DoubleType()),
            StructField("wind_speed_kmh", DoubleType()),
            StructField("precip_mm", DoubleType()),
        ]
    ),
)

ENERGY_COSTS = Domain(
    "energy_costs",
    "energy_prices",
    StructType(
        [
            StructField("timestamp", StringType()),
            StructField("provider", StringType()),
            StructField("cost_per_kwh", DoubleType()),
        ]
    ),
)

DOMAINS: dict[str, Domain] = {
    d.name: d for d in (TELEMETRY, MAINTENANCE, VEHICLE_USAGE, WEATHER, ENERGY_COSTS)
}

# Model features and label of the fault classifier, in vector order.
FEATURES = ("temperature", "vibration", "power_draw")
LABEL = "fault_code"
