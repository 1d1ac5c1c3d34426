"""The live fleet board: where every unit stands, kept current as telemetry arrives.

Files arrive in any order, so a reading can be older than what the board shows.
Only two things can still matter later: each unit's latest reading, and its
faults in the hour up to that reading.  The state table keeps just these, one
row per unit and instant.  It is a table like any other and not a per-unit
state in Python: a trigger's readings are first brought down to one row per
unit and instant where they are read, so a unit that sends a tenth of all
readings burdens no single task.

Each trigger replaces the state in one step and notes the trigger's number in
it.  A trigger that is run again after a failure finds its number there and
adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.labels import fault_label
from fleetlake.functions.timestamps import parse_timestamp
from fleetlake.operators.history import unit_name
from fleetlake.operators.joins import broadcast_if_small
from fleetlake.sources.staging import staged
from fleetlake.sources.tables import qualified, read_table, write_table
from fleetlake.streaming.pipelines import FIVE_MINUTES, with_trigger

BOARD_TABLE = "fleet_status"
MEASURES = ("temperature", "vibration", "power_draw")
#: What decides between readings of one instant, the greatest wins.
TIES = ("file_modified", "source_file", "record_no")


def by_instant(bronze: DataFrame) -> DataFrame:
    """One row per unit and instant: the ``reading`` that counts there and the number of faults."""
    rows = bronze.select(unit_name().alias("unit_id"), parse_timestamp("timestamp").alias("at"), *TIES, *MEASURES, fault_label().alias("status"))
    dated = rows.where("unit_id is not null and at is not null")
    return dated.groupBy("unit_id", "at").agg(F.max(F.struct(*TIES, *MEASURES, "status")).alias("reading"), F.count_if(F.col("status") > 0).alias("n_faults"))


def still_relevant(instants: DataFrame) -> DataFrame:
    """Each unit's latest instant, and those with faults in the hour up to it."""
    last = broadcast_if_small(instants.groupBy("unit_id").agg(F.max("at").alias("last_seen")))
    recent = (F.col("n_faults") > 0) & (F.col("at") > F.col("last_seen") - F.expr("interval 1 hour"))
    return instants.join(last, "unit_id").where((F.col("at") == F.col("last_seen")) | recent).select(instants.columns)


def board(instants: DataFrame) -> DataFrame:
    """One row per unit: its latest reading, status, and faults in the hour up to it."""
    units = instants.groupBy("unit_id").agg(F.max("at").alias("last_seen"), F.max_by("reading", "at").alias("r"), F.sum("n_faults").alias("n_faults_hour"))
    return units.select("unit_id", "last_seen", *[f"r.{c}" for c in (*MEASURES, "status")], "n_faults_hour")


def update_board(spark: SparkSession, bronze: DataFrame, trigger_no: int, stream: str, table: str = BOARD_TABLE) -> None:
    """Take the readings of one trigger into ``table`` and its state table ``<table>_state``.

    ``stream`` names the stream's progress (its checkpoint folder).  State of
    another stream is left out: a stream with new progress reads all files again.
    """
    state = f"{table}_state"
    instants = by_instant(bronze)
    done = False
    if spark.catalog.tableExists(qualified(spark, state)):
        held = read_table(spark, state).where(F.col("stream") == stream)
        done = not held.where(F.col("trigger_no") >= trigger_no).isEmpty()
        instants = instants.unionByName(held.select("unit_id", "at", "reading", "n_faults"))
    if not done:
        merged = instants.groupBy("unit_id", "at").agg(F.max("reading").alias("reading"), F.sum("n_faults").alias("n_faults"))
        kept = still_relevant(staged(merged, "fleet-status"))
        write_table(kept.withColumns({"trigger_no": F.lit(trigger_no).cast("long"), "stream": F.lit(stream)}), state)
    write_table(board(read_table(spark, state)), table)


def status_stream(bronze: DataFrame, checkpoint: str, trigger: str = FIVE_MINUTES, table: str = BOARD_TABLE) -> StreamingQuery:
    """Keep the fleet board ``table`` current from a stream of bronze telemetry."""

    def publish(batch: DataFrame, trigger_no: int) -> None:
        update_board(batch.sparkSession, batch, trigger_no, checkpoint, table)

    writer = bronze.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish).queryName(table)
    return with_trigger(writer, trigger).start()
