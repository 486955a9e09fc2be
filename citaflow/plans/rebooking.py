"""Move appointments that calendar events have taken the time of."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.plans.availability import free_slots_in_hours
from citaflow.plans.common import APPOINTMENT_MINUTES
from citaflow.plans.scheduling import appointment_conflicts, live_appointments
from citaflow.session import work_dir
from citaflow.sources.tables import read_back, read_table

# No more slots fit a day.
DAY_SLOTS = 24 * 60 // APPOINTMENT_MINUTES
DAY = ["calendar_id", "slot_date"]
ORDER = ["distance", "slot_start", "appointment_id"]


def _assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the best pair of each day whose appointment and slot are both free.
    Pairs come sorted by calendar, day and rank."""
    day, placed = None, set()
    for batch in batches:
        chosen = []
        columns = [batch.column(c).to_pylist() for c in [*DAY, "appointment_id", "slot_start"]]
        for n, (calendar, date, appointment, slot) in enumerate(zip(*columns)):
            if (calendar, date) != day:
                day, placed = (calendar, date), set()
            if appointment not in placed and slot not in placed:
                placed |= {appointment, slot}
                chosen.append(n)
        yield batch.select(["appointment_id", "slot_start", "slot_end"]).take(pa.array(chosen, pa.int64()))


def assign_slots(blocked: DataFrame, slots: DataFrame) -> DataFrame:
    """One slot of the same calendar and day for as many appointments as possible.

    ``blocked``: appointment_id, calendar_id, appointment_timestamp;
    ``slots``: calendar_id, slot_date, slot_start, slot_end.  Pairs rank by the
    distance between both starts, then the earlier slot, then the smaller
    appointment id.  A pair is passed over only where a better one took its
    appointment or its slot, so nobody stays without a slot while one is free.
    Returns ``appointment_id``, ``slot_start`` and ``slot_end`` of those placed.

    A slot's pair can fail only as often as the day has other slots, so a slot
    needs no more than its DAY_SLOTS best pairs, however many appointments
    want it.
    """
    pairs = blocked.withColumn("slot_date", F.to_date("appointment_timestamp")).join(slots.hint("merge"), DAY)
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("slot_start", "appointment_timestamp")]
    pairs = pairs.select(*DAY, "appointment_id", "slot_start", "slot_end", F.abs(micros[0] - micros[1]).alias("distance"))
    place = F.row_number().over(Window.partitionBy("calendar_id", "slot_start").orderBy("distance", "appointment_id"))
    best = pairs.withColumn("place", place).where(F.col("place") <= DAY_SLOTS).drop("place")
    return best.repartition(*DAY).sortWithinPartitions(*DAY, *ORDER).mapInArrow(
        _assign, "appointment_id long, slot_start timestamp_ntz, slot_end timestamp_ntz")


def rebook_blocked_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live appointment that an event of its doctor's calendar overlaps,
    with the slot it moves to, if there is one.

    Slots that an unblocked appointment of the same doctor overlaps are not
    offered.  The appointment table with the moves ('rescheduled') is written
    beside the result; its input stays as it is.

    Tables of appointments are merged, never broadcast: read back from small
    files, they look far smaller than their rows are.
    """
    root = work_dir(spark, "rebooking")
    appointments = read_table(spark, data_dir, "appointment")
    blocked = read_back(appointment_conflicts(spark, data_dir).select(
        "appointment_id", "calendar_id", "appointment_timestamp").distinct(), os.path.join(root, "blocked"))
    wanted = blocked.select("calendar_id", F.to_date("appointment_timestamp").alias("day")).distinct()
    slots = free_slots_in_hours(spark, data_dir, days=wanted).drop("label")

    def number(c: str) -> F.Column:
        return F.floor(F.unix_seconds(F.col(c).cast("timestamp")) / (60 * APPOINTMENT_MINUTES))

    kept = live_appointments(appointments).join(blocked.hint("merge"), "appointment_id", "left_anti").select(
        "calendar_id", F.col("appointment_timestamp").alias("taken"), F.col("appointment_end").alias("taken_until")).distinct()
    kept = kept.withColumn("half_hour", F.explode(F.sequence(number("taken") - 1, number("taken") + 1)))
    slots = slots.withColumn("half_hour", number("slot_start"))
    free = slots.join(kept.hint("merge"), (slots.calendar_id == kept.calendar_id) & (slots.half_hour == kept.half_hour)
                      & (F.col("taken") < F.col("slot_end")) & (F.col("slot_start") < F.col("taken_until")),
                      "left_anti").drop("half_hour")
    result = read_back(blocked.join(assign_slots(blocked, free).hint("merge"), "appointment_id", "left"), os.path.join(root, "moves"))

    moves = result.where("slot_start IS NOT NULL").select(F.col("appointment_id").alias("id"), "slot_start")
    moved = F.col("slot_start").isNotNull()
    read_back(appointments.join(moves.hint("merge"), "id", "left").withColumns({
        "appointment_timestamp": F.coalesce("slot_start", "appointment_timestamp"),
        "status": F.when(moved, "rescheduled").otherwise(F.col("status"))}).select(*appointments.columns),
        os.path.join(root, "appointment"))
    return result
