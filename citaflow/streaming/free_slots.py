"""Free slots kept current while calendar event versions arrive.

A batch changes only the days that its events leave or enter.  Two tables
tell which those are and who is busy then:

- ``events`` has the place of every event version that was the latest when it
  came, in buckets of event ids, so a batch reads only its own buckets.
- ``days`` has a row for every day that such a version entered or left, by
  date.  The latest row of an event tells whether it is busy on that day.

Each batch adds its rows and the new slots of its dates in folders named after
the batch and the attempt, and then a file that commits them; nothing written is
ever changed.  A date's slots are those of the last committed batch that has it.
A batch that is repeated after a crash writes a new attempt, and one that was
committed does nothing.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.functions.timeofday import day_at
from citaflow.operators import intervals
from citaflow.plans.availability import by_date
from citaflow.plans.common import PERIOD_FIRST, PERIOD_LAST
from citaflow.session import work_dir
from citaflow.sources import calendar as cal
from citaflow.sources import schemas
from citaflow.streaming.common import names, table_stream, touch

BUCKETS = 256
EVENT = ["calendar_id", "event_id"]
PLACE = "updated timestamp_ntz, start_ts timestamp_ntz, end_ts timestamp_ntz, busy boolean"
TABLES = {
    "events": f"calendar_id string, event_id string, {PLACE}, batch string, bucket int",
    "days": f"calendar_id string, event_id string, {PLACE}, batch string, day date",
    "calendars": "calendar_id string, batch string",
    "dates": "slot_date date, batch string",
    "slots": "calendar_id string, slot_start timestamp_ntz, slot_end timestamp_ntz, label string, batch string, "
             "slot_date date",
}


class SlotStore:
    """The tables of one stream, as its committed batches left them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.batches = names(spark, os.path.join(root, "commits"))

    def read(self, table: str) -> DataFrame:
        if not self.batches:
            return self.spark.createDataFrame([], TABLES[table])
        rows = self.spark.read.schema(TABLES[table]).parquet(os.path.join(self.root, table))
        return rows.where(F.col("batch").isin(self.batches))

    def add(self, table: str, rows: DataFrame, batch: str, by: str | None = None) -> None:
        writer = rows.write.partitionBy(by) if by else rows.write
        writer.parquet(os.path.join(self.root, table, f"batch={batch}"))

    def slots(self) -> DataFrame:
        """The current slots of all dates."""
        number = F.split("batch", "-")[0].cast("long")
        latest = self.read("dates").groupBy("slot_date").agg(F.max_by("batch", number).alias("batch"))
        return self.read("slots").join(latest, ["slot_date", "batch"], "left_semi").select(
            "calendar_id", "slot_date", "slot_start", "slot_end", "label")


def _latest(rows: DataFrame, *key: str) -> DataFrame:
    """The latest version of each key."""
    place = F.max_by(F.struct("updated", "start_ts", "end_ts", "busy"), F.struct("updated", "busy"))
    return rows.groupBy(*key).agg(place.alias("place")).select(*key, "place.*")


def apply_batch(store: SlotStore, events: DataFrame, batch_id: int, first: date, last: date, open_hour: int = 8,
                close_hour: int = 18, slot_minutes: int = 30) -> None:
    """Bring the slots up to date with the event versions of one batch."""
    if any(name.startswith(f"{batch_id}-") for name in store.batches):
        return
    batch = f"{batch_id}-{uuid.uuid4().hex[:8]}"
    versions = cal.calendar_intervals(events, dedupe=False).withColumn(
        "busy", F.col("valid") & (F.col("status") != "cancelled"))
    bucket = F.pmod(F.xxhash64(*EVENT), F.lit(BUCKETS)).cast("int")
    came = _latest(versions, *EVENT).withColumn("bucket", bucket)
    buckets = [r.bucket for r in came.select("bucket").distinct().collect()]
    known = _latest(store.read("events").where(F.col("bucket").isin(buckets)), *EVENT)
    before = known.select(*EVENT, F.struct("updated", "start_ts", "end_ts", "busy").alias("before"))
    newer = F.col("before").isNull() | (F.col("updated") > F.col("before.updated"))
    # The new rows are read back below: what follows must see what was written.
    changed = came.join(before, EVENT, "left").where(newer)
    store.add("changes", changed, batch)
    changed = store.spark.read.schema(changed.schema).parquet(os.path.join(store.root, "changes", f"batch={batch}"))
    store.add("events", changed.drop("before"), batch, "bucket")

    entered = intervals.spread_over_days(changed.where("busy").drop("before", "bucket"), first, last)
    gone = changed.where("before.busy").select(*EVENT, "updated", "before.start_ts", "before.end_ts", F.lit(False).alias("busy"))
    days = _latest(entered.unionByName(intervals.spread_over_days(gone, first, last)), *EVENT, "day")
    store.add("days", days.repartition("day"), batch, "day")

    calendars = store.read("calendars").select("calendar_id")
    new = events.select("calendar_id").distinct().join(calendars, "calendar_id", "left_anti")
    store.add("calendars", new, batch)
    after = SlotStore(store.spark, store.root)
    after.batches = [*store.batches, batch]
    dates = days.select("day") if new.isEmpty() else store.spark.range(1).select(
        F.explode(intervals.days_between(first, last)).alias("day"))
    dates = [r.day for r in dates.distinct().collect()]
    if dates:
        windows = after.read("calendars").select("calendar_id").distinct().withColumn(
            "day", F.explode(F.array(*[F.lit(d) for d in dates]))).withColumns({
                "open_ts": day_at(F.col("day"), F.lit(open_hour * 3600)),
                "close_ts": day_at(F.col("day"), F.lit(close_hour * 3600))})
        busy = _latest(after.read("days").where(F.col("day").isin(dates)), *EVENT, "day").where("busy")
        busy = busy.select("calendar_id", "day", "start_ts", "end_ts").distinct()
        slots = intervals.free_slots_sweep(windows, busy, ["calendar_id"], slot_minutes)
        store.add("slots", by_date(slots), batch, "slot_date")
        store.add("dates", store.spark.createDataFrame([(d,) for d in dates], "slot_date date"), batch)
    touch(store.spark, os.path.join(store.root, "commits", batch))
    store.batches = after.batches


def run(spark: SparkSession, data_dir: str, root: str, first: date = PERIOD_FIRST, last: date = PERIOD_LAST,
        max_files: int | None = None) -> SlotStore:
    """Consume all event versions that have arrived; call it again, in any
    process, for those that arrive later."""
    source = table_stream(spark, data_dir, "calendar_events", schemas.CALENDAR_EVENTS, max_files)
    query = (source.writeStream
             .foreachBatch(lambda events, number: apply_batch(SlotStore(spark, root), events, number, first, last))
             .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return SlotStore(spark, root)


def stream_free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free slots of every calendar and day after reading the events as a stream."""
    return run(spark, data_dir, work_dir(spark, "slot-stream")).slots()
