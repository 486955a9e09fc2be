"""Streamed slots equal those computed over the whole table at once."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from citaflow.plans import availability
from citaflow.sources.tables import read_table
from citaflow.streaming import free_slots as stream


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_slots_stay_current_in_any_order_and_after_a_crash(spark, sf0001, monkeypatch):
    source, root = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="slots-")
    folder = os.path.join(source, "calendar_events.parquet")
    first, last = dt.date(2026, 2, 1), dt.date(2026, 3, 10)
    events = read_table(spark, sf0001, "calendar_events").withColumn("part", F.pmod(F.xxhash64("id", "updated"), F.lit(4)))
    events = events.where("part <> 3 OR calendar_id LIKE 'dr1.%'")

    def arrive(part):
        events.where(f"part = {part}").drop("part").coalesce(2).write.mode("append").parquet(folder)

    def now():
        return rows(availability.free_slots(spark, source, first, last))

    arrive(2)
    assert rows(stream.run(spark, source, root, first, last, max_files=1).slots()) == now()
    arrive(0)
    arrive(3)
    commit = stream.touch
    monkeypatch.setattr(stream, "touch", lambda *_: (_ for _ in ()).throw(OSError("stopped before the commit")))
    with pytest.raises(Exception, match="stopped before"):
        stream.run(spark, source, root, first, last)
    monkeypatch.setattr(stream, "touch", commit)
    assert rows(stream.run(spark, source, root, first, last).slots()) == now()
    arrive(1)
    store = stream.run(spark, source, root, first, last)
    assert rows(store.slots()) == now()


def test_only_touched_dates_are_written(spark):
    """Events made up for the test: one moves, one is cancelled, one is outdated."""
    def event(name, day, hour, status="confirmed", version=1, hours=1):
        time = [{"dateTime": f"2026-02-{day:02}T{h:02}:00:00-06:00", "date": None, "timeZone": None} for h in (hour, hour + hours)]
        return (name, "c", None, None, *time, status, dt.datetime(2026, 1, version))

    root = tempfile.mkdtemp(prefix="slots-")
    batches = [[event("a", 2, 9), event("b", 3, 8, hours=10), event("c", 4, 9)],
               [event("a", 5, 9, version=3), event("b", 3, 8, "cancelled", 2)],
               [event("a", 6, 9, version=2), event("c", 4, 9)], [event("c", 4, 8, version=2, hours=10)]]
    touched, free = [], []
    for number, batch in enumerate(batches):
        events = spark.createDataFrame(batch, stream.schemas.CALENDAR_EVENTS)
        store = stream.SlotStore(spark, root)
        stream.apply_batch(store, events, number, dt.date(2026, 2, 1), dt.date(2026, 2, 7))
        touched.append({r.slot_date.day for r in store.read("dates").where(F.col("batch").startswith(f"{number}-")).collect()})
        found = {r.slot_date.day: r["count"] for r in store.slots().groupBy("slot_date").count().collect()}
        free.append([found.get(day, 0) for day in range(1, 8)])
    assert touched == [set(range(1, 8)), {2, 3, 5}, set(), {4}]
    assert free == [[20, 18, 0, 18, 20, 20, 20], [20, 20, 20, 18, 18, 20, 20], [20, 20, 20, 18, 18, 20, 20],
                    [20, 20, 20, 0, 18, 20, 20]]


def test_slots_of_a_date_are_written_by_several_tasks(spark, sf0001):
    day, root = dt.date(2026, 2, 3), tempfile.mkdtemp(prefix="slots-")
    store = stream.run(spark, sf0001, root, day, day)
    assert store.read("slots").select(F.input_file_name()).distinct().count() > 1
