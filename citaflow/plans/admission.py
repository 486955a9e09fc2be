"""Order-dependent admission of calendar requests.

The calendar export's version history is replayed as requests: an event's
first version asks to schedule it, a later version that moves it asks to
reschedule, a later cancelled version asks to cancel.  Requests are decided
in arrival order (``updated``): refused when already in the past, outside
the calendar's opening window that day (the doctor's clinic hours, else
08:00-18:00) or overlapping an event accepted earlier; accepted ones emit a
calendar change.

If A blocks B, B no longer blocks C, so no join can decide this; it is a
fold.  Every accepted event lies inside one day's opening window, so
requests on different days never interact through overlaps, and the fold
runs per (calendar, day) in parallel instead of per calendar.  A reschedule
to another day is decided on its new day and releases the event on the day
it leaves; cancels go to the day where the event is admitted.  Both depend
on earlier decisions, so days whose releases or cancels change are folded
again until none does.
"""

from __future__ import annotations

import bisect
import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citaflow.functions.timeofday import CLINIC_OFFSET_HOURS, day_at, iso_weekday
from citaflow.operators.hours import opening_spans
from citaflow.sources import calendar as cal
from citaflow.sources.tables import read_table, table_path

DEFAULT_OPEN = 8 * 3600
DEFAULT_CLOSE = 18 * 3600

DECISION = T.StructType([
    T.StructField("calendar_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("seq", T.LongType()), T.StructField("event_id", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()), T.StructField("decision", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("change", T.StringType()),
    T.StructField("updated", T.TimestampNTZType())])


def requests_from_versions(events: DataFrame) -> DataFrame:
    """Schedule, reschedule and cancel requests from event versions, with the
    request's clinic-time arrival and a ``seq`` key per request (arrival
    order itself is ``updated``).  All versions of an event meet in one task,
    which drops the repeated ones and compares the others."""
    versions = cal.calendar_intervals(events, dedupe=False).select(
        "calendar_id", "event_id", "updated", "start_ts", "end_ts", (F.col("status") == "cancelled").alias("cancelled"))
    versions = versions.repartition("calendar_id", "event_id").dropDuplicates(["calendar_id", "event_id", "updated"])
    per_event = Window.partitionBy("calendar_id", "event_id").orderBy("updated")
    prev_start = F.lag("start_ts").over(per_event)
    prev_end = F.lag("end_ts").over(per_event)
    first = F.row_number().over(per_event) == 1
    staged = versions.select("*", first.alias("first"), prev_start.alias("prev_start"),
                             prev_end.alias("prev_end"))
    moved = ~(F.col("start_ts").eqNullSafe(F.col("prev_start")) & F.col("end_ts").eqNullSafe(F.col("prev_end")))
    action = (F.when(F.col("first") & ~F.col("cancelled"), "schedule")
              .when(~F.col("first") & F.col("cancelled"), "cancel")
              .when(~F.col("first") & moved, "reschedule"))
    reqs = staged.select("calendar_id", "event_id", "updated", "start_ts", "end_ts", "prev_start",
                         action.alias("action")).where(F.col("action").isNotNull())
    arrival = F.col("updated") + F.make_dt_interval(F.lit(0), F.lit(CLINIC_OFFSET_HOURS))
    day = F.to_date(F.when(F.col("action") == "cancel", F.col("prev_start")).otherwise(F.col("start_ts")))
    return reqs.select("calendar_id", "event_id", "action", "start_ts", "end_ts",
                       arrival.alias("arrival"),
                       F.coalesce(day, F.to_date(arrival)).alias("day"), "updated").withColumn("seq", F.xxhash64("updated", "calendar_id", "event_id"))


class _Agenda:
    """Accepted events of one calendar-day.  They never overlap each other,
    so sorted by start an overlap test only looks at the last event that
    starts before the candidate ends (binary search, not a scan)."""

    def __init__(self):
        self.starts: list = []
        self.items: list = []
        self.by_id: dict = {}

    def add(self, event_id, start, end):
        i = bisect.bisect_left(self.starts, start)
        self.starts.insert(i, start)
        self.items.insert(i, (start, end, event_id))
        self.by_id[event_id] = (start, end)

    def remove(self, event_id):
        start, end = self.by_id.pop(event_id)
        i = self.items.index((start, end, event_id))
        del self.starts[i]
        del self.items[i]
        return start, end

    def overlaps(self, start, end) -> bool:
        i = bisect.bisect_left(self.starts, end)
        return i > 0 and self.items[i - 1][1] > start


# A missing time among microseconds.
MISSING = np.iinfo(np.int64).min


def _decide_one(agenda: _Agenda, event_id, action, start, end, arrival, opening, closing) -> tuple:
    """Decision, reason and change of a request, with times in microseconds."""
    if action == "release":
        if event_id in agenda.by_id:
            agenda.remove(event_id)
        return "release", None, None
    if action == "cancel":
        if event_id not in agenda.by_id:
            return "refused", "unknown_event", None
        agenda.remove(event_id)
        return "accepted", None, "delete"
    if start == MISSING or end == MISSING or end <= start:
        return "refused", "invalid_interval", None
    if start < arrival:
        return "refused", "past", None
    if opening == MISSING or start < opening or end > closing:
        return "refused", "out_of_hours", None
    previous = agenda.remove(event_id) if event_id in agenda.by_id else None
    if agenda.overlaps(start, end):
        if previous is not None:
            agenda.add(event_id, *previous)
        return "refused", "overlap", None
    agenda.add(event_id, start, end)
    return "accepted", None, "create" if action == "schedule" else "update"


def _fold_sorted(batches):
    """Fold rows sorted by (calendar, day, updated, event id); state resets at
    every new (calendar, day) and carries across Arrow batches."""
    agenda = _Agenda()
    current = None
    for pdf in batches:
        times = [pdf[c].to_numpy("datetime64[us]").astype(np.int64).tolist()
                 for c in ("start_ts", "end_ts", "arrival", "open_ts", "close_ts")]
        out = []
        for calendar, day, *request in zip(pdf["calendar_id"], pdf["day"], pdf["event_id"], pdf["action"], *times):
            if (calendar, day) != current:
                agenda, current = _Agenda(), (calendar, day)
            out.append(_decide_one(agenda, *request))
        decided = pd.DataFrame(out, columns=["decision", "reason", "change"], index=pdf.index, dtype=object)
        yield pd.concat([pdf.drop(columns=decided.columns, errors="ignore"), decided], axis=1)[DECISION.fieldNames()]


def decide(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Fold requests per (calendar, day) in arrival order.  ``windows`` gives
    open_ts/close_ts per calendar and day; missing means closed.

    One hash shuffle on (calendar, day) and a sort inside each partition put
    every group's requests together in order; a single ``mapInPandas`` pass
    then folds all groups of a partition, so there is no per-group Python
    call and no group is ever collected whole.
    """
    joined = requests.join(windows, ["calendar_id", "day"], "left")
    ordered = (joined.repartition("calendar_id", "day")
               .sortWithinPartitions("calendar_id", "day", "updated", "event_id"))
    return ordered.mapInPandas(_fold_sorted, DECISION)


def _moves(decisions: DataFrame, requests: DataFrame) -> DataFrame:
    """Releases and cancel routes implied by a round of decisions.

    An accepted reschedule to another day releases the event on the day it
    was admitted before; a cancel goes to the day where the event is
    admitted at that time (its export day when it never was).
    """
    none = F.lit(None)
    placed = decisions.where((F.col("decision") == "accepted") & F.col("action").isin("schedule", "reschedule")).select(
        "calendar_id", "event_id", F.lit("release").alias("action"), none.cast("timestamp_ntz").alias("start_ts"),
        none.cast("timestamp_ntz").alias("end_ts"), F.col("updated").alias("arrival"), "day", "updated", "seq",
        F.col("day").alias("placed_day"))
    cancels = requests.where(F.col("action") == "cancel").withColumn("placed_day", none.cast("date"))
    before = Window.partitionBy("calendar_id", "event_id").orderBy("updated").rowsBetween(
        Window.unboundedPreceding, -1)
    moves = placed.unionByName(cancels).withColumn("at", F.last("placed_day", ignorenulls=True).over(before))
    return moves.where((F.col("action") == "cancel") | (F.col("at") != F.col("day"))).withColumn(
        "day", F.coalesce("at", "day")).drop("at", "placed_day")


def _changed_days(moves: DataFrame, new_moves: DataFrame) -> DataFrame:
    """The calendars' days whose releases and cancels differ."""
    columns = ["calendar_id", "event_id", "action", "day", "seq"]
    both = moves.select(*columns, F.lit(1).alias("n")).unionByName(new_moves.select(*columns, F.lit(-1).alias("n")))
    return both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0").select(
        F.col("calendar_id").alias("_calendar"), F.col("day").alias("_day")).distinct()


def with_changes(decisions: DataFrame) -> DataFrame:
    """The calendar change that each accepted request makes: an event that is
    on no day of its calendar at that time is created, another is updated."""
    timeline = Window.partitionBy("calendar_id", "event_id").orderBy("updated", "seq")
    accepted = F.col("decision") == "accepted"
    held = F.last(F.when(accepted, F.col("action") != "cancel"), ignorenulls=True).over(
        timeline.rowsBetween(Window.unboundedPreceding, -1))
    change = (F.when(accepted & (F.col("action") == "cancel"), "delete")
              .when(accepted & F.coalesce(held, F.lit(False)), "update").when(accepted, "create"))
    return decisions.withColumn("change", change)


def decide_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission decisions and calendar changes for the export's requests.

    Days are folded independently; an event that a reschedule moves to
    another day is released on its old day, and cancels are routed to the
    day where the event is admitted.  Those moves depend on decisions, so
    days whose moves change are folded again until none does; the others
    keep their decisions.  A decision depends only on earlier requests, so
    every round settles at least one more.
    """
    from citaflow.plans.booking import Materializer
    from citaflow.session import work_dir
    events = cal.read_calendar(spark, table_path(data_dir, "calendar_events"))
    reqs = requests_from_versions(events).drop("prev_start")
    doctors = read_table(spark, data_dir, "doctor").select(
        F.concat(F.lit("dr"), F.col("id").cast("string"), F.lit(".agenda@calendario-clinica.example"))
        .alias("calendar_id"), "clinic_id")
    spans = opening_spans(read_table(spark, data_dir, "clinic_working_hours"))
    keep = Materializer(spark, work_dir(spark, "admission"))
    reqs = keep(reqs, "requests")
    day_keys = reqs.select("calendar_id", "day").distinct()
    days = day_keys.join(doctors, "calendar_id", "left")
    with_hours = days.join(spans, (days.clinic_id == spans.clinic_id)
                           & (iso_weekday(days.day) == spans.day_of_week), "left").drop(spans.clinic_id)
    doctor_cal = F.col("clinic_id").isNotNull()
    open_sec = F.when(doctor_cal, F.col("open_sec")).otherwise(F.lit(DEFAULT_OPEN))
    close_sec = F.when(doctor_cal, F.col("close_sec")).otherwise(F.lit(DEFAULT_CLOSE))
    windows = keep(with_hours.select(
        "calendar_id", "day",
        F.when(open_sec.isNotNull(), day_at(F.col("day"), open_sec)).alias("open_ts"),
        F.when(close_sec.isNotNull(), day_at(F.col("day"), close_sec)).alias("close_ts")), "windows")
    placed = reqs.where(F.col("action") != "cancel")
    moves = reqs.where(F.col("action") == "cancel")
    decisions = keep(decide(placed.unionByName(moves), windows), "decisions_0")
    for round_no in itertools.count(1):
        new_moves = keep(_moves(decisions, reqs), f"moves_{round_no}")
        changed = keep(_changed_days(moves, new_moves), f"changed_{round_no}")
        if changed.isEmpty():
            break
        moves = new_moves
        there = F.col("calendar_id").eqNullSafe(F.col("_calendar")) & F.col("day").eqNullSafe(F.col("_day"))
        again = decide(placed.unionByName(moves).join(changed, there, "left_semi"), windows)
        decisions = keep(decisions.join(changed, there, "left_anti").unionByName(again), f"decisions_{round_no}")
    return with_changes(decisions.where(F.col("action") != "release"))


def admitted_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendars as admission control keeps them: the accepted changes of
    decide_requests applied in arrival order to an empty calendar."""
    from citaflow.operators.calendar_changes import apply_calendar_changes
    decisions = decide_requests(spark, data_dir).where(F.col("decision") == "accepted")
    changes = decisions.select(F.unix_micros(F.col("updated").cast("timestamp")).alias("seq"), "change",
                               "calendar_id", "event_id", "start_ts", "end_ts",
                               F.lit(None).cast("string").alias("summary"),
                               F.lit(None).cast("string").alias("description"))
    empty = spark.createDataFrame([], "calendar_id string, event_id string, start_ts timestamp_ntz, "
                                      "end_ts timestamp_ntz, summary string, description string")
    current, _ = apply_calendar_changes(empty, changes)
    return current
