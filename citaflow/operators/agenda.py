"""Decide requests to change calendars that already hold events.

Requests count in ``seq`` order: an accepted one takes its time from all later
ones, a refused one takes nothing.  No join can express that, so each calendar
day is folded in order, all days at once.  What a request does on one day can
depend on another (a move frees its old day, a cancelled event can't be
moved); therefore each fold starts from the decisions of the last one, until
none changes.  A decision depends on earlier requests only, so every fold
settles at least one more, and the settled result is that of going through
the requests one by one.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citaflow.operators.interval_tree import IntervalTree

EVENT = ["calendar_id", "event_id"]
DAY = ["calendar_id", "day"]
HOLD, FREE, ASK = 0, 1, 2


def _fold_days(answer: Callable[[object, IntervalTree, bool], list[tuple]], columns: list[str]):
    """Go through each day's steps, and gather what ``answer`` tells of every
    asked time, the day's intervals at that point and whether the time is free.

    Rows come sorted by calendar, day and order; the events of the current day
    carry over from batch to batch.  A moved event doesn't stand in its own way.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, taken = None, IntervalTree()
        for batch in batches:
            answers = []
            for row in batch.itertuples(index=False):
                if (row.calendar_id, row.day) != current:
                    current, taken = (row.calendar_id, row.day), IntervalTree()
                own = taken.remove(row.event_id) if row.step != HOLD else None
                if row.step == FREE:
                    continue
                free = row.step == HOLD or taken.is_free(row.lo, row.hi)
                if row.step == ASK:
                    answers += answer(row, taken, free)
                if free:
                    taken.add(row.event_id, row.lo, row.hi)
                elif own:
                    taken.add(row.event_id, *own)
            yield pd.DataFrame(answers, columns=columns)
    return fold


def _free_times(length: int, k: int):
    """The ``k`` free slots of ``length`` nearest to each refused time, within its
    clinic's hours and not before the request."""
    def answer(row, taken: IntervalTree, free: bool) -> list[tuple]:
        if free:
            return []
        slots = [s for s in taken.free_slots(row.open, row.close, length) if s >= row.earliest]
        nearest = sorted(slots, key=lambda s: (abs(s - row.lo), s))[:k]
        return [(row.seq, rank, start) for rank, start in enumerate(nearest, 1)]
    return answer


def _on_days(rows: DataFrame, period: DataFrame) -> DataFrame:
    """One row for each day that [start_ts, end_ts) touches, within the days
    for which its calendar has requests."""
    first = F.greatest(F.to_date("start_ts"), "first_day")
    last = F.least(F.to_date(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")), "last_day")
    return (rows.join(period, "calendar_id").where((F.col("end_ts") > F.col("start_ts")) & (first <= last))
            .withColumn("day", F.explode(F.sequence(first, last))).drop("first_day", "last_day"))


def _steps(rows: DataFrame, step: int) -> DataFrame:
    seq = F.lit(-1).cast("long") if step == HOLD else F.col("seq")
    bounds = [F.unix_micros(F.col(c).cast("timestamp")).alias(n) for c, n in (("start_ts", "lo"), ("end_ts", "hi"))]
    return rows.select(*DAY, seq.alias("seq"), F.lit(step).alias("step"), "event_id", *bounds)


def settle_agenda(requests: DataFrame, events: DataFrame,
                  keep: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The settled decisions of :func:`decide_agenda` on requests that aren't
    refused in any case, and the steps of every day that lead to them."""
    events = keep(events.select(*EVENT, "start_ts", "end_ts"), "events")
    exported = events.select(*EVENT, F.struct("start_ts", "end_ts").alias("exported"))
    open_requests = requests.where("refusal IS NULL").select("seq", "action", *EVENT, "start_ts", "end_ts")
    asked = keep(open_requests.join(exported, EVENT, "left").withColumn("accepted", F.lit(True)), "asked")
    period = asked.where("action <> 'cancel'").groupBy("calendar_id").agg(
        F.to_date(F.min("start_ts")).alias("first_day"), F.to_date(F.max("start_ts")).alias("last_day"))
    # Only days with requests are folded, so the events of others need not move with every fold.
    days = asked.where("action <> 'cancel'").select("calendar_id", F.to_date("start_ts").alias("day")).distinct()
    held = keep(_steps(_on_days(events, period).join(days.hint("merge"), DAY, "left_semi"), HOLD), "held")

    earlier = Window.partitionBy(*EVENT).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = F.when(F.col("accepted") & (F.col("action") != "cancel"), F.struct("start_ts", "end_ts"))
    present = F.last(F.when(F.col("accepted"), F.col("action") != "cancel"), ignorenulls=True).over(earlier)
    for number in itertools.count():
        state = keep(asked.select(
            "*", F.coalesce(present, F.col("exported").isNotNull()).alias("present"),
            F.coalesce(F.last(placed, ignorenulls=True).over(earlier), "exported").alias("place")), f"state_{number}")
        possible = F.col("present") == (F.col("action") != "schedule")
        times = state.where(possible & (F.col("action") != "cancel")).withColumn("day", F.to_date("start_ts"))
        left = _on_days(state.where(F.col("accepted") & F.col("present") & (F.col("action") != "schedule")).select(
            "seq", "action", *EVENT, F.to_date("start_ts").alias("new_day"), "place.*"), period)
        # On its new day, a moved event frees its old time only if the move is accepted there.
        left = left.where((F.col("action") == "cancel") | ~F.col("day").eqNullSafe(F.col("new_day")))
        steps = held.unionByName(_steps(left, FREE)).unionByName(_steps(times, ASK))
        tell = _fold_days(lambda row, taken, free: [(row.seq, free)], ["seq", "free"])
        free = (steps.repartition(*DAY).sortWithinPartitions(*DAY, "seq", "step")
                .mapInPandas(tell, "seq long, free boolean"))
        decided = keep(state.join(free, "seq", "left").select(
            *(c for c in asked.columns if c != "accepted"), F.col("accepted").alias("before"), "present",
            (possible & ((F.col("action") == "cancel") | F.coalesce("free", F.lit(False)))).alias("accepted")),
            f"decided_{number}")
        if decided.where("before <> accepted").isEmpty():
            return decided, steps
        asked = decided.drop("before", "present")


def decide_agenda(requests: DataFrame, events: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``requests`` with ``decision``, ``reason`` and ``change``.

    ``requests``: unique seq, action ('schedule', 'reschedule', 'cancel'),
    calendar_id, event_id, start_ts, end_ts within one day, and ``refusal``,
    the reason of requests refused in any case.  ``events``: calendar_id,
    event_id, start_ts, end_ts of the events there before; they may overlap
    each other, and those without a valid interval take no time.  ``keep``
    writes a table under a name and reads it back.

    Refused are a new event under the id of a present one ('event_exists'),
    a change of an absent one ('unknown_event') and a time that another event
    takes ('overlap').
    """
    decided, _ = settle_agenda(requests, events, keep)
    reason = (F.when(F.col("refusal").isNotNull(), F.col("refusal")).when(F.col("accepted"), None)
              .when(F.col("present") & (F.col("action") == "schedule"), "event_exists")
              .when(~F.col("present") & (F.col("action") != "schedule"), "unknown_event").otherwise("overlap"))
    change = (F.when(F.col("action") == "schedule", "create").when(F.col("action") == "reschedule", "update")
              .otherwise("delete"))
    accepted = F.coalesce("accepted", F.lit(False))
    return (requests.join(decided.select("seq", "accepted", "present"), "seq", "left")
            .withColumn("decision", F.when(accepted, "accepted").otherwise("refused"))
            .withColumn("reason", reason).withColumn("change", F.when(accepted, change))
            .drop("refusal", "accepted", "present"))


def free_times(steps: DataFrame, hours: DataFrame, minutes: int = 30, k: int = 3) -> DataFrame:
    """The free times nearest to each time that another event takes.

    ``steps`` are those of :func:`settle_agenda`; ``hours`` gives ``open_ts``,
    ``close_ts`` and ``earliest`` of each ``seq``.  The days are gone through
    once more, so the calendar is as each request found it.  Returns ``seq``,
    ``rank`` (from 1, the nearest start first, then the earlier one) and
    ``slot_start``; a request on a full day gets no rows.
    """
    names = {"open_ts": "open", "close_ts": "close", "earliest": "earliest"}
    bounds = hours.select("seq", *(F.unix_micros(F.col(c).cast("timestamp")).alias(n) for c, n in names.items()))
    day_steps = steps.join(bounds, "seq", "left").fillna(0, list(names.values()))
    tell = _fold_days(_free_times(minutes * 60_000_000, k), ["seq", "rank", "start"])
    found = (day_steps.repartition(*DAY).sortWithinPartitions(*DAY, "seq", "step")
             .mapInPandas(tell, "seq long, rank int, start long"))
    return found.select("seq", "rank", F.timestamp_micros("start").cast("timestamp_ntz").alias("slot_start"))
