"""Slot-calculator requests: parse request documents and compute their slots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.functions import payload as pl
from citaflow.functions.timeofday import clinic_time, day_at
from citaflow.operators import intervals
from citaflow.session import parallelism

BAD_JSON = "Invalid JSON in 'query'"
BAD_EVENTS = "Missing or invalid 'busyEvents'"
EVENTS_TYPE = "array<struct<start:string,end:string>>"


def parse_slot_requests(requests: DataFrame, today: date) -> DataFrame:
    """(seq, request_date, busy_events, error) per request document.

    The ``query`` text is a bare busy-event array or an object with
    ``date`` and ``busyEvents``.  The date is the given one, else the first
    event's start before 'T', else ``today``.
    """
    # A projection of its own, so that each text is parsed once.
    docs = requests.select("seq", pl.whole_json(F.col("query")).alias("_doc"))
    doc = F.col("_doc")
    t = pl.vtype(doc)
    is_array = F.coalesce(t.startswith("ARRAY"), F.lit(False))
    events_v = F.when(is_array, doc).otherwise(pl.field(doc, "busyEvents"))
    events_ok = F.coalesce(pl.vtype(events_v).startswith("ARRAY"), F.lit(False))
    staged = docs.select("seq", "_doc", is_array.alias("_arr"),
                             events_v.alias("_ev"), events_ok.alias("_ok"))
    events = F.try_variant_get(F.col("_ev"), "$", EVENTS_TYPE)
    first_day = F.substring_index(F.get(events, 0)["start"], "T", 1)
    given = F.when(~F.col("_arr"), pl.field_text(F.col("_doc"), "date"))
    day = F.coalesce(F.when(given != "", given), F.when(first_day != "", first_day),
                     F.lit(today.isoformat()))
    error = F.when(F.col("_doc").isNull(), BAD_JSON).when(~F.col("_ok"), BAD_EVENTS)
    return staged.select("seq", F.when(error.isNull(), day).alias("request_date"),
                         F.when(error.isNull(), events).alias("busy_events"), error.alias("error"))


def slots_for_requests(parsed: DataFrame, open_hour: int = 8, close_hour: int = 18,
                       slot_minutes: int = 30, clamp: bool = True) -> DataFrame:
    """Free slots of every parsed request's day around its busy events.

    A request brings its own busy events, so its window is laid beside them
    and nothing is joined.  Requests with an error have no day and so no
    slots; a filter on them would parse every text again.
    """
    day = F.try_to_date("request_date", "yyyy-MM-dd")
    events = parsed.select("seq", day.alias("day"), F.explode_outer("busy_events").alias("event")).select(
        "seq", "day", clinic_time(F.col("event.start")).alias("start"), clinic_time(F.col("event.end")).alias("end"),
        day_at(F.col("day"), F.lit(open_hour * 3600)).alias("open_ts"),
        day_at(F.col("day"), F.lit(close_hour * 3600)).alias("close_ts"))
    busy = (F.col("end") > F.col("start")) & (F.col("end") > F.col("open_ts"))
    if clamp:
        busy = busy & (F.col("start") < F.col("close_ts"))
    rows = events.select("seq", "day", "open_ts", "close_ts", F.when(busy, F.col("start")).alias("start_ts"),
                         F.when(busy, F.col("end")).alias("end_ts"))
    return intervals.slots_between(rows.repartition(parallelism(parsed.sparkSession), "seq", "day"), ["seq"],
                                   ["seq", "day"], slot_minutes, clamp)
