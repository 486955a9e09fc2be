"""Interval operators: free-slot sweeps, union lengths and overlap joins.

Spark has no range join.  Slot sweeps join on calendar and day before the
overlap predicate; overlapping pairs of whole tables come from one pass over
both sides in order of time.  So the work grows with the rows and the pairs
found, not with the square of a calendar's events.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citaflow.functions.timeofday import slot_label
from citaflow.session import parallelism


def days_between(first: date | str, last: date | str) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive."""
    return F.sequence(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))


def spread_over_days(busy: DataFrame, first: date | str, last: date | str) -> DataFrame:
    """Give each interval one row per day of [first, last] it may touch.

    Days run from the start's to the end's own; the caller's overlap test
    keeps the real ones.  Long events stay bounded by the period.
    """
    lo = F.greatest(F.to_date("start_ts"), F.lit(str(first)).cast("date"))
    hi = F.least(F.to_date("end_ts"), F.lit(str(last)).cast("date"))
    return (busy.where(lo <= hi)
            .withColumn("day", F.explode(F.sequence(lo, hi))))


def free_slots_sweep(windows: DataFrame, busy_days: DataFrame, keys: list[str],
                     slot_minutes: int = 30, clamp: bool = True,
                     join_keys: list[str] | None = None) -> DataFrame:
    """Free slots of every window, restarting after each busy end.

    ``windows``: keys + day + open_ts + close_ts, one row per key and day.
    ``busy_days``: keys + day + start_ts + end_ts (from ``spread_over_days``).

    A cursor starts at opening; before each busy interval (by start, then
    end) it emits whole slots ending no later than the interval start
    (and closing when ``clamp``), then jumps to the interval end if later;
    after the last one it fills up to closing.  The cursor before a row is
    the larger of opening and the running maximum of earlier ends, so one
    window function over (keys, day) replaces the loop.  The window reuses
    the join's partitioning on (keys, day): no extra shuffle.  Without
    ``clamp`` intervals starting after closing still stop the cursor, so
    slots may run past closing before them.  ``join_keys``
    (default ``keys``) names the columns shared with ``busy_days``; the other
    keys ride along from ``windows``.
    """
    on = (join_keys or keys) + ["day"]
    # Partition on (calendar, day) explicitly: the optimizer would otherwise
    # reuse a partitioning on the calendar alone and put a shared calendar's
    # whole period into one task.  Both sides lie ready for a merge then, so
    # neither is gathered for a broadcast, however small its files look.
    n = parallelism(windows.sparkSession)
    windows = windows.repartition(n, *on)
    busy_days = busy_days.repartition(n, *on).hint("merge")
    overlap = [F.col("b.end_ts") > F.col("w.open_ts")]
    if clamp:
        overlap.append(F.col("b.start_ts") < F.col("w.close_ts"))
    joined = windows.alias("w").join(
        busy_days.alias("b"),
        [F.col(f"w.{k}") == F.col(f"b.{k}") for k in on] + overlap,
        "left",
    ).select(*[F.col(f"w.{k}") for k in [*keys, "day"]], "w.open_ts", "w.close_ts",
             "b.start_ts", "b.end_ts")
    return slots_between(joined, keys, on, slot_minutes, clamp)


def slots_between(rows: DataFrame, keys: list[str], on: list[str], slot_minutes: int = 30,
                  clamp: bool = True) -> DataFrame:
    """Free slots of windows that already stand beside their busy intervals.

    ``rows``: keys + day + open_ts + close_ts + start_ts + end_ts, one row per
    window and overlapping interval, or with null bounds where there is none;
    ``on`` names the columns that tell the windows apart.  The rule is that of
    :func:`free_slots_sweep`.
    """
    part = keys + ["day"]
    order = Window.partitionBy(*on).orderBy(
        F.col("start_ts").asc_nulls_last(), F.col("end_ts").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cursor = F.greatest(F.col("open_ts"), F.coalesce(F.max("end_ts").over(before), F.col("open_ts")))
    swept = rows.select(
        *part, "open_ts", "close_ts", "start_ts", "end_ts",
        cursor.alias("cursor"),
        F.lead("open_ts").over(order).isNull().alias("is_last"))
    stop = F.least(F.col("start_ts"), F.col("close_ts")) if clamp else F.col("start_ts")
    after_last = F.greatest(F.col("cursor"), F.coalesce(F.col("end_ts"), F.col("open_ts")))
    gaps = F.array_compact(F.array(
        F.when(F.col("start_ts").isNotNull(), F.struct(F.col("cursor").alias("a"), stop.alias("b"))),
        F.when(F.col("is_last"), F.struct(after_last.alias("a"), F.col("close_ts").alias("b"))),
    ))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(slot_minutes))
    gap = swept.select(*part, F.explode(gaps).alias("g"))
    micros = (F.unix_micros(F.col("g.b").cast("timestamp"))
              - F.unix_micros(F.col("g.a").cast("timestamp")))
    count = F.floor(micros / (slot_minutes * 60_000_000))
    slots = gap.where(count >= 1).select(
        *part, F.col("g.a").alias("_a"), F.explode(F.sequence(F.lit(0), count - 1)).alias("_k")).select(
        *part, (F.col("_a") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_k") * slot_minutes))
        .alias("slot_start"))
    return slots.select(
        *keys,
        F.col("day").alias("slot_date"),
        "slot_start",
        (F.col("slot_start") + step).alias("slot_end"),
        slot_label(F.col("slot_start"), F.col("slot_start") + step).alias("label"))


def union_length(busy_days: DataFrame, keys: list[str]) -> DataFrame:
    """Length in seconds of the union of busy intervals clipped to a window.

    ``busy_days``: keys + day + start_ts + end_ts, and the day's open_ts and
    close_ts.  Only (keys, day) with at least one overlapping interval
    appear.  Sorted by start, each interval adds the part of it beyond the
    running maximum of earlier ends, so overlaps count once.  Like the sweep,
    it partitions on (keys, day) so no calendar is handled by a single task.
    """
    part = keys + ["day"]
    inside = busy_days.where((F.col("start_ts") < F.col("close_ts")) & (F.col("end_ts") > F.col("open_ts"))).select(
        *part, F.greatest("start_ts", "open_ts").alias("s"), F.least("end_ts", "close_ts").alias("e"))
    clipped = inside.repartition(parallelism(busy_days.sparkSession), *part)
    order = Window.partitionBy(*part).orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    lo = F.greatest(F.col("s"), F.coalesce(F.max("e").over(order), F.col("s")))
    piece = F.greatest(F.lit(0), F.unix_micros(F.col("e").cast("timestamp"))
                       - F.unix_micros(lo.cast("timestamp")))
    return (clipped.select(*part, piece.alias("micros"))
            .groupBy(*part).agg((F.sum("micros") / 1e6).alias("busy_seconds")))


def _busy_parts(points: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """First days of the parts of each key with more than ``rows`` intervals.
    Days are counted exactly, so every reader of the parts sees the same."""
    days = points.groupBy(*keys, F.to_date("_start").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_day"))
    full = F.floor(so_far / rows) > F.floor((so_far - F.col("_n")) / rows)
    return days.select(*keys, "_day", full.alias("_full")).where("_full").groupBy(*keys).agg(
        F.sort_array(F.collect_list("_day")).alias("_cuts"))


def _sweep(keys: list[str]):
    """Overlapping pairs of each key and part, whose rows come sorted by start.
    What has begun and not ended is held; every held row of the other side
    makes a pair with the next one."""
    sides = ("_left", "_right")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, ([], [])
        for batch in batches:
            rows = [batch.column(side) for side in sides]
            groups = zip(*(batch.column(k).to_pylist() for k in keys))
            starts, ends = (batch.column(c).cast(pa.int64()).to_pylist() for c in ("_start", "_end"))
            carried, on_right = batch.column("_carried").to_pylist(), rows[0].is_null().to_pylist()
            pairs = []
            for n, own in enumerate(groups):
                if own != group:
                    group, held = own, ([], [])
                side, start = on_right[n], starts[n]
                others = held[not side]
                if others:
                    others[:] = [o for o in others if o[0] > start]
                mine = ends[n], carried[n], rows[side], n
                # Two intervals carried over from an earlier part have met there.
                pairs += [(o, mine) if side else (mine, o) for o in others if not (o[1] and carried[n])]
                held[side].append(mine)
            yield pa.record_batch([pa.array([column[n].as_py() for _, _, column, n in (p[side] for p in pairs)],
                                            rows[side].type) for side in (0, 1)], sides)
    return run


def overlap_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]],
                 left_bounds: tuple[str, str], right_bounds: tuple[str, str],
                 part_rows: int = 100_000) -> DataFrame:
    """Pairs of left and right rows with equal keys whose half-open intervals
    overlap (each starts before the other ends; touching ends do not).

    Both sides are sorted by start and swept once, so the work follows the
    rows and the pairs found, however long an interval is.  A key with more
    than ``part_rows`` intervals is cut between days; an interval has one row
    in each part that it touches, and a pair is found where its overlap
    begins.  Rows without a key or an interval of positive length find no
    partner.  Columns of both inputs are kept; name them apart first.
    """
    keys = [f"_key{n}" for n in range(len(on))]

    def side(df: DataFrame, name: str, columns: list[str], start: str, end: str) -> DataFrame:
        named = [F.col(c).alias(k) for c, k in zip(columns, keys)]
        return df.where(F.col(start) < F.col(end)).dropna(subset=columns).select(
            *named, F.col(start).alias("_start"), F.col(end).alias("_end"), F.struct(*df.columns).alias(name))

    rows = side(left, "_left", [a for a, _ in on], *left_bounds).unionByName(
        side(right, "_right", [b for _, b in on], *right_bounds), allowMissingColumns=True)
    cuts = F.coalesce("_cuts", F.array().cast("array<date>"))
    first = F.size(F.filter(cuts, lambda d: d <= F.col("_start")))
    last = F.size(F.filter(cuts, lambda d: d < F.col("_end")))
    parts = (rows.join(_busy_parts(rows, keys, part_rows), keys, "left")
             .withColumn("_first", first).withColumn("_part", F.explode(F.sequence(F.col("_first"), last)))
             .withColumn("_carried", F.col("_part") > F.col("_first")).drop("_cuts", "_first"))
    pair = T.StructType([T.StructField("_left", left.schema), T.StructField("_right", right.schema)])
    return (parts.repartition(parallelism(left.sparkSession), *keys, "_part")
            .sortWithinPartitions(*keys, "_part", "_start").mapInArrow(_sweep([*keys, "_part"]), pair)
            .select("_left.*", "_right.*"))
