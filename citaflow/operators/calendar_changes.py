"""Apply a table of calendar changes (create, update, delete by event id).

Changes and the current state are unioned and reduced per event id in
``seq`` order: each field takes its last non-NULL value, a delete removes
the event with all its fields, and updates or deletes of ids that don't exist
at that time are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ["start_ts", "end_ts", "summary", "description"]


def apply_calendar_changes(events: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new events, unknown changes).

    ``events``: calendar_id, event_id and FIELDS.  ``changes``: seq,
    change ('create', 'update' or 'delete'), calendar_id, event_id and any
    of FIELDS (NULL keeps the current value).
    """
    for f in FIELDS:
        if f not in changes.columns:
            changes = changes.withColumn(f, F.lit(None).cast(events.schema[f].dataType))
    base = events.select("calendar_id", "event_id", *FIELDS, F.lit(None).cast("long").alias("seq"),
                         F.lit("state").alias("change"))
    rows = base.unionByName(changes.select("calendar_id", "event_id", *FIELDS, "seq", "change"))
    line = Window.partitionBy("calendar_id", "event_id").orderBy(F.col("seq").asc_nulls_first())
    # A delete ends one life of an event; what follows belongs to the next.
    deletes = F.sum((F.col("change") == "delete").cast("int")).over(line.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_life", F.coalesce(deletes, F.lit(0)))
    life = Window.partitionBy("calendar_id", "event_id", "_life").orderBy(F.col("seq").asc_nulls_first())
    order = life.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = life.rowsBetween(Window.unboundedPreceding, -1)
    exists_before = F.max(F.col("change").isin("state", "create").cast("int")).over(upto)
    marked = rows.select("*", F.coalesce(exists_before, F.lit(0)).alias("_existed"))
    unknown = marked.where(F.col("change").isin("update", "delete") & (F.col("_existed") == 0)).select(
        "seq", "calendar_id", "event_id", "change")
    folded = marked.select(
        "calendar_id", "event_id",
        *[F.last(f, ignorenulls=True).over(order).alias(f) for f in FIELDS],
        F.last("change").over(order).alias("_final"),
        F.max(F.col("change").isin("state", "create").cast("int")).over(order).alias("_origin"),
        F.row_number().over(Window.partitionBy("calendar_id", "event_id")
                            .orderBy(F.col("seq").desc_nulls_last())).alias("_rk"))
    current = folded.where((F.col("_rk") == 1) & (F.col("_final") != "delete") & (F.col("_origin") == 1)).select(
        "calendar_id", "event_id", *FIELDS)
    return current, unknown
