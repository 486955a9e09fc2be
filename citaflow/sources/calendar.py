"""Calendar exports: typed reading and interval parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citaflow.functions.timeofday import clinic_time
from citaflow.session import prepare
from citaflow.sources import schemas


def read_calendar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a calendar export (Parquet or JSON lines) with the nested
    ``start``/``end`` {dateTime, date, timeZone} schema, never inferred."""
    prepare(spark)
    reader = spark.read.schema(schemas.CALENDAR_EVENTS)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def _bound(col: str) -> Column:
    timed = clinic_time(F.col(f"{col}.dateTime"))
    all_day = F.try_to_date(F.col(f"{col}.date"), "yyyy-MM-dd").cast("timestamp_ntz")
    return F.when(F.col(f"{col}.dateTime").isNotNull(), timed).otherwise(
        F.when(F.col(f"{col}.date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), all_day))


def calendar_intervals(events: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per event version (calendar_id, event id, updated).

    Start and end become clinic wall-clock TIMESTAMP_NTZ values: a
    ``dateTime`` with an offset is moved to the clinic's fixed UTC-6, an
    all-day ``date`` is midnight (end date exclusive).  Exact repeated rows
    of the export count once.  ``valid`` marks intervals with both bounds
    and a positive length.  ``dedupe=False`` skips removing the repeats, for
    callers whose reduction is unaffected by identical copies.
    """
    versions = events.dropDuplicates(["calendar_id", "id", "updated"]) if dedupe else events
    return (versions.select(
        "calendar_id",
        F.col("id").alias("event_id"),
        "updated",
        _bound("start").alias("start_ts"),
        _bound("end").alias("end_ts"),
        (F.col("start.dateTime").isNull() & F.col("start.date").isNotNull()).alias("all_day"),
        "status",
        "summary",
        "description",
    ).withColumn("valid", F.coalesce(F.col("end_ts") > F.col("start_ts"), F.lit(False))))


CURRENT_COLUMNS = ["calendar_id", "event_id", "summary", "description", "start_ts", "end_ts",
                   "all_day", "status", "updated", "valid"]


def current_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every (calendar_id, event id); cancelled ones removed.

    The reduction is a grouped ``max_by`` on ``updated``, which Spark splits
    into a map-side partial aggregate and a final one, so a busy calendar
    never funnels all its versions through one sort.  Exact repeats of a
    version are identical, so they cannot change the result and are not
    removed first.  ``columns`` limits
    what the reduction carries: the optimizer cannot prune fields inside
    the aggregated struct, so callers that need only the bounds say so and
    long texts never reach the shuffle.
    """
    wanted = columns or CURRENT_COLUMNS
    return _latest_versions(events, wanted).where(F.col("status") != F.lit("cancelled")).select(*wanted)


def _latest_versions(events: DataFrame, wanted: list[str], *more: Column) -> DataFrame:
    """The latest version of every event, with further aggregates of its versions."""
    carried = [c for c in wanted if c not in ("calendar_id", "event_id", "updated", "status")]
    return (calendar_intervals(events, dedupe=False).groupBy("calendar_id", "event_id")
            .agg(F.max_by(F.struct("updated", "status", *carried), F.col("updated")).alias("v"), *more)
            .select("*", "v.*").drop("v"))


def observed_events(events: DataFrame, counts: Observation) -> DataFrame:
    """:func:`current_events`, which fills ``counts`` while it is written:
    ``versions_applied`` (exact repeats once), ``events`` and
    ``events_deleted``, so that a report needs no second pass."""
    versions = F.size(F.collect_set("updated")).alias("versions")
    latest = _latest_versions(events, CURRENT_COLUMNS, versions)
    cancelled = F.col("status") == "cancelled"
    return latest.observe(counts, F.coalesce(F.sum("versions"), F.lit(0)).alias("versions_applied"),
                          F.count(F.lit(1)).alias("events"), F.count_if(cancelled).alias("events_deleted")
                          ).where(~cancelled).select(*CURRENT_COLUMNS)


def busy_intervals(events: DataFrame) -> DataFrame:
    """Distinct busy (start, end) pairs per calendar from current events.

    Tentative events are busy; inverted, zero-length and unparsable
    intervals are not.  ``events`` counts the current events per pair.
    """
    current = current_events(events, ["calendar_id", "event_id", "start_ts", "end_ts", "valid"]).where("valid")
    return (current.groupBy("calendar_id", "start_ts", "end_ts")
            .agg(F.count(F.lit(1)).alias("events")))
