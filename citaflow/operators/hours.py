"""Clinic working hours as per-weekday opening spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.functions.timeofday import time_seconds

# Spanish day names of ISO weekdays 1 (Monday) to 7 (Sunday).
DAY_NAMES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def day_name(dow):
    """Spanish name of an ISO weekday column; NULL outside 1-7."""
    return F.when(dow.between(1, 7), F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), dow))


def opening_spans(hours: DataFrame) -> DataFrame:
    """Per (clinic_id, day_of_week): the span from the earliest opening to the
    latest closing over rows with a weekday in 1-7 and opening before
    closing ('24:00:00' being the end of the day).  Days without such a row
    are closed and absent."""
    valid = (hours.select("clinic_id", "day_of_week", "opening_time", "closing_time",
                          time_seconds(F.col("opening_time")).alias("open_sec"),
                          time_seconds(F.col("closing_time")).alias("close_sec"))
             .where(F.col("day_of_week").between(1, 7) & (F.col("open_sec") < F.col("close_sec"))))
    return valid.groupBy("clinic_id", "day_of_week").agg(
        F.min("open_sec").alias("open_sec"),
        F.max("close_sec").alias("close_sec"),
        F.min_by("opening_time", "open_sec").alias("opening_time"),
        F.max_by("closing_time", "close_sec").alias("closing_time"))
