"""Time-of-day, clinic-time and label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clinic wall-clock time is a fixed offset from UTC.
CLINIC_OFFSET_HOURS = -6

_TIME_RE = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"


def time_seconds(text: Column) -> Column:
    """Seconds since midnight of an ``H:mm[:ss]`` text; '24:00:00' is 86400.

    NULL for anything else, including minutes or seconds above 59 and hours
    past 24:00:00.
    """
    h = F.regexp_extract(text, _TIME_RE, 1)
    m = F.regexp_extract(text, _TIME_RE, 2)
    s = F.regexp_extract(text, _TIME_RE, 3)
    secs = (h.try_cast("int") * 3600 + m.try_cast("int") * 60
            + F.when(s == "", F.lit(0)).otherwise(s.try_cast("int")))
    ok = (text.rlike(_TIME_RE) & (m.try_cast("int") < 60)
          & ((s == "") | (s.try_cast("int") < 60)) & (secs <= 86400))
    return F.when(ok, secs)


def hhmmss(text: Column) -> Column:
    """Normalise ``H:mm`` or ``HH:mm:ss`` to ``HH:mm:ss``; other text is kept."""
    h = F.regexp_extract(text, _TIME_RE, 1)
    m = F.regexp_extract(text, _TIME_RE, 2)
    s = F.regexp_extract(text, _TIME_RE, 3)
    formatted = F.concat_ws(":", F.lpad(h, 2, "0"), m, F.when(s == "", F.lit("00")).otherwise(s))
    return F.when(text.rlike(_TIME_RE), formatted).otherwise(text)


def day_at(day: Column, seconds: Column) -> Column:
    """TIMESTAMP_NTZ of ``seconds`` after midnight of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + seconds).cast("timestamp_ntz")


def day_seconds(ts: Column) -> Column:
    """Seconds since midnight of a TIMESTAMP_NTZ value."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def iso_weekday(day: Column) -> Column:
    """ISO weekday, Monday = 1 .. Sunday = 7."""
    return F.weekday(day) + 1


_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def clinic_time(iso_text: Column, offset_hours: int = CLINIC_OFFSET_HOURS) -> Column:
    """Wall-clock TIMESTAMP_NTZ in clinic time of an ISO-8601 instant with an
    offset (``-06:00``, ``-05:00``, ``Z``, ``+00:00``); NULL when unparsable."""
    # The shape is checked first; the cast then uses Spark's ISO-8601 parser.
    instant = F.when(iso_text.rlike(_ISO_INSTANT), iso_text.try_cast("timestamp"))
    utc_wall = instant.cast("timestamp_ntz")
    return utc_wall + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def clock_12h(ts: Column) -> Column:
    """'h:mm AM' / 'h:mm PM' in 12-hour English form without a leading zero,
    built from the hour and minute fields (cheaper than a pattern format)."""
    h = F.hour(ts)
    hour12 = ((h + 11) % 12 + 1).cast("string")
    minute = F.lpad(F.minute(ts).cast("string"), 2, "0")
    return F.concat(hour12, F.lit(":"), minute, F.when(h < 12, F.lit(" AM")).otherwise(F.lit(" PM")))


def slot_label(start: Column, end: Column) -> Column:
    """'2:00 PM - 2:30 PM' style label of a slot."""
    return F.concat(clock_12h(start), F.lit(" - "), clock_12h(end))
