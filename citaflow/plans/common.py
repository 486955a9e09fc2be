"""Shared parameters of the named jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

# The period the store's activity covers; slot and opening reports span it.
PERIOD_FIRST = date(2026, 1, 1)
PERIOD_LAST = date(2026, 6, 30)

# Reference time of the assistant's look-ups, in clinic wall-clock time.
AS_OF = datetime(2026, 3, 15, 12, 0, 0)
# Reference date for ages.
AGE_AS_OF = date(2026, 7, 1)

# Statuses of appointments that still occupy their doctor's time.
LIVE_STATUSES = ["scheduled", "rescheduled", "confirmed"]

# Each appointment occupies this many minutes.
APPOINTMENT_MINUTES = 30

# Calendar naming of a doctor's own agenda.
DOCTOR_CALENDAR_PREFIX = "dr"
DOCTOR_CALENDAR_SUFFIX = ".agenda@calendario-clinica.example"


def doctor_calendar(doctor_id):
    """Calendar id of a doctor's own agenda."""
    return F.concat(F.lit(DOCTOR_CALENDAR_PREFIX), doctor_id.cast("string"),
                    F.lit(DOCTOR_CALENDAR_SUFFIX))


def ts_lit(value: datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
