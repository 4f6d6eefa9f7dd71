"""Trip times: parsing, time of day and ISO week calendar.

Times carry no zone. They are parsed to ``timestamp_ntz`` and every date and
hour is taken from the wall clock, so no session time zone can move a trip to
another day or week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of an accepted trip time, yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Time-of-day labels with their inclusive hour ranges.
TIME_OF_DAY_BANDS = (
    ("DAWN", 0, 6),
    ("MORNING", 7, 12),
    ("AFTERNOON", 13, 18),
    ("NIGHT", 19, 23),
)


def parse_trip_ts(text: Column) -> Column:
    """``timestamp_ntz`` for a text of exactly ``yyyy-MM-dd HH:mm:ss`` that names
    a real calendar date and time; null otherwise (including ``2024-02-30``)."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_of_day(ts: Column) -> Column:
    """Label from the wall-clock hour; bounds are inclusive, so 06:59:59 is DAWN."""
    hour = F.hour(ts)
    label = None
    for name, first, last in TIME_OF_DAY_BANDS:
        cond = hour.between(first, last)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    return label


def iso_week(ts: Column) -> Column:
    """ISO 8601 week number, 1 to 53, of the wall-clock date."""
    return F.weekofyear(F.to_date(ts)).cast("int")


def week_start(ts: Column) -> Column:
    """Monday on or before the wall-clock date."""
    day = F.to_date(ts)
    return F.date_sub(day, F.weekday(day))


def week_end(ts: Column) -> Column:
    """Sunday after ``week_start``."""
    return F.date_add(week_start(ts), 6)


def with_week(df, ts_col: str = "trip_ts"):
    """Add trip_week, week_start and week_end for the column ``ts_col``."""
    ts = F.col(ts_col)
    return df.withColumns(
        {"trip_week": iso_week(ts), "week_start": week_start(ts), "week_end": week_end(ts)}
    )


def avg_per_day(qty: Column) -> Column:
    """Trips per day of a week: qty / 7 rounded half-up to two places. A week is
    always divided by seven, also when the data covers only part of it."""
    return F.round(qty / F.lit(7.0), 2)
