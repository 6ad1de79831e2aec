"""Season labels and the season a date falls in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The month that opens a new season; January to September belong to the
# season begun the year before.
ROLLOVER_MONTH = 10


def season_label(start_year: Column) -> Column:
    """Start year to label: 2024 gives '2024-25', 1999 gives '1999-00'."""
    y = start_year.cast("int")
    return F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100)))


def season_start_year(season: Column) -> Column:
    """Label to start year: the integer before the first '-'."""
    return F.substring_index(season, "-", 1).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def current_season_start(day: Column, rollover_month: int = ROLLOVER_MONTH) -> Column:
    """Start year of the season a date falls in."""
    return F.year(day) - F.when(F.month(day) < rollover_month, 1).otherwise(0)
