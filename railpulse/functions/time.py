"""Parsing of the feed's time texts.

All parsers are total: a malformed text gives NULL, never an error, so one bad value cannot
abort a batch under ANSI mode. Each parser first checks the exact shape with a regular
expression and then parses strictly, which also rejects impossible dates such as 02-30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poll label written by the collector: the UTC minute, e.g. 2023-02-01_12_05.
POLL_LABEL_PATTERN = "yyyy-MM-dd_HH_mm"
POLL_LABEL_REGEX = r"^\d{4}-\d{2}-\d{2}_\d{2}_\d{2}$"

# Stop times: ISO-8601 local time with a UTC offset or Z, e.g. 2023-02-01T08:01:01-05:00.
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)$"

# Service date of a trip.
DATE_PATTERN = "yyyy-MM-dd"
DATE_REGEX = r"^\d{4}-\d{2}-\d{2}$"

# Feed whose landed files are named trainfeed_<poll label>.json
MAIN_FEED = "trainfeed"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_minute(label: Column) -> Column:
    """A ``yyyy-MM-dd_HH_mm`` text read as a UTC minute, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(label, F.lit("Z")), F.lit(POLL_LABEL_PATTERN + "XXX"))


def parse_poll_label(label: Column | str) -> Column:
    """Poll time of a label: the text before a third ``_`` read as a UTC minute, else NULL."""
    head = F.substring_index(_col(label), "_", 3)
    return F.when(head.rlike(POLL_LABEL_REGEX), utc_minute(head))


def parse_instant(text: Column | str) -> Column:
    """Instant of an ISO-8601 time with offset or Z; NULL for any other text."""
    t = _col(text)
    return F.when(t.rlike(INSTANT_REGEX), F.try_to_timestamp(t, F.lit(INSTANT_PATTERN)))


def parse_service_date(text: Column | str) -> Column:
    """Date of a ``yyyy-MM-dd`` text; NULL for any other text or an impossible date."""
    t = _col(text)
    return F.when(t.rlike(DATE_REGEX), F.try_to_date(t, DATE_PATTERN))


def poll_label_from_file_name(file_name: Column | str, feed: str = MAIN_FEED) -> Column:
    """The poll label inside a landed file name (``<feed>_<label>.json``); NULL if absent."""
    f = _col(file_name)
    pattern = rf"{feed}_(.*)\.json$"
    return F.when(f.rlike(pattern), F.regexp_extract(f, pattern, 1))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` rendering of an instant in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def calendar_parts(day: Column | str) -> list[Column]:
    """Year, month, day and English weekday name of a date, as strings (e.g. 2024, 03, 01, Friday)."""
    d = _col(day)
    return [
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"),
    ]
