"""Column functions: parsing of the feed's texts, surrogate keys and delay arithmetic."""

from railpulse.functions.delays import delay_change, delay_minutes, minutes_between
from railpulse.functions.keys import record_key, route_stop_key, trip_key
from railpulse.functions.time import (
    calendar_parts,
    parse_instant,
    parse_poll_label,
    parse_service_date,
    poll_label_from_file_name,
)

__all__ = [
    "calendar_parts",
    "delay_change",
    "delay_minutes",
    "minutes_between",
    "parse_instant",
    "parse_poll_label",
    "parse_service_date",
    "poll_label_from_file_name",
    "record_key",
    "route_stop_key",
    "trip_key",
]
