"""Strict readers for the date and time text of the raw tables.

A stage time is readable only as ``YYYY-MM-DD HH:MM:SS`` with a valid calendar
date and hour 00-23.  An onboarding date is a valid ``YYYY-MM-DD``, alone or
followed by a space and a valid ``HH:MM:SS``.  Anything else is missing.
Spark's casts alone are lenient about digit counts, so a pattern check guards
them; the cast itself rejects impossible dates and hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Stage time text -> ``timestamp_ntz``; null when unreadable."""
    t = _col(text)
    return F.when(t.rlike(EVENT_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_onboard_date(text: Column | str) -> Column:
    """Onboarding text -> ``date``; any time part is checked, then dropped."""
    t = _col(text)
    valid_time = (F.length(t) == 10) | t.try_cast("timestamp_ntz").isNotNull()
    return F.when(t.rlike(DATE_PATTERN) & valid_time, F.substring(t, 1, 10).try_cast("date"))


def is_unreadable(text: Column | str, parsed: Column) -> Column:
    """Non-null text that did not parse."""
    return _col(text).isNotNull() & parsed.isNull()
