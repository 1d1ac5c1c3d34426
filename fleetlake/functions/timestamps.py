"""Timestamp parsing and display.

Producers write event times either as epoch milliseconds (the JSON default of
a pandas writer) or as ISO text with or without microseconds, and sometimes a
space instead of ``T``.  ``parse_timestamp`` accepts exactly those forms and
turns everything else into null without raising, which matters because ANSI
mode makes a plain cast fail the whole job on one bad record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds: 1 to 14 digits (longer digit strings overflow a timestamp).
EPOCH_MILLIS_PATTERN = r"^[0-9]{1,14}\z"
# ISO date-time: yyyy-MM-dd, 'T' or a space, HH:mm:ss, optional fraction of up to 6 digits.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# The ISO text is normalised to 'T' and given a 'Z' so that it is read as UTC
# whatever the session time zone; the strict parser rejects impossible dates.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Raw timestamp text to ``TimestampType`` (UTC); unparseable text gives null."""
    text = _col(c)
    iso = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    return F.when(text.rlike(EPOCH_MILLIS_PATTERN), F.timestamp_millis(text.cast("long"))).when(
        text.rlike(ISO_PATTERN), F.try_to_timestamp(iso, F.lit(ISO_UTC_FORMAT))
    )


def display_date(c: Column | str) -> Column:
    """Day-first date text, ``dd/MM/yyyy``, in the session time zone (UTC in jobs)."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def display_time(c: Column | str) -> Column:
    """24-hour time text, ``HH:mm:ss``; the fraction of a second is cut, not rounded."""
    return F.date_format(_col(c), "HH:mm:ss")
