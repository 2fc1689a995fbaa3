"""Parse invoice time text into ``timestamp_ntz`` without a time-zone shift.

One regular expression for each form keeps out what a cast would also take (three-digit days, time zones, stray
text). The text is then cast with ``try_cast``, so an invalid calendar value (31/02, hour 25) gives null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Day-first text: d/M/yyyy H:mm or d/M/yyyy H:mm:ss (one or two digits for day, month, hour).
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{2}(?::[0-5][0-9])?)\z"

#: ISO text: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm or yyyy-MM-ddTHH:mm:ss.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-5][0-9]|T[0-9]{2}:[0-9]{2}(?::[0-5][0-9])?)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove surrounding white space (blanks, tabs, line ends)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def _day_first(s: Column) -> tuple[Column, Column]:
    """Whether a trimmed text can be day first, and its time. Put in ISO order it can be cast; no cast takes other such text."""
    return (F.substring(s, 2, 2).contains("/"),
            F.regexp_replace(s, DAY_FIRST_PATTERN, "$3-$2-$1 $4").try_cast("timestamp_ntz"))


def _iso(s: Column) -> tuple[Column, Column]:
    """Whether a trimmed text is in ISO form, and its time."""
    return s.rlike(ISO_PATTERN), s.try_cast("timestamp_ntz")


def parse_day_first(c) -> Column:
    """Day-first invoice time text to ``timestamp_ntz``; anything else gives null."""
    return F.when(*_day_first(strip_blanks(c)))


def parse_iso_time(c) -> Column:
    """ISO invoice time text (space with seconds, or ``T`` with optional seconds) to ``timestamp_ntz``."""
    return F.when(*_iso(strip_blanks(c)))


def parse_any_time(c) -> Column:
    """Invoice time in any form the sources use: day first or ISO.

    Typed input (``timestamp_ntz``) should bypass this function; text that fits no form is null.
    """
    s = strip_blanks(c)
    return F.when(*_day_first(s)).when(*_iso(s))


def time_shape(c) -> Column:
    """The text with every ASCII digit replaced by 9, to profile which formats occur."""
    return F.regexp_replace(_col(c), "[0-9]", "9")
