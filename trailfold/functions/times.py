"""Parsing of the event-time text in field 4 of a log line.

Edge hosts write the time in one of two layouts; anything else (including
surrounding spaces or an impossible calendar date) is treated as unknown and
becomes null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts of the event-time text.
ISO_LAYOUT = "yyyy-MM-dd HH:mm:ss"
ACCESS_LOG_LAYOUT = "dd/MMM/yyyy:HH:mm:ss +0000"

_ISO_SHAPE = "\\A\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\z"
_ACCESS_SHAPE = (
    "\\A\\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\\d{4}"
    ":\\d{2}:\\d{2}:\\d{2} \\+0000\\z"
)


def _try_parse(text: Column, layout: str) -> Column:
    return F.try_to_timestamp(text, F.lit(layout))


def parse_event_time(text) -> Column:
    """Event-time text to a UTC timestamp at seconds precision, or null.

    The shape is checked with a regular expression first so that lenient
    parsing never accepts one-digit fields or stray characters; the zone offset
    is parsed explicitly so the result does not depend on the session time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    iso = _try_parse(F.concat(t, F.lit(" +0000")), ISO_LAYOUT + " xx")
    access = _try_parse(t, ACCESS_LOG_LAYOUT.replace("+0000", "xx"))
    return F.when(t.rlike(_ISO_SHAPE), iso).when(t.rlike(_ACCESS_SHAPE), access)
