"""Date and time parsing under declared spellings, plus period helpers.

Two parsers serve two purposes:

* ``parse_instant`` reads the spellings seen in deliveries (ISO, ``YYYY/MM/DD``
  and US ``MM/DD/YYYY``, with optional time, fraction and offset) as a UTC
  instant; the gate uses it to order date pairs and the week tagger to place
  rows in weeks.
* ``parse_wallclock`` is the stricter staging cast: ISO dates and timestamps
  only, with any offset dropped and the wall-clock time kept.

Both are regex-gated so Spark's lenient cast (``2024-1-3``) cannot widen
them, and both use ``try_cast`` so bad values become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.text import col_

# The accepted shapes, each checked with one anchored pattern. All date
# spellings are exactly ten characters, so the parts are then cut out by
# position instead of by further pattern matching.
# Hours run 00-23 and minutes and seconds 00-59.
_HH_MM = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_INSTANT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
            rf"([ T]{_HH_MM}(:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?\z")
_WALLCLOCK = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
              rf"([T ]{_HH_MM}:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?\z")
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _zone_length(rest: Column) -> Column:
    """Length of a trailing 'Z' (1) or '+HH:MM' offset (6) of a validated
    time part, else 0."""
    return (F.when(rest.endswith("Z"), F.lit(1))
             .when(F.substring(rest, -6, 1).isin("+", "-") & (F.length(rest) > 6), F.lit(6))
             .otherwise(F.lit(0)))


def parse_instant(c: Column | str) -> Column:
    """UTC instant (TimestampType) from the delivery spellings, else NULL.

    Accepted: YYYY-MM-DD, YYYY/MM/DD or MM/DD/YYYY, optionally followed by a
    space or 'T' and HH:MM or HH:MM:SS with optional fraction and optional
    'Z' or +-HH:MM offset. Dates mean midnight; offsets convert to UTC; no
    offset means UTC.
    """
    text = F.trim(col_(c))
    us_order = F.substring(text, 3, 1) == F.lit("/")
    day = F.when(us_order, F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2),
                                    F.lit("-"), F.substring(text, 4, 2))) \
           .otherwise(F.translate(F.substring(text, 1, 10), "/", "-"))
    rest = F.substring(text, F.lit(11), F.length(text))
    time = F.substring(rest, F.lit(2), F.length(rest))
    with_seconds = F.when(F.substring(time, 6, 1) == F.lit(":"), time) \
                    .otherwise(F.concat(F.substring(time, 1, 5), F.lit(":00"), F.substring(time, F.lit(6), F.length(time))))
    clock = F.when(rest == F.lit(""), F.lit("00:00:00")).otherwise(with_seconds)
    zone = F.when(_zone_length(rest) > 0, F.lit("")).otherwise(F.lit("Z"))
    normalized = F.concat(day, F.lit("T"), clock, zone)
    return F.when(text.rlike(_INSTANT), normalized.try_cast("timestamp"))


def parse_wallclock(c: Column | str) -> Column:
    """Timestamp without zone from ISO text; an offset is dropped and the
    wall-clock time kept."""
    text = F.trim(col_(c))
    rest = F.substring(text, F.lit(11), F.length(text))
    clock = F.substring(rest, F.lit(2), F.length(rest) - 1 - _zone_length(rest))
    normalized = F.concat(F.substring(text, 1, 10), F.lit(" "),
                          F.when(rest == F.lit(""), F.lit("00:00:00")).otherwise(clock))
    return F.when(text.rlike(_WALLCLOCK), normalized.try_cast("timestamp_ntz"))


def strict_date(c: Column | str) -> Column:
    """Date when the trimmed text is exactly a valid YYYY-MM-DD, else NULL."""
    text = F.trim(col_(c))
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    days = F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal that no session time zone can shift."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
