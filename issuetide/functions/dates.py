"""Date handling for issue text dates and run times.

Issue dates are stored as text such as ``2016-03-11T15:32:28.000+0000`` in the
author's offset.  Display values keep that wall-clock time (the offset is never
applied); ordering and age calculations read the text as an instant.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as an instant: date, time with milliseconds, +hhmm/-hhmm offset.
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}$"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def date_fix(text: Column) -> Column:
    """Rearrange ISO date text to ``dd/MM/yyyy HH:mm:ss`` by character position.

    Takes characters 9-10, 6-7, 1-4 and 12-19 (1-based) with ``/``, ``/`` and a
    space between; slices past the end give ``''``.  Nothing is validated and
    the offset is dropped, so the stored wall-clock time is kept.  Null stays
    null.
    """
    return F.concat(
        F.substring(text, 9, 2),
        F.lit("/"),
        F.substring(text, 6, 2),
        F.lit("/"),
        F.substring(text, 1, 4),
        F.lit(" "),
        F.substring(text, 12, 8),
    )


def parse_instant(text: Column) -> Column:
    """Read ``yyyy-MM-ddTHH:mm:ss.SSS+hhmm`` text as a UTC instant.

    Any other text, ``''`` or null gives null; so does an impossible date.
    """
    return F.when(text.rlike(INSTANT_TEXT), F.try_to_timestamp(text, F.lit(INSTANT_FORMAT)))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def run_stamp(ts: Column) -> Column:
    """Display stamp ``dd/MM/yyyy (HH:mm:ss)`` of an instant, in UTC."""
    wall = utc_wall_clock(F.date_trunc("second", ts))
    return F.concat(
        F.date_format(wall, "dd/MM/yyyy"), F.lit(" ("), F.date_format(wall, "HH:mm:ss"), F.lit(")")
    )


def file_suffix(ts: Column) -> Column:
    """File-name suffix ``_dd_MM_yyyy(HH.mm.ss)`` of an instant, in UTC."""
    wall = utc_wall_clock(F.date_trunc("second", ts))
    return F.concat(
        F.lit("_"), F.date_format(wall, "dd_MM_yyyy"), F.lit("("), F.date_format(wall, "HH.mm.ss"), F.lit(")")
    )


def format_run_stamp(run_time: _dt.datetime) -> str:
    """``dd/MM/yyyy (HH:mm:ss)`` for a run time given on the Spark driver."""
    return run_time.strftime("%d/%m/%Y (%H:%M:%S)")


def format_file_suffix(run_time: _dt.datetime) -> str:
    """``_dd_MM_yyyy(HH.mm.ss)`` for a run time given on the Spark driver."""
    return run_time.strftime("_%d_%m_%Y(%H.%M.%S)")
