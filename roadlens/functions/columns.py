"""Column expressions: event time, epoch windows, name matching, kinematics terms.

All of them are Spark built-ins composed as Columns, so they stay inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


#: Times further than this from 1970 (in seconds, almost 8000 years) can't be meant.
#: They have no event time, so one such report changes no window and stops no job.
FARTHEST = 2.5e11


def event_time(unix_time: Column) -> Column:
    """Fractional epoch seconds as a UTC timestamp, truncated to the microsecond; null beyond ``FARTHEST``.

    Truncation keeps every time in the same epoch-aligned window as the
    seconds value itself: a multiple of the slide times 10^6 is exact, and
    rounding the product is monotone.
    """
    return F.when(F.abs(unix_time) < F.lit(FARTHEST), F.timestamp_micros(F.floor(unix_time * F.lit(1_000_000.0)).cast("long")))


def epoch_floor(seconds: Column, step: int) -> Column:
    """``seconds`` floored to a multiple of ``step``, as bigint epoch seconds; null beyond ``FARTHEST``."""
    return F.when(F.abs(seconds) < F.lit(FARTHEST), (F.floor(seconds / F.lit(float(step))) * F.lit(step)).cast("long"))


def window_starts(unix_time: Column, size: int, slide: int) -> Column:
    """Starts of every epoch-aligned window ``[start, start + size)`` holding the time.

    Windows start at multiples of ``slide``.  With ``size == slide`` this is the
    single tumbling window; with ``size == 2 * slide`` every time lies in two.
    """
    last = epoch_floor(unix_time, slide)
    back = -(-size // slide) - 1
    starts = F.sequence(last - F.lit(back * slide), last, F.lit(slide).cast("long"))
    return F.filter(starts, lambda s: s.cast("double") + F.lit(float(size)) > unix_time)


def normalise_name(name: Column) -> Column:
    """A highway name trimmed, with runs of white space collapsed, case-folded."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double; null for a zero or null divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def utc_date_text(unix_time: Column) -> Column:
    """The UTC calendar date of epoch seconds as ``yyyy-MM-dd``, whatever the session time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(unix_time / F.lit(86400.0)).cast("int")), "yyyy-MM-dd")


def utc_text(ts: Column, pattern: str) -> Column:
    """A timestamp written in UTC with ``pattern``, whatever the session time zone."""
    session = SparkSession.getActiveSession()
    zone = session.conf.get("spark.sql.session.timeZone") if session is not None else "UTC"
    return F.date_format(F.to_utc_timestamp(ts, zone), pattern)
