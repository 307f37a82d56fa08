"""Scheduled clock times written as HHMM numbers (905 is 09:05, 2400 is the end of the day)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def hhmm_to_clock(c: Column) -> Column:
    """``HH:MM`` text, each part with two digits or more; the number's digits are never corrected or cut."""
    return F.when(c.isNotNull(), F.format_string("%02d:%02d", F.floor(c / 100), (c % 100).cast("long")))


def hhmm_to_minutes(c: Column) -> Column:
    """Minutes after midnight; 2400 gives 1440."""
    return (F.floor(c / 100) * 60 + c % 100).cast("int")


def hhmm_to_minutes_safe(c: Column) -> Column:
    """Minutes after midnight within one day: 2400 gives 0."""
    return F.when(c == 2400, 0).otherwise(hhmm_to_minutes(c))


def is_clock_time(c: Column) -> Column:
    """Whether an HHMM number is a time that a clock shows, or 2400."""
    return ((c >= 0) & (c < 2400) & (c % 100 < 60)) | (c == 2400)


def wall_clock(day: Column, minutes: Column) -> Column:
    """A date and minutes after its midnight as wall-clock time: the timestamp whose UTC fields read so."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + minutes * 60)


def later(time: Column, micros: Column) -> Column:
    """``time`` and some microseconds; unlike adding an interval, it never depends on the session's time zone."""
    return F.timestamp_micros(F.unix_micros(time) + micros)


def is_time_zone(zone: Column) -> Column:
    """Whether a text names a known time zone, such as America/Denver."""
    return (zone != "") & F.concat(F.lit("2000-01-01 00:00:00 "), zone).try_cast("timestamp").isNotNull()


def instant(wall: Column, zone: Column) -> Column:
    """When a clock in ``zone`` shows ``wall``. A time that occurs twice means the first
    occurrence; one that daylight saving skips means that much later (02:30 is 03:30)."""
    return F.to_utc_timestamp(wall, zone)


def date_shown(time: Column, zone: Column) -> Column:
    """The date that a clock in ``zone`` shows at ``time``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.from_utc_timestamp(time, zone)) / 86400).cast("int"))


def utc_offset(time: Column, zone: Column) -> Column:
    """Microseconds by which clocks in ``zone`` are ahead of UTC at ``time``."""
    return F.unix_micros(F.from_utc_timestamp(time, zone)) - F.unix_micros(time)


def next_time_at_offset(start: Column, minutes: Column, offset: Column) -> Column:
    """The first instant at or after ``start`` when a clock that stays ``offset`` ahead of UTC shows ``minutes``."""
    shown = minutes.cast("long") * 60_000_000 - offset
    return later(start, F.pmod(shown - F.unix_micros(start), F.lit(DAY_MICROS)))


def next_time_across_change(start: Column, minutes: Column, zone: Column, before: Column, after: Column) -> Column:
    """As :func:`next_time_at_offset`, where clocks in ``zone`` change from one offset to another around ``start``.

    A time counts while the clocks do have its offset. One that the change skips still counts
    by the old offset, which makes it that much later.
    """
    skipped = F.greatest(after - before, F.lit(0))
    old, new = next_time_at_offset(start, minutes, before), next_time_at_offset(start, minutes, after)
    return F.coalesce(
        F.least(
            F.when(utc_offset(later(old, -skipped), zone) == before, old), F.when(utc_offset(new, zone) == after, new)
        ),
        later(new, F.lit(DAY_MICROS)),
    )
