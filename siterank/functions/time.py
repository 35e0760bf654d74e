"""Time expressions for the two log formats.

Both return instants computed in UTC whatever the session time zone is, and
give null for text that is not a real date-time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A gateway start time: date, a space, clock time and an optional fraction.
GATEWAY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"

# The bracketed access-log time after the first '[': dd/Mon/yyyy:HH:mm:ss.
BRACKET_DAY_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}"
BRACKET_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gateway_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` as UTC, cut to whole seconds.

    One pattern check validates the layout; the fields then sit at fixed
    positions and are cut out with ``substring``.
    """
    x = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(x, pos, length).try_cast("int")

    stamp = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")
    )
    # make_timestamp reads second 60 as the next minute; a clock never shows it.
    return F.when(x.rlike(GATEWAY_TIME_PATTERN) & (part(18, 2) < 60), stamp)


# English month abbreviations, lowercase, mapped to month numbers.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _bracket(line: Column) -> Column:
    """The 20 characters after the first '[': ``dd/Mon/yyyy:HH:mm:ss``."""
    at = F.instr(line, "[")
    return F.when(at > 0, line.substr(at + 1, F.lit(20)))


def _month(text: Column) -> Column:
    names = F.create_map(*(v for i, m in enumerate(MONTHS) for v in (F.lit(m), F.lit(i + 1))))
    return F.try_element_at(names, F.lower(F.substring(text, 4, 3)))


def _bracket_stamp(text: Column, with_clock: bool) -> Column:
    def num(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    clock = (num(13, 2), num(16, 2), num(19, 2)) if with_clock else (F.lit(0), F.lit(0), F.lit(0))
    stamp = F.try_make_timestamp(num(8, 4), _month(text), num(1, 2), *clock, F.lit("UTC"))
    shape = BRACKET_TIME_SHAPE if with_clock else BRACKET_DAY_SHAPE
    valid = text.rlike(shape) & (num(19, 2) < 60) if with_clock else text.rlike(shape)
    return F.when(valid, stamp)


def bracket_day(line: Column | str) -> Column:
    """The ``dd/Mon/yyyy`` date right after the first '[' of a log line.

    The month is an English abbreviation in any case; an impossible date is
    null.
    """
    return utc_day(_bracket_stamp(_bracket(_col(line)), with_clock=False))


def bracket_time(line: Column | str, day: Column | None = None) -> Column:
    """The bracketed date and clock time read as UTC; the offset is ignored."""
    return _bracket_stamp(_bracket(_col(line)), with_clock=True)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * F.lit(86400))


def compact_date(day: Column | str) -> Column:
    """A date written as ``yyyyMMdd`` text."""
    return F.date_format(_col(day), "yyyyMMdd")


def parse_compact_date(text: Column | str) -> Column:
    """Exactly eight digits ``yyyyMMdd`` forming a real date, else null."""
    x = _col(text)
    return F.when(x.rlike(r"^[0-9]{8}\z"), F.try_to_date(x, "yyyyMMdd"))


def bracket_parts(line: Column | str) -> list[Column]:
    """``ts`` and ``day`` columns of a log line's bracketed time."""
    x = _col(line)
    return [bracket_time(x).alias("ts"), bracket_day(x).alias("day")]
