"""Tick times, buckets and trading hours.

Exchange times have no zone and are held as UTC instants. Everything here is arithmetic on epoch
microseconds, so no result depends on the session's time zone.
"""

from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticksentry.config import SESSION_CLOSE, SESSION_OPEN, validate_bar_width
from ticksentry.functions.arithmetic import as_column, floor_div

MICROS_PER_SECOND = 1_000_000
NANOS_PER_SECOND = 1_000_000_000
SECONDS_PER_DAY = 86_400
_NANOS_PER_DAY = SECONDS_PER_DAY * NANOS_PER_SECOND

# The feeds count nanoseconds from 1980-01-01 00:00:00; this is that moment in Unix seconds.
FEED_EPOCH_SECONDS = 315_532_800


def from_feed_epoch(ts_ns: Column | str) -> Column:
    """The time of a feed's nanosecond counter, rounded down to microseconds."""
    return F.timestamp_micros(
        floor_div(ts_ns, 1000) + FEED_EPOCH_SECONDS * MICROS_PER_SECOND
    )


def format_feed_time(ts_ns: Column | str) -> Column:
    """A feed's nanosecond counter as ``yyyy-MM-dd HH:mm:ss`` with all nine fraction digits."""
    day = F.date_from_unix_date(
        (floor_div(ts_ns, _NANOS_PER_DAY) + FEED_EPOCH_SECONDS // SECONDS_PER_DAY).cast(
            "int"
        )
    )
    nanos = F.pmod(ts_ns, F.lit(_NANOS_PER_DAY))

    def digits(unit_ns: int, per_next_unit: int, width: int) -> Column:
        return F.lpad(
            (floor_div(nanos, unit_ns) % per_next_unit).cast("string"), width, "0"
        )

    clock = F.concat_ws(
        ":", *[digits(seconds * NANOS_PER_SECOND, 60, 2) for seconds in (3600, 60, 1)]
    )
    return F.concat(
        day.cast("string"),
        F.lit(" "),
        clock,
        F.lit("."),
        digits(1, NANOS_PER_SECOND, 9),
    )


def period_index(moment: Column | str, seconds: int) -> Column:
    """The number of the period of ``seconds`` in which a time falls; neighbours differ by 1."""
    return floor_div(F.unix_micros(moment), seconds * MICROS_PER_SECOND)


def time_bucket(moment: Column | str, minutes: int = 1) -> Column:
    """A time rounded down to a bar width. Widths other than 1 and 5 minutes are refused."""
    width = validate_bar_width(minutes) * 60 * MICROS_PER_SECOND
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def add_seconds(moment: Column | str, seconds: Column | int) -> Column:
    """The time that many seconds later."""
    return F.timestamp_micros(
        F.unix_micros(moment) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in seconds, with the fraction."""
    return micros_between(start, end) / MICROS_PER_SECOND


def date_of(moment: Column | str) -> Column:
    """The calendar day of a time."""
    return F.date_from_unix_date(period_index(moment, SECONDS_PER_DAY).cast("int"))


def hour_of_day(moment: Column | str) -> Column:
    """The hour of a time, from 0 to 23."""
    return F.pmod(period_index(moment, 3600), F.lit(24)).cast("int")


def session_time(clock: time) -> Column:
    """The given time of day on the row's ``session_date``."""
    seconds = clock.hour * 3600 + clock.minute * 60 + clock.second
    midnight = F.unix_date("session_date").cast("long") * SECONDS_PER_DAY
    return F.timestamp_micros(
        (midnight + seconds) * MICROS_PER_SECOND + clock.microsecond
    )


def is_on_session_date(moment: Column | str = "event_time") -> Column:
    """Whether a time lies on the row's ``session_date``."""
    return date_of(moment) == F.col("session_date")


def in_trading_hours(moment: Column | str = "event_time") -> Column:
    """Whether a time lies between the open (included) and the close (excluded) of the row's session."""
    moment = as_column(moment)
    return (moment >= session_time(SESSION_OPEN)) & (
        moment < session_time(SESSION_CLOSE)
    )


def session_slot(moment: Column | str, minutes: int) -> Column:
    """Which stretch of ``minutes`` since the session's open holds a time, counted from 0."""
    return floor_div(
        micros_between(session_time(SESSION_OPEN), moment),
        minutes * 60 * MICROS_PER_SECOND,
    )


def slot_start(slot: Column | str, minutes: int) -> Column:
    """The time at which a slot of :func:`session_slot` begins."""
    return add_seconds(session_time(SESSION_OPEN), as_column(slot) * (minutes * 60))
