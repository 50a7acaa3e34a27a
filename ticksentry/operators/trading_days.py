"""Operators for the exchange trading calendar and the daily cutoff."""

from collections.abc import Iterable, Sequence
from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.config import COPY_CUTOFF
from ticksentry.functions.arithmetic import zero_if_null
from ticksentry.functions.clock import from_feed_epoch, session_time
from ticksentry.functions.fields import HOLIDAY_FORMATS, parse_holiday
from ticksentry.operators.frames import collect_session_dates
from ticksentry.schemas import FEED_KEY

_SATURDAY = 5


def parse_holiday_dates(
    holidays: DataFrame, formats: Sequence[str] = HOLIDAY_FORMATS
) -> DataFrame:
    """Parse a manually entered holiday list into distinct ``holiday_date`` values, dropping unparseable entries."""
    return (
        holidays.select(parse_holiday(F.col("holiday"), formats).alias("holiday_date"))
        .dropna()
        .distinct()
    )


def find_unparseable_holidays(
    holidays: DataFrame, formats: Sequence[str] = HOLIDAY_FORMATS
) -> DataFrame:
    """Return the holiday entries that cannot be parsed as dates, with their occurrence counts."""
    unparseable = holidays.filter(parse_holiday(F.col("holiday"), formats).isNull())
    return unparseable.groupBy("holiday").agg(F.count("*").alias("entries"))


def with_trading_day(
    df: DataFrame, holidays: DataFrame, date_col: str = "session_date"
) -> DataFrame:
    """Add ``is_holiday`` and ``trading_day`` flags for the date in ``date_col``. Intended for aggregated data."""
    lookup = parse_holiday_dates(holidays).select(
        F.col("holiday_date").alias(date_col), F.lit(True).alias("is_holiday")
    )
    flagged = df.join(lookup, date_col, "left").fillna({"is_holiday": False})
    return flagged.withColumn(
        "trading_day", (F.weekday(date_col) < _SATURDAY) & ~F.col("is_holiday")
    )


def select_trading_days(days: Iterable[date], holidays: DataFrame) -> list[date]:
    """Return the sorted dates in ``days`` that are neither weekends nor holidays.

    Filtering ticks by this list, instead of joining them to the holidays, enables partition pruning.
    """
    weekdays = {day for day in days if day.weekday() < _SATURDAY}
    holiday_rows = (
        parse_holiday_dates(holidays)
        .filter(F.col("holiday_date").isin(list(weekdays)))
        .collect()
    )
    return sorted(weekdays - {row.holiday_date for row in holiday_rows})


def filter_date_range(
    df: DataFrame, start_date: date | None, end_date: date | None = None
) -> DataFrame:
    """Filter to sessions from ``start_date`` to ``end_date``, inclusive. Either bound may be ``None``."""
    df = df.filter(F.col("session_date") >= start_date) if start_date else df
    return df.filter(F.col("session_date") <= end_date) if end_date else df


def filter_to_trading_days(ticks: DataFrame, holidays: DataFrame) -> DataFrame:
    """Filter out ticks whose session date is a weekend or holiday."""
    return ticks.filter(
        F.col("session_date").isin(
            select_trading_days(collect_session_dates(ticks), holidays)
        )
    )


def filter_until_cutoff(
    ticks: DataFrame, cutoff: time | None = COPY_CUTOFF
) -> DataFrame:
    """Filter out raw or clean ticks later than ``cutoff`` on their session date.

    Ticks with a null event time are kept. If ``cutoff`` is ``None``, no filter is applied.
    """
    if cutoff is None:
        return ticks
    event_time = (
        F.col("event_time")
        if "event_time" in ticks.columns
        else from_feed_epoch("ts_ns")
    )
    return ticks.filter(event_time.isNull() | (event_time <= session_time(cutoff)))


def build_trading_calendar(raw_ticks: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return one row per date from the first to the last session, with trading-day flags and feed and tick counts."""
    feed_counts = raw_ticks.groupBy(*FEED_KEY).count()
    daily_counts = feed_counts.groupBy(
        F.col("session_date").alias("calendar_date")
    ).agg(F.count("*").alias("feeds"), F.sum("count").alias("tick_rows"))
    date_range = raw_ticks.agg(
        F.sequence(F.min("session_date"), F.max("session_date")).alias("days")
    )
    dates = with_trading_day(
        date_range.select(F.explode("days").alias("calendar_date")),
        holidays,
        "calendar_date",
    )
    calendar = dates.join(daily_counts, "calendar_date", "left")
    return calendar.withColumns(
        {name: zero_if_null(name) for name in ("feeds", "tick_rows")}
    )
