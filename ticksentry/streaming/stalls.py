"""Streaming alarms for feeds that stall during trading hours."""

from collections.abc import Callable
from datetime import date, datetime, timezone
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksentry.analytics.feed_health import minute_spans
from ticksentry.config import SESSION_CLOSE, SESSION_OPEN
from ticksentry.functions.clock import (
    in_trading_hours,
    add_seconds,
    seconds_between,
    session_time,
)
from ticksentry.operators.frames import create_literal_df, union_by_name
from ticksentry.operators.ticks import with_event_time
from ticksentry.operators.trading_days import select_trading_days
from ticksentry.schemas import (
    DATE,
    DOUBLE,
    FEED,
    FEED_KEY,
    HOLIDAYS,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from ticksentry.sinks.ledger import CompactingBatchLog
from ticksentry.sinks.tables import StoredTable
from ticksentry.streaming.live import LiveJob

_MINUTE_STATS_SCHEMA = build_schema(
    FEED, bucket_start=TIMESTAMP, first_time=TIMESTAMP, last_time=TIMESTAMP, ticks=LONG
)
_ALARMS_SCHEMA = build_schema(
    FEED,
    silent_since=TIMESTAMP,
    alarm_at=TIMESTAMP,
    resumed_at=TIMESTAMP,
    silent_seconds=DOUBLE,
    missed_ticks=DOUBLE,
    severity=STRING,
)


def _merge_minute_stats(minutes: DataFrame) -> DataFrame:
    return minutes.groupBy(*FEED_KEY, "bucket_start").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("ticks").alias("ticks"),
    )


class StallAlarms(LiveJob):
    """Emits one alarm for each gap in a feed that exceeds the feed's adaptive timeout.

    The timeout is ``pace_multiple`` times the feed's time-weighted mean gap so far that day, clamped between
    ``patience_seconds`` and ten times that value.

    The current time is the later of the latest tick from any feed and ``clock``, which returns exchange time. An alarm
    therefore appears during the stall, with a null ``resumed_at``, and late ticks close or withdraw it. No batch runs
    when all feeds stall, so call :meth:`check_clock` on a timer. A feed active in the previous session is expected in
    the current one, starting from the session's first tick or, on a trading day with no ticks, from the market open.

    ``missed_ticks`` is estimated from the feed's tick rate so far that day. If it reaches ``critical_ticks``,
    or if the feed hasn't started at all, low market activity can't explain the gap and the ``severity`` is
    ``critical`` instead of ``warning``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patience_seconds: int = 60,
        pace_multiple: float = 5,
        critical_ticks: int = 20,
        clock: Callable[[], datetime] | None = None,
        holidays: DataFrame | None = None,
    ):
        if patience_seconds < 60:
            raise ValueError("patience_seconds must be at least 60")
        super().__init__(folder)
        self.spark = spark
        self.patience_seconds = patience_seconds
        self.pace_multiple = pace_multiple
        self.critical_ticks = critical_ticks
        self.clock = clock
        self.holidays = (
            create_literal_df(spark, [], HOLIDAYS) if holidays is None else holidays
        )
        self.alarms = StoredTable(spark, f"{folder}/alarms", _ALARMS_SCHEMA)
        self._minutes = CompactingBatchLog(
            spark, f"{folder}/minutes", _MINUTE_STATS_SCHEMA, _merge_minute_stats
        )
        self._writing = Lock()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_event_time(stream)
            .filter(in_trading_hours())
            .select(*FEED_KEY, "event_time")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with self._writing:
            self._restate(set(self._minutes.record(minute_spans(batch), batch_id)))

    def check_clock(self) -> DataFrame:
        """Recompute and store today's alarms as of the current ``clock`` time, and return the open ones."""
        today = self.clock().date()
        with self._writing:
            if today in self._minutes.days() or select_trading_days(
                [today], self.holidays
            ):
                self._restate({today})
        return self.alarms.read([today]).filter(F.col("resumed_at").isNull())

    def result(self) -> DataFrame:
        return self.alarms.read()

    def _restate(self, affected_dates: set[date]) -> None:
        stored_dates = self._minutes.days()
        previous_by_date = {
            day: max(
                (prev_day for prev_day in stored_dates if prev_day < day), default=None
            )
            for day in {*stored_dates, *affected_dates}
        }
        # A session determines which feeds are expected in the next one, so recompute the next session too.
        previous_sessions = {
            day: prev_day
            for day, prev_day in previous_by_date.items()
            if affected_dates & {day, prev_day}
        }
        now = self.clock().replace(tzinfo=timezone.utc) if self.clock else None
        self.alarms.replace_days(
            self._alarms(previous_sessions, now), previous_sessions
        )

    def _expected_feeds(self, previous_sessions: dict[date, date | None]) -> DataFrame:
        """Return, for each session, the feeds that delivered ticks in that session or the previous one."""
        date_pairs = [
            (day, seen_on)
            for day, prev_day in previous_sessions.items()
            for seen_on in (day, prev_day)
            if seen_on
        ]
        feed_activity = self._minutes.read(
            {seen_on for _, seen_on in date_pairs}
        ).withColumnRenamed("session_date", "seen_on")
        session_lookup = create_literal_df(
            self.spark, date_pairs, build_schema(session_date=DATE, seen_on=DATE)
        )
        return (
            feed_activity.join(session_lookup, "seen_on").select(*FEED_KEY).distinct()
        )

    def _alarms(
        self, previous_sessions: dict[date, date | None], now: datetime | None
    ) -> DataFrame:
        """Compute alarms for the dates in ``previous_sessions``, which maps each session to the one before it."""
        minute_stats = _merge_minute_stats(self._minutes.read(previous_sessions))
        minute_stats = minute_stats.withColumnsRenamed(
            {"first_time": "resumed_at", "last_time": "last"}
        )
        session_bounds = minute_stats.groupBy("session_date").agg(
            F.min("resumed_at").alias("opened"), F.max("last").alias("newest")
        )

        # Each expected feed ends with a sentinel row (null bucket_start) that represents its ongoing gap.
        feed_window = Window.partitionBy(*FEED_KEY).orderBy(
            F.col("bucket_start").asc_nulls_last()
        )
        session_start = F.coalesce("opened", session_time(SESSION_OPEN))
        current_time = F.least(
            F.greatest("newest", F.lit(now).cast("timestamp")),
            session_time(SESSION_CLOSE),
        )
        preceding_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)
        gaps = (
            union_by_name(minute_stats, self._expected_feeds(previous_sessions))
            .join(session_bounds, "session_date", "left")
            .withColumn(
                "silent_since",
                F.coalesce(F.lag("last").over(feed_window), session_start),
            )
            .withColumn("sent", F.sum("ticks").over(preceding_window))
            .withColumn(
                "silent_seconds",
                seconds_between("silent_since", F.coalesce("resumed_at", current_time)),
            )
            .withColumn(
                "squared_pauses",
                F.sum(F.pow("silent_seconds", 2)).over(preceding_window),
            )
        )
        elapsed_seconds = F.greatest(
            seconds_between(session_start, "silent_since"), F.lit(60.0)
        )
        missed_ticks = F.col("sent") / elapsed_seconds * F.col("silent_seconds")
        adaptive_timeout = F.floor(
            self.pace_multiple * F.col("squared_pauses") / elapsed_seconds
        )
        timeout = F.least(
            F.greatest(adaptive_timeout, F.lit(self.patience_seconds)),
            F.lit(10 * self.patience_seconds),
        )
        return (
            gaps.filter(F.col("silent_seconds") > timeout)
            .withColumn("alarm_at", add_seconds("silent_since", timeout))
            .withColumn("missed_ticks", missed_ticks)
            .withColumn(
                "severity",
                F.when(missed_ticks < self.critical_ticks, "warning").otherwise(
                    "critical"
                ),
            )
            .select(_ALARMS_SCHEMA.names)
        )
