"""Streaming bars, spikes and alerts that include late-arriving ticks, regardless of delay.

A late tick triggers recomputation of its bar and of that day's spikes and repeat counts.
"""

from abc import abstractmethod
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry import schemas
from ticksentry.config import DEFAULT_RULES, MonitorRules, validate_bar_width
from ticksentry.operators.bars import (
    merge_sums,
    aggregate_bar_sums,
    finalize_bars,
    merge_feed_sums,
    newest_buckets,
    exclude_buckets,
)
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.signals import (
    filter_alerts,
    detect_spikes,
    grade_spikes,
    require_unique,
    aggregate_spike_totals,
)
from ticksentry.operators.ticks import clean_ticks
from ticksentry.session import run_concurrently
from ticksentry.sinks.ledger import BatchLog, CompactingBatchLog
from ticksentry.sinks.tables import StoredTable
from ticksentry.sources.feed_lines import CLEAN_FORMAT, check_lines, select_valid_rows
from ticksentry.streaming.live import LiveJob
from ticksentry.streaming.state import Hour, HourlyTable, get_distinct_dates
from ticksentry.workspace import materialize

RAISED, WITHDRAWN = "raised", "withdrawn"

_HOURLY_SUMS_SCHEMA = schemas.build_schema(schemas.FEED_BAR_SUMS, hour=schemas.INT)
_LATEST_BUCKETS_SCHEMA = schemas.build_schema(
    schemas.FEED, bucket_start=schemas.TIMESTAMP
)
_ALERT_CHANGES_SCHEMA = schemas.build_schema(
    schemas.ALERTS, change=schemas.STRING, changed_in=schemas.LONG
)
_SPIKE_BOARD_SCHEMA = schemas.build_schema(
    session_date=schemas.DATE,
    token=schemas.LONG,
    symbol=schemas.STRING,
    spikes=schemas.LONG,
    alerts=schemas.LONG,
    first_spike=schemas.TIMESTAMP,
    last_spike=schemas.TIMESTAMP,
    factor=schemas.DOUBLE,
)


class LiveBars(LiveJob):
    """Aggregates raw ticks into bars across feeds, excluding each feed's latest bucket until it starts a newer one."""

    def __init__(self, folder: str, instruments: DataFrame, minutes: int = 1):
        super().__init__(f"{folder}/{validate_bar_width(minutes)}min")
        self.spark = instruments.sparkSession
        self.instruments = instruments
        self.minutes = minutes
        self.bars = HourlyTable(self.spark, f"{self.folder}/bars", schemas.BARS)
        self._sums = CompactingBatchLog(
            self.spark, f"{self.folder}/sums", _HOURLY_SUMS_SCHEMA, self._by_hour
        )
        self._newest = CompactingBatchLog(
            self.spark, f"{self.folder}/newest", _LATEST_BUCKETS_SCHEMA, newest_buckets
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_ticks(stream).drop("row_no", "ref_a")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Recompute the hourly partitions that contain the batch's ticks or previously open buckets."""
        batch_sums = materialize(
            aggregate_bar_sums(batch, self.minutes, by=["feed_id"])
        )
        hours = self.bars.hours_of(batch_sums)
        if not hours:
            return
        run_concurrently(
            self.spark,
            lambda: self._sums.record(self.bars.with_hour(batch_sums), batch_id),
            lambda: self._newest.record(newest_buckets(batch_sums), batch_id),
        )
        dates = get_distinct_dates(hours)
        hours |= self.bars.hours_of(
            newest_buckets(self._newest.read(dates, before=batch_id))
        )
        closed_sums = exclude_buckets(
            self._sums.read(dates).filter(self.bars.among(hours)),
            newest_buckets(self._newest.read(dates)),
        )
        self._restate(
            finalize_bars(merge_sums(closed_sums), self.instruments), hours, batch_id
        )

    def result(self) -> DataFrame:
        return self.bars.read()

    def _by_hour(self, sums: DataFrame) -> DataFrame:
        return self.bars.with_hour(merge_feed_sums(sums)).orderBy("hour")

    def _restate(self, bars: DataFrame, hours: set[Hour], batch_id: int) -> None:
        self.bars.restate(bars, hours)


class _LiveSpikes(LiveBars):
    """Base class for jobs that maintain streaming bars, a spike log and a daily view of that log."""

    def __init__(
        self,
        folder: str,
        instruments: DataFrame,
        baselines: DataFrame,
        rules: MonitorRules,
    ):
        require_unique(token=instruments, symbol=baselines)
        super().__init__(folder, instruments, rules.minutes)
        self.baselines = baselines
        self.rules = rules
        self.spikes = StoredTable(
            self.spark, f"{self.folder}/spikes", schemas.SPIKE_LOG
        )

    def _restate(self, bars: DataFrame, hours: set[Hour], batch_id: int) -> None:
        """Detect spikes in the recomputed hours only, then grade them together with other hours' stored spikes."""
        super()._restate(bars, hours, batch_id)
        dates = get_distinct_dates(hours)
        self.spikes.recover()
        retained_spikes = self.bars.with_hour(self.spikes.read(dates)).filter(
            ~self.bars.among(hours)
        )
        detected_spikes = detect_spikes(
            self.bars.read_hours(hours), self.baselines, self.rules
        )
        self.spikes.rewrite(
            grade_spikes(union_by_name(retained_spikes, detected_spikes), self.rules),
            covering=[(day,) for day in dates],
        )
        self._publish(self.spikes.read(dates), dates, batch_id)

    @abstractmethod
    def _publish(self, spike_log: DataFrame, dates: set[date], batch_id: int) -> None:
        """Overwrite the daily view for ``dates``, given all graded spikes on those dates."""


class LiveMonitor(_LiveSpikes):
    """End-to-end pipeline from a raw tick stream to clean tick, bar, spike and alert tables under ``folder``.

    ``alerts`` holds the active alerts, and :meth:`changes` returns those each batch raised or withdrew. ``notify`` is
    called with each batch's changes after they are stored; after a restart it may receive the last batch's again.
    """

    def __init__(
        self,
        folder: str,
        instruments: DataFrame,
        baselines: DataFrame,
        rules: MonitorRules = DEFAULT_RULES,
        notify: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(folder, instruments, baselines, rules)
        self.notify = notify
        self.clean = BatchLog(self.spark, f"{self.folder}/clean", schemas.CLEAN_TICKS)
        self.alerts = StoredTable(self.spark, f"{self.folder}/alerts", schemas.ALERTS)
        self._changes = CompactingBatchLog(
            self.spark, f"{self.folder}/alert_changes", _ALERT_CHANGES_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_ticks(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        process_bars = super().process
        run_concurrently(
            self.spark,
            lambda: process_bars(batch, batch_id),
            lambda: self.clean.record(batch, batch_id),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def changes(self, after_batch_id: int = -1) -> DataFrame:
        """Return the append-only alert changelog, with each ``change`` type and its batch ID in ``changed_in``.

        To read incrementally, pass the last consumed batch ID as ``after_batch_id``.
        """
        return (
            self._changes.log.table.read()
            .filter(F.col("batch_id") > after_batch_id)
            .drop("batch_id")
        )

    def _publish(self, spike_log: DataFrame, dates: set[date], batch_id: int) -> None:
        alerts = filter_alerts(spike_log)
        key_cols = list(schemas.BAR_KEY)
        history_by_key = self._changes.read(dates, before=batch_id).groupBy(key_cols)
        latest_changes = history_by_key.agg(
            F.max_by(F.struct("*"), "changed_in").alias("latest")
        ).select("latest.*")
        active_alerts = latest_changes.filter(F.col("change") == RAISED)
        changes = union_by_name(
            alerts.join(active_alerts, key_cols, "left_anti").withColumn(
                "change", F.lit(RAISED)
            ),
            active_alerts.join(alerts, key_cols, "left_anti").withColumn(
                "change", F.lit(WITHDRAWN)
            ),
        )

        def record_and_notify() -> None:
            changed_dates = self._changes.record(
                changes.withColumn("changed_in", F.lit(batch_id)), batch_id
            )
            if changed_dates and self.notify:
                self.notify(
                    self._changes.read(changed_dates).filter(
                        F.col("changed_in") == batch_id
                    )
                )

        run_concurrently(
            self.spark,
            lambda: self.alerts.replace_days(alerts, dates),
            record_and_notify,
        )


class SpikeBoard(_LiveSpikes):
    """Maintains daily spike counts, alert counts and buy-sell factors per instrument from lines in the clean format.

    Invalid and stray lines are skipped; use :func:`~ticksentry.streaming.ingest.start_quarantine` to capture them.
    """

    def __init__(
        self,
        folder: str,
        instruments: DataFrame,
        baselines: DataFrame,
        rules: MonitorRules = DEFAULT_RULES,
    ):
        super().__init__(folder, instruments, baselines, rules)
        self.board = StoredTable(
            self.spark, f"{self.folder}/board", _SPIKE_BOARD_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_valid_rows(check_lines(stream, CLEAN_FORMAT))

    def result(self) -> DataFrame:
        return self.board.read()

    def _publish(self, spike_log: DataFrame, dates: set[date], batch_id: int) -> None:
        self.board.replace_days(aggregate_spike_totals(spike_log), dates)
