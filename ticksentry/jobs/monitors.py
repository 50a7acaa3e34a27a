"""Batch monitors for clean feed files or tables, and an alert backfill for stored ticks."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ticksentry import schemas
from ticksentry.config import (
    BAR_WIDTHS,
    COPY_CUTOFF,
    DEFAULT_RULES,
    FIVE_MINUTE_RULES,
    MonitorRules,
)
from ticksentry.functions.clock import time_bucket
from ticksentry.jobs.file_sums import IncrementalFileAggregator, aggregate_lines
from ticksentry.operators.bars import (
    merge_sums,
    aggregate_bar_sums,
    build_closed_bars,
    build_closed_bars_per_kind,
    finalize_bars,
    aggregate_token_sums,
)
from ticksentry.operators.frames import collect_session_dates, union_by_name
from ticksentry.operators.joins import lookup_join
from ticksentry.operators.signals import (
    filter_alerts,
    detect_basic_spikes,
    require_unique,
    build_spike_log,
    build_spike_report,
)
from ticksentry.operators.trading_days import (
    filter_date_range,
    select_trading_days,
    filter_until_cutoff,
)
from ticksentry.session import run_concurrently
from ticksentry.sinks.quarantine import quarantine
from ticksentry.sinks.tables import StoredTable, csv_table
from ticksentry.sources.feed_lines import (
    CLEAN_FORMAT,
    feed_key_columns,
    filter_lines_by_day,
)
from ticksentry.workspace import Snapshot

_FILE_PROGRESS_SCHEMA = schemas.build_schema(
    schemas.FEED, last_line=schemas.LONG, settings=schemas.STRING
)
_BACKFILL_ALERTS_SCHEMA = schemas.build_schema(
    schemas.build_schema(minutes=schemas.INT), schemas.ALERTS
)


class FullMonitor:
    """Compute bars, spikes, a daily report and alerts across all feeds, partitioned by session under ``folder``.

    Each run overwrites the days it covers in every table, so it can be rerun as the files grow, or after
    a failure, without creating duplicates. Each bar width has its own tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: MonitorRules = DEFAULT_RULES
    ):
        tables_path = f"{folder}/{rules.minutes}min"
        self._spark, self._tables = spark, tables_path
        self.rules = rules
        self.quarantine_path = f"{folder}/quarantine"
        self.bars = StoredTable(spark, f"{tables_path}/bars", schemas.BARS)
        self.spikes = StoredTable(spark, f"{tables_path}/spikes", schemas.SPIKE_LOG)
        self.reports = StoredTable(
            spark, f"{tables_path}/reports", schemas.SPIKE_REPORT
        )
        self.alerts = StoredTable(spark, f"{tables_path}/alerts", schemas.ALERTS)

    def run(
        self,
        lines: DataFrame,
        instruments: DataFrame,
        baselines: DataFrame,
        day: date | None = None,
        cutoff: time | None = None,
    ) -> DataFrame:
        """Process the clean files for ``day`` (all days by default) and return the alerts for those days.

        Each file's latest bucket may be incomplete and is deferred to a later run. Ticks after ``cutoff`` are ignored.
        A later run with the same cutoff parses only new lines, unless earlier ones have changed.
        """
        require_unique(token=instruments, symbol=baselines)
        aggregator = IncrementalFileAggregator(
            self._spark, f"{self._tables}/sums", self.rules.minutes, cutoff
        )
        sums_df, days = aggregator.update(
            filter_lines_by_day(lines, CLEAN_FORMAT, day), self.quarantine_path
        )
        return self._restate(sums_df, days, instruments, baselines)

    def run_on_ticks(
        self,
        ticks: DataFrame,
        instruments: DataFrame,
        baselines: DataFrame,
        day: date | None = None,
        cutoff: time | None = None,
    ) -> DataFrame:
        """Like :meth:`run`, but for a tick table such as those written by the copy jobs, loaders and live ingest.

        Corrections can change any row of a table, so the selected days are fully reaggregated.
        """
        require_unique(token=instruments, symbol=baselines)
        filtered_df = filter_until_cutoff(filter_date_range(ticks, day, day), cutoff)
        with Snapshot(
            aggregate_bar_sums(filtered_df, self.rules.minutes, by=["feed_id"])
        ) as sums_df:
            return self._restate(
                sums_df, collect_session_dates(sums_df), instruments, baselines
            )

    def _restate(
        self,
        sums_df: DataFrame,
        days: list[date],
        instruments: DataFrame,
        baselines: DataFrame,
    ) -> DataFrame:
        self.bars.replace_days(build_closed_bars(sums_df, instruments), days)
        self.spikes.replace_days(
            build_spike_log(self.bars.read(days), baselines, self.rules), days
        )
        run_concurrently(
            self._spark,
            lambda: self.publish_reports(days),
            lambda: self.alerts.replace_days(
                filter_alerts(self.spikes.read(days)), days
            ),
        )
        return self.alerts.read(days)

    def publish_reports(self, days: Sequence[date]) -> None:
        """Rebuild and overwrite the reports for ``days`` from the stored spike log."""
        self.reports.replace_days(build_spike_report(self.spikes.read(days)), days)


class BasicMonitor:
    """Compute bars and basic spikes for each clean feed file, partitioned by session and feed under ``folder``.

    A run processes only files that have grown since the last run or were read with a different cutoff or rules. It
    overwrites their output and then checkpoints its progress, so a restart creates no duplicates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: MonitorRules = FIVE_MINUTE_RULES
    ):
        tables_path = f"{folder}/{rules.minutes}min"
        self.rules = rules
        self.bars = csv_table(
            spark, f"{tables_path}/feed_bars", schemas.FEED_BARS, True, schemas.FEED_KEY
        )
        self.flagged = StoredTable(
            spark, f"{tables_path}/flagged", schemas.FEED_SPIKES, schemas.FEED_KEY
        )
        self.progress = StoredTable(
            spark, f"{tables_path}/progress", _FILE_PROGRESS_SCHEMA, schemas.FEED_KEY
        )
        self.quarantine_path = f"{folder}/quarantine"

    def run(
        self,
        lines: DataFrame,
        instruments: DataFrame,
        baselines: DataFrame,
        day: date | None = None,
        cutoff: time | None = None,
    ) -> DataFrame:
        """Process the clean files for ``day`` (all days by default) up to ``cutoff`` and return all flagged bars."""
        require_unique(token=instruments, symbol=baselines)
        lines = filter_lines_by_day(lines, CLEAN_FORMAT, day)
        files_df = lines.groupBy("file_name").agg(F.max("line_no").alias("last_line"))
        settings = F.lit(f"{self.rules} until {cutoff}")
        feed_files_df = files_df.withColumns(
            {**feed_key_columns(CLEAN_FORMAT), "settings": settings}
        ).dropna()
        with Snapshot(
            feed_files_df.join(
                self.progress.read(), _FILE_PROGRESS_SCHEMA.names, "left_anti"
            )
        ) as pending_files_df:
            feeds = pending_files_df.select(*schemas.FEED_KEY).collect()
            if feeds:
                pending_lines_df = lookup_join(
                    lines,
                    pending_files_df.select("file_name"),
                    ["file_name"],
                    salt_by=["line_no"],
                )
                # Invalidate the checkpoint first: an interrupted run's output matches neither old nor new settings.
                if self.progress.days():
                    self.progress.replace(
                        pending_files_df.withColumn("settings", F.lit(None)),
                        clustered=True,
                    )
                with aggregate_lines(
                    pending_lines_df, self.rules.minutes, cutoff
                ) as sums_df:
                    self._replace_feeds(feeds, sums_df, instruments, baselines)
                self.progress.replace(pending_files_df, clustered=True)
        return self.flagged.read([day] if day else None)

    def _replace_feeds(
        self,
        feeds: list[Row],
        sums_df: DataFrame,
        instruments: DataFrame,
        baselines: DataFrame,
    ) -> None:
        bars_df = build_closed_bars_per_kind(sums_df, instruments)
        run_concurrently(
            sums_df.sparkSession,
            lambda: quarantine(sums_df.select("unsound.*"), self.quarantine_path),
            lambda: self.bars.replace(bars_df, covering=feeds),
            lambda: self.flagged.replace(
                detect_basic_spikes(bars_df, baselines, self.rules), covering=feeds
            ),
        )


def backfill(
    raw: DataFrame,
    instruments: DataFrame,
    baselines: DataFrame,
    holidays: DataFrame,
    alerts_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
    cutoff: time = COPY_CUTOFF,
    rules: MonitorRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute and return alerts at both bar widths for the trading days in a date range (all by default).

    The ticks are aggregated once; wider bars are rolled up from the one-minute sums.
    """
    require_unique(token=instruments, symbol=baselines)
    raw = filter_date_range(raw, first_day, last_day)
    session_dates = collect_session_dates(raw)
    ticks_df = filter_until_cutoff(
        raw.filter(
            F.col("session_date").isin(select_trading_days(session_dates, holidays))
        ),
        cutoff,
    )
    minute_sums_df = aggregate_token_sums(ticks_df, 1)

    def build_alerts(minutes: int) -> DataFrame:
        sums_df = merge_sums(
            minute_sums_df.withColumn(
                "bucket_start", time_bucket("bucket_start", minutes)
            )
        )
        bars_df = finalize_bars(
            minute_sums_df if minutes == 1 else sums_df, instruments
        )
        spike_log_df = build_spike_log(
            bars_df, baselines, replace(rules, minutes=minutes)
        )
        return filter_alerts(spike_log_df).withColumn("minutes", F.lit(minutes))

    table = StoredTable(raw.sparkSession, alerts_path, _BACKFILL_ALERTS_SCHEMA)
    table.replace_days(union_by_name(*map(build_alerts, BAR_WIDTHS)), session_dates)
    return table.read(session_dates)
