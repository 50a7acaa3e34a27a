"""Streaming queries that read a table and run until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from ticksentry.schemas import LINES
from ticksentry.sources.dataset import Dataset
from ticksentry.streaming.fills import OrderFills
from ticksentry.streaming.ingest import TickIngestJob, DeduplicatedReplica
from ticksentry.streaming.live import read_parquet_stream
from ticksentry.streaming.monitor import LiveBars, LiveMonitor, SpikeBoard
from ticksentry.streaming.stalls import StallAlarms
from ticksentry.streaming.timely_bars import FeedWatermarkBars
from ticksentry.streaming.trades import LastTrades, SlidingSpikes, TradeBursts
from ticksentry.streaming.watermarked import WatermarkedMonitor, split_by_feed
from ticksentry.workspace import fresh_folder


def _read_tick_stream(data: Dataset) -> DataFrame:
    return read_parquet_stream(data.spark, data.path("raw_ticks"))


def _read_feed_streams(data: Dataset) -> list[DataFrame]:
    return split_by_feed(
        _read_tick_stream(data),
        data.raw_ticks.selectExpr("collect_set(feed_id)").first()[0],
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tick stream into raw and clean tables, and return the clean table."""
    return (
        TickIngestJob(spark, fresh_folder(spark, "ingest"))
        .catch_up(_read_tick_stream(Dataset(spark, data_dir)))
        .drop("row_no")
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticks into a deduplicated raw replica."""
    return DeduplicatedReplica(spark, fresh_folder(spark, "replica")).catch_up(
        _read_tick_stream(Dataset(spark, data_dir))
    )


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars from the tick stream, excluding each feed's latest minute."""
    data = Dataset(spark, data_dir)
    return LiveBars(fresh_folder(spark, "bars"), data.instruments).catch_up(
        _read_tick_stream(data)
    )


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline from raw ticks through bars and spikes, and return the alerts."""
    data = Dataset(spark, data_dir)
    return LiveMonitor(
        fresh_folder(spark, "monitor"), data.instruments, data.baselines
    ).catch_up(_read_tick_stream(data))


def stream_spike_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a summary of each instrument's daily spikes from a stream of clean-file lines."""
    data = Dataset(spark, data_dir)
    board = SpikeBoard(fresh_folder(spark, "board"), data.instruments, data.baselines)
    return board.catch_up(read_parquet_stream(spark, data.path("clean_lines"), LINES))


def stream_timely_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-feed one-minute bars, finalized with a ten-second watermark delay."""
    data = Dataset(spark, data_dir)
    return FeedWatermarkBars(
        fresh_folder(spark, "bars"), data.instruments, wait_seconds=10
    ).catch_up(_read_tick_stream(data))


def stream_dropped_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late ticks dropped from bars with a ten-second watermark delay, per session and feed."""
    data = Dataset(spark, data_dir)
    job = FeedWatermarkBars(
        fresh_folder(spark, "bars"), data.instruments, wait_seconds=10
    )
    job.catch_up(_read_tick_stream(data))
    return job.dropped()


def stream_watermarked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars in Spark's state store, appending each once every feed's watermark has passed it."""
    data = Dataset(spark, data_dir)
    monitor = WatermarkedMonitor(
        fresh_folder(spark, "monitor"), data.instruments, data.baselines
    )
    return monitor.catch_up_bars(_read_feed_streams(data))


def stream_watermarked_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-latency monitor's append-only alerts, with repeat counts tracked in streaming state."""
    data = Dataset(spark, data_dir)
    monitor = WatermarkedMonitor(
        fresh_folder(spark, "monitor"), data.instruments, data.baselines
    )
    return monitor.catch_up(_read_feed_streams(data))


def stream_sliding_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in the tick stream over five-minute windows that slide by one minute."""
    data = Dataset(spark, data_dir)
    return SlidingSpikes(
        fresh_folder(spark, "spikes"), data.instruments, data.baselines
    ).catch_up(_read_tick_stream(data))


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of at least 20 trades in the tick stream, each trade within ten seconds of the previous one."""
    return TradeBursts(spark, fresh_folder(spark, "bursts")).catch_up(
        _read_tick_stream(Dataset(spark, data_dir))
    )


def stream_order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming trades to the new orders that they fill within one minute."""
    return OrderFills(spark, fresh_folder(spark, "fills")).catch_up(
        _read_tick_stream(Dataset(spark, data_dir))
    )


def stream_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each instrument's latest price and daily volume from the tick stream."""
    return LastTrades(spark, fresh_folder(spark, "prices")).catch_up(
        _read_tick_stream(Dataset(spark, data_dir))
    )


def stream_stall_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alarms for feeds that are idle for much longer than usual during trading hours."""
    return StallAlarms(spark, fresh_folder(spark, "stalls")).catch_up(
        _read_tick_stream(Dataset(spark, data_dir))
    )
