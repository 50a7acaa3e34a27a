"""CLI with one subcommand per job. Dates and paths are always passed in; only stall alarms read the system clock."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from time import sleep
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ticksentry.analytics.baselines import compute_baselines
from ticksentry.config import BAR_WIDTHS, COPY_CUTOFF, MonitorRules
from ticksentry.jobs import archive, feed_files, monitors, replication
from ticksentry.jobs.lists import StoredList, export_baselines
from ticksentry.operators.trading_days import (
    filter_date_range,
    find_unparseable_holidays,
)
from ticksentry.plans.registry import discover_queries
from ticksentry.schemas import LINES, RAW_TICKS
from ticksentry.session import build_session
from ticksentry.sources.feed_lines import CLEAN_FORMAT, RAW_FORMAT, FeedFormat
from ticksentry.sources.list_files import (
    read_baselines,
    read_holidays,
    read_instruments,
)
from ticksentry.sources.list_updates import (
    BASELINE_UPDATES,
    INSTRUMENT_UPDATES,
    ListFormat,
)
from ticksentry.sources.text_files import read_lines, parse_valid_ticks, stream_lines
from ticksentry.streaming.fills import OrderFills
from ticksentry.streaming.ingest import (
    TickIngestJob,
    DeduplicatedReplica,
    start_quarantine,
)
from ticksentry.streaming.live import LiveJob, await_all, read_parquet_stream
from ticksentry.streaming.monitor import LiveBars, LiveMonitor, SpikeBoard
from ticksentry.streaming.stalls import StallAlarms
from ticksentry.streaming.timely_bars import FeedWatermarkBars
from ticksentry.streaming.trades import LastTrades, SlidingSpikes, TradeBursts
from ticksentry.streaming.watermarked import WatermarkedMonitor, split_by_feed
from ticksentry.workspace import scratch_scope

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_CLOCK_CHECK_SECONDS = 10
_OPTIONS = {
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of those that list-queries shows",
    },
    "--data": {"help": "folder of the Parquet tables"},
    "--source": {"help": "Parquet table of raw ticks to read"},
    "--files": {"help": "folder of landed text files"},
    "--landing": {"help": "folder in which increments land, each as a new file"},
    "--raw": {"help": "folder of the raw replica"},
    "--clean": {"help": "folder of the clean tick table"},
    "--marks": {"help": "folder of the log of marks"},
    "--quarantine": {"help": "folder of the log of unsound lines"},
    "--out": {"help": "folder to write to"},
    "--instruments": {"help": "CSV with the columns token and Symbol, or Parquet"},
    "--baselines": {
        "help": "CSV with the columns Stock, normean_quantity and normean_trd, or Parquet"
    },
    "--holidays": {"help": "CSV with the column Holiday, or Parquet"},
    "--start-from": {
        "help": "CSV or Parquet list that replaces the stored one before the updates apply"
    },
    "--day": {"type": date.fromisoformat, "help": "the session, as yyyy-mm-dd"},
    "--first-day": {"type": date.fromisoformat, "help": "first session to cover"},
    "--last-day": {"type": date.fromisoformat, "help": "last session to cover"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day from which retention counts back",
    },
    "--keep-days": {"type": int, "help": "calendar days of raw ticks to keep"},
    "--cutoff": {
        "type": time.fromisoformat,
        "help": "last time of day to take, as hh:mm",
    },
    "--minutes": {"type": int, "choices": BAR_WIDTHS, "help": "bar width"},
    "--wait-seconds": {
        "type": int,
        "default": 10,
        "help": "how long a bar stays open after its end (default 10)",
    },
    "--every": {
        "help": "keep polling at this interval, such as '10 seconds'; without it, catch up and stop"
    },
    "--csv": {
        "action": "store_true",
        "help": "increments are raw feed files, not Parquet; bad lines are quarantined",
    },
    "--feeds": {
        "type": int,
        "nargs": "+",
        "help": "the numbers of all feeds; bars wait for the slowest",
    },
    "--zone": {
        "type": ZoneInfo,
        "help": "the exchange's time zone; lets the clock raise alarms when no tick comes",
    },
}
_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def _register_command(
    required: str, optional: str = ""
) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, with the given space-separated ``_OPTIONS`` keys."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler.__name__.strip("_").replace("_", "-")] = (
            handler,
            required.split(),
            optional.split(),
        )
        return handler

    return register


def _source(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(RAW_TICKS).parquet(args.source)


def _lines(spark: SparkSession, args: Namespace, feed_format: FeedFormat) -> DataFrame:
    return read_lines(spark, args.files, feed_format.naming.glob(args.day))


def _read_reference_data(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_instruments(spark, args.instruments), read_baselines(
        spark, args.baselines
    )


def _read_optional_holidays(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_holidays(spark, args.holidays) if args.holidays else None


@_register_command("name --data", "--out")
def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query and show its first rows, or write the full result as Parquet to a new directory."""
    result = discover_queries()[args.name](spark, args.data)
    return result.write.parquet(args.out) if args.out else result


@_register_command(
    "--source --raw --clean --marks", "--first-day --holidays --cutoff --keep-days"
)
def _replicate(spark: SparkSession, args: Namespace) -> None:
    """Copy and clean the rows past each feed's high-water mark, then advance the mark."""
    paths = (args.source, args.raw, args.clean, args.marks)
    holidays = _read_optional_holidays(spark, args)
    replication.copy_increments(
        spark, *paths, args.first_day, holidays, args.cutoff, args.keep_days
    )


@_register_command("--day --source --holidays --raw --clean", "--cutoff")
def _daily_copy(spark: SparkSession, args: Namespace) -> None:
    """Copy a trading day up to the cutoff (default 15:31) and expire earlier days in the raw replica."""
    holidays = read_holidays(spark, args.holidays)
    replica = replication.raw_table(spark, args.raw)
    replication.copy_days(
        _source(spark, args),
        holidays,
        replica,
        args.clean,
        [args.day],
        args.cutoff or COPY_CUTOFF,
    )


@_register_command("--raw --as-of", "--keep-days")
def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Expire raw sessions past the retention period (default one day) and show which directories can be deleted."""
    keep_days = 1 if args.keep_days is None else args.keep_days
    return archive.expire(replication.raw_table(spark, args.raw), args.as_of, keep_days)


@_register_command("--raw")
def _list_expired(spark: SparkSession, args: Namespace) -> None:
    """Print the directories of a replica's expired sessions, which are no longer read and are safe to delete."""
    for path in replication.raw_table(spark, args.raw).unfreed().values():
        print(path)


@_register_command("--raw", "--day")
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a replica's small files and remove duplicate rows."""
    return archive.compact(
        replication.raw_table(spark, args.raw), [args.day] if args.day else None
    )


@_register_command("--files --raw --quarantine", "--day")
def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert landed and redelivered raw files into a replica."""
    replica = replication.raw_table(spark, args.raw)
    return archive.upsert_raw_files(
        replica, _lines(spark, args, RAW_FORMAT), args.quarantine
    )


@_register_command("--files --out --quarantine", "--day")
def _load_raw(spark: SparkSession, args: Namespace) -> None:
    """Clean raw feed files and load them into a typed tick table."""
    feed_files.load_raw(_lines(spark, args, RAW_FORMAT), args.out, args.quarantine)


@_register_command("--files --out --quarantine", "--day")
def _load_clean(spark: SparkSession, args: Namespace) -> None:
    """Load clean feed files into a typed tick table."""
    feed_files.load_clean(_lines(spark, args, CLEAN_FORMAT), args.out, args.quarantine)


@_register_command("--source --out", "--day")
def _export_clean(spark: SparkSession, args: Namespace) -> None:
    """Export raw ticks as clean feed files."""
    feed_files.export_clean(
        filter_date_range(_source(spark, args), args.day, args.day), args.out
    )


def _upsert_reference_table(
    spark: SparkSession,
    args: Namespace,
    list_format: ListFormat,
    reader: Callable[..., DataFrame],
) -> DataFrame:
    table = StoredList(spark, args.out, list_format)
    if args.start_from:
        table.start_from(reader(spark, args.start_from))
    return table.upsert(
        read_lines(spark, args.files, list_format.naming.glob()), args.quarantine
    ).filter("changed")


@_register_command("--files --out --quarantine", "--start-from")
def _update_instruments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert update files into the instrument reference table."""
    return _upsert_reference_table(spark, args, INSTRUMENT_UPDATES, read_instruments)


@_register_command("--files --out --quarantine", "--start-from")
def _update_baselines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert update files into the baseline reference table."""
    return _upsert_reference_table(spark, args, BASELINE_UPDATES, read_baselines)


@_register_command("--source --instruments --holidays --out")
def _compute_baselines(spark: SparkSession, args: Namespace) -> None:
    """Compute baselines from tick history and write them to a file."""
    instruments = read_instruments(spark, args.instruments)
    holidays = read_holidays(spark, args.holidays)
    export_baselines(
        compute_baselines(_source(spark, args), instruments, holidays), args.out
    )


@_register_command("--holidays")
def _check_holidays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show holiday entries that can't be parsed as dates and are therefore ignored."""
    return find_unparseable_holidays(read_holidays(spark, args.holidays))


@_register_command(
    "--files --instruments --baselines --minutes --out", "--day --cutoff"
)
def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute bars, spikes, a daily report and alerts from clean feed files."""
    monitor = monitors.FullMonitor(spark, args.out, MonitorRules(args.minutes))
    return monitor.run(
        _lines(spark, args, CLEAN_FORMAT),
        *_read_reference_data(spark, args),
        args.day,
        args.cutoff,
    )


@_register_command(
    "--clean --instruments --baselines --minutes --out", "--day --cutoff"
)
def _monitor_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full monitor on a clean table written by a copy job, a loader or the streaming ingest."""
    monitor = monitors.FullMonitor(spark, args.out, MonitorRules(args.minutes))
    ticks = replication.clean_table(spark, args.clean).read(
        [args.day] if args.day else None
    )
    return monitor.run_on_ticks(
        ticks, *_read_reference_data(spark, args), args.day, args.cutoff
    )


@_register_command(
    "--files --instruments --baselines --minutes --out", "--day --cutoff"
)
def _basic_monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Flag bars with more than twice the baseline trade count in each clean feed file."""
    monitor = monitors.BasicMonitor(spark, args.out, MonitorRules(args.minutes))
    return monitor.run(
        _lines(spark, args, CLEAN_FORMAT),
        *_read_reference_data(spark, args),
        args.day,
        args.cutoff,
    )


@_register_command(
    "--source --instruments --baselines --holidays --out",
    "--first-day --last-day --cutoff",
)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute alerts for past trading days at both bar widths, up to the cutoff (default 15:31)."""
    inputs = (
        _source(spark, args),
        *_read_reference_data(spark, args),
        read_holidays(spark, args.holidays),
    )
    return monitors.backfill(
        *inputs, args.out, args.first_day, args.last_day, args.cutoff or COPY_CUTOFF
    )


def _read_raw_stream(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, list[StreamingQuery]]:
    """Return the raw tick stream and, for CSV input, a running query that quarantines invalid lines."""
    if not args.csv:
        return read_parquet_stream(spark, args.landing), []
    lines = stream_lines(spark, args.landing, RAW_FORMAT)
    return parse_valid_ticks(lines, RAW_FORMAT), [
        start_quarantine(lines, RAW_FORMAT, args.out, args.every)
    ]


def _follow(
    spark: SparkSession, args: Namespace, job: LiveJob, on_poll: Callable = lambda: None
) -> DataFrame:
    stream, quarantine_queries = _read_raw_stream(spark, args)
    await_all([job.start(stream, args.every), *quarantine_queries], on_poll)
    return job.result()


def _print_rows(rows: DataFrame) -> None:
    for (line,) in rows.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line, flush=True)


@_register_command("--landing --out", "--every --csv")
def _live_ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming ticks into a raw table and a clean table."""
    stream, quarantine_queries = _read_raw_stream(spark, args)
    await_all(
        [*TickIngestJob(spark, args.out).start(stream, args.every), *quarantine_queries]
    )


@_register_command("--landing --out", "--every --csv")
def _live_replica(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming ticks into a deduplicated raw replica."""
    _follow(spark, args, DeduplicatedReplica(spark, args.out))


@_register_command("--landing --instruments --minutes --out", "--every --csv")
def _live_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update bars incrementally, restating them when late ticks arrive."""
    return _follow(
        spark,
        args,
        LiveBars(args.out, read_instruments(spark, args.instruments), args.minutes),
    )


@_register_command(
    "--landing --instruments --minutes --out", "--wait-seconds --every --csv"
)
def _live_timely_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append each feed's finalized bars once and count the ticks dropped as late."""
    job = FeedWatermarkBars(
        args.out,
        read_instruments(spark, args.instruments),
        args.minutes,
        args.wait_seconds,
    )
    _follow(spark, args, job)
    return job.dropped()


@_register_command(
    "--landing --instruments --baselines --minutes --out", "--every --csv"
)
def _live_monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update clean ticks, bars, spikes and alerts incrementally, and print raised or retracted alerts as JSON."""
    return _follow(
        spark,
        args,
        LiveMonitor(
            args.out,
            *_read_reference_data(spark, args),
            MonitorRules(args.minutes),
            _print_rows,
        ),
    )


@_register_command(
    "--landing --feeds --instruments --baselines --minutes --out",
    "--wait-seconds --every --csv",
)
def _live_watermarked(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append each bar, spike and alert once, and count the ticks that arrive behind the slowest feed's watermark."""
    monitor = WatermarkedMonitor(
        args.out, *_read_reference_data(spark, args), MonitorRules(args.minutes)
    )
    stream, quarantine_queries = _read_raw_stream(spark, args)
    feed_streams = split_by_feed(stream, args.feeds)
    watermark_delay = f"{args.wait_seconds} seconds"
    if not args.every:
        await_all(quarantine_queries)
        return monitor.catch_up(feed_streams, watermark_delay)
    stage_queries = monitor.start(feed_streams, watermark_delay, args.every)
    await_all(
        [*stage_queries, *quarantine_queries],
        lambda: monitor.record_progress(stage_queries[0]),
    )
    return monitor.alerts.read()


@_register_command("--landing --instruments --baselines --minutes --out", "--every")
def _live_board(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a board of daily spikes per instrument from Parquet increments of clean feed file lines."""
    board = SpikeBoard(
        args.out, *_read_reference_data(spark, args), MonitorRules(args.minutes)
    )
    lines = read_parquet_stream(spark, args.landing, LINES)
    await_all(
        [
            board.start(lines, args.every),
            start_quarantine(lines, CLEAN_FORMAT, args.out, args.every),
        ]
    )
    return board.result()


@_register_command("--landing --instruments --baselines --out", "--every --csv")
def _live_sliding_spikes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect spikes in five-minute windows that slide by one minute."""
    return _follow(
        spark, args, SlidingSpikes(args.out, *_read_reference_data(spark, args))
    )


@_register_command("--landing --out", "--every --csv")
def _live_bursts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect bursts of rapid trading."""
    return _follow(spark, args, TradeBursts(spark, args.out))


@_register_command("--landing --out", "--every --csv")
def _live_fills(spark: SparkSession, args: Namespace) -> DataFrame:
    """Match trades with the new orders that they fill within a minute."""
    return _follow(spark, args, OrderFills(spark, args.out))


@_register_command("--landing --out", "--every --csv")
def _live_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track each instrument's latest price and daily volume."""
    return _follow(spark, args, LastTrades(spark, args.out))


@_register_command("--landing --out", "--every --csv --zone --holidays")
def _live_stalls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Raise an alarm when a feed stalls during trading hours; with --zone, also when all feeds stall."""
    if not args.zone:
        return _follow(spark, args, StallAlarms(spark, args.out))
    job = StallAlarms(
        spark,
        args.out,
        clock=lambda: datetime.now(args.zone),
        holidays=_read_optional_holidays(spark, args),
    )

    def poll_clock() -> None:
        job.check_clock()
        sleep(_CLOCK_CHECK_SECONDS if args.every else 0)

    return _follow(spark, args, job, poll_clock)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="ticksentry", description="Market tick surveillance on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("list-queries", help="Show the named queries.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            required_kwargs = (
                {"required": option in required} if option.startswith("--") else {}
            )
            subparser.add_argument(option, **_OPTIONS[option], **required_kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, show the first rows of its result if it has one, and clean up its scratch directories."""
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    with scratch_scope():
        result = args.run(spark or build_session(), args)
        if result is not None:
            result.show(truncate=False)
