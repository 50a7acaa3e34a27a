"""End-to-end CLI tests that run against real files containing synthetic data."""

import subprocess
import sys
from pathlib import Path

import pytest

from tests.building import (
    FRIDAY,
    THURSDAY,
    make_timestamp,
    make_bar_ticks,
    build_feed_files,
    write_landing_batch,
    to_line_rows,
    assign_row_numbers,
    write_files,
)
from tests.comparing import values
from tests.conftest import run_ahead
from ticksentry import cli, schemas
from ticksentry.jobs.replication import raw_table
from ticksentry.plans.registry import discover_queries

TICKS = [
    tick
    for minute in range(0, 25, 5)
    for tick in make_bar_ticks(f"10:{minute:02}", trades=20, ref_a="1")
]
REFERENCE_DATA_ARGS = (
    "--instruments {inputs}/instruments.csv --baselines {inputs}/baselines.csv"
)
INSTRUMENT_ARGS = "--instruments {inputs}/instruments.csv"
HOLIDAY_ARGS = "--holidays {inputs}/holidays.csv"
FILE_ARGS = "--files {inputs} --quarantine {out}/quarantine"
STREAMING_ARGS = "--landing {inputs}/ticks --out {out}"

# Scenario name -> (commands to run in order, Parquet table path relative to the output directory, expected row count).
CLI_SCENARIOS = {
    "replicate, compact, export and monitor": (
        [
            "replicate --source {inputs}/ticks --raw {out}/raw --clean {out}/clean --marks {out}/marks",
            "compact --raw {out}/raw --day 2024-01-25",
            "export-clean --source {out}/raw --out {out}/files --day 2024-01-25",
            f"monitor --files {{out}}/files {REFERENCE_DATA_ARGS} --minutes 5 --day 2024-01-25 --out {{out}}",
        ],
        "5min/alerts",
        1,
    ),
    **{
        f"{command.split()[0]} and monitor-table": (
            [
                command,
                f"monitor-table --clean {{out}}/clean {REFERENCE_DATA_ARGS} --minutes 1 --day 2024-01-25 --out {{out}}",
            ],
            "1min/alerts",
            1,
        )
        for command in (
            f"replicate --source {{inputs}}/ticks --raw {{out}}/raw --clean {{out}}/clean --marks {{out}}/m {HOLIDAY_ARGS}",
            f"load-raw {FILE_ARGS} --out {{out}}/clean",
            f"live-ingest {STREAMING_ARGS}",
        )
    },
    "compute and update baselines": (
        [
            f"compute-baselines --source {{inputs}}/ticks {INSTRUMENT_ARGS} {HOLIDAY_ARGS} --out {{out}}/computed",
            f"update-baselines {FILE_ARGS} --start-from {{out}}/computed --out {{out}}/list",
        ],
        "list",
        2,
    ),
    "update-instruments": (
        [f"update-instruments {FILE_ARGS} --out {{out}}/list"],
        "list",
        1,
    ),
    "basic-monitor": (
        [
            f"basic-monitor --files {{inputs}} {REFERENCE_DATA_ARGS} --minutes 1 --out {{out}}"
        ],
        "1min/flagged",
        4,
    ),
    "backfill": (
        [
            f"backfill --source {{inputs}}/ticks {REFERENCE_DATA_ARGS} {HOLIDAY_ARGS} --cutoff 10:15 --out {{out}}"
        ],
        "",
        2,
    ),
    "load-raw": ([f"load-raw {FILE_ARGS} --out {{out}}/ticks"], "ticks", len(TICKS)),
    "load-clean": (
        [f"load-clean {FILE_ARGS} --out {{out}}/ticks"],
        "ticks",
        len(TICKS),
    ),
    "merge": ([f"merge {FILE_ARGS} --raw {{out}}/raw"], "raw", len(TICKS)),
    "live-ingest": (
        ["live-ingest --landing {inputs} --csv --out {out}"],
        "clean",
        len(TICKS),
    ),
    "live-replica": ([f"live-replica {STREAMING_ARGS}"], "replica", len(TICKS)),
    "live-bars": (
        [f"live-bars {STREAMING_ARGS} {INSTRUMENT_ARGS} --minutes 5"],
        "5min/bars",
        4,
    ),
    "live-timely-bars": (
        [
            f"live-timely-bars {STREAMING_ARGS} {INSTRUMENT_ARGS} --minutes 5 --wait-seconds 1"
        ],
        "5min/bars",
        3,
    ),
    "live-monitor": (
        [f"live-monitor {STREAMING_ARGS} {REFERENCE_DATA_ARGS} --minutes 1"],
        "1min/alerts",
        1,
    ),
    "live-watermarked": (
        [
            f"live-watermarked {STREAMING_ARGS} {REFERENCE_DATA_ARGS} --feeds 1 --minutes 1"
        ],
        "1min/alerts",
        1,
    ),
    "live-board": (
        [
            f"live-board --landing {{inputs}}/lines --out {{out}} {REFERENCE_DATA_ARGS} --minutes 1"
        ],
        "1min/board",
        1,
    ),
    "live-sliding-spikes": (
        [f"live-sliding-spikes {STREAMING_ARGS} {REFERENCE_DATA_ARGS}"],
        "5min/spikes",
        25,
    ),
    "live-bursts": ([f"live-bursts {STREAMING_ARGS}"], "bursts", 5),
    "live-fills": ([f"live-fills {STREAMING_ARGS}"], "fills", 100),
    "live-prices": ([f"live-prices {STREAMING_ARGS}"], "last_trades", 1),
    "live-stalls": ([f"live-stalls {STREAMING_ARGS}"], "alarms", 1),
    "live-stalls by the clock": (
        [f"live-stalls {STREAMING_ARGS} --zone UTC"],
        "alarms/session_date=2024-01-25",
        2,
    ),
    "live quarantine": (
        ["live-prices --landing {inputs}/torn --csv --out {out}"],
        "quarantine",
        1,
    ),
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("inputs")
    write_landing_batch(input_dir / "ticks", assign_row_numbers(TICKS))
    write_landing_batch(
        input_dir / "lines",
        to_line_rows(build_feed_files(TICKS, clean=True)),
        schemas.LINES,
    )
    # Deliberately malformed line for the quarantine scenario.
    write_files(input_dir / "torn", {"DUMP_20240125_073002.csv": ["1,torn"]})
    reference_files = {
        "instruments.csv": ["token,Symbol", "22,AAA"],
        "baselines.csv": ["Stock,normean_quantity,normean_trd", "AAA,375,375"],
        "holidays.csv": ["Holiday", "26-Jan-2024", "to be announced"],
        "instruments_20240125_1.csv": ["token,Symbol", "25,BBB"],
        "baselines_20240125_1.csv": ["Stock,normean_quantity,normean_trd", "BBB,1,1"],
    }
    return write_files(
        input_dir,
        reference_files | build_feed_files(TICKS) | build_feed_files(TICKS, clean=True),
    )


@pytest.fixture(scope="class")
def stored_rows(request, spark, inputs, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("runs")

    def run_scenario(name: str) -> int:
        commands, table, _ = CLI_SCENARIOS[name]
        output_dir = root_dir / str(list(CLI_SCENARIOS).index(name))
        for command in commands:
            cli.main(command.format(inputs=inputs, out=output_dir).split(), spark)
        return spark.read.parquet(str(output_dir / table)).count()

    with run_ahead(request, run_scenario) as futures:
        yield futures


class TestJobs:
    @pytest.mark.parametrize("name", CLI_SCENARIOS)
    def test_commands_write_expected_row_count(self, stored_rows, name):
        assert stored_rows[name].result() == CLI_SCENARIOS[name][2]


def test_daily_copy_and_retention_work_across_processes(
    spark, inputs, tmp_path, capsys
):
    replica = raw_table(spark, str(tmp_path / "raw"))
    copy_command = f"daily-copy --day {THURSDAY} --source {inputs}/ticks {HOLIDAY_ARGS.format(inputs=inputs)}"
    copy_command = (
        f"{copy_command} --raw {replica.path} --clean {tmp_path}/clean".split()
    )
    subprocess.run(
        [sys.executable, "-m", "ticksentry", *copy_command],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    assert replica.read().count() == len(TICKS)
    cli.main([*copy_command, "--cutoff", "10:00"], spark)
    assert replica.read().count() == 22
    assert set(values(spark.read.parquet(f"{tmp_path}/clean"), "event_time")) == {
        (make_timestamp("10:00"),)
    }

    cli.main(f"expire --raw {replica.path} --as-of {FRIDAY}".split(), spark)
    assert replica.read().isEmpty()
    capsys.readouterr()
    cli.main(["list-expired", "--raw", replica.path], spark)
    assert capsys.readouterr().out == f"file:{replica.path}/session_date={THURSDAY}\n"


def test_live_monitor_prints_raised_alerts(spark, inputs, tmp_path, capsys):
    cli.main(
        f"live-monitor {STREAMING_ARGS} {REFERENCE_DATA_ARGS} --minutes 1".format(
            inputs=inputs, out=tmp_path
        ).split(),
        spark,
    )
    assert capsys.readouterr().out.count('"change":"raised"') == 1


def test_check_holidays_prints_unparseable_dates(spark, inputs, capsys):
    cli.main(["check-holidays", "--holidays", f"{inputs}/holidays.csv"], spark)
    stdout = capsys.readouterr().out
    assert "to be announced" in stdout
    assert "Jan" not in stdout


def test_lists_queries_and_prints_or_writes_results(
    spark, hostile_dir, tmp_path, capsys
):
    cli.main(["list-queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    cli.main(["query", "feed_progress", "--data", hostile_dir], spark)
    assert "pending_rows" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "feed_progress",
            "--data",
            hostile_dir,
            "--out",
            str(tmp_path / "progress"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "progress")).count() == 15


def test_rejects_unsupported_bar_interval_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            "monitor --files a --instruments b --baselines c --out d --minutes 2".split()
        )
    assert "invalid choice" in capsys.readouterr().err
