"""Builders for small, hand-written test inputs. All ticks, tokens and symbols are synthetic."""

import uuid
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticksentry import schemas
from ticksentry.operators.frames import create_literal_df

THURSDAY, FRIDAY, SATURDAY, MONDAY = (date(2024, 1, day) for day in (25, 26, 27, 29))


def make_timestamp(clock: str, day: date = THURSDAY) -> datetime:
    """Combine ``day`` and an ISO time string into a datetime."""
    return datetime.combine(day, time.fromisoformat(clock))


def to_feed_nanos(clock: str, day: date = THURSDAY) -> int:
    """Convert a time on ``day`` (up to nine fractional digits) to nanoseconds since the feed epoch, 1980-01-01."""
    return int(
        (
            np.datetime64(f"{day}T{clock}", "ns") - np.datetime64("1980-01-01", "ns")
        ).astype("int64")
    )


def make_tick(
    msg_type: str | None, clock: str | None, day: date = THURSDAY, **fields
) -> dict:
    """Build a raw tick for feed 1, without row or sequence numbers."""
    ts_ns = to_feed_nanos(clock, day) if clock else None
    return {
        "msg_type": msg_type,
        "ts_ns": ts_ns,
        "session_date": day,
        "feed_id": 1,
        **fields,
    }


def make_trade(
    clock: str | None,
    token: int | str = 22,
    price: int | None = 100,
    qty: int | None = 1,
    **fields,
) -> dict:
    """Build a trade tick that references two unknown orders."""
    return make_tick(
        "T",
        clock,
        **{
            "ref_a": "0",
            "ref_b": "0",
            "ref_c": str(token),
            "price": price,
            "qty": qty,
            **fields,
        },
    )


def make_order(
    clock: str, side: str, token: int | str = 22, msg_type: str | None = "N", **fields
) -> dict:
    """Build an order message, by default a new order."""
    return make_tick(
        msg_type,
        clock,
        **{
            "ref_a": "1",
            "ref_b": str(token),
            "ref_c": side,
            "price": 100,
            "qty": 1,
            **fields,
        },
    )


def make_bar_ticks(
    clock: str, trades: int = 1, token: int = 22, **fields
) -> list[dict]:
    """Build the ticks for one bar: a new buy order, a new sell order and the given number of trades."""
    orders = [make_order(clock, side, token, **fields) for side in "BS"]
    return orders + [make_trade(clock, token, **fields)] * trades


def assign_row_numbers(ticks: Iterable[dict]) -> list[dict]:
    """Fill in missing row and sequence numbers in input order, per session date and feed."""
    rows, counts = [], Counter()
    for row in ticks:
        feed_key = row["session_date"], row["feed_id"]
        counts[feed_key] += 1
        rows.append({"row_no": counts[feed_key], "seq_no": counts[feed_key], **row})
    return rows


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    tuples = [
        tuple(map(row.get, schema.names)) if isinstance(row, Mapping) else row
        for row in rows
    ]
    return create_literal_df(spark, tuples, schema)


def raw_ticks(spark: SparkSession, ticks: Iterable[dict]) -> DataFrame:
    """Create a raw ticks DataFrame, filling in row and sequence numbers."""
    return create_df(spark, schemas.RAW_TICKS, assign_row_numbers(ticks))


def instruments(spark: SparkSession) -> DataFrame:
    """Create an instruments DataFrame that maps token 22 to AAA and token 25 to BBB."""
    return create_df(spark, schemas.INSTRUMENTS, [(22, "AAA"), (25, "BBB")])


def baselines(spark: SparkSession) -> DataFrame:
    """Create a baselines DataFrame in which AAA averages one single-unit trade per minute. BBB has no baseline."""
    return create_df(spark, schemas.BASELINES, [("AAA", 375.0, 375.0)])


def _to_csv_line(fields: Iterable) -> str:
    return ",".join("" if field is None else str(field) for field in fields)


def format_raw_line(row: dict) -> str:
    """Format a numbered tick as a line of a raw feed file."""
    return _to_csv_line(map(row.get, schemas.RAW_FIELDS.names))


def format_clean_line(row: dict) -> str:
    """Format a numbered tick as a line of a clean feed file."""
    ts_ns = row["ts_ns"]
    timestamp = (
        ""
        if ts_ns is None
        else str(np.datetime64("1980-01-01", "ns") + ts_ns).replace("T", " ")
    )
    return _to_csv_line([*map(row.get, schemas.CLEAN_FIELDS.names[:-1]), timestamp])


def build_feed_files(
    ticks: Iterable[dict], clean: bool = False
) -> dict[str, list[str]]:
    """Serialize ticks as raw or clean feed files, returning a mapping of file name to lines."""
    files = {}
    for row in assign_row_numbers(ticks):
        name = f"DUMP_{row['session_date']:%Y%m%d}_07300{row['feed_id']}.csv{'_Clean' if clean else ''}"
        files.setdefault(name, []).append(
            format_clean_line(row) if clean else format_raw_line(row)
        )
    return files


def to_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Flatten the files into one row per line."""
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def create_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a DataFrame with one row per line of each file."""
    return create_df(spark, schemas.LINES, to_line_rows(files))


def write_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write the text files to ``directory`` and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    """Write rows to a single Parquet file with timezone-naive timestamps."""
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in to_arrow_schema(schema)
    ]
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(fields)), path)


def write_landing_batch(
    directory: Path, rows: Sequence[dict], schema: StructType = schemas.RAW_TICKS
) -> str:
    """Atomically add a batch to a landing directory, so a running stream never reads a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    write_parquet(directory / "_landing", rows, schema)
    (directory / "_landing").rename(directory / f"{uuid.uuid4().hex}.parquet")
    return str(directory)


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the data files under ``directory``. Every write produces new file names."""
    return set(Path(directory).rglob("part-*"))


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def interrupt(*arguments, **options):
    """Raise ``SimulatedCrash``. Patch this over the step at which a job should fail."""
    raise SimulatedCrash
