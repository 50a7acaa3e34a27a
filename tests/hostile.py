"""Generators for dense random tables with frequent ties, duplicates and malformed values.

All data, including the corrupted lines, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.building import build_feed_files, to_feed_nanos, to_line_rows, write_parquet
from ticksentry import schemas

DAYS = [date(2024, 1, day) for day in (24, 25, 26, 27, 29)]
FEEDS = (1, 2, 12)
TOKENS = (22, 23, 24, 25, 26, 27, 99)

_NANOS_PER_SECOND = 10**9
_INSTRUMENTS = [
    (22, "AAA"),
    (23, "AAA"),
    (24, 'B,"B'),
    (25, "Çc "),
    (26, None),
    (27, "LOW"),
    (28, "IDLE"),
]
_BASELINES = [
    ("AAA", 800.0, 400.0),
    ('B,"B', 0.0, 375.0),
    ("Çc ", None, 760.5),
    ("Çc", 1.0, 9000.0),
    ("LOW", -5.0, -1.0),
    ("IDLE", float("inf"), 3.0),
    ("aaa", 5.0, float("nan")),
]
_HOLIDAYS = [
    " 26-JAN-2024 ",
    "13/01/2024",
    "01/02/2024",
    "2024-02-30",
    "January 5, 2024",
    "soon",
    "",
    None,
]
_DIRTY_VALUES = {
    "msg_type": [None, "t", "N ", "Q", "Z", "m"],
    "seq_no": [None],
    "ts_ns": [None, 0, -1, -1500],
    "ref_a": [None, "0", "", "07"],
    "ref_b": [None, "0", "22.0", " 22", "+22", "-22", "022", "٢٢", "1" * 19, "22\n"],
    "ref_c": [None, "b", "22.0", "22.00", "2e1", 'a"b', "x,y", "B"],
    "price": [None, 0, -1, 2**32 - 1],
    "qty": [None, 0, -1, -7, 2**32 - 1, 900],
}


def _generate_message(rng: random.Random, token: int, ts_ns: int) -> dict:
    msg_type = rng.choice("TTTTTNNNNMX")
    first_order_id = str(rng.randrange(40))
    second_order_id = str(rng.randrange(40))
    refs = (
        (first_order_id, second_order_id, str(token))
        if msg_type == "T"
        else (first_order_id, str(token), rng.choice("BS"))
    )
    row = dict(zip(("ref_a", "ref_b", "ref_c"), refs), msg_type=msg_type, ts_ns=ts_ns)
    return {
        **row,
        "hdr_1": rng.choice(["A", None]),
        "price": rng.randint(95, 105),
        "qty": rng.randint(1, 9),
    }


def _messages(rng: random.Random, day: date) -> list[dict]:
    """Generate one day of feed messages in arrival order.

    Messages have coarse timestamps and come in bursts around the market open, an hour boundary and the close.
    """
    arrivals = []
    for start in ("09:13", "09:57", "15:27"):
        for minute in range(7):
            for token in rng.sample(TOKENS, 3):
                for _ in range(rng.choice([1, 4, 9, 45] if token < 25 else [1, 2, 9])):
                    offset = rng.randrange(0, 60, 5) * _NANOS_PER_SECOND + rng.choice(
                        [0, 0, 0, 1, -1, 1000, _NANOS_PER_SECOND]
                    )
                    ts_ns = (
                        to_feed_nanos(start, day)
                        + minute * 60 * _NANOS_PER_SECOND
                        + offset
                    )
                    delay = (
                        rng.choice([0] * 12 + [10, 70, 400, 4000]) * _NANOS_PER_SECOND
                    )
                    arrivals.append(
                        (ts_ns + delay, _generate_message(rng, token, ts_ns))
                    )
    return [row for _, row in sorted(arrivals, key=lambda arrival: arrival[0])]


def _generate_feed_log(rng: random.Random, day: date, feed_id: int) -> list[dict]:
    rows, row_no, seq_no = [], 0, -3
    for message in _messages(rng, day):
        row_no += rng.choice([1] * 30 + [2, 70])
        seq_no += rng.choice([1] * 30 + [3, 130])
        emitted_seq_no = seq_no - rng.choice([0] * 25 + [1, 1, 64])
        row = {
            **message,
            "session_date": day,
            "feed_id": feed_id,
            "row_no": row_no,
            "seq_no": emitted_seq_no,
        }
        row |= {
            name: rng.choice(dirty_values)
            for name, dirty_values in _DIRTY_VALUES.items()
            if rng.random() < 0.03
        }
        if rng.random() < 0.005:
            row |= {"price": 2**32 - 1, "qty": 2**32 - 1}
        rows += [row] * rng.choice([1] * 25 + [2, 3])
    return rows


def _corrupt_line(rng: random.Random, line: str) -> str:
    fields = line.split(",")
    fields[rng.randrange(len(fields))] = rng.choice(
        ["", "7.0", "1.5", "9" * 20, " 7", "n/a", "2024-02-30 09:15:00"]
    )
    return rng.choice(
        [line] * 20
        + [
            f"{line}\r",
            f"{line}\r\r",
            "",
            "\r",
            line[:9],
            line + line,
            ",".join(fields),
        ]
    )


def _generate_feed_lines(
    rng: random.Random, ticks: list[dict], clean: bool
) -> list[dict]:
    files = build_feed_files(ticks, clean)
    name = min(files)
    invalid_names = (
        f"{name}.bak",
        name.lower(),
        name.replace("202401", "202413"),
        name.replace("07300", "073000"),
    )
    files |= dict.fromkeys(invalid_names, files[name][:3])
    return to_line_rows(
        {
            name: [_corrupt_line(rng, line) for line in lines]
            for name, lines in files.items()
        }
    )


def _generate_update_lines(rng: random.Random) -> list[dict]:
    symbols = ["AAA", '"B,""B"', "Çc ", '"LOW"', "NEW", ""]
    values_by_column = {
        "token": [*map(str, TOKENS), "22.0", '"23"', "x"],
        "Symbol": symbols,
        "Stock": symbols,
        "normean_quantity": ["", "3.50", "-12", "900", "n/a"],
        "normean_trd": ["", "375", "400.5", "800", '"1,250"'],
        "Remark": ['"checked, ok"', ""],
    }
    headers = {
        "instruments": ["token", "Symbol"],
        "baselines": ["Stock", "normean_quantity", "normean_trd"],
    }
    files = {}
    for table, required_columns in headers.items():
        for suffix in (
            "20240125_2",
            "20240125_10",
            "20240127_1",
            "20240129_1",
            "20240129_2",
            "20240129_01",
        ):
            header = rng.sample(
                [
                    *required_columns,
                    required_columns[0] if suffix == "20240129_2" else "Remark",
                ],
                len(required_columns) + 1,
            )
            body = [
                ",".join(rng.choice(values_by_column[name]) for name in header)
                for _ in range(8)
            ]
            files[f"{table}_{suffix}.csv"] = [
                ",".join(header),
                *[_corrupt_line(rng, line) for line in body],
            ]
    return to_line_rows(files)


def _generate_marks(rng: random.Random, day: date, feed_id: int) -> list[dict]:
    checkpoints = [
        (rng.choice([None, 0, *range(100, 1500, 100)]), rng.randrange(86_400))
        for _ in range(rng.randrange(9))
    ]
    midnight = datetime(day.year, day.month, day.day)
    return [
        {
            "session_date": day,
            "feed_id": feed_id,
            "row_no": row_no,
            "saved_at": midnight + timedelta(seconds=second),
        }
        for row_no, second in checkpoints
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table. Ticks and lines are in arrival order."""
    rng = random.Random(seed)
    ticks = [
        row
        for day in DAYS
        for feed_id in FEEDS
        for row in _generate_feed_log(rng, day, feed_id)
    ]
    redelivered = [
        row
        for row in ticks
        if row["session_date"] == DAYS[-1]
        and row["row_no"] > 900
        and rng.random() < 0.9
    ]
    redelivered = [
        {**row, **rng.choice([{}] * 8 + [{"qty": 77}, {"row_no": row["row_no"] + 1}])}
        for row in redelivered
    ]
    return {
        "raw_ticks": ticks,
        "feed_marks": [
            mark
            for day in DAYS
            for feed_id in (*FEEDS, 7)
            for mark in _generate_marks(rng, day, feed_id)
        ],
        "raw_lines": _generate_feed_lines(
            rng,
            redelivered + _generate_feed_log(rng, date(2024, 1, 30), 1),
            clean=False,
        ),
        "clean_lines": _generate_feed_lines(
            rng, [row for row in ticks if row["session_date"] in DAYS[:2]], clean=True
        ),
        "master_lines": _generate_update_lines(rng),
        "instruments": [
            dict(zip(schemas.INSTRUMENTS.names, row)) for row in _INSTRUMENTS
        ],
        "baselines": [dict(zip(schemas.BASELINES.names, row)) for row in _BASELINES],
        "holidays": [{"holiday": entry} for entry in _HOLIDAYS],
    }


def write_tables(directory: Path, seed: int | None) -> str:
    """Write the tables generated from ``seed`` to ``directory`` as Parquet. If ``seed`` is None, write empty tables."""
    for name, rows in generate_tables(seed or 0).items():
        schema = (
            schemas.LINES if name.endswith("_lines") else getattr(schemas, name.upper())
        )
        write_parquet(
            directory / f"{name}.parquet", [] if seed is None else rows, schema
        )
    return str(directory)
