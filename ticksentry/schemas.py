"""Explicit schemas for the input files and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(38, 0)
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


FEED_KEY = ("session_date", "feed_id")
ROW_KEY = ("session_date", "feed_id", "row_no")
# order_id comes first because Spark sorts fastest when the leading column has high cardinality.
ORDER_KEY = ("order_id", "session_date", "feed_id")
TOKEN_DAY = ("session_date", "token")
BAR_KEY = ("session_date", "bucket_start", "token")

FEED = build_schema(session_date=DATE, feed_id=LONG)
_PAYLOAD = build_schema(ref_a=STRING, ref_b=STRING, ref_c=STRING, price=LONG, qty=LONG)

RAW_FIELDS = build_schema(
    build_schema(
        row_no=LONG,
        hdr_1=STRING,
        hdr_2=STRING,
        hdr_3=STRING,
        seq_no=LONG,
        msg_type=STRING,
        ts_ns=LONG,
    ),
    _PAYLOAD,
)
CLEAN_FIELDS = build_schema(
    build_schema(seq_no=LONG, msg_type=STRING), _PAYLOAD, event_time=TIMESTAMP
)

RAW_TICKS = build_schema(RAW_FIELDS, FEED)
CLEAN_TICKS = build_schema(FEED, build_schema(row_no=LONG), CLEAN_FIELDS)
LOADED_TICKS = build_schema(FEED, build_schema(line_no=LONG), CLEAN_FIELDS)
FEED_MARKS = build_schema(FEED, row_no=LONG, saved_at=TIMESTAMP)

LINES = build_schema(file_name=STRING, line_no=LONG, line=STRING)
QUARANTINE = build_schema(LINES, reason=STRING, bad_field=STRING)

INSTRUMENTS = build_schema(token=LONG, symbol=STRING)
BASELINES = build_schema(symbol=STRING, daily_qty=DOUBLE, daily_trades=DOUBLE)
HOLIDAYS = build_schema(holiday=STRING)

# Mappings from schema column names to header names in the instrument, baseline and holiday files.
INSTRUMENT_HEADERS = {"token": "token", "symbol": "Symbol"}
BASELINE_HEADERS = {
    "symbol": "Stock",
    "daily_qty": "normean_quantity",
    "daily_trades": "normean_trd",
}
HOLIDAY_HEADERS = {"holiday": "Holiday"}

FEED_BAR_SUMS = build_schema(
    FEED,
    bucket_start=TIMESTAMP,
    token=LONG,
    trade_count=LONG,
    traded_qty=LONG,
    turnover=MONEY,
    buy_orders=LONG,
    sell_orders=LONG,
)
BARS = build_schema(
    session_date=DATE,
    bucket_start=TIMESTAMP,
    token=LONG,
    symbol=STRING,
    trade_count=LONG,
    traded_qty=LONG,
    vwap=LONG,
    buy_orders=LONG,
    sell_orders=LONG,
)
FEED_BARS = build_schema(FEED, BARS[1:])
SPIKES = build_schema(BARS, base_qty=LONG, base_trades=LONG)
FEED_SPIKES = build_schema(FEED_BARS, base_qty=LONG, base_trades=LONG)
ALERTS = build_schema(SPIKES, repeat_count=LONG, qty_ratio=LONG)
SPIKE_LOG = build_schema(ALERTS, is_alert=BOOLEAN)
SPIKE_REPORT = build_schema(SPIKES, day_spikes=LONG)
