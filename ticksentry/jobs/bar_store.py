"""A bar table that is updated incrementally, without rereading previously processed ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.config import validate_bar_width
from ticksentry.operators.bars import merge_sums, finalize_bars, aggregate_token_sums
from ticksentry.operators.feed_logs import (
    merge_bitmaps,
    build_row_bitmaps,
    filter_unseen_rows,
)
from ticksentry.operators.frames import (
    collect_session_dates,
    union_by_name,
    with_upsert_action,
)
from ticksentry.schemas import BAR_KEY, BARS, FEED_BAR_SUMS, LONG, build_schema
from ticksentry.sinks.ledger import CompactingBatchLog
from ticksentry.sinks.tables import StoredTable
from ticksentry.workspace import Snapshot, materialize

# Each row holds either sums or a bitmap, so a single write both stores an increment and marks its rows as processed.
_BAR_STATE_SCHEMA = build_schema(FEED_BAR_SUMS, word=LONG, bits=LONG)


def _bitmaps(state: DataFrame) -> DataFrame:
    return state.filter(F.col("word").isNotNull())


class BarStore:
    """Stores bars by session under ``base_path``, along with their exact sums and the processed row numbers.

    The sums retain what finalized bars lose: the unrounded turnover and the buckets that are still one-sided.
    """

    def __init__(self, base_path: str, instruments: DataFrame, minutes: int = 1):
        spark = instruments.sparkSession
        tables_path = f"{base_path}/{validate_bar_width(minutes)}min"
        self.instruments = instruments
        self.minutes = minutes
        self.bars = StoredTable(spark, f"{tables_path}/bars", BARS)
        self._folded = CompactingBatchLog(
            spark,
            f"{tables_path}/sums",
            _BAR_STATE_SCHEMA,
            lambda df: union_by_name(merge_sums(df), merge_bitmaps(_bitmaps(df))),
        )

    def apply(self, increment: DataFrame) -> DataFrame:
        """Merge raw rows from any feeds, in any order, skipping row numbers seen in an earlier increment.

        Only bars affected by the new rows are recomputed, and they are returned with an ``action`` of ``inserted``,
        ``updated`` or ``unchanged``. Bars are derived from the sums alone and the new sums are written last, so a run
        that fails at any point can be safely retried.
        """
        self.bars.recover()
        with Snapshot(build_row_bitmaps(increment)) as row_bitmaps:
            state = self._folded.read(collect_session_dates(row_bitmaps))
            with Snapshot(
                aggregate_token_sums(
                    filter_unseen_rows(increment, row_bitmaps, _bitmaps(state)),
                    self.minutes,
                )
            ) as new_sums:
                existing_bars = self.bars.read(collect_session_dates(new_sums))
                merged_sums = merge_sums(
                    union_by_name(
                        state.join(new_sums, list(BAR_KEY), "left_semi"), new_sums
                    )
                )
                restated_bars = materialize(
                    with_upsert_action(
                        finalize_bars(merged_sums, self.instruments),
                        existing_bars,
                        BAR_KEY,
                    )
                )
                self.bars.rewrite(
                    union_by_name(
                        existing_bars.join(restated_bars, list(BAR_KEY), "left_anti"),
                        restated_bars,
                    )
                )
                self._folded.record(
                    union_by_name(new_sums, row_bitmaps), self._folded.next_batch()
                )
        return restated_bars
