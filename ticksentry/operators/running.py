"""Running totals, running maxima and medians over groups too large for one task.

A plain window sorts a whole group in one task, and one instrument or feed can hold a third of all ticks.
Here each group is split into slices along its sort order. Each slice is windowed independently and combined with a
carry-in value, which comes from a window over one summary row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import as_column, magnitude_band, zero_if_null


class RunningFrame(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    BEFORE = "those before it"
    THROUGH = "those before it, and itself"
    WHOLE = "all of them"


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression, its aggregate function, a function that merges two partial results, and a window frame."""

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    span: RunningFrame


def running_sum(
    value: Column | str, frame: RunningFrame = RunningFrame.THROUGH
) -> RunningAggregate:
    """Define a running sum of ``value`` that ignores nulls."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda carry, partial: zero_if_null(carry) + zero_if_null(partial),
        frame,
    )


def running_max(
    value: Column | str, frame: RunningFrame = RunningFrame.THROUGH
) -> RunningAggregate:
    """Define a running maximum of non-null ``value``. On a struct that starts with the sort key, this is an as-of lookup."""
    return RunningAggregate(as_column(value), F.max, F.greatest, frame)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_by: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, partitioned by ``keys`` and sorted by ascending ``order_by``.

    ``slice_by`` must be non-decreasing in that order. Neither it nor the keys may be null.
    """
    sliced = df.withColumn("_slice", slice_by)
    slice_key = ["_slice", *keys]
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)

    slice_aggregates = []
    carry_columns = []
    result_columns = {}
    for name, aggregate in aggregates.items():
        carry = F.col(f"_carry_{name}")
        frame_end = (
            Window.unboundedFollowing if aggregate.span is RunningFrame.WHOLE else -1
        )
        carry_window = group_window.rowsBetween(Window.unboundedPreceding, frame_end)
        slice_aggregates.append(aggregate.fold(aggregate.value).alias(f"_carry_{name}"))
        carry_columns.append(
            aggregate.fold(carry).over(carry_window).alias(f"_carry_{name}")
        )
        if aggregate.span is RunningFrame.WHOLE:
            result_columns[name] = carry
        else:
            local_window = slice_window.rowsBetween(
                Window.unboundedPreceding,
                -1 if aggregate.span is RunningFrame.BEFORE else 0,
            )
            result_columns[name] = aggregate.combine(
                carry, aggregate.fold(aggregate.value).over(local_window)
            )

    slice_carries = (
        sliced.groupBy(slice_key)
        .agg(*slice_aggregates)
        .select(*slice_key, *carry_columns)
    )
    return (
        sliced.join(slice_carries, slice_key)
        .withColumns(result_columns)
        .select(*df.columns, *aggregates)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` of a non-null column, and its row count as ``population``.

    Equal values are counted before the shuffle, and the distinct values are ranked in slices by magnitude.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("times"))
    ranked = with_running_aggregates(
        histogram,
        keys,
        order_by=[value_col],
        slice_by=magnitude_band(value_col),
        last_rank=running_sum("times"),
        population=running_sum("times", RunningFrame.WHOLE),
    )
    preceding_count = F.col("last_rank") - F.col("times")
    cumulative_count = F.col("last_rank")
    middle_values = ranked.filter(
        F.col("population").between(2 * preceding_count, 2 * cumulative_count)
    )
    return middle_values.groupBy(*keys, "population").agg(
        F.avg(F.col(value_col).cast("double")).alias("median")
    )
