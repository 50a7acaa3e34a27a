"""Message traffic metrics for capacity planning: exact rollups and estimates from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksentry.functions.arithmetic import floor_div, zero_if_null
from ticksentry.functions.clock import NANOS_PER_SECOND
from ticksentry.operators.frames import union_by_name
from ticksentry.operators.joins import lookup_join
from ticksentry.operators.ticks import (
    CANCEL,
    MODIFY,
    NEW_ORDER,
    TRADE,
    decode,
    is_type,
    filter_priced_trades,
)
from ticksentry.schemas import FEED_KEY, TOKEN_DAY
from ticksentry.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MESSAGE_TYPES = (TRADE, NEW_ORDER, MODIFY, CANCEL)
_OTHER_MESSAGE_TYPE = "other"

# With 2**14 registers, a sketch takes at most 16 KiB and has a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14


def activity_rollup(raw_ticks: DataFrame) -> DataFrame:
    """Compute message count, distinct tokens and peak messages per second by session, feed and message type.

    All subtotals are included; a null in a grouping column means all values. Ticks are pre-aggregated per token and
    per second, with one column per message type, so the grouping sets expand those few rows instead of every tick.
    """
    msg_type = F.when(is_type(*_MESSAGE_TYPES), F.col("msg_type")).otherwise(
        _OTHER_MESSAGE_TYPE
    )
    msg_types = (*_MESSAGE_TYPES, _OTHER_MESSAGE_TYPE)
    ticks = raw_ticks.withColumns(
        {"kind": msg_type, "second": floor_div("ts_ns", NANOS_PER_SECOND)}
    )

    def compute_subtotals(df: DataFrame, key_col: str) -> DataFrame:
        counts = df.groupBy(*FEED_KEY, key_col).agg(
            *[F.count_if(F.col("kind") == name).alias(name) for name in msg_types]
        )
        grouping_sets = [
            [*subset, key_col] for subset in ((), FEED_KEY[:1], FEED_KEY[1:], FEED_KEY)
        ]
        totals = counts.groupingSets(grouping_sets, *FEED_KEY, key_col).agg(
            *[F.sum(name).alias(name) for name in msg_types]
        )
        count_exprs = {
            **{name: F.col(name) for name in msg_types},
            None: sum(map(F.col, msg_types)),
        }
        type_structs = [
            F.struct(F.lit(name).cast("string").alias("kind"), n.alias("n"))
            for name, n in count_exprs.items()
        ]
        nonzero_counts = totals.select(
            *FEED_KEY, key_col, F.inline(F.array(*type_structs))
        ).filter(F.col("n") > 0)
        return nonzero_counts.withColumnRenamed("n", f"per_{key_col}")

    return (
        union_by_name(
            compute_subtotals(decode(ticks), "token"),
            compute_subtotals(ticks.filter(F.col("second").isNotNull()), "second"),
        )
        .groupBy(*FEED_KEY, "kind")
        .agg(
            F.sum("per_token").alias("messages"),
            F.count("token").alias("tokens"),
            zero_if_null(F.max("per_second")).alias("peak_per_second"),
        )
    )


def busy_tokens(raw_ticks: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the tokens that account for at least ``min_share`` of their session's messages.

    ``message_estimate`` is an exact count: with map-side aggregation per token, this shuffles no more data
    than a sufficiently accurate per-session sketch would.
    """
    ticks = decode(raw_ticks).filter(F.col("token").isNotNull())
    counts = materialize(
        ticks.groupBy(*TOKEN_DAY).agg(F.count("*").alias("message_estimate"))
    )
    totals = counts.groupBy("session_date").agg(
        F.sum("message_estimate").alias("session_messages")
    )
    return (
        lookup_join(counts, totals, ["session_date"], salt_by=["token"])
        .filter(F.col("message_estimate") >= min_share * F.col("session_messages"))
        .select(*TOKEN_DAY, "session_messages", "message_estimate")
    )


def order_sketches(raw_ticks: DataFrame) -> DataFrame:
    """Count order messages and build HyperLogLog sketches of their orders and tokens, per session and feed."""
    order_key = F.concat_ws("/", F.unix_date("session_date"), "feed_id", "ref_a")
    return (
        decode(raw_ticks)
        .filter(
            is_type(NEW_ORDER, MODIFY, CANCEL)
            & F.col("token").isNotNull()
            & F.col("ref_a").isNotNull()
        )
        .groupBy(*FEED_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(order_key, _HLL_PRECISION_BITS).alias("order_sketch"),
            F.hll_sketch_agg("token", _HLL_PRECISION_BITS).alias("token_sketch"),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and tokens per feed, per session and overall by merging :func:`order_sketches` output."""
    return sketches.rollup(*FEED_KEY).agg(
        F.sum("messages").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias("order_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("token_sketch")).alias("token_estimate"),
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column | str,
    count_alias: str,
    rank_error: float,
) -> DataFrame:
    """Compute each group's row count and approximate ``QUANTILES``, with relative rank error at most ``rank_error``."""
    estimates = F.percentile_approx(
        value, list(QUANTILES.values()), round(1 / rank_error)
    )
    return df.groupBy(*keys).agg(
        F.count("*").alias(count_alias),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def trade_size_quantiles(raw_ticks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate trade size quantiles per token. Each estimate is an observed trade size.

    The sketch stores doubles, which are exact up to 2**53. A larger estimate is replaced by an observed size that
    rounds to it; predicate pushdown lets that lookup skip row groups with no such sizes.
    """
    trades = filter_priced_trades(raw_ticks)
    large_size_groups = trades.filter(F.col("qty") >= 2**53).groupBy(
        "token", F.col("qty").cast("double").alias("rounded")
    )
    size_lookup = large_size_groups.agg(F.min("qty").alias("size"))
    estimates = estimate_quantiles(
        trades, ["token"], F.col("qty").cast("double"), "trades", rank_error
    )
    unpivoted = estimates.unpivot(
        ["token", "trades"], list(QUANTILES), "quantile", "rounded"
    )
    pivoted = (
        unpivoted.join(size_lookup, ["token", "rounded"], "left")
        .groupBy("token", "trades")
        .pivot("quantile", list(QUANTILES))
    )
    return pivoted.agg(F.min(F.coalesce("size", F.col("rounded").try_cast("long"))))
