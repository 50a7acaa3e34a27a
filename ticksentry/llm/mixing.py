"""Temperature-based sampling of sources, using only Spark expressions.

A source's weight is its share of all tokens raised to an exponent, then normalized. An exponent of 1 keeps the natural
proportions and 0 makes them uniform; bisection finds the exponent that satisfies a :class:`MixConfig`. A source's
token budget is its weight times the total budget.

Each source's documents are hashed into a fixed number of blocks. Every epoch visits the blocks in its own permutation,
epochs repeat until the budget is spent, and the last block is truncated at a document boundary. No document is
therefore repeated until all others from its source have been sampled. The schedule has one row per source, epoch and
block, so it does not grow with the corpus, and no text is shuffled as long as it is small enough to broadcast.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.operators.frames import unique_column_name
from ticksentry.operators.joins import lookup_join
from ticksentry.operators.running import running_sum, with_running_aggregates
from ticksentry.workspace import Snapshot, materialize


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        budget_share: Token budget of the mix, as a multiple of the corpus token count.
        target_entropy: Target entropy of the weights, as a fraction of the entropy of uniform weights. If the sources
            already exceed it, they keep their natural proportions.
        max_epochs: Maximum number of passes over any source. Takes precedence over ``target_entropy``.
        blocks: Number of blocks per source.
        seed: Seed for block assignment and block permutations.
    """

    budget_share: float = 0.9
    target_entropy: float = 0.98
    max_epochs: float = 2.0
    blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and no more than max_epochs times the corpus"
            )
        if not 0 <= self.target_entropy <= 1 or self.blocks < 1:
            raise ValueError(
                "target_entropy must lie between 0 and 1, and there must be a block"
            )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies a monotone predicate, given that ``feasible`` does."""
    if predicate(target):
        return target
    while abs(target - feasible) > 1e-12:
        middle = (feasible + target) / 2
        feasible, target = (middle, target) if predicate(middle) else (feasible, middle)
    return feasible


def _total_sampling_weight(size_counts: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * tokens**exponent for tokens, count in size_counts.items())


def solve_exponent(size_counts: Mapping[int, int], config: MixConfig) -> float:
    """Find the sampling exponent for a corpus in which ``size_counts[n]`` sources have ``n`` tokens each."""
    if len(size_counts) < 2:
        return 1.0
    budget = config.budget_share * _total_sampling_weight(size_counts, 1)
    min_size = min(size_counts)

    def meets_target_entropy(exponent: float) -> bool:
        mass = _total_sampling_weight(size_counts, exponent)
        mean_log = (
            math.fsum(
                count * tokens**exponent * math.log(tokens)
                for tokens, count in size_counts.items()
            )
            / mass
        )
        return math.log(mass) - exponent * mean_log >= config.target_entropy * math.log(
            sum(size_counts.values())
        )

    def within_max_epochs(exponent: float) -> bool:
        return (
            budget
            * min_size ** (exponent - 1)
            / _total_sampling_weight(size_counts, exponent)
            <= config.max_epochs
        )

    return _bisect(within_max_epochs, 1.0, _bisect(meets_target_entropy, 0.0, 1.0))


def approx_token_count() -> Column:
    """Approximate a text's token count as its word count plus one end-of-document token."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def _allocate_block_budgets(blocks: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per scheduled block and epoch, with the source's remaining budget before that block (``room``)."""
    # Safe to collect: there are fewer than sqrt(2T) distinct totals if they sum to at most T.
    totals = blocks.select("source", "total").distinct()
    size_counts = dict(totals.groupBy("total").count().collect())
    exponent = solve_exponent(size_counts, config)
    weight = F.pow("total", exponent) / (
        _total_sampling_weight(size_counts, exponent) or 1.0
    )
    target_tokens = F.round(
        weight * (config.budget_share * _total_sampling_weight(size_counts, 1))
    ).cast("long")
    budget = F.least(target_tokens, F.floor(F.col("total") * float(config.max_epochs)))
    budgeted = blocks.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )
    block_epochs = budgeted.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.expr("int(budget div total)")))
    )
    sort_key = F.xxhash64(F.lit(config.seed), "source", "epoch", "block")
    running_tokens = F.sum("tokens").over(
        Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    )
    tokens_before = F.col("epoch") * F.col("total") + running_tokens - F.col("tokens")
    return block_epochs.withColumn("room", F.col("budget") - tokens_before).filter(
        F.col("room") > 0
    )


def _assign_draw_cutoffs(draws: DataFrame, block_epochs: DataFrame) -> DataFrame:
    """Set each scheduled block's ``draw`` cutoff: unlimited if the block fits, else the last draw within the budget."""
    fits_budget = F.col("tokens") <= F.col("room")
    partial_blocks = block_epochs.filter(~fits_budget).select("source", "block", "room")
    partial_draws = lookup_join(
        draws, partial_blocks, ["source", "block"], salt_by=["draw"]
    )
    draw_totals = partial_draws.groupBy("source", "room", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    cumulative = with_running_aggregates(
        draw_totals,
        ["source"],
        ["draw"],
        F.shiftright("draw", 56),
        through=running_sum("tokens"),
    )
    cutoffs = (
        cumulative.filter(F.col("through") <= F.col("room"))
        .groupBy("source")
        .agg(F.max("draw").alias("cut"))
    )
    last_draw = (
        F.when(fits_budget, F.lit((1 << 63) - 1))
        .otherwise(F.col("cut"))
        .alias("last_draw")
    )
    position = (1 - F.col("room") / F.col("budget")).alias("position")
    entry = F.struct("epoch", "block", position, "weight", "exponent", last_draw)
    return block_epochs.join(cutoffs, "source", "left").select(
        "source", "block", entry.alias("visit")
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Resample documents by source according to ``config``. Each document appears zero or more times.

    Rows keep their columns and gain ``epoch`` (the zero-based copy number), ``block``, their source's ``weight``, the
    ``exponent``, and ``position`` (the fraction of the source's budget spent before the block). Reading in ``position``
    order maintains the source weights throughout. Existing columns with these five names are replaced.

    ``tokens`` is a document's token count and defaults to :func:`approx_token_count`; nulls and values below 1 count as
    1. No source exceeds its budget or falls short by more than one document. Rows with the same id and text are sampled
    together as one document. A null source is treated as its own source, and empty input gives an empty result.
    """
    draw = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    keys = {
        "source": F.xxhash64("source"),
        "block": F.pmod(draw, F.lit(config.blocks)).cast("int"),
        "draw": draw,
    }
    num_tokens = F.greatest(
        (approx_token_count() if tokens is None else tokens).cast("long"), F.lit(1)
    )
    with Snapshot(
        docs.select(
            *[key.alias(name) for name, key in keys.items()], num_tokens.alias("tokens")
        )
    ) as draws:
        block_totals = draws.groupBy("source", "block").agg(
            F.sum("tokens").alias("tokens")
        )
        with Snapshot(
            block_totals.withColumn(
                "total", F.sum("tokens").over(Window.partitionBy("source"))
            )
        ) as blocks:
            with Snapshot(_allocate_block_budgets(blocks, config)) as block_epochs:
                schedule = materialize(_assign_draw_cutoffs(draws, block_epochs))

    source_col, block_col, draw_col, entry_col = (
        unique_column_name(prefix, docs) for prefix in (*keys, "visit")
    )
    keyed = docs.withColumns(
        dict(zip((source_col, block_col, draw_col), keys.values()))
    )
    joined = lookup_join(
        keyed,
        schedule.toDF(source_col, block_col, entry_col),
        [source_col, block_col],
        salt_by=[draw_col],
    )
    sampled = joined.filter(F.col(draw_col) <= F.col(entry_col)["last_draw"])
    new_columns = {
        name: F.col(entry_col)[name]
        for name in ("epoch", "block", "position", "weight", "exponent")
    }
    return sampled.withColumns(new_columns).drop(
        source_col, block_col, draw_col, entry_col
    )
