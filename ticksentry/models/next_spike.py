"""Logistic regression on recent bars to predict the probability that an instrument spikes in the next minute."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.analytics.intraday import trailing_sum
from ticksentry.config import DEFAULT_RULES
from ticksentry.functions.clock import period_index, add_seconds
from ticksentry.models.holdout import HOLDOUT_SESSIONS, feature_array, split_sessions
from ticksentry.operators.bars import attach_symbols, is_two_sided, aggregate_token_sums
from ticksentry.operators.frames import collect_session_dates
from ticksentry.operators.signals import is_spike, filter_watched_bars
from ticksentry.operators.ticks import TRADE, is_type
from ticksentry.schemas import BAR_KEY, TOKEN_DAY
from ticksentry.workspace import materialize


def build_spike_examples(
    raw: DataFrame,
    instruments: DataFrame,
    baselines: DataFrame,
    spike_multiple: int = DEFAULT_RULES.spike_multiple,
) -> DataFrame:
    """Return each watched one-minute bar with its ``features``, all known at bar close, and the label ``next_spike``."""
    in_last_20_seconds = F.pmod(period_index("event_time", 20), F.lit(3)) == 2
    sums = aggregate_token_sums(
        raw,
        1,
        extra=[F.count_if(is_type(TRADE) & in_last_20_seconds).alias("closing_trades")],
    )
    bars = filter_watched_bars(
        attach_symbols(sums.filter(is_two_sided()), instruments), baselines
    )

    def log_ratio_to_baseline(per_minute: Column) -> Column:
        return F.log1p(per_minute / F.col("base_trades"))

    trades = F.col("trade_count")
    spike = is_spike(spike_multiple)
    features = {
        "spikes now": spike,
        "trades": log_ratio_to_baseline(trades),
        "trades in the last 20 seconds": log_ratio_to_baseline(
            F.col("closing_trades") * 3
        ),
        "new orders": log_ratio_to_baseline(F.col("buy_orders") + F.col("sell_orders")),
        "trades a minute ago": log_ratio_to_baseline(trailing_sum(trades, 1, 1)),
        "trades in the half hour before": log_ratio_to_baseline(
            trailing_sum(trades, 30, 1) / 30
        ),
        "spikes in the five minutes before": trailing_sum(spike.cast("long"), 5, 1),
        "norm": F.log("base_trades"),
    }
    day_window = Window.partitionBy(*TOKEN_DAY).orderBy("bucket_start")
    next_spike = (
        F.lead(F.when(spike, F.col("bucket_start")))
        .over(day_window)
        .eqNullSafe(add_seconds("bucket_start", 60))
    )
    return bars.select(
        *BAR_KEY, next_spike.alias("next_spike"), feature_array(features)
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model and save it at ``model_path``, which must not exist yet."""
    labelled = examples.withColumn("label", F.col("next_spike").cast("double"))
    LogisticRegression(regParam=0.01).fit(labelled).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Return each example's label and the spike ``probability`` predicted by the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(examples)
    return predictions.select(
        *BAR_KEY, "next_spike", vector_to_array("probability")[1].alias("probability")
    )


def predict_spike_probabilities(
    raw: DataFrame,
    instruments: DataFrame,
    baselines: DataFrame,
    model_path: str,
    holdout_sessions: int = HOLDOUT_SESSIONS,
) -> DataFrame:
    """Train on all but the latest ``holdout_sessions`` and score those. Without training data, predict 0.5."""
    examples = materialize(build_spike_examples(raw, instruments, baselines))
    training, holdout = split_sessions(
        examples, collect_session_dates(raw), holdout_sessions
    )
    if training.isEmpty():
        return holdout.select(*BAR_KEY, "next_spike", F.lit(0.5).alias("probability"))
    train(training, model_path)
    return score(holdout, model_path)
