"""Classify minutes as calm, busy or frantic with a hidden Markov model shared by all instruments.

In each regime an instrument's trades per minute are Poisson, at a multiple of its own mean rate, so one
model fits both liquid and illiquid instruments. It is trained by expectation-maximisation: tasks run the
forward-backward algorithm on their instrument days, each a sequence of one trading day, and Spark sums the
expected counts used to re-estimate the parameters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksentry.analytics.prices import candles
from ticksentry.config import SESSION_MINUTES
from ticksentry.functions.clock import in_trading_hours, session_slot, slot_start
from ticksentry.operators.bars import attach_symbols
from ticksentry.operators.frames import repartition_across_cores
from ticksentry.schemas import TOKEN_DAY
from ticksentry.session import register_pickle_by_value
from ticksentry.workspace import materialize

register_pickle_by_value(__name__)

REGIMES = ("calm", "busy", "frantic")

_DAYS_PER_CHUNK = 2048
_STATISTICS_SCHEMA = "statistic string, place int, value double"
_LABELLED_DAYS_SCHEMA = (
    "session_date date, token long, symbol string, mean_rate double, "
    "trades array<long>, state array<int>, probability array<double>"
)


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: initial probabilities (``start``), transition matrix (``moves``) and per-regime rate multiples."""

    start: np.ndarray
    moves: np.ndarray
    multiples: np.ndarray


def build_instrument_days(
    raw: DataFrame, instruments: DataFrame, prior_days: float = 3
) -> DataFrame:
    """Return one row per listed token and session with trades in trading hours, with its ``minutes`` and ``counts``.

    ``mean_rate`` is the token's trades per minute over all such sessions, smoothed with ``prior_days`` market-average
    sessions. Without smoothing, a single trade in a very illiquid instrument would be classified as frantic.
    """
    series = F.collect_list(
        F.struct(session_slot("bucket_start", 1).alias("minute"), "trades")
    )
    days = (
        candles(raw)
        .where(in_trading_hours("bucket_start"))
        .groupBy(*TOKEN_DAY)
        .agg(
            series.minute.alias("minutes"),
            series.trades.alias("counts"),
            F.sum("trades").alias("total"),
        )
    )
    days = materialize(days)
    token_window = Window.partitionBy("token")
    prior_trades = prior_days * (days.agg(F.avg("total")).first()[0] or 0)
    mean_daily_trades = (F.sum("total").over(token_window) + prior_trades) / (
        F.count("*").over(token_window) + prior_days
    )
    return attach_symbols(
        days.withColumn("mean_rate", mean_daily_trades / SESSION_MINUTES).drop("total"),
        instruments,
    )


def _iter_day_chunks(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Yield chunks of instrument days, each with its trade counts as a dense (minute, day) matrix."""
    for batch in batches:
        for start in range(0, len(batch), _DAYS_PER_CHUNK):
            chunk = batch.iloc[start : start + _DAYS_PER_CHUNK]
            trades = np.zeros((SESSION_MINUTES, len(chunk)))
            day_indices = np.repeat(np.arange(len(chunk)), chunk["minutes"].map(len))
            trades[np.concatenate(chunk["minutes"].tolist()), day_indices] = (
                np.concatenate(chunk["counts"].tolist())
            )
            yield chunk, trades


def _compute_emission_likelihoods(
    model: RegimeModel, trades: np.ndarray, mean_rates: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return emission likelihoods scaled by each minute's maximum, and the summed log-likelihood gain of those maxima
    over a constant rate. A day's zero-trade minutes share the same likelihoods, so they are computed once.
    """
    multiples = model.multiples[:, None]

    def scaled_poisson_likelihoods(
        counts: np.ndarray | int, rates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        log_ratio = counts * np.log(multiples) - (multiples - 1) * rates
        return np.exp(log_ratio - log_ratio.max(axis=0)), log_ratio.max(axis=0)

    minutes, days = np.nonzero(trades)
    (idle, idle_gain), (active, active_gain) = scaled_poisson_likelihoods(
        0, mean_rates
    ), scaled_poisson_likelihoods(trades[minutes, days], mean_rates[days])
    likelihoods = np.tile(idle, (len(trades), 1, 1))
    likelihoods[minutes, :, days] = active.T
    return (
        likelihoods,
        len(trades) * idle_gain.sum() + (active_gain - idle_gain[days]).sum(),
    )


def forward_backward(
    model: RegimeModel, trades: np.ndarray, mean_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward on a (minute, day) trade matrix. Return the (minute, regime, day) posteriors, the expected
    transition counts, and the model's log-likelihood gain over a constant rate."""
    posteriors, gain = _compute_emission_likelihoods(model, trades, mean_rates)
    predicted = [model.start[:, None]]
    for minute in range(len(trades)):
        posteriors[minute] *= predicted[minute]
        normalizer = posteriors[minute].sum(axis=0)
        posteriors[minute] /= normalizer
        gain += np.log(normalizer).sum()
        predicted.append(model.moves.T @ posteriors[minute])
    transition_weights = np.zeros_like(model.moves)
    for minute in reversed(range(len(trades) - 1)):
        smoothing_ratio = posteriors[minute + 1] / predicted[minute + 1]
        transition_weights += posteriors[minute] @ smoothing_ratio.T
        posteriors[minute] *= model.moves @ smoothing_ratio
    return posteriors, transition_weights * model.moves, gain


def _compute_expected_counts(
    model: RegimeModel, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for chunk, trades in _iter_day_chunks(batches):
        rates = chunk["mean_rate"].to_numpy()
        posteriors, transition_counts, gain = forward_backward(model, trades, rates)
        statistics = {
            "start": posteriors[0].sum(axis=1),
            "moves": transition_counts.ravel(),
            "trades": np.einsum("mrd,md->r", posteriors, trades),
            "exposure": posteriors.sum(axis=0) @ rates,
            "gain": [gain],
        }
        yield pd.DataFrame(
            [
                (name, *entry)
                for name, values in statistics.items()
                for entry in enumerate(values)
            ]
        )


def _initialize_model(days: DataFrame) -> RegimeModel:
    """Return a mostly calm initial model whose frantic multiple is the typical daily peak-to-mean trade ratio."""
    peak_ratio = (
        days.agg(
            F.try_divide(F.sum(F.array_max("counts")), F.sum("mean_rate"))
        ).first()[0]
        or 1.0
    )
    return RegimeModel(
        start=np.array([0.9, 0.08, 0.02]),
        moves=np.array([[0.98, 0.015, 0.005], [0.4, 0.5, 0.1], [0.4, 0.1, 0.5]]),
        multiples=np.array([0.1, peak_ratio / 5, peak_ratio]),
    )


def _aggregate_sufficient_statistics(model: RegimeModel, days: DataFrame) -> DataFrame:
    series = days.select("minutes", "counts", "mean_rate")
    expected_counts = series.mapInPandas(
        lambda batches: _compute_expected_counts(model, batches), _STATISTICS_SCHEMA
    )
    return expected_counts.groupBy("statistic", "place").sum("value")


def compute_likelihood_gain(model: RegimeModel, days: DataFrame) -> float:
    """Return the model's log-likelihood gain over constant rates on the output of :func:`build_instrument_days`."""
    return sum(
        value
        for statistic, _, value in _aggregate_sufficient_statistics(
            model, days
        ).collect()
        if statistic == "gain"
    )


def _run_em_step(
    model: RegimeModel, days: DataFrame, prior: RegimeModel
) -> tuple[RegimeModel, float]:
    """Run one EM step. Return the updated model, with regimes sorted by rate, and the input model's likelihood gain.

    ``prior`` counts as one pseudo-observation, so that an unobserved regime keeps reasonable parameters.
    """
    totals = {
        "start": prior.start.copy(),
        "moves": prior.moves.flatten(),
        "trades": prior.multiples.copy(),
        "exposure": np.ones(len(REGIMES)),
        "gain": np.zeros(1),
    }
    for statistic, index, value in _aggregate_sufficient_statistics(
        model, days
    ).collect():
        totals[statistic][index] += value
    multiples = totals["trades"] / totals["exposure"]
    order = np.argsort(multiples)
    start = totals["start"][order]
    transitions = totals["moves"].reshape(model.moves.shape)[np.ix_(order, order)]
    return (
        RegimeModel(
            start / start.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            multiples[order],
        ),
        *totals["gain"],
    )


def fit_regimes(
    days: DataFrame, tolerance: float = 0.0005, max_steps: int = 100
) -> RegimeModel:
    """Train on :func:`build_instrument_days` until the likelihood gain's relative improvement is within ``tolerance``.

    Raises ``RuntimeError`` if training doesn't converge within ``max_steps``.
    """
    model = prior = _initialize_model(days)
    gain = -np.inf
    for _ in range(max_steps):
        previous_gain, (model, gain) = gain, _run_em_step(model, days, prior)
        if gain - previous_gain <= tolerance * max(abs(gain), 1):
            return model
    raise RuntimeError(f"the regimes didn't converge within {max_steps} steps")


def label_minutes(days: DataFrame, model: RegimeModel) -> DataFrame:
    """Label every trading minute of :func:`build_instrument_days`, including idle ones, with its most likely ``regime``.

    ``probability`` is that regime's posterior given the whole day, and ``regime_rate`` is the token's expected trades
    per minute in that regime.
    """
    passthrough_columns = [*TOKEN_DAY, "symbol", "mean_rate"]

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, trades in _iter_day_chunks(batches):
            posteriors, *_ = forward_backward(
                model, trades, chunk["mean_rate"].to_numpy()
            )
            yield chunk[passthrough_columns].assign(
                trades=list(trades.T.astype("int64")),
                state=list(posteriors.argmax(axis=1).T.astype("int32")),
                probability=list(posteriors.max(axis=1).T),
            )

    exploded_minutes = F.posexplode(
        F.arrays_zip("trades", "state", "probability")
    ).alias("slot", "minute")
    minutes = days.mapInPandas(label_partition, _LABELLED_DAYS_SCHEMA).select(
        *passthrough_columns, exploded_minutes
    )
    state = F.col("minute.state")
    return minutes.select(
        "session_date",
        slot_start("slot", 1).alias("bucket_start"),
        "token",
        "symbol",
        "minute.trades",
        F.lit(list(REGIMES))[state].alias("regime"),
        F.least("minute.probability", F.lit(1.0)).alias("probability"),
        (F.lit(model.multiples.tolist())[state] * F.col("mean_rate")).alias(
            "regime_rate"
        ),
    )


def detect_activity_regimes(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Fit the regime model on the full history and label every trading minute."""
    days = materialize(
        repartition_across_cores(build_instrument_days(raw, instruments), *TOKEN_DAY)
    )
    return label_minutes(days, fit_regimes(days))
