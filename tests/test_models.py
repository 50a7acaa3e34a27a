"""Tests for the ML models: holdout accuracy, absence of look-ahead bias, and recovery of known structure."""

from collections import defaultdict
from datetime import time
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.building import (
    THURSDAY,
    make_bar_ticks,
    baselines,
    create_df,
    instruments,
    raw_ticks,
    make_trade,
)
from tests.comparing import assert_same_rows, run_named_sql, values
from ticksentry.config import SESSION_MINUTES
from ticksentry.functions.clock import session_time
from ticksentry.models import day_shapes, next_spike, regimes, trade_forecast
from ticksentry.operators.frames import collect_session_dates
from ticksentry.operators.trading_days import filter_until_cutoff
from ticksentry.plans import learning
from ticksentry.sources.dataset import Dataset
from ticksentry.workspace import materialize


def test_forecast_beats_naive_and_constant_baselines_on_holdout_sessions(
    spark, data_dir
):
    forecasts = values(
        learning.trade_count_forecast(spark, data_dir),
        "trades",
        "next_trades",
        "forecast",
    )
    log_trades, log_next_trades, log_forecast = np.log1p(forecasts).T
    mse = ((log_forecast - log_next_trades) ** 2).mean()
    assert (log_forecast >= 0).all()
    assert mse < log_next_trades.var()
    assert mse <= 0.8 * ((log_trades - log_next_trades) ** 2).mean()


@pytest.mark.parametrize("model", ["spike", "forecast"])
def test_features_do_not_change_when_later_ticks_arrive(spark, hostile_dir, model):
    dataset = Dataset(spark, hostile_dir)

    def build_morning_features(raw_df):
        if model == "spike":
            examples_df = next_spike.build_spike_examples(
                raw_df, dataset.instruments, dataset.baselines
            )
        else:
            examples_df = trade_forecast.build_forecast_examples(raw_df)
        is_morning = (examples_df.session_date == THURSDAY) & (
            examples_df.bucket_start < session_time(time(10))
        )
        return examples_df.where(is_morning).select("bucket_start", "token", "features")

    thursday_morning_df = filter_until_cutoff(
        dataset.raw_ticks.where(f"session_date = '{THURSDAY}'"),
        time(9, 59, 59, 999_999),
    )
    point_in_time_df = dataset.raw_ticks.where(f"session_date < '{THURSDAY}'").union(
        thursday_morning_df
    )
    assert_same_rows(
        build_morning_features(point_in_time_df),
        build_morning_features(dataset.raw_ticks),
    )


def test_models_fall_back_to_naive_predictions_without_history(spark, tmp_path):
    raw_df = raw_ticks(spark, make_bar_ticks("09:15", trades=2))
    predictions_df = next_spike.predict_spike_probabilities(
        raw_df, instruments(spark), baselines(spark), str(tmp_path / "model")
    )
    assert values(predictions_df, "probability") == [(0.5,)]
    assert values(trade_forecast.forecast_trades(raw_df), "forecast") == [(2.0,)]


def test_each_intraday_profile_is_assigned_to_nearest_centroid(spark, data_dir):
    trade_counts = defaultdict(lambda: np.zeros(25))
    for row in run_named_sql(data_dir, "intraday_profile"):
        trade_counts[row["token"]][row["slot"]] = row["trades"]
    profiles = {
        token: slot_counts / slot_counts.sum()
        for token, slot_counts in trade_counts.items()
        if slot_counts.sum() >= 50
    }
    assignments = values(
        learning.intraday_shape_clusters(spark, data_dir),
        "token",
        "cluster_id",
        "distance",
    )
    tokens_by_cluster = defaultdict(list)
    for token, cluster_id, _ in assignments:
        tokens_by_cluster[cluster_id].append(token)
    centroids = {
        min(tokens): np.mean([profiles[token] for token in tokens], axis=0)
        for tokens in tokens_by_cluster.values()
    }

    assert [token for token, *_ in assignments] == sorted(profiles)
    assert len(centroids) == 4
    for token, cluster_id, distance in assignments:
        distances = {
            centroid_id: np.linalg.norm(profiles[token] - centroid)
            for centroid_id, centroid in centroids.items()
        }
        assert (
            distances[cluster_id] == min(distances.values()) == pytest.approx(distance)
        )


def test_each_distinct_profile_forms_a_cluster_when_fewer_than_k(spark):
    raw_df = raw_ticks(
        spark,
        [
            make_trade("09:15", 1),
            make_trade("09:15", 2),
            make_trade("09:16", 2),
            make_trade("15:29", 3),
        ],
    )
    clusters_df = day_shapes.cluster_intraday_profiles(raw_df, min_trades=1)
    assert values(clusters_df, "token", "cluster_id", "distance") == [
        (1, 1, 0.0),
        (2, 1, 0.0),
        (3, 3, 0.0),
    ]


TRUE_MODEL = regimes.RegimeModel(
    start=np.array([0.7, 0.2, 0.1]),
    moves=np.array([[0.95, 0.04, 0.01], [0.1, 0.85, 0.05], [0.1, 0.1, 0.8]]),
    multiples=np.array([0.1, 1.2, 6.0]),
)


def test_forward_backward_matches_brute_force_path_enumeration():
    trades, rate = np.array([0, 3, 14, 0, 1]), 2.0
    emissions = TRUE_MODEL.multiples ** trades[:, None] * np.exp(
        -TRUE_MODEL.multiples * rate
    )
    state_weights = np.zeros((5, 3))
    transition_weights = np.zeros((3, 3))
    for path in product(range(3), repeat=5):
        weight = (
            TRUE_MODEL.start[path[0]]
            * TRUE_MODEL.moves[path[:-1], path[1:]].prod()
            * emissions[range(5), path].prod()
        )
        state_weights[range(5), path] += weight
        np.add.at(transition_weights, (path[:-1], path[1:]), weight)
    posteriors, transition_counts, log_likelihood_gain = regimes.forward_backward(
        TRUE_MODEL, trades[:, None], np.array([rate])
    )
    assert posteriors[:, :, 0] == pytest.approx(state_weights / state_weights[0].sum())
    assert transition_counts == pytest.approx(
        transition_weights / state_weights[0].sum()
    )
    assert log_likelihood_gain == pytest.approx(
        np.log(state_weights[0].sum()) + 5 * rate
    )


def test_recovers_simulated_regimes_on_holdout_data(spark):
    rng = np.random.default_rng(5)
    rate = 6.0
    num_tokens = 40
    true_states = np.zeros((num_tokens, SESSION_MINUTES), dtype=int)
    for token, minute in product(range(num_tokens), range(1, SESSION_MINUTES)):
        true_states[token, minute] = rng.choice(
            3, p=TRUE_MODEL.moves[true_states[token, minute - 1]]
        )
    rows = [
        (
            THURSDAY,
            token,
            "AAA",
            np.flatnonzero(counts).tolist(),
            counts[counts > 0].tolist(),
            rate,
        )
        for token, counts in enumerate(
            rng.poisson(TRUE_MODEL.multiples[true_states] * rate)
        )
    ]
    schema = "session_date date, token long, symbol string, minutes array<long>, counts array<long>, mean_rate double"
    model = regimes.fit_regimes(create_df(spark, schema, rows[:30]))
    labels = values(
        regimes.label_minutes(create_df(spark, schema, rows[30:]), model),
        "token",
        "bucket_start",
        "regime",
    )

    assert model.multiples == pytest.approx(TRUE_MODEL.multiples, rel=0.1)
    assert (
        np.mean(
            [regimes.REGIMES.index(regime) for *_, regime in labels]
            == true_states[30:].ravel()
        )
        > 0.97
    )


def test_every_trading_minute_is_assigned_a_regime(spark):
    sparse_trades = [
        make_trade(f"{hour}:{minute}0") for hour in range(10, 15) for minute in range(6)
    ]
    raw_df = raw_ticks(
        spark,
        sparse_trades
        + [make_trade("12:05")] * 60
        + [make_trade("12:05", token=99), make_trade("16:00")],
    )
    labels = values(
        regimes.detect_activity_regimes(raw_df, instruments(spark)), "trades", "regime"
    )
    assert len(labels) == SESSION_MINUTES
    assert set(labels) == {(0, "calm"), (1, "calm"), (60, "frantic")}


def test_regimes_improve_holdout_likelihood_and_separate_activity_levels(
    spark, data_dir
):
    dataset = Dataset(spark, data_dir)
    instrument_days_df = materialize(
        regimes.build_instrument_days(dataset.raw_ticks, dataset.instruments)
    )
    is_holdout = instrument_days_df.session_date.isin(
        collect_session_dates(instrument_days_df)[-3:]
    )
    model = regimes.fit_regimes(instrument_days_df.where(~is_holdout))
    underfit_model = regimes.fit_regimes(
        instrument_days_df.where(~is_holdout), tolerance=10
    )
    assert (
        regimes.compute_likelihood_gain(model, instrument_days_df.where(is_holdout))
        > regimes.compute_likelihood_gain(
            underfit_model, instrument_days_df.where(is_holdout)
        )
        > 0
    )
    median_trades = dict(
        regimes.label_minutes(instrument_days_df.where(is_holdout), model)
        .groupBy("regime")
        .agg({"trades": "median"})
        .collect()
    )
    assert median_trades["calm"] < median_trades["busy"] < median_trades["frantic"] / 2


def test_training_raises_if_not_converged_within_max_steps(
    spark, data_dir, monkeypatch
):
    dataset = Dataset(spark, data_dir)
    with pytest.raises(RuntimeError, match="converge"):
        regimes.fit_regimes(
            regimes.build_instrument_days(dataset.raw_ticks, dataset.instruments),
            max_steps=1,
        )
    monkeypatch.setattr(day_shapes, "MAX_STEPS", 1)
    monkeypatch.setattr(day_shapes, "_SEEDS", [0])
    with pytest.raises(RuntimeError, match="converge"):
        day_shapes.cluster_intraday_profiles(dataset.raw_ticks)
