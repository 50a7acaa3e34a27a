"""Queries that train a model on the ticks and apply it."""

from pyspark.sql import DataFrame, SparkSession

from ticksentry.models import bar_fits, day_shapes, next_spike, regimes, trade_forecast
from ticksentry.plans.monitoring import load_bars
from ticksentry.sources.dataset import Dataset
from ticksentry.workspace import fresh_folder


def next_minute_spike_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a next-minute spike for the watched bars of the two latest sessions."""
    data = Dataset(spark, data_dir)
    model_path = f"{fresh_folder(spark, 'next-spike')}/model"
    return next_spike.predict_spike_probabilities(
        data.raw_ticks, data.instruments, data.baselines, model_path
    )


def trade_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each instrument's trade count over the next five minutes, for the two latest sessions."""
    return trade_forecast.forecast_trades(Dataset(spark, data_dir).raw_ticks)


def intraday_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments by their intraday trading profile."""
    return day_shapes.cluster_intraday_profiles(Dataset(spark, data_dir).raw_ticks)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each one-minute bar relative to its instrument."""
    return bar_fits.compute_anomaly_scores(load_bars(Dataset(spark, data_dir)))


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the relationship between new-order imbalance and price change for each instrument."""
    return bar_fits.fit_price_impact(load_bars(Dataset(spark, data_dir)))


def activity_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading minute of each listed instrument's active days as calm, busy or frantic."""
    data = Dataset(spark, data_dir)
    return regimes.detect_activity_regimes(data.raw_ticks, data.instruments)
