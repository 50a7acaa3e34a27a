"""Per-instrument models of bars, fitted in closed form from aggregated moments."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.analytics.prices import with_log_return
from ticksentry.operators.regression import fit_lines
from ticksentry.schemas import BAR_KEY
from ticksentry.workspace import materialize

_FEATURES = ("trade_count", "traded_qty", "buy_orders", "sell_orders")
_LOWER_TRIANGLE = [
    (row, column)
    for column, row in combinations_with_replacement(range(len(_FEATURES)), 2)
]


def _fit_gaussians(features: DataFrame, ridge: float) -> DataFrame:
    """Fit a Gaussian per token: ``model_bars``, means ``mean_i`` and the covariance's Cholesky factor ``root_i_j``."""
    models = features.groupBy("token").agg(
        F.count("*").alias("model_bars"),
        *[F.avg(name).alias(f"mean_{i}") for i, name in enumerate(_FEATURES)],
        *[
            F.covar_pop(_FEATURES[i], _FEATURES[j]).alias(f"root_{i}_{j}")
            for i, j in _LOWER_TRIANGLE
        ],
    )
    for i, j in _LOWER_TRIANGLE:
        residual = F.col(f"root_{i}_{j}") - sum(
            F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}") for k in range(j)
        )
        models = models.withColumn(
            f"root_{i}_{j}",
            F.sqrt(residual + ridge) if i == j else residual / F.col(f"root_{j}_{j}"),
        )
    return models


def compute_anomaly_scores(
    bars: DataFrame, min_bars: int = 30, ridge: float = 0.01
) -> DataFrame:
    """Score each bar by its squared Mahalanobis distance from its token's mean log trades, volume and orders.

    ``ridge`` is added to every variance, which keeps the covariance invertible when a feature is constant.
    """
    log_columns = [
        F.log1p(F.greatest(name, F.lit(0))).alias(name) for name in _FEATURES
    ]
    features = materialize(bars.select(*BAR_KEY, *log_columns))
    scored = features.join(
        _fit_gaussians(features, ridge).filter(F.col("model_bars") >= min_bars), "token"
    )
    for i, name in enumerate(_FEATURES):
        conditional_mean = F.col(f"mean_{i}") + sum(
            F.col(f"root_{i}_{k}") * F.col(f"white_{k}") for k in range(i)
        )
        scored = scored.withColumn(
            f"white_{i}", (F.col(name) - conditional_mean) / F.col(f"root_{i}_{i}")
        )
    score = sum(
        F.col(f"white_{i}") * F.col(f"white_{i}") for i in range(len(_FEATURES))
    )
    return scored.select(*BAR_KEY, "model_bars", score.alias("score"))


def fit_price_impact(
    bars: DataFrame, min_observations: int = 5, minutes: int = 1
) -> DataFrame:
    """Fit a per-token linear regression of each bar's log return on its imbalance of new buy and sell orders."""
    total_orders = F.col("buy_orders") + F.col("sell_orders")
    observations = (
        with_log_return(bars.filter(F.col("vwap") > 0), "vwap", minutes)
        .filter(total_orders > 0)
        .withColumn(
            "balance", (F.col("buy_orders") - F.col("sell_orders")) / total_orders
        )
    )
    return (
        fit_lines(observations, ["token"], x="balance", y="log_return")
        .filter(
            (F.col("observations") >= min_observations) & F.col("slope").isNotNull()
        )
        .select(
            "token",
            "observations",
            "slope",
            "intercept",
            F.pow("correlation", 2).alias("r_squared"),
        )
    )
