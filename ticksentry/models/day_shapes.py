"""K-means clustering of instruments by intraday trading profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksentry.analytics.intraday import (
    QUARTER_HOURS_PER_SESSION,
    quarter_hour_volumes,
)
from ticksentry.functions.arithmetic import zero_if_null
from ticksentry.workspace import materialize

_SEEDS = range(50)
MAX_STEPS = 300


def build_intraday_profiles(raw: DataFrame, min_trades: int) -> DataFrame:
    """Return each token with at least ``min_trades`` trades and its ``shape``: the share of trades per quarter hour."""
    trades_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "trades")))
    token_trades = (
        quarter_hour_volumes(raw)
        .groupBy("token")
        .agg(trades_by_slot.alias("by_slot"), F.sum("trades").alias("trades"))
    )
    slots = F.sequence(F.lit(0), F.lit(QUARTER_HOURS_PER_SESSION - 1))
    profile = F.transform(
        slots,
        lambda slot: zero_if_null(F.try_element_at("by_slot", slot)) / F.col("trades"),
    )
    return token_trades.filter(F.col("trades") >= min_trades).select(
        "token", "trades", profile.alias("shape")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` label. If k-means leaves a cluster empty or doesn't converge, retry with the next seed."""
    if profiles.select("shape").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", F.col("shape"))
    features = profiles.withColumn("features", array_to_vector("shape"))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_STEPS,
            tol=1e-6,
            predictionCol="cluster",
        ).fit(features)
        if (
            model.summary.numIter < MAX_STEPS
            and sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ):
            return model.transform(features)
    raise RuntimeError(
        f"k-means converged to no split into {num_clusters} clusters within {MAX_STEPS} steps"
    )


def cluster_intraday_profiles(
    raw: DataFrame, num_clusters: int = 4, min_trades: int = 50
) -> DataFrame:
    """Return each token's cluster id (the cluster's lowest token) and its profile's distance to the centroid."""
    assignments = _assign_clusters(
        materialize(build_intraday_profiles(raw, min_trades)), num_clusters
    )
    centroid = F.array(
        *[F.avg(F.get("shape", slot)) for slot in range(QUARTER_HOURS_PER_SESSION)]
    )
    # One row per cluster, so the broadcast has a fixed size.
    centroids = F.broadcast(
        assignments.groupBy("cluster").agg(
            F.min("token").alias("cluster_id"), centroid.alias("centre")
        )
    )
    squared_diffs = F.zip_with(
        "shape", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster").select(
        "token", "trades", "cluster_id", distance.alias("distance")
    )
