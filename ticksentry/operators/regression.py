"""Per-group least-squares linear regression, from moments that Spark aggregates before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_lines(points: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning ``observations``, ``slope``, ``intercept`` and ``correlation``.

    Slope and intercept are null if ``x`` is constant, and the correlation is null if either column is. Constant columns
    are detected by comparing min and max, because floating-point error can give them a tiny nonzero variance.
    """
    moments = points.groupBy(*keys).agg(
        F.count("*").alias("observations"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.when(F.min(x) < F.max(x), F.var_pop(x)).alias("var_x"),
        F.when(F.min(y) < F.max(y), F.var_pop(y)).alias("var_y"),
        F.covar_pop(x, y).alias("covariance"),
    )
    slope = F.try_divide("covariance", "var_x")
    return moments.select(
        *keys,
        "observations",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.try_divide("covariance", F.sqrt(F.col("var_x") * F.col("var_y"))).alias(
            "correlation"
        ),
    )
