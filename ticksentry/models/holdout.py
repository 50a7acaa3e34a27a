"""Train/holdout splits by session, so that a model is never evaluated on days it was trained on."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_SESSIONS = 2


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble named features into one array of doubles, in the mapping's order."""
    return F.array(*[feature.cast("double") for feature in features.values()]).alias(
        "features"
    )


def split_sessions(
    examples: DataFrame, sessions: Sequence[date], holdout_sessions: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training examples and those of the latest ``holdout_sessions``, with ``features`` as vectors."""
    if holdout_sessions < 1:
        raise ValueError("at least one session must be scored")
    is_holdout = F.col("session_date").isin(sorted(sessions)[-holdout_sessions:])
    examples = examples.withColumn("features", array_to_vector("features"))
    return examples.filter(~is_holdout), examples.filter(is_holdout)
