"""Weighted PageRank by power iteration with extrapolation, using the same algorithm at any scale.

When dangling nodes (those without outgoing weight) distribute their score uniformly, PageRank is the solution of
``mass = 1 + damping * inflow(mass)``, normalized to sum to 1. That equation's error at a node is its *residual*.
A step propagates the residuals along the links with one join and one sum. After a few steps, the masses are updated with
the linear combination of step results that minimizes the residual, as in restarted GMRES; this needs only a small Gram matrix.
Unit weights are used if they leave a smaller residual, so convergence is never slower than plain power iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksentry.operators.frames import union_by_name
from ticksentry.operators.joins import lookup_join
from ticksentry.workspace import Snapshot, materialize

STEPS_PER_PASS = 10
_STEP_COLUMNS = [f"wave_{step}" for step in range(STEPS_PER_PASS + 1)]


def _propagate_residuals(state: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's ``mass``, its residual (``wave_0``) and its inflow at each later step (``wave_<step>``).

    The links are shuffled once for all steps. Every node has an extra self-loop, flagged ``carries``, to preserve its state.
    """
    for step, step_col in enumerate(_STEP_COLUMNS[1:], 1):
        carried_columns = [
            F.expr(f"sum(if(carries, {name}, 0d)) AS {name}")
            for name in ("mass", *_STEP_COLUMNS[:step])
        ]
        inflow = F.sum(F.col("share") * F.col(_STEP_COLUMNS[step - 1])).alias(step_col)
        contributions = links.join(state.hint("shuffle_hash"), "node")
        state = contributions.groupBy(F.col("target").alias("node")).agg(
            *carried_columns, inflow
        )
    return state


def _weighted_step_sum(weights: np.ndarray) -> Column:
    return sum(
        F.col(step_col) * weight
        for step_col, weight in zip(_STEP_COLUMNS, weights.tolist())
    )


def _remaining_residual(weights: np.ndarray) -> Column:
    """Return the residual after adding the weighted sum of all step columns but the last to the masses."""
    return _weighted_step_sum(np.append(1, weights) - np.append(weights, 0))


def _compute_next_state(step_results: DataFrame) -> tuple[DataFrame, float]:
    """Return the next masses and residuals, and the largest residual relative to its node's mass."""
    deltas = [
        f"({step_col} - {next_col})"
        for step_col, next_col in zip(_STEP_COLUMNS, _STEP_COLUMNS[1:])
    ]
    dot_products = [
        f"sum({left} * {right})"
        for left in deltas
        for right in (*deltas, _STEP_COLUMNS[0])
    ]
    augmented_gram = np.nan_to_num(
        np.array(step_results.selectExpr(dot_products).first(), float)
    ).reshape(len(deltas), -1)
    scale = np.sqrt(np.diag(augmented_gram)) + 1e-150
    best_weights = (
        np.linalg.lstsq(
            augmented_gram[:, :-1] / np.outer(scale, scale),
            augmented_gram[:, -1] / scale,
            rcond=1e-13,
        )[0]
        / scale
    )

    candidates = [
        (F.col("mass") + _weighted_step_sum(weights), _remaining_residual(weights))
        for weights in (best_weights, np.ones(len(deltas)))
    ]
    norms = [
        F.array(
            F.sum(F.abs(residual)), F.max(F.abs(residual) / F.greatest(mass, F.lit(1)))
        )
        for mass, residual in candidates
    ]
    (_, max_residual), (mass, residual) = min(
        zip(step_results.agg(*norms).first(), candidates), key=lambda pair: pair[0]
    )
    return (
        step_results.select(
            "node", mass.alias("mass"), residual.alias(_STEP_COLUMNS[0])
        ),
        max_residual,
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of every distinct ``node``, given edges ``(node, target, weight)`` between them.

    Iterates until the scores' relative error is about ``tolerance``. Each pass is materialized in the shared workspace.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and the tolerance above 0"
        )
    positive_edges = edges.filter(F.col("weight") > 0)
    out_weights = positive_edges.groupBy("node").agg(F.sum("weight").alias("total"))
    transitions = lookup_join(
        positive_edges, out_weights, ["node"], salt_by=["target"]
    ).select(
        "node", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    with Snapshot(
        union_by_name(
            transitions,
            nodes.selectExpr(
                "node", "node AS target", "0d AS share", "true AS carries"
            ),
        )
    ) as links:
        snapshot = Snapshot(
            _propagate_residuals(
                links.filter("carries").selectExpr(
                    "node", "0d AS mass", "1d AS wave_0"
                ),
                links,
            )
        )
        while True:
            with snapshot as step_results:
                state, max_residual = _compute_next_state(step_results)
                if (max_residual or 0) <= tolerance * (1 - damping):
                    score = F.col("mass") / state.agg(F.sum("mass")).scalar()
                    return materialize(state.select("node", score.alias("score")))
                snapshot = Snapshot(_propagate_residuals(state, links))
