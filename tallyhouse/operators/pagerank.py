"""Weighted PageRank for undirected graphs, with a guaranteed error bound for every node.

The scores solve ``s - d * flow(s) = 1 - d``. On an undirected graph this system is symmetric and
positive definite once nodes are weighted by their inverse total weight. It can therefore be solved
by the conjugate gradient method, in less than half the passes over the edges of power iteration.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tallyhouse.sources.scratch import WriteResult, write_scratch

DAMPING = 0.85
# Safety limit only: at this damping factor the error drops by over 40% per iteration on any graph.
MAX_ITERATIONS = 200


def pagerank(
    nodes_df: DataFrame,
    key: str,
    aggregate_neighbors: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Add a PageRank ``score`` to nodes, given their ``key`` and their edges' ``total_weight``.

    ``aggregate_neighbors`` takes and returns ``key, value`` rows, computing the edge-weighted sum
    of each node's neighbor values. The edges themselves do not need to be materialized.

    Scores average 1. The system's inverse is non-negative, so once every absolute residual is at
    most ``tolerance * (1 - d)``, every score has a relative error of at most ``tolerance``.
    """
    weight = col("total_weight")
    score = col("score")
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")

    def weighted_dot(left: Column, right: Column) -> Column:
        return F.sum(left * right / weight)

    def apply_matrix(state_df: DataFrame, vector: Column) -> WriteResult:
        """Multiply the system matrix by ``vector`` and checkpoint the state to scratch storage."""
        neighbor_sums_df = aggregate_neighbors(
            state_df.select(key, (vector / weight).alias("value"))
        )
        # Both sides have one row per node. Use a sort-merge join so that neither is broadcast
        # through the driver on every iteration.
        joined_df = state_df.join(neighbor_sums_df.hint("merge"), key)
        matvec_df = joined_df.withColumn("image", vector - DAMPING * col("value"))
        return write_scratch(
            matvec_df.drop("value"), curvature=weighted_dot(vector, matvec)
        )

    nodes_checkpoint = write_scratch(nodes_df, mean_weight=avg(weight))
    if not nodes_checkpoint.count:
        return nodes_checkpoint.rows.withColumn("score", lit(None).cast("double"))
    initial_score = (
        1 - DAMPING + DAMPING * weight / nodes_checkpoint.metrics["mean_weight"]
    )
    checkpoint = apply_matrix(
        nodes_checkpoint.rows.withColumn("score", initial_score), score
    )
    state_df = checkpoint.rows.withColumns(
        {"residual": 1 - DAMPING - matvec, "direction": lit(0.0)}
    )

    previous_norm_sq = 1.0
    for _ in range(MAX_ITERATIONS):
        norm_sq, max_residual = state_df.agg(
            weighted_dot(residual, residual), F.max(F.abs(residual))
        ).first()
        if max_residual <= tolerance * (1 - DAMPING):
            # Adding the residual gives one more power iteration for free and keeps scores
            # above 1 - d.
            return state_df.select(*nodes_df.columns, (score + residual).alias("score"))
        state_df = state_df.withColumn(
            "direction", residual + norm_sq / previous_norm_sq * direction
        )
        previous_checkpoint = checkpoint
        checkpoint = apply_matrix(state_df, direction)
        previous_checkpoint.folder.discard()
        step_size = norm_sq / checkpoint.metrics["curvature"]
        previous_norm_sq = norm_sq
        state_df = checkpoint.rows.withColumns(
            {
                "score": score + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
    raise RuntimeError(f"PageRank did not converge in {MAX_ITERATIONS} passes")
