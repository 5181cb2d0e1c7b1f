"""Graph algorithms built on iterative joins. Each step's checkpoint replaces the previous one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import Store, materialize, workspace

_MAX_PAGE_RANK_ITERATIONS = 200
_PAGE_RANK_STATE_COLUMNS = ("strength", "score", "residual", "direction")


def connected_components(edges: DataFrame, store: Store = materialize) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. Each iteration roughly halves
    path lengths, and the edge count never grows. The result is materialized with ``store``.
    """
    high = greatest(*edges.columns).alias("high")
    low = least(*edges.columns).alias("low")
    oriented_edges = edges.select(high, low).filter("high != low")

    def get_min_neighbours(df: DataFrame, node_alias: str) -> DataFrame:
        return df.groupBy(col("high").alias(node_alias)).agg(
            F.min("low").alias("lowest")
        )

    with workspace(edges.sparkSession, latest=1) as checkpoint:
        oriented_edges = checkpoint(oriented_edges.distinct())
        while not _is_star_forest(oriented_edges):
            large_star = lookup(
                oriented_edges,
                {"low": get_min_neighbours(oriented_edges, "low")},
                "left",
            )
            large_star = checkpoint(
                large_star.select("high", coalesce("lowest", "low").alias("low"))
            )
            small_star = lookup(
                large_star, {"high": get_min_neighbours(large_star, "high")}
            ).select(
                explode(array("high", "low")).alias("high"), col("lowest").alias("low")
            )
            oriented_edges = checkpoint(small_star.filter("high != low").distinct())
        nodes = explode(array("high", "low")).alias("node")
        return store(
            oriented_edges.select(nodes, col("low").alias("component")).distinct()
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether, for every node, all incident edges have the same lower endpoint."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    conflict_flags = endpoints.groupBy("node").agg(
        (F.min("low") != F.max("low")).alias("torn")
    )
    return conflict_flags.filter("torn").isEmpty()


def page_rank(
    weighted_degrees: DataFrame,
    gather: Callable[[DataFrame], DataFrame],
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in an undirected weighted graph.

    ``weighted_degrees`` has each node's positive total edge weight as ``strength``. The graph is
    defined by ``gather``, which takes a ``value`` per node and returns rows of ``node`` and
    ``value`` that add up to the weighted sum of each node's neighbours' values.

    On an undirected graph the linear system is symmetric once nodes are scaled by their inverse
    weighted degree, so the conjugate gradient method solves it in far fewer passes over the edges
    than power iteration. Iteration stops once the residual guarantees that every score's relative
    error is within ``tolerance``.
    """
    num_nodes, total_weight = weighted_degrees.agg(
        count("*"), F.sum("strength")
    ).first()
    if not num_nodes:
        return weighted_degrees.select("node", lit(0.0).alias("score"))

    strength, score, residual, direction, matvec = map(
        col, (*_PAGE_RANK_STATE_COLUMNS, "image")
    )
    teleport = (1 - damping) / num_nodes
    stationary = strength / total_weight

    def with_matvec(state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the system matrix and the search direction."""
        messages = gather(state.select("node", (direction / strength).alias("value")))
        grouped = state.unionByName(messages, allowMissingColumns=True).groupBy("node")
        state_cols = [F.max(name).alias(name) for name in _PAGE_RANK_STATE_COLUMNS]
        matvec_expr = F.max(direction) - damping * F.sum("value")
        return grouped.agg(*state_cols, matvec_expr.alias("image"))

    # The first step moves from zero to an initial guess that sums to 1. Later steps keep that sum.
    initial_guess = teleport + damping * stationary
    state = weighted_degrees.withColumns(
        dict(score=lit(0.0), residual=lit(teleport), direction=initial_guess)
    )
    convergence_metrics = F.sum(residual * residual / strength), _error_bound(
        teleport, stationary, damping
    )
    curvature = F.sum(direction * matvec / strength)
    norm = None
    with workspace(weighted_degrees.sparkSession, latest=1) as checkpoint:
        for _ in range(_MAX_PAGE_RANK_ITERATIONS):
            state = checkpoint(with_matvec(state))
            step_size = norm / state.agg(curvature).first()[0] if norm else 1.0
            state = state.withColumns(
                {
                    "score": score + step_size * direction,
                    "residual": residual - step_size * matvec,
                }
            )
            new_norm, error = state.agg(*convergence_metrics).first()
            if error * (1 + tolerance) <= tolerance:
                return materialize(state.select("node", "score"), "ranks")
            beta, norm = new_norm / norm if norm else 0.0, new_norm
            state = state.withColumn("direction", residual + beta * direction)
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}.")


def _error_bound(teleport: float, stationary: Column, damping: float) -> Column:
    """Bound the error of any score, relative to the larger of its estimated and exact values.

    If every absolute residual is at most ``r * (teleport + stationary * (1 - damping) / 2)``, then
    every error is at most ``r * (exact score + stationary / 2)``.
    """
    r = F.max(F.abs("residual") / (teleport + stationary * ((1 - damping) / 2)))
    return r * (1 + F.max(stationary / greatest("score", lit(teleport))) / 2)
