"""Exact top-k maximum inner product search over vectors bucketed by norm.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk 2015). An inner product equals the product of the
two norms and the cosine, so a query's current k-th best score and a bucket's maximum norm give the
minimum cosine for a match in that bucket. If it exceeds 1, that bucket and all later ones are
skipped. A high threshold allows coordinate-based pruning; a low one only norm-based pruning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.tables import is_finite_vector, deduplicate_by_id
from tillhouse.llm.tasks import to_padded_matrix, prepare_workers
from tillhouse.operators.ranking import top_n_per_group, with_running_totals
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.sources.scratch import materialize, workspace

# Components and scores up to this magnitude fit in int64, with headroom for rounding.
_MAX_MAGNITUDE = 9 * 10**18
_NO_SCORE = np.iinfo(np.int64).min + 1
# Bounds are computed in floating point and relaxed so that rounding error never prunes a match.
_BOUND_TOLERANCE = 1e-6

_FOCUS_COORDINATES = 3
_QUERY_BATCH_SIZE = 1024
_SMALLEST_BUCKET = 64
_LARGEST_BUCKET = 1024
_SHORTEST_SHARE = 0.9


def quantise_vector(vector: Column, scale: int) -> Column:
    """Scale and floor each component. Return null if any is null, non-finite or out of range."""
    scaled = transform(vector, lambda component: component.cast("double") * scale)
    is_valid = is_finite_vector(scaled) & forall(
        scaled, lambda x: F.abs(x) <= _MAX_MAGNITUDE
    )
    return when(is_valid, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_size: int = 16_384,
    block_size: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query.

    Both inputs need ``vec_id`` and an integer ``vector``. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact ``score``; ties are broken by the smaller id. Scores beyond
    9e18, roughly the int64 limit, are clipped. Vectors that are null or contain a null are
    excluded. Vectors with fewer dimensions are zero-padded.

    Vectors are sharded by norm and queries are partitioned into blocks; each task searches one
    shard for one block. The shard with the largest norms is searched first. Each query is then
    routed only to the remaining shards whose maximum norm could improve on those results.

    Rows with a null id are dropped, and duplicate ids keep the row with the greatest vector.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_workers()
    with workspace(vectors.sparkSession) as store:
        queries = store(_with_norms(queries))
        num_blocks = max(math.ceil(queries.count() / block_size), 1)
        queries = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks)))
        norm_order = [desc("length"), "vec_id"]
        shards = with_running_totals(
            store(_with_norms(vectors)), norm_order, store, place=lit(1)
        )
        shards = shards.withColumn("shard", expr(f"(place - 1) DIV {shard_size}")).drop(
            "place"
        )

        def search_shards(query_df: DataFrame, shard_df: DataFrame) -> DataFrame:
            block_id = _explode_range(num_blocks)
            tiles = _group_by_tile(query_df).cogroup(
                _group_by_tile(shard_df.withColumn("block", block_id))
            )
            return tiles.applyInArrow(
                lambda block, shard: _search_tile(block, shard, k, skip_own_id),
                "query_id long, vec_id long, score long",
            )

        initial_cols = {"shard": lit(0).cast("long"), "floor": lit(_NO_SCORE)}
        initial_matches = store(
            search_shards(queries.withColumns(initial_cols), shards.filter("shard = 0"))
        )

        kth_best = when(F.count("*") == k, F.min("score")).alias("floor")
        thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
            kth_best
        )
        other_shards = shards.filter("shard > 0")
        max_norms = store(
            other_shards.groupBy("shard").agg(F.max("length").alias("longest"))
        )
        routed_queries = (
            queries.join(thresholds, "vec_id", "left")
            .withColumn("floor", coalesce("floor", lit(_NO_SCORE)))
            .withColumn("shard", _explode_range(1 + max_norms.count()))
            .join(max_norms, "shard")
            .filter(
                col("length") * col("longest") * (1 + _BOUND_TOLERANCE) >= col("floor")
            )
        )
        matches = initial_matches.unionByName(
            search_shards(routed_queries, other_shards)
        )
        top_k = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
        return materialize(
            top_k.selectExpr("query_id", "place AS rank", "vec_id", "score"), "top"
        )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _group_by_tile(rows: DataFrame) -> GroupedData:
    """Group by tile, fixing the partition count so Spark won't coalesce small, CPU-heavy tasks."""
    return rows.repartition(get_shuffle_partitions(rows), "shard", "block").groupBy(
        "shard", "block"
    )


def _with_norms(vectors: DataFrame) -> DataFrame:
    """Return the valid, deduplicated vectors with their L2 norm in ``length``."""
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    norms_df = deduplicate_by_id(typed_df, "vec_id", "vector").withColumn(
        "length", sqrt(squared_norm)
    )
    return norms_df.dropna(subset="length")


@dataclass(frozen=True)
class VectorBatch:
    """The ids, components and L2 norms of a batch of vectors."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> VectorBatch:
        """Build a batch from the ``vec_id``, ``vector`` and ``length`` columns."""
        values = to_padded_matrix(table["vector"], np.int64)
        return cls(table["vec_id"].to_numpy(), values, table["length"].to_numpy())

    def __getitem__(self, rows: slice | np.ndarray) -> VectorBatch:
        return VectorBatch(self.ids[rows], self.values[rows], self.lengths[rows])

    def widened(self, dimensions: int) -> VectorBatch:
        """Return the batch zero-padded to ``dimensions`` components."""
        padding = dimensions - self.values.shape[1]
        return VectorBatch(
            self.ids, np.pad(self.values, [(0, 0), (0, padding)]), self.lengths
        )

    def directions(self) -> np.ndarray:
        """Return the vectors normalised to unit length. Zero vectors stay zero."""
        return self.values / np.maximum(self.lengths, 1)[:, None]

    def products(self, other: VectorBatch) -> np.ndarray:
        """Compute exact pairwise inner products. Float64 partial sums are exact below 2 ** 53."""
        float_scores = (
            self.values.astype(np.float64) @ other.values.astype(np.float64).T
        )
        scores = float_scores.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE).astype(np.int64)
        if self.lengths.max(initial=0) * other.lengths.max(initial=0) < 2.0**52:
            return scores
        return np.where(
            np.abs(scores) < _MAX_MAGNITUDE, self.values @ other.values.T, scores
        )


def _bucket_by_norm(shard: VectorBatch) -> Iterator[VectorBatch]:
    """Split vectors sorted by descending norm into size-bounded buckets at each 10% drop."""
    start, neg_norms = 0, -shard.lengths
    while start < len(neg_norms):
        num_similar = (
            np.searchsorted(neg_norms, _SHORTEST_SHARE * neg_norms[start], "right")
            - start
        )
        end = start + np.clip(num_similar, _SMALLEST_BUCKET, _LARGEST_BUCKET)
        yield shard[start:end]
        start = end


def find_bucket_candidates(
    queries: VectorBatch, thresholds: np.ndarray, bucket: VectorBatch
) -> np.ndarray:
    """Return a mask of the bucket's vectors that could reach each query's score threshold.

    Coordinate-based pruning applies when the minimum cosine fixes the sign of the query's largest
    coordinate, since that alone prunes about half of a bucket. Otherwise only norms are compared.
    """
    thresholds = np.where(thresholds > -_MAX_MAGNITUDE, thresholds, -np.inf)
    candidates = (
        np.outer(queries.lengths * (1 + _BOUND_TOLERANCE), bucket.lengths)
        >= thresholds[:, None]
    )
    min_cosines = thresholds / np.maximum(queries.lengths * bucket.lengths[0], 1)
    max_angles = np.arccos(np.clip(min_cosines - _BOUND_TOLERANCE, -1, 1))

    directions = queries.directions()
    focus_axes = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
    focus_values = np.clip(np.take_along_axis(directions, focus_axes, axis=1), -1, 1)
    bounded = np.flatnonzero(
        np.arccos(np.abs(focus_values[:, 0])) + max_angles < np.pi / 2
    )
    if len(bounded):
        # A match's angle to an axis differs from the query's by at most the angle between them.
        coordinates = bucket.directions().T
        for axis, angle in zip(
            focus_axes[bounded].T, np.arccos(focus_values[bounded]).T
        ):
            low = (
                np.cos(np.minimum(angle + max_angles[bounded], np.pi))[:, None]
                - _BOUND_TOLERANCE
            )
            high = (
                np.cos(np.maximum(angle - max_angles[bounded], 0))[:, None]
                + _BOUND_TOLERANCE
            )
            candidates[bounded] &= (low <= coordinates[axis]) & (
                coordinates[axis] <= high
            )
    return candidates


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top-k matches in a shard that meet its ``floor`` score threshold."""
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        queries = VectorBatch.of(block)
        thresholds = block["floor"].to_numpy()
        vectors = VectorBatch.of(
            shard.sort_by([("length", "descending"), ("vec_id", "ascending")])
        )
        dimensions = max(queries.values.shape[1], vectors.values.shape[1], 1)
        queries = queries.widened(dimensions)
        buckets = list(_bucket_by_norm(vectors.widened(dimensions)))
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(
                _search_buckets(
                    queries[batch], thresholds[batch].copy(), buckets, k, skip_own_id
                )
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _search_buckets(
    queries: VectorBatch,
    thresholds: np.ndarray,
    buckets: list[VectorBatch],
    k: int,
    skip_own_id: bool,
) -> np.ndarray:
    """Return stacked query ids, vector ids and top-k scores, tightening ``thresholds`` in place."""
    best_scores = np.full((len(thresholds), k), _NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    for bucket in buckets:
        active = np.flatnonzero(
            queries.lengths * bucket.lengths[0] * (1 + _BOUND_TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        candidates = find_bucket_candidates(queries[active], thresholds[active], bucket)
        if skip_own_id:
            candidates &= queries.ids[active, None] != bucket.ids
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        active = active[rows]
        candidate_vectors = bucket[columns]
        scores = queries[active].products(candidate_vectors)
        scores[~candidates[rows][:, columns] | (scores < thresholds[active, None])] = (
            _NO_SCORE
        )

        matched = scores > _NO_SCORE
        rows = matched.any(axis=1)
        columns = matched.any(axis=0)
        active = active[rows]
        scores = scores[rows][:, columns]
        ids = np.hstack(
            [
                best_ids[active],
                np.broadcast_to(candidate_vectors.ids[columns], scores.shape),
            ]
        )
        scores = np.hstack([best_scores[active], scores])
        best_ids[active], best_scores[active] = _select_top_k(ids, scores, k)
        thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])
    rows, ranks = np.nonzero(best_scores > _NO_SCORE)
    return np.stack(
        [queries.ids[rows], best_ids[rows, ranks], best_scores[rows, ranks]]
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` ids and scores in rank order, sorting only those and any ties."""
    rows, columns = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    ids = ids[rows, columns]
    scores = scores[rows, columns]
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return ids[top_indices].reshape(-1, k), scores[top_indices].reshape(-1, k)
