"""Detect near-duplicate vectors by counting collisions in one-dimensional projections.

This is query-aware locality-sensitive hashing (Huang et al. 2015). Vectors are sorted along many
random directions. Two vectors collide in a direction if one lies in a window centred on the other,
and pairs with enough collisions are verified by cosine similarity.

Counting over a whole label would be quadratic, so a large label is first partitioned into cells by
random hyperplanes, in several independent rounds (``cut``), and collisions are counted within each
cell. A clique of almost identical vectors (``crowd``) would skew one cell in every round. Cliques
are therefore detected up front, and their members are linked by the triangle inequality without
pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.tables import is_finite_vector, deduplicate_by_id
from tillhouse.llm.tasks import to_padded_matrix, make_arrow_udf
from tillhouse.operators.graph import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.sources.scratch import Store, materialize, workspace

_VECTOR_SPACE_KEY = ("label", "dimensions")
_CELL_KEY = (*_VECTOR_SPACE_KEY, "cut", "cell")
_EDGES_SCHEMA = "first long, links long, root long"
# Window radius, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 2.0
_QUERY_BATCH_SIZE = 128
# Minimum number of sampled vectors needed to form a clique.
_MIN_CLIQUE_SIZE = 4
# A cell id uses one bit per hyperplane.
_MAX_HYPERPLANES = 62
_NO_CLIQUE = 0


@dataclass(frozen=True)
class CollisionCountingConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    A pair whose cosine similarity is exactly ``threshold`` is missed with probability below
    ``miss_rate``, split evenly between never sharing a cell and having too few collisions. More
    similar pairs are missed less often. Cells hold at most ``cell_size`` vectors on average.

    Two samples of ``sample_size`` vectors are used to choose the number of hyperplanes and to
    detect cliques. They affect performance only, never recall.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    projections: int = 32
    cell_size: int = 2048
    sample_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def window(self) -> float:
        """Maximum projected distance at which two unit vectors collide."""
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold)

    @property
    def required_collisions(self) -> int:
        """Highest collision cutoff that keeps false negatives within ``miss_rate / 2``."""
        trials = self.projections
        p_hit = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = (
            math.comb(trials, n) * p_hit**n * (1 - p_hit) ** (trials - n)
            for n in range(trials)
        )
        return sum(cdf <= self.miss_rate / 2 for cdf in accumulate(pmf))

    def cuts(self, num_planes: int) -> int:
        """Return the number of rounds needed for a pair at the threshold to share a cell."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log1p(-p_same_cell))
            if num_planes
            else 1
        )

    def directions(self, dimensions: int, count: int, purpose: int) -> np.ndarray:
        """Return Gaussian random directions as columns, seeded to be identical in every task."""
        return np.random.default_rng([self.seed, purpose]).standard_normal(
            (dimensions, count)
        )

    def crowd_centres(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the normalized centroid of each dense cluster of unit vectors."""
        adjacency = unit_vectors @ unit_vectors.T >= self.threshold
        while (neighbour_counts := adjacency.sum(axis=1)).max() >= _MIN_CLIQUE_SIZE:
            members = adjacency[neighbour_counts.argmax()].copy()
            centroid = unit_vectors[members].mean(axis=0)
            yield centroid / np.linalg.norm(centroid)
            adjacency[members] = adjacency[:, members] = False

    def separation(self, samples: list[np.ndarray]) -> float:
        """Estimate the probability that a random hyperplane separates two non-duplicate vectors.

        The probability is lower when the vectors are concentrated in a narrow cone.
        """
        cosines = np.concatenate(
            [[0.0], *((sample @ sample.T).ravel() for sample in samples)]
        )
        return np.arccos(cosines[cosines < self.threshold].clip(0)).mean() / math.pi

    def crowds(self, centroids: list[np.ndarray], vectors: pa.Array) -> pa.Array:
        """Return each vector's 1-based clique id, or ``_NO_CLIQUE`` if it has none.

        A vector joins a clique if it is within half the threshold angle of the centroid.
        """
        min_cosine = math.cos(math.acos(self.threshold) / 2) + 1e-9
        lengths = pc.list_value_length(vectors).to_numpy()
        clique_ids = np.full(len(vectors), _NO_CLIQUE)
        unit_vectors = _normalize_vectors(vectors)
        for clique_id, centroid in enumerate(centroids, start=1):
            if (same_length := lengths == len(centroid)).any():
                clique_ids[
                    same_length
                    & (unit_vectors[:, : len(centroid)] @ centroid >= min_cosine)
                ] = clique_id
        return pa.array(clique_ids)

    def cells(self, vectors: pa.Array, plane_counts: pa.Array) -> pa.ListArray:
        """Return each vector's cell id for every round, using one sign bit per hyperplane."""
        shapes = np.column_stack([pc.list_value_length(vectors), plane_counts])
        cells = [None] * len(vectors)
        for dimensions, num_planes in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == (dimensions, num_planes)).all(axis=1))
            normals = self.directions(
                dimensions, self.cuts(num_planes) * num_planes, purpose=0
            )
            sign_bits = _scale_vectors(vectors.take(rows)) @ normals > 0
            cell_ids = sign_bits.reshape(
                len(rows), self.cuts(num_planes), num_planes
            ) @ (1 << np.arange(num_planes))
            for row, row_cell_ids in zip(rows, cell_ids):
                cells[row] = row_cell_ids
        return pa.array(cells, pa.list_(pa.int64()))


def near_duplicate_vectors(
    vectors_df: DataFrame, config: CollisionCountingConfig = CollisionCountingConfig()
) -> DataFrame:
    """Find near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity
    of their ``embedding`` is at least the threshold. Each connected component is identified by its
    smallest id, and that vector is the one kept. Rows with a null label, or with a vector that is
    null, zero or has a null or non-finite element, are never linked. Neither are vectors of
    different lengths.

    Identical vectors are compared once. Pairs are never shuffled: each task returns only a link
    count and one edge per vector.

    Rows with a null id are dropped, and duplicate ids keep the row with the greatest vector. Other
    columns are ignored, and empty input returns an empty result.
    """
    deduped_df = deduplicate_by_id(
        vectors_df.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    embedding = col("embedding")
    is_comparable = col("label").isNotNull() & is_finite_vector(embedding)
    is_comparable &= exists(embedding, lambda x: x != 0)

    with workspace(vectors_df.sparkSession) as store:
        distinct_df = store(
            deduped_df.filter(is_comparable)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
            .withColumn("dimensions", size(embedding))
        )
        assigned_df = _assign_cells_and_cliques(distinct_df, config, store)
        tile_key = [*_CELL_KEY, "low", "high"]
        edges_df = store(
            _build_tiles(assigned_df, 2 * config.cell_size, store)
            .repartition(get_shuffle_partitions(deduped_df), *tile_key)
            .groupBy(*tile_key)
            .applyInArrow(lambda tile: _find_tile_edges(tile, config), _EDGES_SCHEMA)
            .unionByName(_build_clique_edges(assigned_df, store))
        )
        link_counts_df = edges_df.groupBy("first").agg(F.sum("links").alias("links"))
        components_df = connected_components(edges_df.select("first", "root"), store)
        link_counts_df = link_counts_df.join(
            components_df.toDF("first", "component"), "first"
        )
        linked_df = (
            distinct_df.join(link_counts_df, "first", "left")
            .filter("copies > 1 OR links > 0")
            .selectExpr(
                "label",
                "embedding",
                "coalesce(links, 0) + copies - 1 AS links",
                "coalesce(component, first) AS component",
            )
        )
        result_df = lookup(
            deduped_df, {("label", "embedding"): store(linked_df)}, "left"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
            "coalesce(component, vec_id) = vec_id AS kept",
        )
        return materialize(result_df, "near-duplicate-vectors")


def _assign_cells_and_cliques(
    distinct_df: DataFrame, config: CollisionCountingConfig, store: Store
) -> DataFrame:
    """Add each vector's cell ids (``cells``, one per round) and its clique id (``crowd``)."""
    uniform_samples = _collect_sample_matrices(
        distinct_df.orderBy(xxhash64("first")).limit(config.sample_size)
    )
    required_planes = log(config.cell_size / F.count("*")) / math.log(
        1 - config.separation(uniform_samples)
    )
    num_planes = least(greatest(ceil(required_planes), lit(0)), lit(_MAX_HYPERPLANES))
    plane_counts_df = store(
        distinct_df.groupBy(*_VECTOR_SPACE_KEY).agg(num_planes.alias("planes"))
    )
    cells = make_arrow_udf(config.cells, "array<long>")("embedding", "planes")
    with_cells_df = lookup(
        distinct_df, {_VECTOR_SPACE_KEY: plane_counts_df}
    ).withColumn("cells", cells)

    first_round_df = with_cells_df.select(
        "first", xxhash64(*_VECTOR_SPACE_KEY, get("cells", 0)).alias("cell")
    )
    sampled_ids_df = sample_by_cell_size(
        store(first_round_df), config.sample_size, store
    )
    weighted_samples = _collect_sample_matrices(
        distinct_df.join(broadcast(sampled_ids_df), "first", "left_semi")
    )
    centroids = [
        centroid
        for sample in weighted_samples
        for centroid in config.crowd_centres(sample)
    ]
    clique_id = make_arrow_udf(partial(config.crowds, centroids), "long")("embedding")
    return store(with_cells_df.withColumn("crowd", clique_id))


def sample_by_cell_size(
    members_df: DataFrame, sample_size: int, store: Store = materialize
) -> DataFrame:
    """Sample ``sample_size`` ids (``first``), weighting each row by the size of its ``cell``.

    The weight is proportional to the row's share of all comparisons, so an expensive clique is well
    represented even if it is a tiny fraction of the table. The sampling keys follow Efraimidis and
    Spirakis (2006).
    """
    weighted_df = lookup(
        members_df, {"cell": store(members_df.groupBy("cell").count())}
    )
    uniform = (shiftrightunsigned(xxhash64("first"), 11) + 1) / 2**53
    return (
        weighted_df.orderBy(-log(uniform) / col("count"), "first")
        .limit(sample_size)
        .select("first")
    )


def _collect_sample_matrices(sample_df: DataFrame) -> list[np.ndarray]:
    """Collect a sample to the driver as unit vectors, with one matrix per vector length."""
    table = sample_df.toArrow().sort_by("first")
    lengths = table["dimensions"].to_numpy()
    return [
        _normalize_vectors(table["embedding"].filter(lengths == length))
        for length in np.unique(lengths)
    ]


def _build_clique_edges(assigned_df: DataFrame, store: Store) -> DataFrame:
    """Return each clique member's link count and root. All pairs within a clique are linked."""
    members_df = assigned_df.filter(col("crowd") != _NO_CLIQUE)
    clique_key = (*_VECTOR_SPACE_KEY, "crowd")
    totals_df = members_df.groupBy(*clique_key).agg(
        F.sum("copies").alias("all"), F.min("first").alias("root")
    )
    link_count = (col("all") - col("copies")).alias("links")
    return (
        lookup(members_df, {clique_key: store(totals_df)})
        .select("first", link_count, "root")
        .filter("links > 0")
    )


def _build_tiles(assigned_df: DataFrame, part_size: int, store: Store) -> DataFrame:
    """Split each cell's vectors into tiles of bounded size.

    A cell is hash-partitioned into parts, each holding vectors from a single clique or from none.
    Each pair of parts, ``low`` and ``high``, forms a tile unless both belong to the same clique.
    Most cells have a single part and a single tile.
    """
    members_df = assigned_df.select("*", posexplode("cells").alias("cut", "cell"))
    part_counts = collect_list(struct("crowd", ceil(col("count") / part_size)))
    candidate_cells_df = (
        members_df.groupBy(*_CELL_KEY, "crowd")
        .count()
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum("count").alias("count"), map_from_entries(part_counts).alias("parts")
        )
        .filter("count > 1")
    )
    clique_id = col("crowd")
    other_clique_id = col("other_crowd")
    part_index = pmod(xxhash64("first"), col("parts")[clique_id])
    return (
        lookup(members_df, {_CELL_KEY: store(candidate_cells_df)})
        .select("*", explode("parts").alias("other_crowd", "other_parts"))
        .filter((clique_id != other_clique_id) | (clique_id == _NO_CLIQUE))
        .withColumn("other", explode(sequence(lit(0), col("other_parts") - 1)))
        .withColumn("other", shiftleft(other_clique_id, 32) + col("other"))
        .withColumn("part", shiftleft(clique_id, 32) + part_index)
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .select(
            *_CELL_KEY, "low", "high", "part", "first", "copies", "embedding", "cells"
        )
    )


def _scale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to doubles and scale each by a power of two so squaring cannot overflow."""
    matrix = to_padded_matrix(vectors, np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _scale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_tile_edges(tile: pa.Table, config: CollisionCountingConfig) -> pa.Table:
    """Return the link count and local union-find ``root`` of each linked vector in the tile.

    A pair is counted only in the first round in which it shares a cell.
    """
    tile = tile.sort_by([("part", "ascending"), ("first", "ascending")])
    ids, copies, part_ids = (
        tile[name].to_numpy() for name in ("first", "copies", "part")
    )
    round_index, low, high = (tile[name][0].as_py() for name in ("cut", "low", "high"))
    earlier_cells = to_padded_matrix(tile["cells"], np.int64).T[:round_index]
    vectors = _scale_vectors(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    directions = config.directions(vectors.shape[1], config.projections, purpose=1)
    projections = (vectors @ directions / norms[:, None]).T

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    part_rows = np.flatnonzero(part_ids == low), np.flatnonzero(part_ids == high)
    for left, right, is_linked in _find_frequent_collisions(
        projections, *part_rows, config
    ):
        for cells in earlier_cells:
            is_linked &= cells[left, None] != cells[right]
        if is_linked.any():
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            is_linked &= cosines >= config.threshold
            link_counts[left] += is_linked @ copies[right]
            link_counts[right] += copies[left] @ is_linked
            rows, columns = np.nonzero(is_linked)
            _union_trees(roots, left[rows], right[columns])
    return pa.table({"first": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _find_frequent_collisions(
    projections: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    config: CollisionCountingConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query indices, target indices and a mask of pairs with enough collisions.

    Each query is paired only with targets that have a higher index.
    """
    rank_dtype = np.min_scalar_type(len(targets))
    windows = []
    for values in projections:
        order = np.argsort(values[targets])
        ranks, sorted_values = np.argsort(order), values[targets][order]
        starts = np.searchsorted(sorted_values, values[queries] - config.window, "left")
        ends = np.searchsorted(sorted_values, values[queries] + config.window, "right")
        windows.append(
            [array.astype(rank_dtype) for array in (ranks, starts, ends - starts)]
        )

    min_collisions = config.required_collisions
    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        target_slice = slice(
            np.searchsorted(targets, queries[batch_start], "right"), None
        )
        counts = np.zeros((len(queries[batch]), len(targets[target_slice])), np.uint8)
        for ranks, starts, widths in windows:
            # Unsigned subtraction wraps ranks below the window start around to large values.
            counts += (
                ranks[target_slice] - starts[batch, None] < widths[batch, None]
            ).view(np.uint8)
        is_candidate = (counts >= min_collisions) & (
            queries[batch, None] < targets[target_slice]
        )
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        yield queries[batch][rows], targets[target_slice][columns], is_candidate[rows][
            :, columns
        ]


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each node pair in place, with full path compression."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots[:] = roots[roots]
