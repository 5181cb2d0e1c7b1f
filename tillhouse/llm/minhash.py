"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes independent minhashes for every hash table. Tensoring computes two small
sets of half keys and builds each table's key from one of each (Andoni and Indyk 2006; Christiani
2019). Fourteen half keys per side give 196 tables of four minhashes from 56 minhashes, not 784.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.prefix_filter import find_cross_class_candidates
from tillhouse.llm.tables import join_by_id, deduplicate_by_id
from tillhouse.llm.tasks import to_list_array, counts_to_offsets, make_arrow_udf
from tillhouse.llm.words import WordSpans, combine_hashes, window_hashes
from tillhouse.operators.graph import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import Store, materialize, workspace


@dataclass(frozen=True)
class TensoredBandingConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Two documents are near-duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingle sets is at least ``percent``. The probability that a pair exactly at the threshold
    shares no LSH bucket is below ``miss_rate``, and falls quickly as similarity increases.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 2e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0 and 0 < self.percent < 100 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Out of range: {self}")

    @property
    def halves_per_side(self) -> int:
        """The number of half keys per side needed to meet ``miss_rate``.

        A half key is two minhashes. A pair is missed only if all half keys on one side differ.
        """
        mismatch_probability = 1 - (self.percent / 100) ** 2
        return math.ceil(math.log(self.miss_rate / 2) / math.log(mismatch_probability))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text."""
        words = WordSpans.of(pc.ascii_lower(texts))
        hashes = words.hashes()[0]
        shingles = window_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                sets.append(window_hashes(hashes[start:end], end - start))
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
        return sets

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return the shingle sets as Arrow lists of signed integers."""
        sets = [shingles.view(np.int64) for shingles in self.shingle_sets(texts)]
        return pa.array(sets, pa.list_(pa.int64()))

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute each shingle set's ``size``, 128-bit ``digest`` and half keys (``halves``)."""
        sets = self.shingle_sets(texts)
        num_halves = 2 * self.halves_per_side
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        minhashes = np.zeros((len(sets), 2 * num_halves), np.uint64)
        if sizes.any():
            all_shingles = np.concatenate(sets)
            starts = counts_to_offsets(sizes)[:-1][sizes > 0]
            # Multiplying by an odd number permutes the hashes, which are already well mixed.
            multipliers = np.random.PCG64(self.seed).random_raw(
                2 * num_halves
            ) | np.uint64(1)
            for index, multiplier in enumerate(multipliers):
                minhashes[sizes > 0, index] = np.minimum.reduceat(
                    all_shingles * multiplier, starts
                )
        half_keys = combine_hashes(
            minhashes[:, :num_halves], minhashes[:, num_halves:]
        ).view(np.int64)
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes),
                pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
                ),
                to_list_array(half_keys.ravel(), np.arange(len(sets) + 1) * num_halves),
            ],
            ["size", "digest", "halves"],
        )

    def are_linked(self, left: pa.Array, right: pa.Array) -> pa.BooleanArray:
        """Check whether each pair of texts meets the Jaccard threshold on full shingle sets."""
        texts = pa.concat_arrays([left, right]).dictionary_encode()
        sets = self.shingle_sets(texts.dictionary)

        def meets_threshold(first: np.ndarray, second: np.ndarray) -> bool:
            overlap = len(np.intersect1d(first, second, assume_unique=True))
            return 100 * overlap >= self.percent * (len(first) + len(second) - overlap)

        pairs = texts.indices.to_numpy().reshape(2, -1).T
        return pa.array(
            [meets_threshold(sets[i], sets[j]) for i, j in pairs], pa.bool_()
        )


def find_near_duplicate_documents(
    documents: DataFrame, banding: TensoredBandingConfig = TensoredBandingConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, given their ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. The component id is the
    smallest id reachable through verified matches, and that document is the one kept. A text
    shorter than a shingle counts as one shingle. Null or blank texts have no shingles and match
    nothing, not even each other.

    Buckets are never expanded into all pairs. Identical shingle sets are deduplicated first. Each
    bucket member is then compared with one pivot, and unresolved buckets fall back to an exact
    prefix filter.

    Rows with a null id are dropped, and duplicate ids keep the row with the greatest text.
    Other columns are ignored. Empty input produces an empty result.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    signature_udf = make_arrow_udf(
        banding.signatures, "size long, digest binary, halves array<long>"
    )
    with workspace(documents.sparkSession) as store:
        signatures = store(
            texts.select("doc_id", signature_udf("text").alias("set")).select(
                "doc_id", "set.*"
            )
        )
        unique_signatures = store(
            signatures.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"), any_value("halves").alias("halves"))
        )
        pivot_pairs = _build_pivot_pairs(
            _assign_lsh_buckets(unique_signatures, banding, store), store
        )
        components = _find_verified_components(pivot_pairs, texts, banding, store)

        classes = store(
            _with_component_class(
                unique_signatures.select("doc_id", "digest"), components
            ).drop("doc_id")
        )
        component_id = coalesce("class", "doc_id")
        result = lookup(signatures.drop("halves"), {"digest": classes}, "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            (component_id == col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def _assign_lsh_buckets(
    signatures: DataFrame, banding: TensoredBandingConfig, store: Store
) -> DataFrame:
    """Assign each signature a ``bucket`` in every hash table where it could collide with another.

    Keys collide only if both half keys do, so half keys are counted before they are combined,
    which filters out most documents. ``popularity`` sums the frequencies of the shared half keys.
    """
    half_keys = signatures.select(
        "doc_id", "size", posexplode("halves").alias("slot", "half")
    )
    shared_keys = store(half_keys.groupBy("half").count().filter("count > 1"))
    is_left = col("slot") < banding.halves_per_side
    keys_by_side = (
        lookup(half_keys, {"half": shared_keys})
        .groupBy("doc_id", "size")
        .agg(
            F.sum("count").alias("popularity"),
            collect_list(when(is_left, col("half"))).alias("lefts"),
            collect_list(when(~is_left, col("half"))).alias("rights"),
        )
    )
    return (
        store(keys_by_side)
        .withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .select(
            "doc_id", "size", "popularity", xxhash64("left", "right").alias("bucket")
        )
    )


def _build_pivot_pairs(bucket_members: DataFrame, store: Store) -> DataFrame:
    """Pair each bucket's ``pivot`` with every other member of the bucket.

    The pivot is the member with the highest ``popularity``. Among many edits of one document, this
    is the original or a close variant, and it is the same in most hash tables.
    """
    top_member = F.max(struct("popularity", "doc_id", "size")).alias("best")
    pivots = (
        bucket_members.groupBy("bucket")
        .agg(top_member, count("*").alias("members"))
        .filter("members > 1")
        .selectExpr("bucket", "best.doc_id AS pivot", "best.size AS pivot_size")
    )
    pivot_pairs = lookup(bucket_members.drop("popularity"), {"bucket": store(pivots)})
    return store(pivot_pairs.filter(col("doc_id") != col("pivot")))


def _find_verified_components(
    pivot_pairs: DataFrame,
    texts: DataFrame,
    banding: TensoredBandingConfig,
    store: Store,
) -> DataFrame:
    """Find connected components at least as large as per-bucket all-pairs comparison would give."""
    candidate_ids = pivot_pairs.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    texts = store(join_by_id(texts, store(candidate_ids)))
    is_match_udf = make_arrow_udf(banding.are_linked, "boolean")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        texts_by_side = {
            side: texts.toDF(side, f"{side}_text") for side in ("right", "left")
        }
        text_pairs = lookup(
            store(pairs.toDF("left", "right").distinct()), texts_by_side
        )
        return store(
            text_pairs.filter(is_match_udf("left_text", "right_text")).select(
                "left", "right"
            )
        )

    min_size = least("size", "pivot_size")
    max_size = greatest("size", "pivot_size")
    size_filtered = pivot_pairs.filter(100 * min_size >= banding.percent * max_size)
    components = connected_components(
        verify_pairs(size_filtered.select("doc_id", "pivot")), store
    )

    unresolved = join_by_id(
        texts, _find_unresolved_members(pivot_pairs, components, store), "inner"
    )
    shingles = make_arrow_udf(banding.shingle_lists, "array<long>")("text").alias(
        "elements"
    )
    unresolved = store(unresolved.select("doc_id", "class", shingles))
    cross_edges = verify_pairs(
        find_cross_class_candidates(unresolved, banding.percent, store)
    )
    if cross_edges.isEmpty():
        return components
    return connected_components(components.union(cross_edges), store)


def _find_unresolved_members(
    pivot_pairs: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return non-pivot members and their ``class`` from buckets where they span several classes."""
    members = store(
        _with_component_class(pivot_pairs.select("doc_id", "bucket"), components)
    )
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("class") != F.max("class")).alias("mixed")
    )
    unresolved = lookup(
        members, {"bucket": store(bucket_flags.filter("mixed"))}, "left_semi"
    )
    return store(unresolved.select("doc_id", "class").distinct())


def _with_component_class(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(df, {"doc_id": components.toDF("doc_id", "class")}, "left")
    return joined.withColumn("class", coalesce("class", "doc_id"))
