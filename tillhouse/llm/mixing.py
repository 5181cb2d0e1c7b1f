"""Mix sources to target weights when a document may belong to several sources.

Documents are aggregated by membership pattern, the set of sources they belong to. A min-cost flow
allocates an amount from each pattern to each source, so that no document is repeated while an
unused one is available. Whole documents are then sampled in a seeded order to match the amounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.llm.flow import min_cost_flow
from tillhouse.llm.tables import deduplicate_by_id
from tillhouse.llm.tasks import to_list_array, counts_to_offsets, prepare_workers
from tillhouse.operators.graph import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.scratch import Store, materialize, workspace

_CHUNK_KEY = ("sources", "lot")
_DRAWS_SCHEMA = "doc_id long, sources array<string>, size long, copies long, drawn_for array<string>"


@dataclass(frozen=True)
class Mixture:
    """The per-source quotas and per-document sampling results of a data mixture.

    ``quotas`` has one row per ``source`` with its ``source_size`` and ``target``. ``draws`` has one
    row per ``doc_id`` with its ``sources``, its ``size``, the number of ``copies`` sampled and, in
    ``drawn_for``, the source that each copy counts towards.
    """

    quotas: DataFrame
    draws: DataFrame


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` round-robin, in code point order, nulls last."""
    distinct_sources = sources.select("source").distinct()
    numbered = with_running_totals(
        distinct_sources, [asc_nulls_last("source")], place=lit(1)
    )
    index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, weights))), index).alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    lot_documents: int = 1_000,
) -> Mixture:
    """Sample the fraction ``share`` of the total document size, split across sources by weight.

    ``documents`` has ``doc_id``, ``size`` and the array ``sources``; ``weights`` has ``source`` and
    ``weight``. Null is a valid source. Each target is capped at ``max_repeats`` times its source's
    size, and the excess is redistributed by weight. Each document is also sampled at most
    ``max_repeats`` times, so heavily overlapping sources may fall short of their targets.

    A document is never sampled if it has no source, no positive size or no source with a positive
    weight. Duplicate weights are summed. Sampling is deterministic given the rows and ``seed``.

    Each task samples one chunk of about ``lot_documents`` documents, regardless of source size.
    Amounts are rounded to whole documents once per pattern, so rounding error does not grow with
    the number of chunks.

    Rows with a null id are dropped, and duplicate ids keep the row with the largest size. Other
    columns are ignored. Empty input produces empty ``quotas`` and ``draws``.
    """
    prepare_workers()
    sources = sort_array(array_distinct(coalesce("sources", array())))
    size = greatest(col("size").cast("long"), lit(0))
    with workspace(documents.sparkSession) as store:
        cleaned = documents.select(
            col("doc_id").cast("long"), sources.alias("sources"), size.alias("size")
        )
        cleaned = deduplicate_by_id(store(cleaned), content="size")
        num_chunks = ceil(count("*") / lot_documents).alias("lots")
        patterns = store(
            cleaned.groupBy("sources").agg(
                F.sum("size").alias("pattern_size"), num_chunks
            )
        )
        quotas = materialize(
            _compute_quotas(patterns, weights, share, max_repeats, store), "quotas"
        )
        allocations = _allocate_to_sources(patterns, quotas, max_repeats, store)

        doc_hash = xxhash64("doc_id", lit(seed))
        chunked = lookup(cleaned, {"sources": patterns}).select(
            *cleaned.columns,
            doc_hash.alias("luck"),
            pmod(doc_hash, "lots").alias("lot"),
        )
        plans = _plan_chunks(chunked, allocations, store)
        draws = (
            chunked.groupBy(*_CHUNK_KEY)
            .cogroup(plans.groupBy(*_CHUNK_KEY))
            .applyInArrow(_sample_chunk, _DRAWS_SCHEMA)
        )
        return Mixture(quotas, materialize(draws, "draws"))


def _compute_quotas(
    patterns: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    store: Store,
) -> DataFrame:
    """Split the total budget into capped per-source targets using weighted water-filling."""
    budget = share * (patterns.agg(F.sum("pattern_size")).first()[0] or 0)
    memberships = patterns.select(explode("sources").alias("source"), "pattern_size")
    source_stats = store(
        memberships.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            F.sum("pattern_size").alias("source_size"),
            greatest(F.sum("weight").cast("double"), lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_total, uncapped_weight = source_stats.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight or (budget - capped_total) / uncapped_weight <= scale:
            return source_stats.withColumn("target", least(cap, weight * scale)).drop(
                "weight"
            )
        scale = (budget - capped_total) / uncapped_weight


def _allocate_to_sources(
    patterns: DataFrame, quotas: DataFrame, max_repeats: int, store: Store
) -> DataFrame:
    """Compute the ``amounts`` that each pattern allocates to its ``sources``.

    Sources that share no documents, directly or transitively, form independent flow networks.
    Each is solved in its own task from one row per pattern and source.
    """
    # Source hashes are only used as graph node ids, so a collision just merges two networks.
    node = xxhash64("source").alias("node")
    edges = patterns.select(
        "sources", "pattern_size", explode("sources").alias("source")
    )
    first_node = xxhash64(get("sources", 0)).alias("first")
    networks = connected_components(edges.select(node, first_node), store)
    targets = quotas.select(col("source").alias("quota_source"), "target", node)
    targets = targets.join(networks, "node", "left")

    def solve_network(network: pa.Table) -> pa.Table:
        rows = network.sort_by("source").to_pylist()
        source_names = list(dict.fromkeys(row["source"] for row in rows))
        source_ids = {name: index for index, name in enumerate(source_names)}
        sizes = {
            tuple(map(source_ids.get, row["sources"])): row["pattern_size"]
            for row in rows
        }
        demands = {source_ids[row["source"]]: round(row["target"]) for row in rows}
        flow = min_cost_flow(sizes, demands, max_repeats)
        sources = [[source_names[source] for source in pattern] for pattern in sizes]
        amounts = [
            [flow.get((pattern, source), 0) for source in pattern] for pattern in sizes
        ]
        return pa.table(
            {"sources": pa.array(sources, pa.list_(pa.string())), "amounts": amounts}
        )

    return (
        edges.join(targets, col("source").eqNullSafe(col("quota_source")))
        .withColumn("network", coalesce("component", "node"))
        .groupBy("network")
        .applyInArrow(solve_network, "sources array<string>, amounts array<long>")
    )


def _plan_chunks(chunked: DataFrame, allocations: DataFrame, store: Store) -> DataFrame:
    """Return each chunk's pattern size, ``amounts`` and offset within the pattern (``earlier``)."""
    chunks = store(chunked.groupBy(*_CHUNK_KEY).agg(F.sum("size").alias("size")))
    chunks = with_running_totals(chunks, _CHUNK_KEY, store, end=col("size"))
    start = col("end") - col("size")
    patterns = chunks.groupBy("sources").agg(
        F.min(start).alias("pattern_start"), F.sum("size").alias("pattern_size")
    )
    return lookup(
        chunks, {"sources": store(patterns.join(allocations, "sources", "left"))}
    ).select(
        *_CHUNK_KEY,
        "pattern_size",
        "amounts",
        (start - col("pattern_start")).alias("earlier"),
    )


def _sample_chunk(lot: pa.Table, plans: pa.Table) -> pa.Table:
    """Sample whole documents from one chunk to fill its part of the pattern's allocation.

    Every document is sampled once per full pass. The remainder is filled by a partial pass, chunk
    by chunk in seeded order. The chunk that exhausts it skips documents that no longer fit, then
    adds the smallest skipped document if that brings the total closer to the target.
    """
    (plan,) = plans.to_pylist()
    lot = lot.sort_by([("luck", "ascending"), ("doc_id", "ascending")])
    sizes = lot["size"].to_numpy()
    amounts = plan["amounts"] or []
    offset = plan["earlier"]
    full_passes, remainder = divmod(sum(amounts), max(plan["pattern_size"], 1))
    budget = remainder - offset

    copies = np.where(sizes > 0, full_passes, 0)
    skipped = []
    for index in np.flatnonzero(sizes).tolist():
        if sizes[index] <= budget:
            copies[index] += 1
            budget -= sizes[index]
        else:
            skipped.append(index)
    if skipped and sizes[smallest := min(skipped, key=sizes.__getitem__)] < 2 * budget:
        copies[smallest] += 1

    # Treat the copies of all chunks as one sequence, split into a contiguous range per source.
    # Each copy is assigned to the source whose range contains its midpoint.
    copy_sizes = np.repeat(sizes, copies)
    midpoints = (
        full_passes * offset
        + min(offset, remainder)
        + counts_to_offsets(copy_sizes)[:-1]
        + copy_sizes // 2
    )
    source_indices = np.searchsorted(
        np.cumsum(amounts), np.minimum(midpoints, sum(amounts) - 1), "right"
    )
    drawn_for = to_list_array(
        lot["sources"][0].values.take(source_indices), counts_to_offsets(copies)
    )
    result = lot.select(["doc_id", "sources", "size"])
    return result.append_column("copies", [copies]).append_column(
        "drawn_for", drawn_for
    )
