"""Tests for source mixing: min-cost flow, per-source targets and sampling."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, collect_sorted
from tillhouse.llm.flow import min_cost_flow
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources

DOCUMENTS = "doc_id long, sources array<string>, size long"
WEIGHTS = "source string, weight double"
PATTERNS = st.sampled_from([(0,), (1,), (2,), (0, 1), (0, 2), (1, 2)])


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(PATTERNS, st.integers(0, 2), max_size=3),
    st.lists(st.integers(0, 3), min_size=3, max_size=3),
)
def test_min_cost_flow_maximises_flow_then_minimises_repeats(sizes, quotas):
    def score_flow(flow):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in flow.items():
            outflow[pattern] += amount
            inflow[source] += amount
        repeats = {
            pattern: max(outflow[pattern] - size, 0) for pattern, size in sizes.items()
        }
        feasible = all(inflow[source] <= quota for source, quota in enumerate(quotas))
        feasible &= all(repeats[pattern] <= size for pattern, size in sizes.items())
        return feasible, outflow.total(), -sum(repeats.values())

    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    best_score = max(
        score_flow(dict(zip(arcs, amounts)))
        for amounts in product(range(4), repeat=len(arcs))
    )
    assert (
        score_flow(min_cost_flow(sizes, dict(enumerate(quotas)), max_repeats=2))
        == best_score
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "a10", "a2", "￿", "😀", None]
    weights = assign_cyclic_weights(
        make_df(spark, list(zip(names * 2)), "source string"), (1, 2, 3)
    )
    assert dict(weights.collect()) == dict(zip(names, [1, 2, 3, 1, 2, 3, 1]))


def test_sampling_meets_targets_capped_by_max_repeats(spark, without_broadcast):
    sources = ["hot"] * 3000 + ["small"] * 20 + [None] * 1000 + ["unweighted"] * 10
    rows = [(n, [source], 1 + n * 37 % 100) for n, source in enumerate(sources)]
    sizes = Counter()
    for _, (source,), size in rows:
        sizes[source] += size
    rows += [(-1, ["hot"], None), (-2, ["blank"], 0), (-3, None, 0), (-4, [], -5)]
    weights = make_df(
        spark, [("hot", 1.0), ("small", 2.0), (None, 3.0), ("blank", 1.0)], WEIGHTS
    )
    df = make_df(spark, rows, DOCUMENTS)
    mixture = mix_sources(df, weights, lot_documents=500)

    remaining = sizes.total() - 3 * sizes["small"]
    targets = {
        "hot": remaining / 4,
        "small": 3 * sizes["small"],
        None: 3 * remaining / 4,
    }
    actual_targets = {row.source: row.target for row in mixture.quotas.collect()}
    assert actual_targets == pytest.approx({**targets, "blank": 0, "unweighted": 0})
    draws = mixture.draws.collect()
    sampled_sizes = Counter()
    for row in draws:
        for source in row.drawn_for:
            sampled_sizes[source] += row.size
    assert len(draws) == len(rows) and sampled_sizes == pytest.approx(targets, abs=10)
    assert {row.copies for row in draws if row.sources == [None]} == {2, 3}

    rerun_df = mix_sources(df.repartition(7), weights, lot_documents=500).draws
    assert collect_sorted(rerun_df.select("doc_id", "copies")) == sorted(
        (r.doc_id, r.copies) for r in draws
    )


def test_multi_source_documents_are_assigned_to_minimise_repeats(spark):
    patterns = [["books"], ["web", "books", "web"], ["web"], ["web"]]
    rows = [(n, patterns[n % 4], 10) for n in range(40)]
    weights = make_df(spark, [("books", 3.0), ("web", 5.0)], WEIGHTS)
    draws = mix_sources(make_df(spark, rows, DOCUMENTS), weights).draws.collect()
    assert {row.copies for row in draws} == {1}
    shared_counts = Counter(row.drawn_for[0] for row in draws if len(row.sources) == 2)
    assert shared_counts == {"books": 5, "web": 5}


@pytest.mark.parametrize("target", [400, 700])
def test_sampling_meets_target_below_one_document_per_bucket(spark, target):
    df = spark.range(2000).selectExpr(
        "id AS doc_id", "array('a', 'b') AS sources", "10 AS size"
    )
    weights = make_df(spark, [("a", 9.0), ("b", 1.0)], WEIGHTS)
    draws = mix_sources(
        df, weights, share=target / 20_000, lot_documents=20
    ).draws.collect()
    copies = Counter(source for row in draws for source in row.drawn_for)
    assert copies == {"a": 9 * target // 100, "b": target // 100}


def test_downsampling_large_source_is_not_biased_towards_short_documents(spark):
    rows = [(n, ["hot"], [10, 1000][n % 2]) for n in range(6000)]
    df = make_df(spark, rows, DOCUMENTS)
    weights = make_df(spark, [("hot", 1.0)], WEIGHTS)
    draws = mix_sources(df, weights, share=0.04, lot_documents=20).draws
    size_counts = Counter(row.size for row in draws.filter("copies > 0").collect())
    assert size_counts == pytest.approx({10: 120, 1000: 120}, rel=0.3)
