"""Test market basket analyses against brute force at several oversized-basket thresholds."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.support import make_df, collect_sorted, run_sql
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.itemsets import find_frequent_pairs, frequent_sets
from tillhouse.plans import copurchase
from tillhouse.queries import analyses

# Size thresholds at which none, some and all of the baskets are oversized.
PARAMETRIZE_BASKET_SIZE = pytest.mark.parametrize("ordinary_size", [64, 5, 1])


def make_sample_baskets():
    rng = random.Random(5)
    baskets = [
        rng.choices(range(25), k=rng.choice([1, 2, 3, 4, 8, 14])) for _ in range(120)
    ]
    baskets = [[*basket, 99] if rng.random() < 0.5 else basket for basket in baskets]
    return [*baskets, [200, 201], [300] * 9, list(range(15, 60))]


def build_baskets(spark, baskets, ordinary_size):
    lines = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    lines_df = make_df(spark, lines, "basket int, product bigint")
    return Baskets.from_lines(lines_df, ["basket"], "product", ordinary_size)


def count_itemsets(baskets, size):
    return Counter(
        itemset
        for basket in baskets
        for itemset in combinations(sorted(set(basket)), size)
    )


@PARAMETRIZE_BASKET_SIZE
@pytest.mark.parametrize("min_baskets", [1, 3])
def test_product_affinity_matches_brute_force(spark, ordinary_size, min_baskets):
    baskets = make_sample_baskets()
    support = {item: count for (item,), count in count_itemsets(baskets, 1).items()}
    expected = [
        (
            a,
            b,
            n,
            support[a],
            support[b],
            n / support[a],
            n * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), n in sorted(count_itemsets(baskets, 2).items())
        if n >= min_baskets
    ]
    result_df = copurchase.compute_product_affinity(
        build_baskets(spark, baskets, ordinary_size), min_baskets
    )
    assert collect_sorted(result_df) == expected


@PARAMETRIZE_BASKET_SIZE
def test_frequent_itemsets_match_brute_force(spark, ordinary_size):
    baskets = make_sample_baskets()
    expected = [
        (list(items), size, count)
        for size in range(2, 6)
        for items, count in count_itemsets(baskets, size).items()
        if count >= 4
    ]
    assert {size for _, size, _ in expected} == {2, 3, 4, 5}
    result_df = copurchase.find_frequent_itemsets(
        build_baskets(spark, baskets, ordinary_size), 4, 2, 5
    )
    assert collect_sorted(result_df) == sorted(expected)


def test_itemset_size_bounds_are_applied_and_validated(spark):
    baskets = build_baskets(spark, [[1, 2, 3, 4]] * 2, 64)
    result_df = copurchase.find_frequent_itemsets(baskets, 2, min_size=3, max_size=3)
    assert collect_sorted(result_df) == [
        (list(items), 3, 2) for items in combinations([1, 2, 3, 4], 3)
    ]
    with pytest.raises(ValueError):
        copurchase.find_frequent_itemsets(baskets, min_size=1)


def assert_satisfies_pagerank_equation(ranks_df, baskets):
    pairs = count_itemsets(baskets, 2)
    index = {
        item: i
        for i, item in enumerate(sorted({item for pair in pairs for item in pair}))
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), count in pairs.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))

    products, degrees, scores = zip(*collect_sorted(ranks_df))
    assert list(products) == list(index)
    assert list(degrees) == list((weights > 0).sum(axis=0))
    assert np.abs(np.array(scores) / exact_scores - 1).max() <= 0.01
    assert sum(scores) == pytest.approx(1, abs=1e-9)


@PARAMETRIZE_BASKET_SIZE
def test_pagerank_matches_exact_solution(spark, ordinary_size):
    ranks_df = copurchase.compute_copurchase_pagerank(
        build_baskets(spark, make_sample_baskets(), ordinary_size)
    )
    assert_satisfies_pagerank_equation(ranks_df, make_sample_baskets())


def test_pagerank_converges_on_slow_mixing_star_and_chain_graph(
    spark, without_broadcast
):
    baskets = [[0, leaf] for leaf in range(1, 400)] + [
        [i, i + 1] for i in range(399, 460)
    ]
    ranks_df = copurchase.compute_copurchase_pagerank(build_baskets(spark, baskets, 64))
    assert_satisfies_pagerank_equation(ranks_df, baskets)


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_pagerank_query_matches_exact_solution(spark, request, without_broadcast, data):
    data_dir = request.getfixturevalue(data)
    _, rows = run_sql(
        data_dir,
        """SELECT list(product_id) FROM fact_sales WHERE quantity > 0
           GROUP BY customer_id, order_date""",
    )
    baskets = [basket for (basket,) in rows]
    assert_satisfies_pagerank_equation(
        analyses.copurchase_rank(spark, data_dir), baskets
    )


def test_two_oversized_baskets_avoid_enumerating_five_billion_pairs(spark):
    size = 100_000
    baskets = build_baskets(spark, [range(size), range(size), [1, 2], [2, -1]], 64)
    assert collect_sorted(
        find_frequent_pairs(baskets, 3).select("item", "other", "together")
    ) == [(1, 2, 3)]
    assert collect_sorted(frequent_sets(baskets, 3, 3)) == [([1, 2], 3)]
    degree_counts_df = (
        copurchase.compute_copurchase_pagerank(baskets).groupBy("partners").count()
    )
    assert collect_sorted(degree_counts_df) == [(1, 1), (size - 1, size - 1), (size, 1)]


def test_overlapping_oversized_baskets_avoid_enumerating_all_pairs(spark):
    membership = np.random.default_rng(0).random((40_000, 12)) < 0.25
    membership[:30] = True
    baskets = build_baskets(
        spark, [np.flatnonzero(column).tolist() for column in membership.T], 64
    )
    masks = membership @ (1 << np.arange(12))
    degree_by_mask = {mask: int((masks & mask != 0).sum()) - 1 for mask in set(masks)}
    result_df = copurchase.compute_copurchase_pagerank(baskets).select(
        "product_id", "partners"
    )
    assert collect_sorted(result_df) == [
        (item, degree_by_mask[mask]) for item, mask in enumerate(masks) if mask
    ]

    candidate_pairs = combinations(
        np.flatnonzero(membership.sum(axis=1) >= 10).tolist(), 2
    )
    expected = [
        (a, b, n)
        for a, b in candidate_pairs
        if (n := (membership[a] & membership[b]).sum()) >= 10
    ]
    assert (
        collect_sorted(
            find_frequent_pairs(baskets, 10).select("item", "other", "together")
        )
        == expected
    )
