"""Tests that models outperform their baselines on holdout sales without data leakage."""

from __future__ import annotations

import dataclasses
import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_fact_row,
    make_df,
    collect_sorted,
    run_sql,
    write_dataset,
)
from tillhouse.models import forecast, propensity, recommendations, segments
from tillhouse.queries import inputs, modelling
from tillhouse.schemas import FACT_SALES
from tillhouse.sources.published import Snapshot

TRAIN_FILTER = "quantity > 0 AND order_date < '2019-10-01'"
HOLDOUT_FILTER = "quantity > 0 AND order_date >= '2019-10-01'"


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    while True:
        distances = squared_distances(points, centroids)
        new_centroids = compute_centroids(points, distances.argmin(axis=1))
        if np.array_equal(new_centroids, centroids):
            return distances.min(axis=1).sum()
        centroids = new_centroids


@pytest.mark.parametrize(
    "data", ["odd_data", "small_data", "medium_data", "large_data"]
)
def test_segmentation_cost_is_close_to_best_of_ten_kmeans_runs(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_sorted(modelling.customer_segments(spark, data_dir))
    _, expected_features = run_sql(
        data_dir,
        """SELECT customer_id, max(max(order_date)::DATE) OVER () - max(order_date)::DATE,
               count(DISTINCT order_date), sum(quantity)
           FROM fact_sales WHERE quantity > 0 GROUP BY customer_id""",
    )
    assert_same_rows([row[:4] for row in rows], expected_features)

    log_features = np.log1p(np.array(rows)[:, 1:4])
    labels = np.array(rows)[:, 4]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    distances = squared_distances(points, compute_centroids(points, labels))
    assigned_distances = distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 1.25 * min(
        compute_kmeans_cost(points, seed) for seed in range(10)
    )


def test_saved_model_reproduces_segments(spark, small_data, tmp_path):
    segments_df = segments.segment_customers(
        inputs.facts(spark, small_data), str(tmp_path)
    )
    rows = np.array(collect_sorted(segments_df))
    model = Snapshot.open(spark, str(tmp_path))
    scaling = {
        name: stats for name, *stats in model.read(segments.SCALING_TABLE).collect()
    }
    means, stddevs = np.array([scaling[name] for name in segments.FEATURES]).T
    centroids = np.array(collect_sorted(model.read(segments.CENTRES_TABLE)))[:, 1:]
    points = (np.log1p(rows[:, 1:4]) - means) / stddevs
    assert list(squared_distances(points, centroids).argmin(axis=1)) == list(rows[:, 4])


def test_identical_customers_share_one_segment(spark, tmp_path):
    facts_df = make_df(
        spark,
        [make_fact_row(i, "2019-01-01", customer=i) for i in range(20)],
        FACT_SALES,
    )
    segments_df = segments.segment_customers(facts_df, str(tmp_path))
    assert collect_sorted(segments_df.drop("customer_id").distinct()) == [(0, 1, 1, 0)]


def test_one_segment_per_profile_when_fewer_profiles_than_clusters(spark, tmp_path):
    rows = [
        make_fact_row(i, "2019-01-01", customer=i, quantity=1 + i % 3)
        for i in range(20)
    ]
    segments_df = segments.segment_customers(
        make_df(spark, rows, FACT_SALES), str(tmp_path)
    )
    profiles = segments_df.select("units", "segment").distinct().collect()
    assert len(profiles) == len({profile.segment for profile in profiles}) == 3


def test_forecast_outperforms_previous_month_mean(spark, large_data):
    rows = modelling.store_demand_forecast(spark, large_data).collect()
    forecast_error = sum((row.forecast_units - row.actual_units) ** 2 for row in rows)
    assert forecast_error < sum(
        (row.baseline_units - row.actual_units) ** 2 for row in rows
    )


def test_forecast_actuals_and_baseline_match_sql(spark, odd_data, without_broadcast):
    _, expected = run_sql(
        odd_data,
        """SELECT store_id, day, coalesce(sum(quantity) FILTER (order_date::DATE = day), 0),
               coalesce(sum(quantity) FILTER (strftime(order_date, '%Y-%m') = '2019-11'), 0) / 30
           FROM (SELECT *, DATE '2019-12-01' + unnest(range(31))::INT AS day
                 FROM fact_sales JOIN dim_product USING (product_id) WHERE quantity > 0)
           GROUP BY store_id, day HAVING min(order_date) < '2019-12-01'""",
    )
    rows = modelling.store_demand_forecast(spark, odd_data).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.forecast_units < math.inf for row in rows)


def test_forecast_recovers_known_seasonality(spark, tmp_path):
    def expected_units(day):
        return 10 * (3 if day.weekday() == 5 else 1) * (2 if day.month == 12 else 1)

    days = [datetime(2017, 1, 1) + timedelta(days=offset) for offset in range(1_064)]
    data_dir = write_dataset(
        tmp_path,
        fact_sales=[
            make_fact_row(i, day, quantity=expected_units(day))
            for i, day in enumerate(days)
        ],
        dim_product=[(1, "P", Decimal(1), 1, "S", 1, "T")],
    )
    for row in modelling.store_demand_forecast(spark, data_dir).collect():
        assert row.forecast_units == pytest.approx(
            expected_units(row.sale_day), rel=0.05
        )


def test_forecast_has_no_holdout_leakage(spark, small_data):
    star = inputs.star(spark, small_data)
    train_star = dataclasses.replace(
        star, facts=star.facts.filter("order_date < '2019-12-01'")
    )
    full, train_only = (
        forecast.forecast_month(s).drop("actual_units").collect()
        for s in (star, train_star)
    )
    assert_same_rows(full, train_only)


def area_under_roc(scores, labels):
    scores, labels = np.array(scores), np.array(labels)
    negative_scores = np.sort(scores[~labels])
    rank_bounds = [
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    return np.mean(rank_bounds) / len(negative_scores)


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_propensity_auc_exceeds_recency_baseline(spark, request, data):
    rows = modelling.repurchase_propensity(
        spark, request.getfixturevalue(data)
    ).collect()
    labels = [row.bought_again for row in rows]
    recency_auc = area_under_roc([-row.recency_days for row in rows], labels)
    assert area_under_roc([row.score for row in rows], labels) > recency_auc


def test_propensity_features_and_labels_match_sql(spark, odd_data):
    _, expected = run_sql(
        odd_data,
        f"""SELECT customer_id, DATE '2019-10-01' - max(order_date)::DATE,
                count(DISTINCT order_date),
                customer_id IN (
                    SELECT customer_id FROM fact_sales WHERE {HOLDOUT_FILTER} AND year(order_date) = 2019)
            FROM fact_sales WHERE {TRAIN_FILTER} GROUP BY customer_id""",
    )
    rows = modelling.repurchase_propensity(spark, odd_data).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)


def test_propensity_has_no_holdout_leakage(spark, small_data):
    facts_df = inputs.facts(spark, small_data)
    full, train_only = (
        propensity.score_repurchase_propensity(df).drop("bought_again").collect()
        for df in (facts_df, facts_df.filter(TRAIN_FILTER))
    )
    assert_same_rows(full, train_only)


def test_recent_buyers_score_higher_without_training_history(spark):
    rows = [
        make_fact_row(1, "2019-09-30", customer=1),
        make_fact_row(2, "2019-08-01", customer=2),
    ]
    recent, lapsed = collect_sorted(
        propensity.score_repurchase_propensity(make_df(spark, rows, FACT_SALES))
    )
    assert 1 >= recent[-1] > lapsed[-1] >= 0


def get_purchase_history(data_dir, predicate):
    _, rows = run_sql(
        data_dir, f"SELECT customer_id, product_id FROM fact_sales WHERE {predicate}"
    )
    purchases = defaultdict(Counter)
    for customer, product in rows:
        purchases[customer][product] += 1
    return purchases, Counter(
        product for products in purchases.values() for product in products
    )


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    train_purchases, buyer_counts = get_purchase_history(large_data, TRAIN_FILTER)
    holdout_purchases, _ = get_purchase_history(large_data, HOLDOUT_FILTER)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = 0
    for customer, products in train_purchases.items():
        candidates = [
            product
            for product in popular_products[: len(products) + 10]
            if product not in products
        ]
        baseline_hits += sum(
            product in holdout_purchases[customer] for product in candidates[:10]
        )

    rows = modelling.product_recommendations(spark, large_data).collect()
    assert len(rows) == 10 * len(train_purchases)
    assert (
        sum(row.product_id in holdout_purchases[row.customer_id] for row in rows)
        > baseline_hits
    )


def test_recommendations_match_brute_force_ranking(spark, odd_data, without_broadcast):
    purchases, buyer_counts = get_purchase_history(odd_data, TRAIN_FILTER)
    _, baskets = run_sql(
        odd_data,
        f"""SELECT list(DISTINCT product_id) FROM fact_sales WHERE {TRAIN_FILTER}
            GROUP BY customer_id, order_date""",
    )
    basket_counts = Counter(product for (basket,) in baskets for product in basket)
    pair_counts = Counter(
        pair for (basket,) in baskets for pair in permutations(basket, 2)
    )

    def compute_confidence(antecedent, consequent):
        pair_count = pair_counts[antecedent, consequent]
        has_min_support = pair_count >= recommendations.MIN_SHARED_BASKETS
        confidence = pair_count / basket_counts[antecedent]
        return (
            confidence
            if has_min_support and confidence >= recommendations.MIN_CONFIDENCE
            else 0
        )

    def compute_score(customer, product):
        contributions = (
            compute_confidence(item, product) * math.log1p(n)
            for item, n in purchases[customer].items()
        )
        return buyer_counts[product] / len(purchases) + sum(contributions)

    actual = defaultdict(list)
    for customer, *recommendation in collect_sorted(
        modelling.product_recommendations(spark, odd_data)
    ):
        actual[customer].append(recommendation)
    assert actual.keys() <= purchases.keys()
    for customer, products in purchases.items():
        scores = {
            product: compute_score(customer, product)
            for product in buyer_counts.keys() - products.keys()
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [rank for rank, _, _ in actual[customer]] == list(
            range(1, len(top_scores) + 1)
        )
        assert [score for _, _, score in actual[customer]] == pytest.approx(top_scores)
        assert [scores[product] for _, product, _ in actual[customer]] == pytest.approx(
            top_scores
        )


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    start = datetime(2018, 1, 1)
    rows = [
        make_fact_row(i, start + timedelta(hours=i), product=i) for i in range(3_000)
    ]
    rows += [make_fact_row(-i, start, product=5_000 + i, customer=2) for i in (1, 2)]
    recommendations_df = recommendations.recommend(
        make_df(spark, rows, FACT_SALES), date(2019, 1, 1)
    )
    actual_df = recommendations_df.filter("customer_id = 1").select(
        "place", "product_id"
    )
    assert collect_sorted(actual_df) == [(1, 5_001), (2, 5_002)]


def test_recommendations_have_no_holdout_leakage(spark, small_data):
    facts_df = inputs.facts(spark, small_data)
    full, train_only = (
        collect_sorted(recommendations.recommend(df))
        for df in (facts_df, facts_df.filter(TRAIN_FILTER))
    )
    assert full == train_only


def test_elasticity_recovers_known_slope(spark, tmp_path):
    sales = [
        (1, 16, "16"),
        (1, 4, "8"),
        (1, 1, "4"),
        (2, 36, "360"),
        (2, 9, "180"),
        (3, 50, "50"),
    ]
    data_dir = write_dataset(
        tmp_path,
        fact_sales=[
            make_fact_row(i, "2019-01-01", row[0], 1, *row[1:])
            for i, row in enumerate(sales)
        ],
        dim_product=[
            (product, "P", Decimal(1), 1, "S", 1, "T") for product in (1, 2, 3)
        ],
    )
    assert collect_sorted(modelling.price_elasticity(spark, data_dir)) == [
        (1, 6, 2, -2.0)
    ]
