"""Tests that large jobs minimize shuffle volume without changing their results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import (
    with_read_counter,
    make_fact_row,
    make_df,
    collect_sorted,
    count_shuffled_rows,
    settings,
)
from tillhouse.models.recommendations import recommend
from tillhouse.operators.lookup import multiway_lookup, repeated_lookup
from tillhouse.operators.popular import FrequentKeys
from tillhouse.operators.sizing import estimated_bytes
from tillhouse.plans.suite import _preaggregate_facts
from tillhouse.schemas import FACT_SALES, PRODUCT_MASTER, PRODUCT_UPDATES
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.live_reports import (
    _count_duplicate_orders,
    _with_dimension_flags,
)
from tillhouse.warehouse.masters import get_products_as_of
from tillhouse.warehouse.star import Star, is_missing_dimension

NUM_ORDERS = 30_000


@pytest.fixture(autouse=True)
def four_cores(monkeypatch):
    """Pin the default parallelism so partitioning does not depend on the machine's core count."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)


@pytest.fixture(scope="module")
def star(spark):
    """Synthetic sales with skewed product and customer keys and missing and duplicate dimensions."""
    facts = spark.range(NUM_ORDERS, numPartitions=4).selectExpr(
        "id AS order_id",
        "timestamp_ntz '2019-01-01 00:00:00' AS order_date",
        "id % 13 AS time_id",
        "if(id % 3 = 0, 1, nullif(id % 503, 5)) AS product_id",
        "if(id % 4 = 0, 1, nullif(id % 307, 5)) AS customer_id",
        "1 AS quantity",
        "cast(id AS decimal(15,2)) AS sale",
    )
    products = spark.range(500, numPartitions=1).selectExpr(
        "id AS product_id",
        "if(id = 9, NULL, md5(string(id))) AS product_name",
        "cast(1 AS decimal(10,2)) AS product_price",
    )
    customers = spark.range(301, numPartitions=1).selectExpr(
        "id % 300 AS customer_id", "concat('Customer ', id) AS customer_name"
    )
    days = spark.range(1, 13, numPartitions=1).selectExpr(
        "id AS time_id",
        "make_timestamp_ntz(2019, int(id), 1, 0, 0, 0) AS orderdate",
        "int(id) AS cal_month",
        "int((id + 2) DIV 3) AS cal_quarter",
        "2019 AS cal_year",
        "1 AS day_of_week",
    )
    return Star(*map(materialize, (facts, products, customers, days)))


def build_baseline_join(star, how):
    joined_df = star.facts.join(star.products, "product_id", how)
    return joined_df.join(star.customers, "customer_id", how).join(
        star.days, "time_id", how
    )


def test_dense_graph_iteration_shuffles_few_rows_per_node(spark, without_broadcast):
    num_nodes = 200
    edges = materialize(
        spark.range(num_nodes**2).selectExpr(
            f"id DIV {num_nodes} AS item", f"id % {num_nodes} AS other"
        )
    )
    values = spark.range(num_nodes).selectExpr("id AS other", "id AS value")
    with (
        settings(spark, {"spark.sql.shuffle.partitions": "32"}),
        repeated_lookup(edges, "other", summed_by="item") as join_to_edges,
    ):
        sums = join_to_edges(values).groupBy("item").sum("value")
        assert collect_sorted(sums) == [
            (item, sum(range(num_nodes))) for item in range(num_nodes)
        ]
        assert count_shuffled_rows(sums) <= 4 * num_nodes


def test_dimension_column_pruning_avoids_fact_shuffle(spark, star):
    attributes = ["product_price", "customer_name", "orderdate"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "15k"}):
        assert count_shuffled_rows(star.wide("left").select(*attributes)) >= NUM_ORDERS
        sales = star.keeping(*attributes).wide("left")
        assert count_shuffled_rows(sales) == 0
    assert sales.columns == [*star.facts.columns, *attributes]
    assert collect_sorted(sales) == collect_sorted(
        build_baseline_join(star, "left").select(*sales.columns)
    )


def test_facts_are_shuffled_once_for_two_large_dimensions(star, without_broadcast):
    sales = multiway_lookup(
        star.facts, {"customer_id": star.customers, "product_id": star.products}, "left"
    )
    assert collect_sorted(sales) == collect_sorted(
        build_baseline_join(star, "left").select(*sales.columns)
    )
    assert count_shuffled_rows(sales) < 1.2 * NUM_ORDERS


def test_hot_customer_product_pair_does_not_skew_partitions(
    spark, star, without_broadcast
):
    skewed_df = spark.range(NUM_ORDERS, numPartitions=32).selectExpr(
        "id",
        "if(id % 10 = 0, id % 300, 1) AS customer_id",
        "if(id % 10 = 0, 2L, 1) AS product_id",
    )
    sales = multiway_lookup(
        skewed_df, {"customer_id": star.customers, "product_id": star.products}
    )
    partition_sizes = [
        row[1] for row in sales.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_dimensions_are_not_replicated_for_small_fact_table(star, without_broadcast):
    small_df = materialize(star.facts.filter("order_id < 10").coalesce(1))
    sales = multiway_lookup(
        small_df, {"customer_id": star.customers, "product_id": star.products}
    )
    assert (
        count_shuffled_rows(sales)
        <= 2 * 10 + star.customers.count() + star.products.count()
    )


def test_preaggregation_shuffles_facts_once_with_large_product_dimension(spark, star):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "15k"}):
        agg_df = _preaggregate_facts(star, 2019)
        assert count_shuffled_rows(agg_df) < 1.01 * NUM_ORDERS
    keys = ["product_id", "time_id"]
    baseline_df = star.facts.withColumn("time_id", expr("nullif(time_id, 0)"))
    actual, expected = (
        df.groupBy(*keys).sum("quantity", "sale") for df in (agg_df, baseline_df)
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_orphan_facts_are_detected_without_shuffle(spark, star):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "15k"}):
        orphans = _with_dimension_flags(star.facts, star).filter(is_missing_dimension())
        assert count_shuffled_rows(orphans) == 0
    expected = build_baseline_join(star, "left").filter(is_missing_dimension())
    assert collect_sorted(orphans.select("order_id")) == collect_sorted(
        expected.select("order_id")
    )


def test_duplicate_orders_are_counted_without_shuffling_every_id(spark, star):
    ids = [0, 63, 63, 64, -1, -1, -64, None, 2**63 - 1, 2**63 - 1, -(2**63)]
    orders = star.facts.select("order_id").union(
        make_df(spark, zip(ids), "order_id bigint")
    )
    assert collect_sorted(_count_duplicate_orders(orders)) == [(7,)]
    assert count_shuffled_rows(_count_duplicate_orders(orders)) < NUM_ORDERS / 32
    assert collect_sorted(_count_duplicate_orders(orders.limit(0))) == [(0,)]


def test_recommendation_candidates_are_shuffled_once_despite_buyer_skew(
    spark, without_broadcast
):
    purchases = {
        0: range(1_100),
        **{buyer: range(buyer, 1_120, 56) for buyer in range(1, 56)},
    }
    pairs = [
        (buyer, product)
        for buyer, products in purchases.items()
        for product in products
    ]
    sales = [
        make_fact_row(i, datetime(2019, 1, 1) + timedelta(seconds=i), product, buyer)
        for i, (buyer, product) in enumerate(pairs)
    ]
    actual = recommend(make_df(spark, sales, FACT_SALES))

    buyer_counts = Counter(product for _, product in pairs)
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    assert collect_sorted(actual) == [
        (buyer, rank, product, buyer_counts[product] / len(purchases))
        for buyer, products in purchases.items()
        for rank, product in enumerate(
            [p for p in by_popularity if p not in products][:10], start=1
        )
    ]
    # Each purchase shuffles a row for the rule join, an exclusion marker and one extra candidate.
    assert count_shuffled_rows(actual) < 3 * len(pairs) + 2 * (
        10 * len(purchases) + len(by_popularity)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_wide_table_shuffles_facts_once(spark, star, how):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        sales = star.wide(how)
        assert NUM_ORDERS / 2 < count_shuffled_rows(sales) < 1.2 * NUM_ORDERS
        assert collect_sorted(sales) == collect_sorted(
            build_baseline_join(star, how).select(*sales.columns)
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_facts_with_frequent_keys_are_not_shuffled(spark, star, how):
    # Most facts use ten ids per dimension, including a duplicate customer and a null-named product.
    skewed_keys = {
        "product_id": expr("if(order_id % 7 = 0, product_id, order_id % 10)"),
        "customer_id": expr("if(order_id % 11 = 0, customer_id, order_id DIV 10 % 10)"),
    }
    facts = star.facts.withColumns(skewed_keys)
    facts = materialize(facts.union(facts.filter("order_id < 100")))
    skewed_star = Star(facts, star.products, star.customers, star.days)
    pruned_star = skewed_star.keeping("product_name", "customer_name")
    threshold = estimated_bytes(pruned_star.customers) - 1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        sales = pruned_star.wide(how)
        assert 0 < count_shuffled_rows(sales) < NUM_ORDERS / 3
        assert collect_sorted(sales) == collect_sorted(
            build_baseline_join(skewed_star, how).select(*sales.columns)
        )


def test_frequent_keys_are_computed_in_one_pass_and_reused_by_join(spark, star):
    # Besides the frequent keys, the data has null ids, unmatched ids and duplicate facts.
    skewed_keys = {
        "product_id": expr("if(order_id % 7 = 0, product_id, order_id % 10)"),
        "customer_id": expr("if(order_id % 11 = 0, customer_id, order_id DIV 10 % 10)"),
    }
    facts = star.facts.withColumns(skewed_keys)
    facts = materialize(facts.union(facts.filter("order_id < 100")))
    instrumented_df, read_counter = with_read_counter(facts)
    dimensions = (star.products, star.customers, star.days)
    num_facts = facts.count()
    pruned_star = Star(instrumented_df, *dimensions).keeping(
        "product_name", "customer_name"
    )
    threshold = estimated_bytes(pruned_star.customers) - 1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        sales = pruned_star.wide("left")
        # Three scans up front (count, sample, hot key detection), then one per join branch.
        assert read_counter.value == 3 * num_facts
        actual = collect_sorted(sales)
        assert read_counter.value <= (3 + 4) * num_facts
    assert actual == collect_sorted(
        build_baseline_join(Star(facts, *dimensions), "left").select(*sales.columns)
    )


@pytest.mark.parametrize("size", [0, 20_000])
def test_nulls_are_excluded_from_frequent_keys_and_count_as_misses(spark, star, size):
    df = spark.range(size, numPartitions=4).selectExpr(
        "if(id % 4 = 0, 7L, NULL) AS product_id", "bigint(NULL) AS customer_id"
    )
    tables = {("product_id",): star.products, ("customer_id",): star.customers}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"}):
        product_keys, customer_keys = FrequentKeys.find(df, tables).values()
    assert collect_sorted(product_keys.values) == ([(7,)] if size else [])
    assert product_keys.missed_share == pytest.approx(0.75 if size else 1, abs=0.1)
    assert (collect_sorted(customer_keys.values), customer_keys.missed_share) == ([], 1)


def test_product_master_is_joined_to_updates_once_for_all_batches(
    spark, without_broadcast
):
    def make_product(product_id, name):
        return (product_id, name, "1.00", 1, "Acme", 1, "North")

    # Synthetic updates: early, duplicate, conflicting, null name, future, new product and null key.
    changes = [
        (0, "early", 0),
        (1, "twice", 2),
        (1, "twice", 2),
        (2, "a", 2),
        (2, "b", 2),
    ]
    changes += [
        (2, "mended", 4),
        (3, None, 3),
        (4, "later", 5),
        (900, "new", 3),
        (None, "x", 1),
    ]
    updates = make_df(
        spark,
        [(*make_product(n, name), batch) for n, name, batch in changes],
        PRODUCT_UPDATES,
    )
    master = make_df(
        spark, [make_product(n, "old") for n in range(500)], PRODUCT_MASTER
    )
    num_batches = 4
    expected = {
        (n, batch + 1): "old" for n in range(500) for batch in range(num_batches)
    }

    def assert_names(products):
        actual = products.select("product_id", "batch_no", "product_name")
        assert collect_sorted(actual) == [
            (*key, expected[key]) for key in sorted(expected)
        ]

    assert_names(
        get_products_as_of(master, updates.limit(0), range(1, num_batches + 1))
    )
    products = get_products_as_of(master, updates, range(1, num_batches + 1))
    expected |= {(0, batch): "early" for batch in (1, 2, 3, 4)} | {
        (1, batch): "twice" for batch in (2, 3, 4)
    }
    expected |= {
        (2, 4): "mended",
        (3, 3): None,
        (3, 4): None,
        (900, 3): "new",
        (900, 4): "new",
    }
    del expected[2, 2], expected[2, 3]
    assert_names(products)
    assert count_shuffled_rows(products) < 1.2 * master.count()
