"""Tests for generic operators against brute-force results, with hot keys, ties and nulls."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from tests.support import (
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted,
    count_scanned_rows,
    settings,
)
from tillhouse.operators.dedup import (
    deduplicate_with_conflict_check,
    first_per_key,
    flag_first_per_salted_key,
    last_per_key,
    resolve_first_per_key,
)
from tillhouse.operators.gaps import find_id_gaps
from tillhouse.operators.graph import connected_components
from tillhouse.operators.lookup import lookup, prune_lookup_table
from tillhouse.operators.ranking import top_n_per_group, with_running_totals
from tillhouse.operators.skew import SaltingPlan, plan_salting
from tillhouse.sources.scratch import materialize

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, num_rows=12_000):
    """Build a DataFrame where a third of keys are 7, a sixth are null and the rest are spread out."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 1_000)
    return spark.range(num_rows, numPartitions=32).select(
        "id", key.cast("long").alias("key")
    )


def get_max_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_joins(spark, without_broadcast, how):
    df = make_skewed_df(spark).withColumn("parity", col("id") % 2)
    names_df = make_df(
        spark, [(7, "a"), (7, "b"), (2, "c"), (None, "d")], "key bigint, name string"
    )
    kinds_df = make_df(
        spark, [(7, 0, "e"), (2, 0, "f")], "key bigint, parity bigint, kind string"
    )
    actual_df = lookup(df, {"key": names_df, ("key", "parity"): kinds_df}, how)
    expected_df = df.join(names_df, "key", how).join(kinds_df, ["key", "parity"], how)
    assert "_salt" in get_physical_plan(actual_df)
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert collect_sorted(actual_df.select(*expected_df.columns)) == collect_sorted(
        expected_df
    )


def test_salted_lookup_spreads_hot_key_across_partitions(spark, without_broadcast):
    lookup_df = spark.range(1_000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    with settings(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}):
        assert (
            get_max_partition_share(
                make_skewed_df(spark).join(lookup_df, "key", "left")
            )
            > 1 / 3
        )
        assert (
            get_max_partition_share(
                lookup(make_skewed_df(spark), {"key": lookup_df}, "left")
            )
            < 1 / 8
        )


def test_partitioning_is_deterministic_after_shuffle_output_loss(
    spark, without_broadcast
):
    df = make_skewed_df(spark).withColumn("parity", col("id") % 2)
    lookup_tables = {name: spark.range(1_000).toDF(name) for name in ("key", "parity")}
    with settings(spark, NO_COALESCE_CONF):
        partition_ids_df = lookup(df, lookup_tables).select("id", spark_partition_id())
        expected = collect_sorted(partition_ids_df)
        # Simulate executor loss by dropping its map outputs. A local session has only one executor.
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert collect_sorted(partition_ids_df) == expected


def test_salted_lookup_rejects_mismatched_join_key_types(spark, without_broadcast):
    with pytest.raises(TypeError):
        lookup(make_skewed_df(spark), {"key": make_df(spark, [(7,)], "key int")})


def test_small_batch_lookup_does_not_shuffle_large_table(spark):
    history_df = materialize(
        spark.range(200_000).withColumn("stored", lit(True)), "history"
    )
    batch_df = make_df(spark, [(199_999,), (200_001,), (None,)], "id bigint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        actual_df = lookup(batch_df, {"id": history_df}, "left")
        plan = get_physical_plan(actual_df)
        assert collect_sorted(actual_df) == [
            (None, None),
            (199_999, True),
            (200_001, None),
        ]
    assert "GreaterThanOrEqual(id,199999)" in plan
    assert "LeftSemi, BuildRight" in plan


def test_old_id_in_large_batch_does_not_trigger_full_history_scan(spark, scratch):
    history_df = materialize(
        spark.range(1_000_000).withColumn("stored", lit(True)), "history"
    )
    batch_df = materialize(
        spark.range(999_990, 1_030_000).union(spark.range(-1, 1)), "batch"
    )
    paths_before = set(scratch.iterdir())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert prune_lookup_table(history_df, batch_df, ("id",)).count() < 2_500
        assert (
            count_scanned_rows(prune_lookup_table(history_df, batch_df, ("id",)))
            <= 250_000
        )
        actual = collect_sorted(lookup(batch_df, {"id": history_df}))
    assert actual == [(id_, True) for id_ in (0, *range(999_990, 1_000_000))]
    assert set(scratch.iterdir()) == paths_before


def test_lookup_uses_sort_merge_join_only_when_table_is_too_large_to_hash(
    spark, without_broadcast
):
    def get_join_plan(num_lookup_rows):
        df = spark.range(10**12)
        lookup_df = spark.range(num_lookup_rows)
        return get_physical_plan(lookup(df, {"id": lookup_df}, saltings={}))

    assert "ShuffledHashJoin" in get_join_plan(10**6)
    assert "SortMergeJoin" in get_join_plan(10**12)


def test_first_and_last_per_key(spark):
    rows = [(1, 2, "b"), (1, None, "n"), (1, 3, None), (None, 1, "x")]
    df = make_df(spark, rows, "key int, at int, value string")
    assert collect_sorted(first_per_key(df, ["key"], ["at"])) == [
        (None, 1, "x"),
        (1, None, "n"),
    ]
    assert collect_sorted(last_per_key(df, ["key"], ["at"])) == [
        (None, 1, "x"),
        (1, 3, None),
    ]


def test_deduplicate_flags_non_identical_duplicates_as_conflicts(spark):
    rows = [(1, None), (1, None), (2, None), (2, ""), (3, "a"), (3, "a "), (4, "a")]
    deduplicated_df = deduplicate_with_conflict_check(
        make_df(spark, rows, "key int, value string"), ["key"]
    )
    actual = collect_sorted(deduplicated_df.select("key", "agreed"))
    assert actual == [(1, True), (2, False), (3, False), (4, True)]


@pytest.mark.parametrize("salted", [False, True])
def test_flags_exactly_one_first_row_per_key_despite_duplicates(
    spark, without_broadcast, tmp_path, salted
):
    df = make_skewed_df(spark).select(
        "key", (col("id") < 9_000).cast("int").alias("cost")
    )
    salting_plan = (
        plan_salting(df, [("key",)])[("key",)] if salted else SaltingPlan(("key",))
    )
    assert len(salting_plan.hot) == (2 if salted else 0)
    flagged_per_salt_df = flag_first_per_salted_key(
        salting_plan.split(df), salting_plan, ["cost"]
    )
    flagged_df = resolve_first_per_key(
        flagged_per_salt_df, salting_plan, ["cost"], str(tmp_path)
    )
    assert collect_sorted(flagged_df.drop("is_first")) == collect_sorted(df)
    first_rows_df = flagged_df.filter("is_first").drop("is_first")
    assert collect_sorted(first_rows_df) == collect_sorted(
        df.groupBy("key").min("cost")
    )


def test_top_n_per_group_limits_before_shuffle(spark):
    top_df = top_n_per_group(make_skewed_df(spark), ["key"], [desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df)
    assert collect_sorted(top_df.filter("key = 7")) == [(11_994, 7, 2), (11_997, 7, 1)]


@pytest.mark.parametrize("count", [0, 1, 3_000])
def test_running_totals(spark, count):
    rng = random.Random(3)
    amounts = [Decimal("5.00"), Decimal("9999999999999.99"), Decimal("-0.01")]
    rows = [(i, rng.choice([*amounts, Decimal(i)])) for i in range(count)]
    df = make_df(spark, rows, "id int, amount decimal(15,2)")
    order_by = [desc("amount"), "id"]
    actual_df = with_running_totals(df, order_by, place=lit(1), sum=col("amount"))

    rows.sort(key=lambda row: (-row[1], row[0]))
    totals = accumulate(amount for _, amount in rows)
    expected = [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(rows, totals), start=1)
    ]
    assert collect_sorted(actual_df) == sort_rows(expected)
    assert "SinglePartition" not in get_physical_plan(actual_df)


@pytest.mark.parametrize("density", [0, 0.02, 0.5, 0.99, 1])
def test_id_gaps_across_bitmap_boundaries_and_at_bigint_limits(spark, density):
    rng = random.Random(6)
    ids = [
        -(2**63),
        *(id_ for id_ in range(-700, 700) if rng.random() < density),
        2**63 - 1,
    ]
    df = make_df(spark, [(id_,) for id_ in [*ids, *ids[::3], None]], "id bigint")
    expected = [
        (low, high, high - low - 1) for low, high in pairwise(ids) if high - low > 1
    ]
    assert collect_sorted(find_id_gaps(df, "id")) == expected


def find_reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack += neighbours[node]
    return component_by_node


def test_connected_components_on_long_chains_stars_and_random_edges(
    spark, without_broadcast, scratch
):
    rng = random.Random(4)
    shuffled_nodes = rng.sample(range(1_000, 1_300), 300)
    edges = [(node, node + 1) for node in range(-150, 150)]
    edges += list(zip(shuffled_nodes, shuffled_nodes[1:]))
    edges += [(2_500, leaf) for leaf in range(2_000, 2_600)]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(200)
    ] * 2
    paths_before = set(scratch.iterdir())
    actual = connected_components(make_df(spark, edges, "a bigint, b bigint")).collect()
    assert len(set(scratch.iterdir()) - paths_before) == 1
    assert Counter(map(tuple, actual)) == Counter(
        find_reference_components(edges).items()
    )
