"""A representation of baskets of any size for counting item co-occurrence.

Enumerating pairs is quadratic in basket size, so baskets are stored in two forms. An ordinary
basket is one row with a short array, and has a bounded cost per item. An oversized basket, such
as a stock transfer or all sales from a till with a stopped clock, is stored as one row per item.
``itemsets`` and ``basket_graph`` count those exactly while enumerating as few pairs as possible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.operators.skew import Key
from tillhouse.sources.scratch import materialize

MAX_REGULAR_BASKET_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """Sets of items, identified by the ``key`` columns.

    ``ordinary`` has the sorted array ``items``. ``oversized`` has ``item`` and ``blocks``, the
    number of ordinary-sized blocks that the basket splits into; it is None if there are no
    oversized baskets.
    """

    key: Key
    ordinary: DataFrame
    oversized: DataFrame | None

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        key_cols: Sequence[str],
        item_col: str,
        max_ordinary_size: int = MAX_REGULAR_BASKET_SIZE,
    ) -> Baskets:
        """Group lines into baskets, counting them first to avoid collecting large arrays."""
        key_cols = tuple(key_cols)
        lines = lines.select(*key_cols, col(item_col).alias("item"))
        oversized_keys = (
            lines.groupBy(*key_cols).count().filter(col("count") > max_ordinary_size)
        )
        oversized_keys = materialize(oversized_keys.select(*key_cols), "oversized-keys")
        oversized = None
        if not oversized_keys.isEmpty():
            oversized_lines = lookup(
                lines, {key_cols: oversized_keys}, "left_semi"
            ).distinct()
            oversized_lines = materialize(oversized_lines, "oversized-lines")
            num_blocks = (
                ceil(F.count("*") / max_ordinary_size).cast("int").alias("blocks")
            )
            oversized = lookup(
                oversized_lines,
                {key_cols: oversized_lines.groupBy(*key_cols).agg(num_blocks)},
            )
            oversized = materialize(oversized, "oversized-baskets")
            lines = lookup(lines, {key_cols: oversized_keys}, "left_anti")
        ordinary = lines.groupBy(*key_cols).agg(
            sort_array(collect_set("item")).alias("items")
        )
        return cls(key_cols, materialize(ordinary, "baskets"), oversized)

    def count(self) -> int:
        """Return the number of baskets."""
        if self.oversized is None:
            return self.ordinary.count()
        return (
            self.ordinary.count() + self.oversized.select(*self.key).distinct().count()
        )

    def lines(self) -> DataFrame:
        """Return one row per basket and ``item``. Rows of ordinary baskets also have ``items``."""
        lines = self.ordinary.withColumn("item", explode("items"))
        if self.oversized is None:
            return lines
        return lines.unionByName(
            self.oversized.drop("blocks"), allowMissingColumns=True
        )

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return self.lines().groupBy("item").agg(F.count("*").alias("baskets"))

    def ordinary_pairs(self) -> DataFrame:
        """Count the ordinary baskets containing each pair ``item < other``, as ``together``."""
        subsequent_items = F.slice("items", col("at") + 2, size("items"))
        return (
            self.ordinary.select("items", posexplode("items").alias("at", "item"))
            .select("item", explode(subsequent_items).alias("other"))
            .groupBy("item", "other")
            .agg(F.count("*").alias("together"))
        )

    @cached_property
    def memberships(self) -> DataFrame:
        """Bitmap of the oversized baskets containing each ``item``: a 64-bit ``mask`` per ``word``."""
        basket_keys = self.oversized.select(*self.key).distinct()
        basket_indices = with_running_totals(basket_keys, self.key, number=lit(1))
        masks = (
            lookup(self.oversized, {self.key: basket_indices})
            .groupBy("item", expr("number DIV 64 AS word"))
            .agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS mask"))
        )
        return materialize(masks, "memberships")

    def shared_oversized(self, pairs: DataFrame) -> DataFrame:
        """Count the oversized baskets containing each pair, as ``together``, omitting zeros."""
        with_masks = lookup(pairs.select("item", "other"), {"item": self.memberships})
        other_masks = self.memberships.toDF("other", "word", "other_mask")
        return (
            lookup(with_masks, {("other", "word"): other_masks})
            .groupBy("item", "other")
            .agg(expr("sum(bit_count(mask & other_mask)) AS together"))
            .filter("together > 0")
        )

    def meet(self, lines: DataFrame) -> DataFrame:
        """Self-join the given oversized lines on the basket key, as structs ``one`` and ``another``.

        Each basket is split into blocks so that no single task has to join all of it.
        """
        join_keys = [*self.key, "block"]
        num_partitions = get_shuffle_partitions(lines)
        line_struct = struct(*lines.drop(*self.key, "blocks").columns)
        item_block = pmod(F.hash("item"), "blocks").alias("block")
        right = lines.select(*self.key, item_block, line_struct.alias("another"))
        all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
        # The output far exceeds the input, so fix the partition count rather than size it by bytes.
        left = lines.repartition(num_partitions, "item", *self.key)
        left = left.select(*self.key, all_blocks, line_struct.alias("one"))
        return left.repartition(num_partitions, *join_keys).join(
            right.repartition(num_partitions, *join_keys), join_keys
        )
