"""Master data: deduplicate raw product and customer records to one row per id.

An id is usable if it is not null and all its rows are identical. Ids with conflicting rows are
excluded from joins, because picking one row could record sales at the wrong price or store.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from tillhouse.operators.dedup import deduplicate_with_conflict_check, last_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.skew import Key
from tillhouse.schemas import CUSTOMER_MASTER, PRODUCT_MASTER
from tillhouse.session import run_concurrently
from tillhouse.sources.results import write_result
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.rejects import to_rejects

PRODUCT_COLUMNS = PRODUCT_MASTER.fieldNames()
CUSTOMER_COLUMNS = CUSTOMER_MASTER.fieldNames()


def _filter_consistent_rows(df: DataFrame) -> DataFrame:
    return df.filter("agreed").drop("agreed")


def get_usable_rows(master: DataFrame) -> DataFrame:
    """Return one row per usable id. The first column of ``master`` must be the id."""
    key = master.columns[0]
    return _filter_consistent_rows(
        deduplicate_with_conflict_check(master.filter(col(key).isNotNull()), [key])
    )


def get_key_statuses(master: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and resulting status for each id."""
    key = master.columns[0]
    status = (
        when(col("member_id").isNull(), "no_key")
        .when(col("versions") > 1, "conflict")
        .when(col("row_count") > 1, "repeated")
        .otherwise("single")
    )
    return (
        master.groupBy(*master.columns)
        .count()
        .groupBy(col(key).alias("member_id"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .withColumn("status", status)
    )


def master_rejects(master: DataFrame, usable_df: DataFrame, source: str) -> DataFrame:
    """Return master rows that are malformed, lack a valid id or are conflicting duplicates."""
    key = usable_df.columns[0]
    is_malformed = col("malformed") if "malformed" in master.columns else lit(False)
    reason = (
        when(is_malformed, "malformed_row")
        .when(col(key).isNull(), "bad_number")
        .otherwise("duplicate_key")
    )
    rejected_df = lookup(master, {key: usable_df.select(key)}, "left_anti")
    return to_rejects(
        rejected_df.withColumn("reason", reason), source, usable_df.columns
    )


@dataclass(frozen=True)
class Masters:
    """Usable product and customer master rows, with unparsed attributes.

    If ``products`` has a ``batch_no``, each row applies to the transactions of that batch only.
    """

    products: DataFrame
    customers: DataFrame

    @classmethod
    def resolve(cls, products: DataFrame, customers: DataFrame) -> Masters:
        """Deduplicate both raw master tables, dropping null and conflicting ids."""
        return cls(
            get_usable_rows(products.select(*PRODUCT_COLUMNS)),
            get_usable_rows(customers.select(*CUSTOMER_COLUMNS)),
        )

    @property
    def product_key(self) -> Key:
        """The join key between transactions and ``products``."""
        has_batch_no = "batch_no" in self.products.columns
        return ("product_id", "batch_no") if has_batch_no else ("product_id",)

    def by_key(self) -> dict[Key, DataFrame]:
        """Map each transaction join key to its master table."""
        return {self.product_key: self.products, ("customer_id",): self.customers}

    def frozen(self) -> Masters:
        """Materialize both master tables, for long-running jobs or repeated use."""
        tables = {"products": self.products, "customers": self.customers}
        write_tasks = [partial(materialize, df, label) for label, df in tables.items()]
        return Masters(*run_concurrently(self.products.sparkSession, write_tasks))


def store_resolved(master: DataFrame, output: str, source: str) -> DataFrame:
    """Write the usable master rows to ``<output>/<source>`` and return them.

    All other rows are written to ``<output>/<source>_rejects`` with a reject reason.
    """
    usable_df = write_result(get_usable_rows(master), output, source)
    write_result(master_rejects(master, usable_df, source), output, f"{source}_rejects")
    return usable_df


def deduplicate_member_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by id and batch, setting ``agreed`` if a group's rows are identical.

    Updates are full product or customer master rows with a ``batch_no``.
    """
    key = updates.columns[0]
    return deduplicate_with_conflict_check(
        updates.filter(col(key).isNotNull()), [key, "batch_no"]
    )


def get_usable_updates(updates: DataFrame) -> DataFrame:
    """Return one update per id and batch, dropping groups with conflicting rows."""
    return _filter_consistent_rows(deduplicate_member_updates(updates))


def get_latest_members(updates: DataFrame) -> DataFrame:
    """Return each id's row from its latest batch, dropping ids that conflict in that batch."""
    latest_df = last_per_key(
        deduplicate_member_updates(updates), updates.columns[:1], ["batch_no"]
    )
    return _filter_consistent_rows(latest_df).drop("batch_no")


def get_products_as_of(
    usable_df: DataFrame, updates: DataFrame, batch_nos: Sequence[int]
) -> DataFrame:
    """Return the usable products as of each of a few batches, tagged with that ``batch_no``.

    A product's latest update at or before the batch replaces its master row. If that update has
    conflicting rows, the product is treated as unknown, with no fallback to an older version.
    """
    key = ["product_id", "batch_no"]
    exploded_batch_no = explode(lit(list(batch_nos)))
    updates_in_range = updates.filter(col("batch_no") <= max(batch_nos))
    applicable_updates = (
        deduplicate_member_updates(updates_in_range)
        .withColumnRenamed("batch_no", "delivered")
        .withColumn("batch_no", exploded_batch_no)
        .filter(col("delivered") <= col("batch_no"))
    )
    updated_df = last_per_key(applicable_updates, key, ["delivered"]).drop("delivered")
    # A master row is valid until its first update, so join before exploding it per batch.
    first_updates = updates_in_range.groupBy("product_id").agg(
        F.min("batch_no").alias("replaced")
    )
    unchanged_df = (
        usable_df.join(first_updates, "product_id", "left")
        .withColumn("batch_no", exploded_batch_no)
        .filter("replaced IS NULL OR batch_no < replaced")
        .select(*key, *usable_df.drop("product_id").columns)
    )
    return unchanged_df.unionByName(_filter_consistent_rows(updated_df))
