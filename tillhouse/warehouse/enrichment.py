"""Enrich transactions with master data, without parsing or validating either."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.operators.lookup import lookup
from tillhouse.operators.stacking import union_with_source_label
from tillhouse.sources.results import write_result
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.masters import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, Masters
from tillhouse.warehouse.rejects import transaction_rejects

_ATTRIBUTES = [*PRODUCT_COLUMNS[1:], *CUSTOMER_COLUMNS[1:]]


def enrich(transactions: DataFrame, masters: Masters) -> DataFrame:
    """Inner join transactions with both masters to add product and customer attributes."""
    return lookup(transactions, masters.by_key()).select(
        *transactions.columns, *_ATTRIBUTES
    )


def enrich_or_reject(
    transactions: DataFrame, masters: Masters, output: str
) -> DataFrame:
    """Like :func:`enrich`, but also write unmatched rows to ``<output>/rejects`` with a reason.

    Both outputs come from a single outer join.
    """
    match_flag = lit(True)
    lookup_tables = {
        masters.product_key: masters.products.withColumn("has_product", match_flag),
        "customer_id": masters.customers.withColumn("has_customer", match_flag),
    }
    reason = coalesce(
        when(col("has_product").isNull(), "unknown_product"),
        when(col("has_customer").isNull(), "unknown_customer"),
    )
    columns = [*transactions.columns, *_ATTRIBUTES, reason.alias("reason")]
    joined_df = materialize(
        lookup(transactions, lookup_tables, "left").select(*columns), "enriched"
    )
    write_result(transaction_rejects(joined_df), output, "rejects")
    return joined_df.filter(col("reason").isNull()).drop("reason")


def get_referenced_members(transactions: DataFrame, masters: Masters) -> DataFrame:
    """Return the products and customers referenced by transactions that match both masters.

    Only these members can be loaded into the dimensions. Transactions are joined to the key
    columns alone, and names are added after the ids are deduplicated.
    """
    master_keys = {key: table.select(*key) for key, table in masters.by_key().items()}
    unpivot_expr = "stack(2, 'products', product_id, 'customers', customer_id) AS (source, member_id)"
    referenced_ids = (
        lookup(transactions, master_keys, "left_semi")
        .selectExpr(unpivot_expr)
        .distinct()
    )
    names_by_source = {
        "products": masters.products.select("product_id", "product_name"),
        "customers": masters.customers.select("customer_id", "customer_name"),
    }
    members = {
        source: df.toDF("member_id", "member_name")
        for source, df in names_by_source.items()
    }
    return referenced_ids.join(
        union_with_source_label("source", members), ["source", "member_id"]
    )
