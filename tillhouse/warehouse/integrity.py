"""Check key constraints, which Parquet does not enforce, and repair referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.operators.stacking import union_with_source_label
from tillhouse.schemas import TEXT, TRANSACTIONS, TIMESTAMP_NTZ
from tillhouse.session import run_concurrently
from tillhouse.sources.published import WriteTransaction, Snapshot
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.dimensions import (
    build_product_rows,
    filter_valid_rows,
    build_time_rows,
)
from tillhouse.warehouse.masters import Masters
from tillhouse.warehouse.star import (
    CUSTOMER_TABLE,
    TIME_TABLE,
    FOREIGN_KEYS,
    PRODUCT_TABLE,
    Star,
)


def find_order_id_conflicts(transactions: DataFrame, facts: DataFrame) -> DataFrame:
    """Return incoming order ids that are duplicated or already loaded, with rejected row counts."""
    per_version = transactions.dropna(subset="order_id").groupBy(
        *TRANSACTIONS.fieldNames()
    )
    per_order = (
        per_version.agg(
            count("*").alias("copies"),
            F.min("batch_no").alias("first_batch_no"),
            F.max("batch_no").alias("last_batch_no"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_batch_no").alias("first_batch_no"),
            F.max("last_batch_no").alias("last_batch_no"),
        )
    )
    loaded_ids = facts.select("order_id", lit(True).alias("already_loaded"))
    return (
        lookup(per_order, {"order_id": loaded_ids}, "left", saltings={})
        .fillna(False, "already_loaded")
        .withColumn(
            "refused", col("copies") - when(col("already_loaded"), 0).otherwise(1)
        )
        .filter(col("refused") > 0)
    )


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Return one row per fact and foreign key that has no matching dimension row.

    Small dimensions are checked in one pass over the facts. For a large dimension, the distinct
    fact keys are anti-joined first, so the facts join only to the missing ids, normally few.
    """

    def build_fk_check(key: str, dimension: str) -> tuple[DataFrame, Column]:
        """Return the ids to join the facts to, and the condition that identifies orphaned facts."""
        ids = star.by_name()[dimension].select(key)
        match_flag = lit(True).alias(dimension)
        if fits_broadcast(ids):
            return ids.select(key, match_flag), col(dimension).isNull()
        missing_df = star.facts.select(key).distinct().join(ids, key, "left_anti")
        return (
            materialize(missing_df, "missing-ids").select(key, match_flag),
            col(dimension).isNotNull(),
        )

    checks = [partial(build_fk_check, *fk) for fk in FOREIGN_KEYS.items()]
    lookup_tables, conditions = zip(*run_concurrently(star.facts.sparkSession, checks))
    violations = [
        when(
            is_orphan,
            struct(lit(name).alias("dimension"), col(key).alias("missing_id")),
        )
        for (key, name), is_orphan in zip(FOREIGN_KEYS.items(), conditions)
    ]
    return (
        lookup(star.facts, dict(zip(FOREIGN_KEYS, lookup_tables)), "left")
        .filter(greatest(*conditions))
        .select("order_id", inline(array_compact(array(*violations))), "sale")
    )


def repair_dimensions(warehouse: Snapshot, masters: Masters) -> DataFrame:
    """Backfill missing dimension rows referenced by facts, where possible.

    Products and customers come from valid master rows, and time rows from the date of each id's
    last order. Existing rows are never modified. Returns one row per id that was missing.
    """
    star = Star.read(warehouse.read)
    txn = WriteTransaction(warehouse)
    members = {
        PRODUCT_TABLE: build_product_rows(filter_valid_rows(masters.products)),
        CUSTOMER_TABLE: filter_valid_rows(masters.customers),
    }
    null_name = lit(None).cast(TEXT)
    null_date = lit(None).cast(TIMESTAMP_NTZ)
    report_cols = {
        PRODUCT_TABLE: (col("product_name"), null_date),
        CUSTOMER_TABLE: (col("customer_name"), null_date),
        TIME_TABLE: (null_name, col("orderdate")),
    }

    def backfill_dimension(key: str, dimension: str) -> DataFrame:
        date_aggs = (
            [max_by("order_date", "order_id").alias("orderdate")]
            if dimension == TIME_TABLE
            else []
        )
        referenced_ids = star.facts.groupBy(key).agg(
            count("*").alias("facts"), *date_aggs
        )
        missing_df = materialize(
            referenced_ids.join(star.by_name()[dimension], key, "left_anti"),
            "missing-ids",
        )
        if dimension == TIME_TABLE:
            txn.upsert(dimension, build_time_rows(missing_df, ["orderdate"]), [key])
        else:
            txn.upsert(
                dimension, members[dimension].join(missing_df, key, "left_semi"), [key]
            )
        return missing_df.select(key, "facts")

    def build_report(missing_df: DataFrame, repaired: Snapshot) -> DataFrame:
        key = missing_df.columns[0]
        name, date = report_cols[FOREIGN_KEYS[key]]
        restored_df = repaired.read_since(FOREIGN_KEYS[key], warehouse.version).select(
            key,
            lit(True).alias("restored"),
            name.alias("member_name"),
            date.alias("orderdate"),
        )
        report_df = missing_df.join(restored_df, key, "left").fillna(False, "restored")
        return report_df.withColumnRenamed(key, "missing_id")

    missing_dfs = run_concurrently(
        warehouse.spark,
        [partial(backfill_dimension, *fk) for fk in FOREIGN_KEYS.items()],
    )
    repaired = txn.publish()
    reports = {
        name: build_report(df, repaired)
        for name, df in zip(FOREIGN_KEYS.values(), missing_dfs)
    }
    return union_with_source_label("dimension", reports)
