"""Load transactions into the star schema. Batch and streaming loads share this code."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by, struct

from tillhouse import schemas
from tillhouse.functions.dates import calendar_fields
from tillhouse.functions.money import total
from tillhouse.operators.dedup import last_per_key
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.csv_files import parse_lines, read_csv, read_lines
from tillhouse.sources.published import VERSION_COLUMN, WriteTransaction, Snapshot
from tillhouse.sources.scratch import generate_scratch_path, temporary_folder
from tillhouse.warehouse.dimensions import build_product_rows, upsert_changed
from tillhouse.warehouse.masters import Masters, master_rejects
from tillhouse.warehouse.rejects import transaction_rejects
from tillhouse.warehouse.star import (
    CUSTOMER_TABLE,
    DATED_BY,
    TIME_TABLE,
    DELIVERY,
    FACT_TABLE,
    MASTER_REJECTS,
    PRODUCT_TABLE,
    TRANSACTION_REJECTS,
    create_warehouse,
)
from tillhouse.warehouse.validation import judge


@dataclass(frozen=True)
class CsvInputs:
    """Paths to the three CSV inputs, each a file or a folder.

    Transactions may be partitioned into ``batch_no=N`` subfolders, one per delivery. Otherwise each
    load is a single delivery whose number is the warehouse version it publishes.
    """

    transactions: str
    products: str
    customers: str


def build_fact_rows(accepted_df: DataFrame) -> DataFrame:
    """Map accepted transactions to the fact table schema."""
    column_mapping = {
        "order_date": "order_ts",
        "quantity": "units",
        DELIVERY: "batch_no",
    }
    mapped_df = accepted_df.withColumns(
        {name: col(source) for name, source in column_mapping.items()}
    )
    return mapped_df.select(*schemas.FACT_SALES.fieldNames(), DELIVERY)


def _materialize_referenced_members(
    accepted_df: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Extract the referenced dimension keys in one pass and materialize them in ``folder``.

    Returns the product ids with their latest delivery, the customer ids, and the time ids with
    their last order in each delivery.
    """
    unpivoted_df = accepted_df.selectExpr("""stack(3,
            0, product_id,  NULL,     bigint(batch_no), NULL,
            1, customer_id, NULL,     NULL,             NULL,
            2, time_id,     batch_no, order_id,         order_ts
        ) AS (dimension, id, delivery, latest, order_ts)""")
    # Fixed-width values let Spark use a hash aggregate, which avoids sorting the batch.
    members_df = unpivoted_df.groupBy("dimension", "id", "delivery").agg(
        F.max("latest").alias("latest"), max_by("order_ts", "latest").alias("orderdate")
    )
    members_df.write.partitionBy("dimension").parquet(folder)
    materialized_df = members_df.sparkSession.read.schema(members_df.schema).parquet(
        folder
    )
    product_keys, customer_keys, time_rows = (
        materialized_df.filter(col("dimension") == n) for n in range(3)
    )
    return (
        product_keys.selectExpr("id AS product_id", "int(latest) AS batch_no"),
        customer_keys.selectExpr("id AS customer_id"),
        time_rows.select("id", "delivery", "latest", "orderdate").toDF(
            "time_id", DELIVERY, DATED_BY, "orderdate"
        ),
    )


def _upsert_time_dimension(
    draft: WriteTransaction, per_delivery: DataFrame, retried: bool
) -> None:
    """Upsert each time id with the date of its last accepted order, and record the source order.

    A regular load is treated as newer than all previous loads. Retried rows may be older, so they
    never overwrite a date set by a later order.
    """
    incoming = struct(DELIVERY, DATED_BY, "orderdate")
    existing = col("stored")
    target_df = draft.base.scan(draft.tables[TIME_TABLE]).select(
        "time_id", incoming.alias("stored")
    )
    changed_df = (
        last_per_key(per_delivery, ["time_id"], [DELIVERY])
        .join(target_df, "time_id", "left")
        .filter(
            existing.isNull()
            | (incoming > existing if retried else incoming != existing)
        )
    )
    draft.upsert(
        TIME_TABLE,
        changed_df.withColumns(calendar_fields(col("orderdate"))),
        ["time_id"],
    )


def _write_dimensions_and_facts(
    draft: WriteTransaction,
    validated_df: DataFrame,
    masters: Masters,
    write_rejects: Callable[[], None],
    retried: bool = False,
) -> None:
    """Upsert the dimension rows that the accepted transactions change, then append their facts."""
    spark = draft.base.spark
    accepted_df = validated_df.filter(col("reason").isNull())

    def write_facts() -> str:
        return draft.write_folder(
            FACT_TABLE, draft.tables[FACT_TABLE].clustered(build_fact_rows(accepted_df))
        )

    def upsert_products(product_keys: DataFrame) -> None:
        products = masters.products.join(
            product_keys, list(masters.product_key), "left_semi"
        )
        upsert_changed(
            draft, PRODUCT_TABLE, build_product_rows(products), used_by=product_keys
        )

    def upsert_customers(customer_keys: DataFrame) -> None:
        customers = masters.customers.join(customer_keys, "customer_id", "left_semi")
        upsert_changed(draft, CUSTOMER_TABLE, customers, used_by=customer_keys)

    def upsert_dimensions() -> None:
        with temporary_folder(spark) as folder:
            product_keys, customer_keys, time_rows = _materialize_referenced_members(
                accepted_df, f"{folder}/used"
            )
            upserts = [
                partial(upsert_products, product_keys),
                partial(upsert_customers, customer_keys),
                partial(_upsert_time_dimension, draft, time_rows, retried),
            ]
            run_concurrently(spark, upserts)

    facts_folder, *_ = run_concurrently(
        spark, [write_facts, upsert_dimensions, write_rejects]
    )
    draft.add_folder(FACT_TABLE, facts_folder)


def stage_transactions(
    draft: WriteTransaction, transactions: DataFrame, masters: Masters
) -> None:
    """Validate the transactions and stage each in ``draft`` as either a fact or a reject."""
    with temporary_folder(draft.base.spark) as folder:
        validated_df = judge(
            transactions, masters, draft.read(FACT_TABLE), folder, keep_text=False
        )

        def write_rejects() -> None:
            draft.append(TRANSACTION_REJECTS, transaction_rejects(validated_df))

        if not validated_df.isEmpty():
            _write_dimensions_and_facts(draft, validated_df, masters, write_rejects)


def load_transactions(
    warehouse: Snapshot, transactions: DataFrame, masters: Masters
) -> Snapshot:
    """Load transactions in a single commit. Reloading them leaves the star schema unchanged."""
    draft = WriteTransaction(warehouse)
    stage_transactions(draft, transactions, masters)
    return draft.publish()


def stage_csv_masters(draft: WriteTransaction, inputs: CsvInputs) -> Masters:
    """Read both master files once and overwrite the master rejects with their rejected lines."""
    spark = draft.base.spark
    with (
        cached(read_csv(spark, inputs.products, schemas.PRODUCT_MASTER)) as products,
        cached(read_csv(spark, inputs.customers, schemas.CUSTOMER_MASTER)) as customers,
    ):
        masters = Masters.resolve(products, customers).frozen()
        product_rejects = master_rejects(products, masters.products, "products")
        customer_rejects = master_rejects(customers, masters.customers, "customers")
        draft.replace(MASTER_REJECTS, product_rejects.unionByName(customer_rejects))
    return masters


def parse_csv_transactions(lines: DataFrame, default_batch_no: int) -> DataFrame:
    """Parse CSV lines into transactions, using ``default_batch_no`` if ``batch_no`` is absent."""
    if "batch_no" not in lines.columns:
        lines = lines.withColumn("batch_no", lit(default_batch_no))
    return parse_lines(lines, schemas.TRANSACTIONS)


def load_csv(spark: SparkSession, inputs: CsvInputs, root: str) -> Snapshot:
    """Backfill from the three CSV inputs in a single commit, creating the warehouse if needed."""
    draft = WriteTransaction(create_warehouse(spark, root))
    masters = stage_csv_masters(draft, inputs)
    lines = read_lines(spark, inputs.transactions)
    stage_transactions(
        draft, parse_csv_transactions(lines, default_batch_no=draft.version), masters
    )
    return draft.publish()


def retry_rejects(warehouse: Snapshot, masters: Masters, reason: str) -> DataFrame:
    """Revalidate the transactions quarantined for ``reason`` against newer master data.

    Rows that now pass are loaded and removed from quarantine; the rest remain with an updated
    reason. A retried row sets its time id's date only if no later order has. Returns the retried
    rows with their validation results.
    """
    rejects = warehouse.scan(warehouse.tables[TRANSACTION_REJECTS]).drop(VERSION_COLUMN)
    pending_df = rejects.filter(col("reason") == reason).select(
        *schemas.TRANSACTION_FEED.fieldNames(), col("raw_row").alias("raw_line")
    )
    folder = generate_scratch_path(warehouse.spark, "retried")
    retried = judge(pending_df, masters, warehouse.read(FACT_TABLE), folder)
    remaining_rejects = rejects.filter(col("reason") != reason).unionByName(
        transaction_rejects(retried)
    )

    draft = WriteTransaction(warehouse)
    write_rejects = partial(draft.replace, TRANSACTION_REJECTS, remaining_rejects)
    _write_dimensions_and_facts(draft, retried, masters, write_rejects, retried=True)
    draft.publish()
    return retried


def load_log(warehouse: Snapshot) -> DataFrame:
    """Return load metrics per delivery, computed from the fact and reject tables."""
    facts = warehouse.scan(warehouse.tables[FACT_TABLE].written_after(0)).dropna(
        subset=DELIVERY
    )
    combined_df = facts.select(
        col(DELIVERY).alias("batch_no"), "quantity", "sale"
    ).unionByName(
        warehouse.read(TRANSACTION_REJECTS).select("batch_no", "reason"),
        allowMissingColumns=True,
    )
    return combined_df.groupBy("batch_no").agg(
        count("*").alias("rows_read"),
        count("sale").alias("rows_loaded"),
        count("reason").alias("rows_rejected"),
        count_if(col("reason") == "duplicate_key").alias("rows_duplicate"),
        expr("sum(coalesce(quantity, 0))").alias("quantity_loaded"),
        total("coalesce(sale, 0)").alias("sale_loaded"),
    )
