"""The star schema: a sales fact table with product, customer and time dimensions."""

from __future__ import annotations

import dataclasses
import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillhouse import schemas
from tillhouse.functions.money import total
from tillhouse.operators.lookup import lookup, partial_broadcast_lookup
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.operators.spans import IdRanges
from tillhouse.operators.stacking import union_all
from tillhouse.sources.published import WriteTransaction, Snapshot, Table

FACT_TABLE = "fact_sales"
PRODUCT_TABLE = "dim_product"
CUSTOMER_TABLE = "dim_customer"
TIME_TABLE = "dim_time"
TRANSACTION_REJECTS = "transaction_rejects"
MASTER_REJECTS = "master_rejects"
UPDATE_REJECTS = "update_rejects"
QUARTERLY_VIEW = "store_quarterly_sales"

STORE_QUARTER_KEY = ("store_id", "store_name", "year", "quarter")

# Lineage columns: a row's source batch, and the order that supplied a time row's date.
DELIVERY, DATED_BY = "_batch_no", "_order_id"
_STORED_TIME_SCHEMA = schemas.build_schema(
    schemas.DIM_TIME, **{DELIVERY: schemas.INT, DATED_BY: schemas.ID}
)
_STORED_FACT_SCHEMA = schemas.build_schema(
    schemas.FACT_SALES, **{DELIVERY: schemas.INT}
)

FOREIGN_KEYS = {
    "product_id": PRODUCT_TABLE,
    "customer_id": CUSTOMER_TABLE,
    "time_id": TIME_TABLE,
}
STAR_TABLES = {
    PRODUCT_TABLE: Table(schemas.DIM_PRODUCT, key=["product_id"]),
    CUSTOMER_TABLE: Table(schemas.DIM_CUSTOMER, key=["customer_id"]),
    TIME_TABLE: Table(_STORED_TIME_SCHEMA, key=["time_id"]),
    FACT_TABLE: Table(
        _STORED_FACT_SCHEMA,
        key=["order_id"],
        refers_to=FOREIGN_KEYS,
        clustered_by=["time_id", "order_id"],
    ),
}
REJECT_TABLES = {
    TRANSACTION_REJECTS: Table(schemas.TRANSACTION_REJECTS),
    MASTER_REJECTS: Table(schemas.REJECTS),
    UPDATE_REJECTS: Table(schemas.REJECTS),
}

# A random id that distinguishes a warehouse from any other, including one it replaced.
GENERATION = "generation"


def stage_empty_tables(base: Snapshot) -> WriteTransaction:
    """Return an uncommitted write transaction with new, empty warehouse tables."""
    txn = WriteTransaction(base)
    txn.tables |= STAR_TABLES | REJECT_TABLES
    txn.progress[GENERATION] = secrets.randbits(62)
    return txn


def create_warehouse(spark: SparkSession, root: str, replace: bool = False) -> Snapshot:
    """Create empty tables with their keys. Existing tables are truncated only with ``replace``."""
    snapshot = Snapshot.open(spark, root)
    if replace:
        snapshot = dataclasses.replace(snapshot, tables={}, progress={})
    return (
        snapshot
        if FACT_TABLE in snapshot.tables
        else stage_empty_tables(snapshot).publish()
    )


def open_warehouse(spark: SparkSession, root: str) -> Snapshot:
    """Return the latest snapshot of an existing warehouse."""
    warehouse = Snapshot.open(spark, root)
    if FACT_TABLE not in warehouse.tables:
        raise FileNotFoundError(f"There is no warehouse at {root}.")
    return warehouse


def clone_warehouse(
    spark: SparkSession, root: str, source_paths: Mapping[str, str]
) -> Snapshot:
    """Create a warehouse from existing Parquet tables, given as a name-to-path mapping.

    This is a shallow clone, so its cost is independent of data size: the files are shared, and
    later loads write only under ``root``.
    """
    txn = stage_empty_tables(Snapshot(spark, root))
    for name, path in source_paths.items():
        txn.adopt(name, path)
    return txn.publish()


def read_all_rejects(warehouse: Snapshot) -> DataFrame:
    """Read all rejected transactions, master rows and product updates, with reason and batch."""
    columns = schemas.REJECTS.fieldNames()
    return union_all(warehouse.read(name).select(*columns) for name in REJECT_TABLES)


def filter_purchases(facts: DataFrame) -> DataFrame:
    """Return facts with a positive quantity, excluding returns and zero-quantity orders."""
    return facts.filter(col("quantity") > 0)


def is_missing_dimension() -> Column:
    """Return whether a row of ``Star.wide("left")`` is unmatched in any of its three dimensions."""
    return expr("product_name IS NULL OR customer_name IS NULL OR orderdate IS NULL")


@dataclass(frozen=True)
class Star:
    """The fact table, its three dimensions and the common joins used by reports.

    Unless stated otherwise, joins drop facts with no match in a required dimension.
    """

    facts: DataFrame
    products: DataFrame
    customers: DataFrame
    days: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> Star:
        """Load the tables using a callable that reads one by name, such as ``Snapshot.read``."""
        return cls(
            *map(read_table, (FACT_TABLE, PRODUCT_TABLE, CUSTOMER_TABLE, TIME_TABLE))
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name, dimensions first."""
        dimensions = {
            PRODUCT_TABLE: self.products,
            CUSTOMER_TABLE: self.customers,
            TIME_TABLE: self.days,
        }
        return {**dimensions, FACT_TABLE: self.facts}

    def register_views(self) -> None:
        """Register the tables and quarterly view as temp views. Re-register to see a later load."""
        for name, table in self.by_name().items():
            table.createOrReplaceTempView(name)
        self.define_quarterly_view()

    def define_quarterly_view(self) -> None:
        """Define ``store_quarterly_sales``, which stores no rows and reads these tables."""
        self.quarter_totals().drop("orders").createOrReplaceTempView(QUARTERLY_VIEW)

    def quarter_totals(self) -> DataFrame:
        """Return order count and revenue per store, year and quarter, in no particular order."""
        return (
            self.sales(
                ["store_id", "store_name"], year="cal_year", quarter="cal_quarter"
            )
            .groupBy(*STORE_QUARTER_KEY)
            .agg(F.sum("orders").alias("orders"), total("sale").alias("total_sales"))
        )

    def during(self, condition: Column) -> Star:
        """Return a copy filtered to the time rows matching ``condition`` and their facts.

        A semi join selects the facts. Spark cannot push the predicate through it, so range filters
        covering the matching time ids are also applied, letting the scan skip other row groups.
        """
        days = self.days.filter(condition)
        pruned_facts = self.facts.filter(
            IdRanges.of(days.select("time_id", "time_id")).cover("time_id")
        )
        facts = lookup(pruned_facts, {"time_id": days.select("time_id")}, "left_semi")
        return dataclasses.replace(
            self, facts=facts.select(*self.facts.columns), days=days
        )

    def keeping(self, *attributes: str) -> Star:
        """Return a copy with each dimension pruned to its key and the given attributes.

        The join strategy depends on dimension size, so prune columns before joining.
        """
        products, customers, days = (
            table.drop(*(name for name in table.columns[1:] if name not in attributes))
            for table in (self.products, self.customers, self.days)
        )
        return Star(self.facts, products, customers, days)

    def wide(self, how: str = "inner") -> DataFrame:
        """Denormalize the facts with all dimension attributes. ``left`` keeps unmatched facts."""
        dimensions = {key: self.by_name()[name] for key, name in FOREIGN_KEYS.items()}
        attributes = [
            name for table in dimensions.values() for name in table.columns[1:]
        ]
        # Products have the widest rows, so join them second in case the facts are shuffled twice.
        ordered_dimensions = {
            key: dimensions[key] for key in ("customer_id", "product_id", "time_id")
        }
        joined_df = partial_broadcast_lookup(self.facts, ordered_dimensions, how)
        return joined_df.select(*self.facts.columns, *attributes)

    def orders(
        self, attributes: Sequence[str] = (), **periods: Column | str
    ) -> DataFrame:
        """Enrich facts with the given product attributes and named time dimension expressions."""
        dimensions = {}
        if periods:
            period_columns = [
                (col(period) if isinstance(period, str) else period).alias(name)
                for name, period in periods.items()
            ]
            dimensions["time_id"] = self.days.select("time_id", *period_columns)
        if attributes:
            dimensions["product_id"] = self.products.select("product_id", *attributes)
        return lookup(self.facts, dimensions)

    def sales(self, attributes: Sequence[str], **periods: Column | str) -> DataFrame:
        """Return ``orders``, ``quantity`` and ``sale`` for callers to sum by product and period.

        Unless the product dimension can be broadcast, facts are pre-aggregated by product and
        period before the join. This avoids shuffling raw facts and prevents join skew from
        best-selling products. Without periods, pre-aggregation is cheaper at any size.
        """
        products = self.products.select("product_id", *attributes)
        df = self.orders(**periods)
        if periods and fits_broadcast(products):
            df = df.select(
                "product_id", *periods, lit(1).alias("orders"), "quantity", "sale"
            )
        else:
            df = df.groupBy("product_id", *periods).agg(
                count("*").alias("orders"),
                F.sum("quantity").alias("quantity"),
                total("sale").alias("sale"),
            )
        return lookup(df, {"product_id": products}, saltings={})
