"""Explicit schemas for the raw inputs and warehouse tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

WORKING_PRICE = DecimalType(18, 6)
STORED_PRICE = DecimalType(10, 2)
SALE = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(38, 2)

# Maximum length of each warehouse string column, in Unicode code points.
MAX_TEXT_LENGTHS = {
    "customer_name": 50,
    "gender": 10,
    "product_name": 255,
    "supplier_name": 255,
    "store_name": 255,
}


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, in order."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


TRANSACTIONS = build_schema(
    order_id=ID,
    order_date=TEXT,
    product_id=ID,
    quantity=TEXT,
    customer_id=ID,
    time_id=ID,
)
PRODUCT_MASTER = build_schema(
    product_id=ID,
    product_name=TEXT,
    product_price=TEXT,
    supplier_id=ID,
    supplier_name=TEXT,
    store_id=ID,
    store_name=TEXT,
)
CUSTOMER_MASTER = build_schema(customer_id=ID, customer_name=TEXT, gender=TEXT)

# Transactions and master data updates arrive in deliveries with increasing batch numbers.
TRANSACTION_FEED = build_schema(TRANSACTIONS, batch_no=INT)
PRODUCT_UPDATES = build_schema(PRODUCT_MASTER, batch_no=INT)
CUSTOMER_UPDATES = build_schema(CUSTOMER_MASTER, batch_no=INT)

FACT_SALES = build_schema(
    order_id=ID,
    order_date=TIMESTAMP_NTZ,
    time_id=ID,
    product_id=ID,
    customer_id=ID,
    quantity=INT,
    sale=SALE,
)
DIM_PRODUCT = build_schema(
    product_id=ID,
    product_name=TEXT,
    product_price=STORED_PRICE,
    supplier_id=ID,
    supplier_name=TEXT,
    store_id=ID,
    store_name=TEXT,
)
DIM_CUSTOMER = CUSTOMER_MASTER
DIM_TIME = build_schema(
    time_id=ID,
    orderdate=TIMESTAMP_NTZ,
    cal_day=INT,
    cal_month=INT,
    cal_quarter=INT,
    cal_year=INT,
    cal_week=INT,
    day_of_week=INT,
)

REJECTS = build_schema(source=TEXT, raw_row=TEXT, reason=TEXT, batch_no=INT)
# Internal columns: errors in a transaction's master records, regardless of its first reject reason.
MASTER_ERRORS = build_schema(_product_fault=TEXT, _customer_fault=TEXT)
# Rejected transactions retain their original fields so they can be revalidated later.
TRANSACTION_REJECTS = build_schema(REJECTS, TRANSACTIONS, MASTER_ERRORS)

# Schemas of the tables in a data directory. The *_csv tables hold raw CSV, one row per line.
DATASET = {
    "transaction_feed": TRANSACTION_FEED,
    "product_master": PRODUCT_MASTER,
    "product_updates": PRODUCT_UPDATES,
    "customer_master": CUSTOMER_MASTER,
    "customer_updates": CUSTOMER_UPDATES,
    "transaction_csv": build_schema(line_id=ID, batch_no=INT, raw_line=TEXT),
    "product_csv": build_schema(line_id=ID, raw_line=TEXT),
    "customer_csv": build_schema(line_id=ID, raw_line=TEXT),
    "fact_sales": FACT_SALES,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "dim_time": DIM_TIME,
}
