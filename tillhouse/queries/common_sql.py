"""DuckDB SQL fragments shared by the expected-result queries."""

from __future__ import annotations


def integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that parses a string as an integer, or yields null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast(trim({expr}, ' ') AS {data_type}) END"
    )


def timestamp(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, or yields null if it is invalid."""
    prefix = rf"regexp_extract({expr}, '^ *(\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)', 1)"
    return f"CASE WHEN {prefix} >= '0001' THEN try_strptime({prefix}, '%Y-%m-%d %H:%M:%S') END"


def price(expr: str) -> str:
    """Return SQL that parses a price string as DECIMAL(18, 6), or yields null if it is invalid."""
    digits = f"regexp_replace({expr}, '[^0-9.]', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({digits}, '[0-9]') AND {digits} NOT LIKE '%.%.%' "
        f"THEN try_cast({digits} AS DECIMAL(18, 6)) END"
    )


def round_to_cents(amount: str, precision: int) -> str:
    """Return SQL that rounds an amount to cents, or yields null on overflow."""
    return f"try_cast(round(CAST({amount} AS DECIMAL(38, 6)), 2) AS DECIMAL({precision}, 2))"


def sale(unit_price: str, quantity: str) -> str:
    """Return SQL that computes price times quantity as DECIMAL(15, 2), or null on overflow."""
    return round_to_cents(f"CAST({unit_price} AS DECIMAL(28, 6)) * {quantity}", 15)


def derive_calendar_columns(ts_expr: str) -> str:
    """Return SQL that derives the six calendar columns from a timestamp."""
    return f"""
        day({ts_expr})::INT AS cal_day, month({ts_expr})::INT AS cal_month,
        quarter({ts_expr})::INT AS cal_quarter, year({ts_expr})::INT AS cal_year,
        CASE WHEN isoyear({ts_expr}) < year({ts_expr}) THEN 0
             WHEN isoyear({ts_expr}) > year({ts_expr}) THEN 53
             ELSE week({ts_expr}) END::INT AS cal_week,
        (dayofweek({ts_expr}) + 1)::INT AS day_of_week"""


def select_unambiguous_rows(relation: str, key: str) -> str:
    """Return SQL that deduplicates rows and drops keys with conflicting rows.

    Rows whose first key column is null are also dropped.
    """
    return f"""(
        SELECT * FROM (SELECT DISTINCT * FROM {relation})
        WHERE {key.partition(",")[0]} IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"""


def parse_csv_fields(table: str, header: str) -> str:
    """Return SQL that parses CSV data lines into string columns and a ``malformed`` flag."""
    columns = header.split(",")
    field_exprs = ", ".join(
        f"CASE WHEN NOT malformed THEN nullif(fields[{position}], '') END AS {column}"
        for position, column in enumerate(columns, start=1)
    )
    return f"""(
        SELECT {field_exprs}, malformed, * EXCLUDE (parts, fields, malformed, line_id)
        FROM (
            SELECT *, regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",][^,]*|),') AS parts,
                len(parts) <> {len(columns)}
                    OR array_to_string(parts, '') <> raw_line || ',' AS malformed,
                [CASE WHEN part LIKE '"%' THEN replace(part[2:-3], '""', '"') ELSE part[:-2] END
                 FOR part IN parts] AS fields
            FROM {table}
            WHERE trim(raw_line, ' ') <> '' AND raw_line <> '{header}'))"""


TRANSACTION_LINES = parse_csv_fields(
    "transaction_csv", "order_id,order_date,product_id,quantity,customer_id,time_id"
)
PRODUCT_LINES = parse_csv_fields(
    "product_csv",
    "product_id,product_name,product_price,supplier_id,supplier_name,store_id,store_name",
)
CUSTOMER_LINES = parse_csv_fields("customer_csv", "customer_id,customer_name,gender")

STORED_PRICE = round_to_cents(price("product_price"), 10)
PRODUCT_IS_VALID = f"""coalesce(
    length(product_name) <= 255 AND length(supplier_name) <= 255 AND length(store_name) <= 255
    AND supplier_id IS NOT NULL AND store_id IS NOT NULL AND {STORED_PRICE} IS NOT NULL, false)"""
CUSTOMER_IS_VALID = (
    "coalesce(length(customer_name) <= 50 AND length(gender) <= 10, false)"
)

PRODUCT_ATTRIBUTES = (
    "product_name, product_price, supplier_id, supplier_name, store_id, store_name"
)
FACT_COLUMNS = "order_id, order_date, time_id, product_id, customer_id, quantity, sale"
WIDE_COLUMNS = f"""{FACT_COLUMNS}, {PRODUCT_ATTRIBUTES}, customer_name, gender,
    orderdate, cal_day, cal_month, cal_quarter, cal_year, cal_week, day_of_week"""

DATED_SALES = (
    "fact_sales JOIN dim_product USING (product_id) JOIN dim_time USING (time_id)"
)
SEASON = "['Winter', 'Spring', 'Summer', 'Fall'][month(orderdate) % 12 // 3 + 1]"


def build_validation_sql(
    transactions: str,
    products: str,
    customers: str,
    facts: str,
    product_key: str = "product_id",
    last_resort: str = "order_date, quantity",
) -> str:
    """Return SQL that enriches and validates transactions.

    The query adds master attributes, parsed values, ``sale`` and ``outcome``. ``last_resort``
    lists the final tie-breaker columns used to rank rows with the same order ID.
    """
    return f"""(
        SELECT *, coalesce(fault, CASE WHEN row_number() OVER (
                PARTITION BY order_id, fault
                ORDER BY batch_no, ts, time_id, product_id, customer_id, units, {last_resort}) = 1
            THEN 'accepted' ELSE 'duplicate_key' END) AS outcome
        FROM (
            SELECT *, CASE
                WHEN order_id IS NULL OR product_id IS NULL OR customer_id IS NULL
                    OR time_id IS NULL OR units IS NULL THEN 'bad_number'
                WHEN ts IS NULL THEN 'bad_date'
                WHEN product_fits IS NULL THEN 'unknown_product'
                WHEN customer_fits IS NULL THEN 'unknown_customer'
                WHEN price IS NULL THEN 'bad_price'
                WHEN NOT product_fits OR NOT customer_fits OR sale IS NULL THEN 'column_rule'
                WHEN order_id IN (SELECT order_id FROM {facts}) THEN 'duplicate_key' END AS fault
            FROM (
                SELECT *, {sale("price", "units")} AS sale
                FROM (SELECT *, {timestamp("order_date")} AS ts,
                             {integer("quantity", "INT")} AS units FROM {transactions}) t
                LEFT JOIN (SELECT *, {price("product_price")} AS price,
                                  {PRODUCT_IS_VALID} AS product_fits FROM {products}) p
                    USING ({product_key})
                LEFT JOIN (SELECT *, {CUSTOMER_IS_VALID} AS customer_fits FROM {customers}) c
                    USING (customer_id))))"""


DEDUPLICATED_PRODUCTS = select_unambiguous_rows("product_master", "product_id")
DEDUPLICATED_CUSTOMERS = select_unambiguous_rows("customer_master", "customer_id")
VALIDATED_FEED = build_validation_sql(
    "transaction_feed", DEDUPLICATED_PRODUCTS, DEDUPLICATED_CUSTOMERS, "fact_sales"
)

# CTEs for the rows a load writes. They must follow a CTE of validated rows named `judged`.
NEW_ROWS_CTES = f"""
    accepted AS (SELECT * FROM judged WHERE outcome = 'accepted'),
    new_facts AS (
        SELECT order_id, ts AS order_date, time_id, product_id, customer_id,
               units AS quantity, sale
        FROM accepted),
    new_products AS (
        SELECT product_id, product_name, {round_to_cents("price", 10)} AS product_price,
               supplier_id, supplier_name, store_id, store_name
        FROM accepted
        QUALIFY row_number() OVER (
            PARTITION BY product_id ORDER BY batch_no DESC, order_id DESC) = 1),
    new_customers AS (SELECT DISTINCT customer_id, customer_name, gender FROM accepted),
    new_days AS (
        SELECT time_id, ts AS orderdate, {derive_calendar_columns("ts")}
        FROM accepted
        QUALIFY row_number() OVER (PARTITION BY time_id ORDER BY batch_no DESC, order_id DESC) = 1)
"""

# CTEs for the warehouse tables after loading the feed: facts, products, customers and days.
FEED_LOAD_CTES = f"""
    WITH judged AS {VALIDATED_FEED}, {NEW_ROWS_CTES},
    facts AS (FROM fact_sales UNION ALL FROM new_facts),
    products AS (
        FROM new_products UNION ALL FROM dim_product ANTI JOIN new_products USING (product_id)),
    customers AS (
        FROM new_customers UNION ALL FROM dim_customer ANTI JOIN new_customers USING (customer_id)),
    days AS (FROM new_days UNION ALL FROM dim_time ANTI JOIN new_days USING (time_id))
"""


def _cast_id_columns(relation: str, *id_columns: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'{integer(c)} AS {c}' for c in id_columns)}) FROM {relation})"


_VALIDATED_LINES = build_validation_sql(
    "transaction_lines",
    "csv_products",
    "csv_customers",
    "(SELECT 0 AS order_id WHERE false)",
    last_resort="raw_line",
)

# CTEs for the rows written by loading the CSV files into an empty warehouse.
CSV_LOAD_CTES = f"""
    WITH transaction_lines AS MATERIALIZED
        {_cast_id_columns(TRANSACTION_LINES, "order_id", "product_id", "customer_id", "time_id")},
    product_lines AS {_cast_id_columns(PRODUCT_LINES, "product_id", "supplier_id", "store_id")},
    customer_lines AS {_cast_id_columns(CUSTOMER_LINES, "customer_id")},
    csv_products AS
        {select_unambiguous_rows("(SELECT * EXCLUDE (raw_line, malformed) FROM product_lines)", "product_id")},
    csv_customers AS
        {select_unambiguous_rows("(SELECT * EXCLUDE (raw_line, malformed) FROM customer_lines)", "customer_id")},
    judged AS {_VALIDATED_LINES}, {NEW_ROWS_CTES}
"""
