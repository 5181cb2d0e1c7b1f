"""DuckDB SQL for the expected results of ``tillhouse.queries.loading``."""

from tillhouse.queries.common_sql import (
    CSV_LOAD_CTES,
    CUSTOMER_IS_VALID,
    FEED_LOAD_CTES,
    PRODUCT_ATTRIBUTES,
    PRODUCT_IS_VALID,
    STORED_PRICE,
    DEDUPLICATED_CUSTOMERS,
    DEDUPLICATED_PRODUCTS,
    WIDE_COLUMNS,
    derive_calendar_columns,
    build_validation_sql,
    price,
    timestamp,
    select_unambiguous_rows,
)

_TABLES = ("dim_product", "dim_customer", "dim_time", "fact_sales")
_TIMESTAMP_COLUMNS = ("orderdate", "order_date")


def _build_upsert_sql(dimension: str, key: str, updates: str) -> str:
    """Return SQL for a dimension after upserting ``updates``, with each row's change type."""
    return f"""
        WITH merged AS ({updates}), different AS (FROM merged EXCEPT FROM {dimension})
        SELECT *, CASE WHEN {key} IN (SELECT {key} FROM {dimension}) THEN 'updated'
                       ELSE 'inserted' END AS change
        FROM different
        UNION ALL SELECT *, 'unchanged' FROM {dimension} ANTI JOIN different USING ({key})"""


def _build_control_totals_sql(
    products: str, customers: str, days: str, facts: str
) -> str:
    return f"""
        SELECT 'dim_product' AS table_name, count(*) AS row_count, min(product_id) AS min_key,
            max(product_id) AS max_key, sum(product_price) AS amount FROM {products}
        UNION ALL
        SELECT 'dim_customer', count(*), min(customer_id), max(customer_id), NULL FROM {customers}
        UNION ALL SELECT 'dim_time', count(*), min(time_id), max(time_id), NULL FROM {days}
        UNION ALL
        SELECT 'fact_sales', count(*), min(order_id), max(order_id), sum(sale) FROM {facts}"""


CREATE_STAR_SCHEMA = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, (row_number() OVER ())::INT AS position,
            CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
            position = 1 AS is_key,
            CASE WHEN table_name = 'fact_sales' AND position > 1 AND suffix(column_name, '_id')
                THEN 'dim_' || column_name[:-4] END AS refers_to,
            0::BIGINT AS rows_new, (SELECT count(*) FROM {table}) AS rows_kept,
            0::BIGINT AS rows_replaced
        FROM (DESCRIBE {table})"""
    for table in _TABLES
)

LOAD_WAREHOUSE_FROM_CSV = f"""{CSV_LOAD_CTES}
    SELECT {WIDE_COLUMNS} FROM new_facts JOIN new_products USING (product_id)
    JOIN new_customers USING (customer_id) JOIN new_days USING (time_id)
"""

QUARANTINE_CSV_REJECTS = f"""{CSV_LOAD_CTES}
    SELECT source, raw_line AS raw_row, if(malformed, 'malformed_row', reason) AS reason, batch_no
    FROM (
        SELECT 'transactions' AS source, raw_line, malformed, outcome AS reason, batch_no
        FROM judged WHERE outcome <> 'accepted'
        UNION ALL
        SELECT 'products', raw_line, malformed,
            if(product_id IS NULL, 'bad_number', 'duplicate_key'), NULL
        FROM product_lines ANTI JOIN csv_products USING (product_id)
        UNION ALL
        SELECT 'customers', raw_line, malformed,
            if(customer_id IS NULL, 'bad_number', 'duplicate_key'), NULL
        FROM customer_lines ANTI JOIN csv_customers USING (customer_id))
"""

LOAD_STAR = f"""{FEED_LOAD_CTES}
    SELECT {WIDE_COLUMNS} FROM facts LEFT JOIN products USING (product_id)
    LEFT JOIN customers USING (customer_id) LEFT JOIN days USING (time_id)
"""

APPEND_SALES_FACT = f"{FEED_LOAD_CTES} SELECT * FROM new_facts"

SCAN_STORED_FACTS = "SELECT * FROM fact_sales"


def _build_latest_records_sql(updates: str, key: str) -> str:
    """Return SQL for the latest record per key, dropping keys whose latest batch has conflicts."""
    latest_records = f"""(
        SELECT * EXCLUDE (batch_no) FROM {updates}
        QUALIFY batch_no = max(batch_no) OVER (PARTITION BY {key}))"""
    return select_unambiguous_rows(latest_records, key)


def _build_retry_sql(reason: str, products: str, customers: str) -> str:
    """Return CTEs defining ``retried``: rows rejected for ``reason``, revalidated after the load."""
    return f"""{FEED_LOAD_CTES},
        quarantined AS (
            SELECT order_id, order_date, product_id, quantity, customer_id, time_id, batch_no
            FROM judged WHERE outcome = '{reason}'),
        retried AS {build_validation_sql("quarantined", products, customers, "facts")}"""


RETRY_UNKNOWN_PRODUCTS = f"""
    {_build_retry_sql("unknown_product", _build_latest_records_sql("product_updates", "product_id"), DEDUPLICATED_CUSTOMERS)}
    SELECT order_id, product_id, batch_no, units AS quantity, outcome,
        CASE WHEN outcome = 'accepted' THEN sale END AS sale
    FROM retried
"""

RETRY_UNKNOWN_CUSTOMERS = f"""
    {_build_retry_sql("unknown_customer", DEDUPLICATED_PRODUCTS, _build_latest_records_sql("customer_updates", "customer_id"))},
    final_days AS (
        SELECT time_id, arg_max(ts, (batch_no, order_id)) AS orderdate
        FROM (FROM accepted UNION ALL BY NAME FROM retried)
        WHERE outcome = 'accepted' GROUP BY time_id)
    SELECT order_id, customer_id, batch_no, units AS quantity, outcome,
        sale, customer_name, gender, orderdate
    FROM retried JOIN final_days USING (time_id) WHERE outcome = 'accepted'
    UNION ALL BY NAME
    SELECT order_id, customer_id, batch_no, units AS quantity, outcome
    FROM retried WHERE outcome <> 'accepted'
"""

COMPACT_WAREHOUSE = FEED_LOAD_CTES + _build_control_totals_sql(
    "products", "customers", "days", "facts"
)

UPSERT_PRODUCT_DIM = _build_upsert_sql(
    "dim_product",
    "product_id",
    f"""SELECT * EXCLUDE (batch_no) REPLACE ({STORED_PRICE} AS product_price)
        FROM {select_unambiguous_rows("product_updates", "product_id, batch_no")} WHERE {PRODUCT_IS_VALID}
        QUALIFY batch_no = max(batch_no) OVER (PARTITION BY product_id)""",
)

UPSERT_CUSTOMER_DIM = _build_upsert_sql(
    "dim_customer",
    "customer_id",
    f"""SELECT * FROM {DEDUPLICATED_CUSTOMERS}
        WHERE {CUSTOMER_IS_VALID} AND customer_id IN (SELECT customer_id FROM transaction_feed)""",
)

UPSERT_TIME_DIM = _build_upsert_sql(
    "dim_time",
    "time_id",
    f"""SELECT time_id, orderdate, {derive_calendar_columns("orderdate")}
        FROM (SELECT *, {timestamp("order_date")} AS orderdate FROM transaction_feed)
        WHERE time_id IS NOT NULL AND order_id IS NOT NULL AND orderdate IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY time_id ORDER BY batch_no DESC, order_id DESC, orderdate DESC) = 1""",
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT order_id, 'dim_{dimension}' AS dimension, {dimension}_id AS missing_id, sale
        FROM fact_sales ANTI JOIN dim_{dimension} USING ({dimension}_id)"""
    for dimension in ("time", "product", "customer")
)

REPAIR_MISSING_DIMENSIONS = f"""
    WITH gaps AS (
        SELECT dimension, missing_id, count(*) AS facts FROM ({CHECK_FOREIGN_KEYS}) GROUP BY ALL),
    cures AS (
        SELECT 'dim_product' AS dimension, product_id AS missing_id, product_name AS member_name,
            NULL::TIMESTAMP AS orderdate
        FROM {DEDUPLICATED_PRODUCTS} WHERE {PRODUCT_IS_VALID}
        UNION ALL
        SELECT 'dim_customer', customer_id, customer_name, NULL
        FROM {DEDUPLICATED_CUSTOMERS} WHERE {CUSTOMER_IS_VALID}
        UNION ALL
        SELECT 'dim_time', time_id, NULL, arg_max(order_date, order_id)
        FROM fact_sales GROUP BY time_id)
    SELECT gaps.*, cures.missing_id IS NOT NULL AS restored, member_name, orderdate
    FROM gaps LEFT JOIN cures USING (dimension, missing_id)
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN m.{column} IS DISTINCT FROM d.{column} THEN '{column}' END"
    for column in PRODUCT_ATTRIBUTES.split(", ")
)

MASTER_DIMENSION_DIFF = f"""
    WITH listed AS (SELECT DISTINCT product_id FROM product_master WHERE product_id IS NOT NULL),
    m AS (SELECT * REPLACE ({STORED_PRICE} AS product_price) FROM {DEDUPLICATED_PRODUCTS})
    SELECT product_id, 'changed' AS status, concat_ws(',', {_DIFFERING_COLUMNS}) AS changed_columns
    FROM m JOIN dim_product d USING (product_id) WHERE changed_columns <> ''
    UNION ALL SELECT product_id, 'conflict', NULL FROM listed ANTI JOIN m USING (product_id)
    UNION ALL SELECT product_id, 'new', NULL FROM m ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT product_id, 'gone', NULL FROM dim_product ANTI JOIN listed USING (product_id)
"""

_ALL_PRODUCT_DELIVERIES = "(FROM product_master UNION ALL BY NAME FROM product_updates)"
DEDUPLICATED_PRODUCT_DELIVERIES = select_unambiguous_rows(
    _ALL_PRODUCT_DELIVERIES, "product_id, batch_no"
)
_ALL_CUSTOMER_DELIVERIES = (
    "(FROM customer_master UNION ALL BY NAME FROM customer_updates)"
)


def _build_history_sql(deliveries: str, key: str, attributes: str) -> str:
    """Return SQL that builds the SCD Type 2 history of each key from deduplicated deliveries."""
    return f"""
        SELECT {key}, (row_number() OVER w)::INT AS version_no, batch_no AS from_batch,
            lead(batch_no) OVER w AS to_batch, {attributes}
        FROM (
            SELECT * FROM {deliveries}
            QUALIFY struct_pack({attributes}) IS DISTINCT FROM lag(struct_pack({attributes}))
                OVER (PARTITION BY {key} ORDER BY batch_no NULLS FIRST))
        WINDOW w AS (PARTITION BY {key} ORDER BY batch_no NULLS FIRST)"""


PRODUCT_HISTORY = _build_history_sql(
    f"""(SELECT * REPLACE ({price("product_price")} AS product_price)
         FROM {DEDUPLICATED_PRODUCT_DELIVERIES})""",
    "product_id",
    PRODUCT_ATTRIBUTES,
)

_CUSTOMER_HISTORY = _build_history_sql(
    select_unambiguous_rows(_ALL_CUSTOMER_DELIVERIES, "customer_id, batch_no"),
    "customer_id",
    "customer_name, gender",
)

POINT_IN_TIME_SALES = f"""{FEED_LOAD_CTES}
    SELECT order_id, batch_no, a.product_id, a.customer_id, sale,
        p.version_no AS product_version, c.version_no AS customer_version,
        p.product_name, p.supplier_id, p.store_id, c.customer_name, c.gender
    FROM accepted a
    JOIN ({PRODUCT_HISTORY}) p USING (product_id) JOIN ({_CUSTOMER_HISTORY}) c USING (customer_id)
    WHERE (batch_no < p.from_batch OR batch_no >= p.to_batch) IS NOT TRUE
        AND (batch_no < c.from_batch OR batch_no >= c.to_batch) IS NOT TRUE
"""

JOIN_STAR = f"""
    SELECT {WIDE_COLUMNS} FROM fact_sales JOIN dim_product USING (product_id)
    JOIN dim_customer USING (customer_id) JOIN dim_time USING (time_id)
"""


def _build_text_dump_sql(*sources: str) -> str:
    """Return SQL that reads the star schema tables from ``sources``, one string list per row."""
    keys = ("product_id", "customer_id", "time_id", "order_id")
    truncate_clauses = (
        "",
        "",
        *(f"REPLACE (date_trunc('second', {c}) AS {c})" for c in _TIMESTAMP_COLUMNS),
    )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, {key} AS row_key,
                list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS fields
            FROM (SELECT * {truncate_clause} FROM {source})"""
        for table, source, key, truncate_clause in zip(
            _TABLES, sources, keys, truncate_clauses
        )
    )


DUMP_WAREHOUSE = _build_text_dump_sql(*_TABLES)

SINK_JDBC = _build_control_totals_sql(*_TABLES)

SYNC_JDBC = f"""{FEED_LOAD_CTES}
    SELECT table_name, row_key, synced.fields,
        CASE WHEN exported.fields IS NULL THEN 'inserted'
             WHEN exported.fields <> synced.fields THEN 'updated' ELSE 'unchanged' END AS change
    FROM ({_build_text_dump_sql("products", "customers", "days", "facts")}) synced
    LEFT JOIN ({DUMP_WAREHOUSE}) exported USING (table_name, row_key)
"""

IMPORT_WAREHOUSE_JDBC = f"""
    SELECT table_name, count(fields) AS source_rows, count(fields) AS stored_rows,
        coalesce(sum(('0x' || md5(array_to_string(fields, '|'))[:15])::BIGINT), 0)::DECIMAL(38, 0)
            AS checksum,
        CASE WHEN table_name = 'fact_sales'
            THEN (SELECT count(DISTINCT order_id) FROM ({CHECK_FOREIGN_KEYS})) END AS orphans
    FROM (SELECT unnest({list(_TABLES)}) AS table_name)
    LEFT JOIN ({DUMP_WAREHOUSE}) USING (table_name) GROUP BY table_name
"""
