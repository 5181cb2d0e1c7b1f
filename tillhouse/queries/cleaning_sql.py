"""DuckDB SQL for the expected results of ``tillhouse.queries.cleaning``."""

from tillhouse.queries.common_sql import (
    CUSTOMER_LINES,
    VALIDATED_FEED,
    PRODUCT_ATTRIBUTES,
    PRODUCT_LINES,
    STORED_PRICE,
    TRANSACTION_LINES,
    DEDUPLICATED_CUSTOMERS,
    DEDUPLICATED_PRODUCTS,
    derive_calendar_columns,
    round_to_cents,
    integer,
    price,
    sale,
    timestamp,
)

_SCAN_COLUMNS = (
    "* EXCLUDE (malformed, raw_line), if(malformed, raw_line, NULL) AS malformed_line"
)
_CONCATENATED_FIELDS = """concat(
    order_id, ',', order_date, ',', product_id, ',', quantity, ',', customer_id, ',', time_id)"""
_BAD_NUMBER = f"""(order_id IS NULL OR product_id IS NULL OR customer_id IS NULL
    OR time_id IS NULL OR {integer("quantity", "INT")} IS NULL)"""

SCAN_TRANSACTIONS = f"SELECT {_SCAN_COLUMNS} FROM (SELECT * EXCLUDE (batch_no) FROM {TRANSACTION_LINES})"
SCAN_PRODUCTS = f"SELECT {_SCAN_COLUMNS} FROM {PRODUCT_LINES}"
SCAN_CUSTOMERS = f"SELECT {_SCAN_COLUMNS} FROM {CUSTOMER_LINES}"

CAST_FIELDS = f"""
    SELECT * EXCLUDE (joined),
        CASE WHEN list_count([order_id, product_id, quantity, customer_id, time_id]) < 5
             THEN joined END AS rejected_row
    FROM (
        SELECT {integer("order_id")} AS order_id, {integer("product_id")} AS product_id,
            {integer("quantity", "INT")} AS quantity, {integer("customer_id")} AS customer_id,
            {integer("time_id")} AS time_id, {_CONCATENATED_FIELDS} AS joined
        FROM {TRANSACTION_LINES} WHERE NOT malformed)
"""

STRIP_MERIDIEM = r"""
    SELECT order_id, order_date,
        regexp_replace(trim(order_date, ' '), '\s*[AaPp][Mm]$', '') AS date_text,
        upper(trim(order_date, ' ')[-2:]) IN ('AM', 'PM') AS had_meridiem
    FROM transaction_feed
"""

PARSE_ORDER_DATE = f"""
    SELECT *, {derive_calendar_columns("order_ts")}
    FROM (SELECT order_id, order_date, {timestamp("order_date")} AS order_ts FROM transaction_feed)
"""

CLEAN_PRICE = f"""
    SELECT product_id, product_price, {price("product_price")} AS working_price,
        {STORED_PRICE} AS stored_price,
        CASE WHEN working_price IS NULL THEN 'bad_price'
             WHEN stored_price IS NULL THEN 'column_rule' ELSE 'ok' END AS status
    FROM product_master
"""

PRICE_TRANSACTIONS = f"""
    SELECT *, {sale("working_price", "quantity")} AS sale
    FROM (
        SELECT order_id, product_id, {integer("quantity", "INT")} AS quantity,
            {price("product_price")} AS working_price
        FROM transaction_feed JOIN {DEDUPLICATED_PRODUCTS} USING (product_id))
"""

REJECT_BAD_NUMBERS = f"""
    SELECT 'transactions' AS source, {_CONCATENATED_FIELDS} AS raw_row, 'bad_number' AS reason, batch_no
    FROM transaction_feed WHERE {_BAD_NUMBER}
"""

REJECT_BAD_DATES = f"""
    SELECT 'transactions' AS source, {_CONCATENATED_FIELDS} AS raw_row, 'bad_date' AS reason, batch_no
    FROM transaction_feed WHERE NOT {_BAD_NUMBER} AND {timestamp("order_date")} IS NULL
"""

RESOLVE_MASTER_KEYS = """
    SELECT *, CASE WHEN member_id IS NULL THEN 'no_key' WHEN versions > 1 THEN 'conflict'
                   WHEN row_count > 1 THEN 'repeated' ELSE 'single' END AS status
    FROM (
        SELECT 'products' AS source, product_id AS member_id, count(*) AS row_count,
            count(DISTINCT m) AS versions
        FROM product_master m GROUP BY ALL
        UNION ALL
        SELECT 'customers', customer_id, count(*), count(DISTINCT m)
        FROM customer_master m GROUP BY ALL)
"""

CHECK_COLUMNS = f"""
    WITH cells AS (
        FROM (SELECT 'products' AS source, product_id AS member_id, COLUMNS(*)::VARCHAR
              FROM product_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (product_id, {PRODUCT_ATTRIBUTES}))
        UNION ALL
        FROM (SELECT 'customers' AS source, customer_id AS member_id, COLUMNS(*)::VARCHAR
              FROM customer_master)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (customer_id, customer_name, gender)))
    SELECT source, member_id, column_name, CASE
        WHEN cell IS NULL THEN 'not_null'
        WHEN column_name = 'product_price' THEN CASE
            WHEN {price("cell")} IS NULL THEN 'bad_price'
            WHEN {round_to_cents(price("cell"), 10)} IS NULL THEN 'out_of_range' END
        WHEN length(cell) > CASE column_name WHEN 'customer_name' THEN 50
                                             WHEN 'gender' THEN 10 ELSE 255 END THEN 'too_long'
        END AS rule
    FROM cells WHERE rule IS NOT NULL
"""

CHECK_PRIMARY_KEY = """
    SELECT *, CASE WHEN already_loaded THEN copies ELSE copies - 1 END AS refused
    FROM (
        SELECT order_id, count(*) AS copies,
            count(DISTINCT (order_date, product_id, quantity, customer_id, time_id)) AS versions,
            min(batch_no) AS first_batch_no, max(batch_no) AS last_batch_no,
            order_id IN (SELECT order_id FROM fact_sales) AS already_loaded
        FROM transaction_feed WHERE order_id IS NOT NULL GROUP BY order_id)
    WHERE copies > 1 OR already_loaded
"""

ENRICH_TRANSACTIONS = f"""
    SELECT * FROM transaction_feed
    JOIN {DEDUPLICATED_PRODUCTS} p USING (product_id) JOIN {DEDUPLICATED_CUSTOMERS} c USING (customer_id)
"""

REFERENCED_MEMBERS = f"""
    WITH enriched AS ({ENRICH_TRANSACTIONS})
    SELECT 'products' AS source, product_id AS member_id, product_name AS member_name FROM enriched
    UNION SELECT 'customers', customer_id, customer_name FROM enriched
"""

VALIDATE_TRANSACTIONS = f"""
    SELECT order_id, order_date, product_id, quantity, customer_id, time_id, batch_no, outcome
    FROM {VALIDATED_FEED}
"""
