"""DuckDB SQL queries that reproduce the final results of ``tillhouse.queries.streams``."""

from tillhouse.queries.cleaning_sql import ENRICH_TRANSACTIONS
from tillhouse.queries.common_sql import (
    DATED_SALES,
    FACT_COLUMNS,
    VALIDATED_FEED,
    NEW_ROWS_CTES,
    TRANSACTION_LINES,
    DEDUPLICATED_CUSTOMERS,
    DEDUPLICATED_PRODUCTS,
    integer,
    build_validation_sql,
    price,
    sale,
    timestamp,
    select_unambiguous_rows,
)
from tillhouse.queries.loading_sql import (
    LOAD_STAR,
    LOAD_WAREHOUSE_FROM_CSV,
    DEDUPLICATED_PRODUCT_DELIVERIES,
)

STREAM_LOAD_STAR = LOAD_WAREHOUSE_FROM_CSV
STREAM_ENRICH = ENRICH_TRANSACTIONS
STREAM_TRANSACTIONS = f"SELECT * EXCLUDE (batch_no), batch_no FROM {TRANSACTION_LINES}"

STREAM_LOAD_RESTART = f"""
    SELECT {FACT_COLUMNS}, product_price, customer_name, orderdate FROM ({LOAD_STAR})
"""

_PRODUCT_BATCH_KEY = "product_id, batch_no"

STREAM_LOAD_MASTER_REFRESH = f"""
    WITH in_force AS (
        SELECT d.* EXCLUDE (batch_no), wanted.batch_no
        FROM (SELECT DISTINCT {_PRODUCT_BATCH_KEY} FROM transaction_feed) wanted
        JOIN (FROM product_master UNION ALL BY NAME FROM product_updates) d
            ON d.product_id = wanted.product_id AND coalesce(d.batch_no <= wanted.batch_no, true)
        QUALIFY rank() OVER (
            PARTITION BY d.product_id, wanted.batch_no ORDER BY d.batch_no DESC NULLS LAST) = 1),
    dated AS {select_unambiguous_rows("in_force", _PRODUCT_BATCH_KEY)},
    judged AS {build_validation_sql("transaction_feed", "dated", DEDUPLICATED_CUSTOMERS, "fact_sales", _PRODUCT_BATCH_KEY)},
    {NEW_ROWS_CTES}
    SELECT order_id, product_id, quantity, sale, product_name, product_price, store_id
    FROM new_facts JOIN new_products USING (product_id)
"""

STREAM_DRAIN = f"""
    SELECT batch_no, count(*) AS rows_read,
        count(*) FILTER (outcome = 'accepted') AS rows_loaded,
        count(*) FILTER (outcome <> 'accepted') AS rows_rejected,
        count(*) FILTER (outcome = 'duplicate_key') AS rows_duplicate,
        coalesce(sum(units) FILTER (outcome = 'accepted'), 0)::BIGINT AS quantity_loaded,
        coalesce(sum(sale) FILTER (outcome = 'accepted'), 0) AS sale_loaded
    FROM {VALIDATED_FEED} GROUP BY batch_no
"""

STREAM_DEDUP_ORDERS = """
    SELECT * FROM transaction_feed WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY batch_no, order_date NULLS LAST, time_id NULLS LAST, product_id NULLS LAST,
            customer_id NULLS LAST, quantity NULLS LAST) = 1
"""

STREAM_WAIT_FOR_PRODUCT = f"""
    WITH known AS (
        SELECT * FROM {DEDUPLICATED_PRODUCT_DELIVERIES}
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_no NULLS FIRST) = 1)
    SELECT order_id, t.product_id, t.batch_no,
        CASE WHEN k.product_id IS NULL THEN 'pending' WHEN k.batch_no > t.batch_no THEN 'waited'
             ELSE 'immediate' END AS status,
        CASE status WHEN 'waited' THEN k.batch_no WHEN 'immediate' THEN t.batch_no END
            AS released_batch,
        product_name
    FROM transaction_feed t LEFT JOIN known k ON k.product_id = t.product_id
    WHERE t.product_id IS NOT NULL
"""

STREAM_LATE_ARRIVALS = f"""
    WITH dated AS (SELECT batch_no, {timestamp("order_date")} AS ts FROM transaction_feed),
    marks AS (
        SELECT batch_no, max(max(ts)) OVER (
            ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
        FROM dated GROUP BY batch_no),
    delays AS (
        SELECT *, date_diff('second', ts, newest_before) AS delay
        FROM dated JOIN marks USING (batch_no))
    SELECT batch_no, count(ts) AS dated_rows, count(*) - count(ts) AS undated_rows, newest_before,
        count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay > 86400) AS late_over_day,
        count(*) FILTER (delay > 2592000) AS late_over_month,
        max(delay) FILTER (delay > 0) AS max_delay_seconds
    FROM delays GROUP BY batch_no, newest_before
"""

STREAM_STORE_QUARTERLY_SALES = f"""
    SELECT store_id, store_name, cal_year AS year, cal_quarter AS quarter, count(*) AS orders,
        sum(sale) AS total_sales
    FROM {DATED_SALES} GROUP BY ALL
"""

STREAM_TOP_PRODUCTS = """
    SELECT store_id,
        (row_number() OVER (PARTITION BY store_id ORDER BY sum(sale) DESC, product_id))::INT
            AS place,
        product_id, product_name, sum(sale) AS revenue
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY store_id, product_id, product_name QUALIFY place <= 10
"""

STREAM_HOURLY_STORE_REVENUE = f"""
    WITH parsed AS (
        SELECT store_id, {timestamp("order_date")} AS ts, {integer("quantity", "INT")} AS n,
            {price("product_price")} AS price, {sale("price", "n")} AS sale
        FROM transaction_feed JOIN {DEDUPLICATED_PRODUCTS} USING (product_id))
    SELECT store_id, date_trunc('hour', ts) AS hour_start, count(*) AS orders,
        sum(n)::BIGINT AS units, sum(sale) AS revenue
    FROM parsed WHERE store_id IS NOT NULL AND ts IS NOT NULL AND sale IS NOT NULL GROUP BY ALL
"""

STREAM_CUSTOMER_TOTALS = """
    SELECT customer_id, count(*) AS orders, sum(quantity)::BIGINT AS units, sum(sale) AS spend,
        min(order_date) AS first_order, max(order_date) AS last_order,
        first(product_id ORDER BY order_date DESC, order_id DESC) AS last_product_id
    FROM fact_sales GROUP BY customer_id
"""
