"""DuckDB SQL equivalents of the queries in ``tillhouse.queries.monitoring``."""

from tillhouse.queries.common_sql import FEED_LOAD_CTES

REJECT_RATES = f"""{FEED_LOAD_CTES}
    SELECT batch_no, outcome AS reason, count(*) AS rows_rejected,
        (sum(count(*)) OVER (PARTITION BY batch_no))::BIGINT AS rows_read,
        rows_rejected / rows_read AS share
    FROM judged GROUP BY batch_no, outcome QUALIFY outcome <> 'accepted'
"""

MASTER_DATA_BACKLOG = f"""{FEED_LOAD_CTES},
    waiting AS (
        FROM judged ANTI JOIN facts USING (order_id)
        WHERE outcome NOT IN ('bad_number', 'bad_date')),
    blamed AS (
        SELECT 'products' AS source, product_id AS member_id, order_id, batch_no,
            CASE WHEN product_fits IS NULL THEN 'unknown_product'
                 WHEN price IS NULL THEN 'bad_price' ELSE 'column_rule' END AS reason
        FROM waiting WHERE product_fits IS NOT TRUE
        UNION ALL
        SELECT 'customers', customer_id, order_id, batch_no,
            if(customer_fits IS NULL, 'unknown_customer', 'column_rule')
        FROM waiting WHERE customer_fits IS NOT TRUE)
    SELECT source, reason, member_id, count(DISTINCT order_id) AS waiting_orders,
        min(batch_no) AS since_batch_no
    FROM blamed GROUP BY ALL
"""

REFUSED_CORRECTIONS = f"""{FEED_LOAD_CTES}
    SELECT order_id, batch_no, changed_columns, count(*) AS copies
    FROM (
        SELECT order_id, batch_no, concat_ws(',',
            if(j.ts <> f.order_date, 'order_date', NULL),
            if(j.time_id <> f.time_id, 'time_id', NULL),
            if(j.product_id <> f.product_id, 'product_id', NULL),
            if(j.customer_id <> f.customer_id, 'customer_id', NULL),
            if(j.units <> f.quantity, 'quantity', NULL)) AS changed_columns
        FROM judged j JOIN facts f USING (order_id) WHERE outcome = 'duplicate_key')
    WHERE changed_columns <> '' GROUP BY ALL
"""

ORDER_ID_GAPS = """
    SELECT order_id AS order_before, lead(order_id) OVER (ORDER BY order_id) AS order_after,
        (order_after::HUGEINT - order_before - 1)::DECIMAL(22, 0) AS missing_orders
    FROM (SELECT order_id FROM fact_sales UNION SELECT order_id FROM transaction_feed)
    WHERE order_id IS NOT NULL QUALIFY missing_orders > 0
"""

REDATED_BY_LOAD = f"""{FEED_LOAD_CTES}
    SELECT time_id, dim_time.orderdate::DATE AS old_day, days.orderdate::DATE AS new_day,
        count(sale) AS orders, coalesce(sum(sale), 0) AS revenue
    FROM dim_time JOIN days USING (time_id) LEFT JOIN fact_sales USING (time_id)
    WHERE old_day <> new_day GROUP BY ALL
"""
