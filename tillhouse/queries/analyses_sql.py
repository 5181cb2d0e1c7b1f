"""DuckDB SQL equivalents of the queries in ``tillhouse.queries.analyses``."""

from tillhouse.queries.common_sql import DATED_SALES

_PURCHASES = "(SELECT * FROM fact_sales WHERE quantity > 0)"

PRICE_DRIFT_BY_STORE = """
    SELECT store_id, supplier_id, count(*) AS orders,
        count(*) FILTER (sale <> at_list_price) AS drifted_orders, sum(sale) AS booked_sales,
        sum(at_list_price) AS current_value, sum(at_list_price - sale) AS drift
    FROM (SELECT *, quantity * product_price::DECIMAL(28, 2) AS at_list_price
          FROM fact_sales JOIN dim_product USING (product_id))
    GROUP BY ALL
"""

REDATED_SALES_AUDIT = """
    SELECT time_id, order_day, reported_day, (reported_day - order_day)::INT AS days_moved,
        year(order_day) <> year(reported_day) OR quarter(order_day) <> quarter(reported_day)
            AS other_quarter,
        count(*) AS orders, sum(sale) AS revenue
    FROM (SELECT *, order_date::DATE AS order_day, orderdate::DATE AS reported_day
          FROM fact_sales JOIN dim_time USING (time_id))
    WHERE order_day <> reported_day GROUP BY ALL
"""

STORE_QUARTER_GROWTH = f"""
    WITH quarters AS (
        SELECT store_id, date_trunc('quarter', orderdate) AS start, sum(sale) AS revenue
        FROM {DATED_SALES} GROUP BY ALL)
    SELECT q.store_id, year(q.start)::INT AS year, quarter(q.start)::INT AS quarter, q.revenue,
        p.revenue AS previous_revenue, y.revenue AS year_ago_revenue,
        if(p.revenue > 0, (q.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE, NULL)
            AS quarter_growth,
        if(y.revenue > 0, (q.revenue - y.revenue)::DOUBLE / y.revenue::DOUBLE, NULL) AS year_growth
    FROM quarters q
    LEFT JOIN quarters p ON p.store_id = q.store_id AND p.start = q.start - INTERVAL 3 MONTH
    LEFT JOIN quarters y ON y.store_id = q.store_id AND y.start = q.start - INTERVAL 1 YEAR
"""

SUPPLIER_MONTHLY_VOLATILITY = f"""
    WITH monthly AS (
        SELECT store_id, supplier_id, date_trunc('month', orderdate) AS start, sum(sale) AS revenue
        FROM {DATED_SALES} GROUP BY ALL),
    changed AS (
        SELECT m.*, if(p.revenue > 0, (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE, NULL)
            AS change
        FROM monthly m LEFT JOIN monthly p ON p.store_id = m.store_id
            AND p.supplier_id = m.supplier_id AND p.start = m.start - INTERVAL 1 MONTH)
    SELECT store_id, supplier_id, count(*) AS months, count(change) AS changes,
        sum(revenue) AS revenue, round(stddev_samp(change), 6) AS volatility
    FROM changed GROUP BY ALL
"""

WEEKLY_STORE_SALES = f"""
    SELECT store_id, cal_year AS year, cal_week AS week, count(*) AS orders,
        count(DISTINCT customer_id) AS customers, sum(greatest(quantity, 0))::BIGINT AS units_sold,
        -sum(least(quantity, 0))::BIGINT AS units_returned, sum(sale) AS revenue
    FROM {DATED_SALES} GROUP BY ALL
"""

ROLLING_STORE_REVENUE = f"""
    WITH daily AS (
        SELECT store_id, orderdate::DATE AS day, sum(sale) AS sale FROM {DATED_SALES} GROUP BY ALL),
    grid AS (
        SELECT store_id, DATE '2019-01-01' + unnest(range(365))::INT AS sale_day
        FROM (SELECT DISTINCT store_id FROM dim_product))
    SELECT grid.store_id, sale_day,
        coalesce(sum(sale) FILTER (day = sale_day), 0) AS revenue,
        coalesce(sum(sale) FILTER (day > sale_day - 7), 0) AS revenue_7d,
        coalesce(sum(sale) FILTER (day > sale_day - 28), 0) AS revenue_28d,
        coalesce(sum(sale) FILTER (year(day) = 2019), 0) AS revenue_ytd
    FROM grid LEFT JOIN daily ON daily.store_id = grid.store_id
        AND day BETWEEN DATE '2018-12-01' AND sale_day
    GROUP BY grid.store_id, sale_day
"""

PRODUCT_SALES_FOLDED_NAMES = """
    SELECT min(product_name) AS product_name, count(DISTINCT product_name) AS spellings,
        count(DISTINCT product_id) AS products, sum(quantity)::BIGINT AS total_quantity,
        sum(sale) AS total_sales
    FROM fact_sales JOIN dim_product p USING (product_id)
    GROUP BY lower(strip_accents(p.product_name))
"""

DAILY_SALES_SPIKES = """
    WITH daily AS (
        SELECT product_id, orderdate::DATE AS sale_day, sum(sale) AS revenue
        FROM fact_sales JOIN dim_time USING (time_id) GROUP BY ALL),
    overall AS (
        SELECT product_id, count(*) AS active_days, sum(revenue) AS total FROM daily GROUP BY ALL)
    SELECT daily.*, active_days, total::DOUBLE / active_days AS mean_revenue
    FROM daily JOIN overall USING (product_id)
    WHERE total > 0 AND revenue * active_days > 2 * total
"""

TOP_PRODUCTS_PER_STORE_MONTH = f"""
    SELECT store_id, year, month,
        (row_number() OVER (PARTITION BY store_id, year, month
                            ORDER BY revenue DESC, product_id))::INT AS place,
        product_id, product_name, revenue,
        sum(revenue) OVER (PARTITION BY store_id, year, month) AS store_revenue
    FROM (SELECT store_id, cal_year AS year, cal_month AS month, product_id, product_name,
              sum(sale) AS revenue
          FROM {DATED_SALES} GROUP BY ALL)
    QUALIFY place <= 5
"""

PRODUCT_ABC_CLASSES = """
    SELECT *, row_number() OVER w AS place, sum(revenue) OVER w AS running_revenue,
        CASE WHEN (running_revenue - revenue) * 5 < sum(revenue) OVER () * 4 THEN 'A'
             WHEN (running_revenue - revenue) * 20 < sum(revenue) OVER () * 19 THEN 'B'
             ELSE 'C' END AS abc_class
    FROM (SELECT product_id, sum(sale) AS revenue FROM fact_sales GROUP BY ALL) WHERE revenue > 0
    WINDOW w AS (ORDER BY revenue DESC, product_id)
"""

REPEAT_PURCHASE_GAPS = f"""
    SELECT product_id, count(DISTINCT customer_id) AS buyers,
        count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers, count(gap) AS gaps,
        median(gap)::DOUBLE AS median_gap_days, max(gap)::INT AS max_gap_days
    FROM (
        SELECT *, day - lag(day) OVER (PARTITION BY product_id, customer_id ORDER BY day) AS gap
        FROM (SELECT DISTINCT product_id, customer_id, order_date::DATE AS day FROM {_PURCHASES}))
    GROUP BY product_id
"""

GENDER_SALES_CUBE = f"""
    SELECT gender, store_id, cal_year AS year, count(*) AS orders,
        count(DISTINCT customer_id) AS customers, sum(sale) AS revenue
    FROM {DATED_SALES} JOIN dim_customer USING (customer_id)
    GROUP BY CUBE (gender, store_id, cal_year) HAVING count(*) > 0
"""

CUSTOMER_RFM_SCORES = f"""
    WITH profiles AS (
        SELECT customer_id,
            (max(max(order_date)::DATE) OVER () - max(order_date)::DATE)::INT AS recency_days,
            count(DISTINCT order_date) AS checkouts, sum(sale) AS spend, count(*) OVER () AS n
        FROM {_PURCHASES} GROUP BY customer_id)
    SELECT * EXCLUDE (n),
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
        (1 + 5 * (rank() OVER (ORDER BY checkouts) - 1) // n)::INT AS frequency_score,
        (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS spend_score
    FROM profiles
"""

COHORT_RETENTION = f"""
    WITH cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
              FROM {_PURCHASES} GROUP BY customer_id))
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers, cohort_size, sum(sale) AS revenue,
        count(DISTINCT customer_id) / cohort_size AS retention
    FROM {_PURCHASES} JOIN cohorts USING (customer_id)
    GROUP BY cohort_month, months_since, cohort_size
"""

MATCH_RETURNS_TO_PURCHASES = f"""
    SELECT r.order_id AS return_order_id, r.customer_id, r.product_id,
        -(r.quantity::BIGINT) AS returned_units, p.order_id AS purchase_order_id,
        p.quantity::BIGINT AS purchased_units,
        (r.order_date::DATE - p.order_date::DATE)::INT AS days_between
    FROM fact_sales r LEFT JOIN {_PURCHASES} p ON p.customer_id = r.customer_id
        AND p.product_id = r.product_id AND p.order_date <= r.order_date
    WHERE r.quantity < 0
    QUALIFY row_number() OVER (
        PARTITION BY r.order_id ORDER BY p.order_date DESC, p.order_id DESC) = 1
"""

_BASKET_CTES = f"""
    lines AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id
        FROM {_PURCHASES}),
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM lines),
    pairs AS (
        SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
            a.baskets AS baskets_a, b.baskets AS baskets_b
        FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
        GROUP BY ALL)
"""

PRODUCT_AFFINITY = f"""
    WITH {_BASKET_CTES}
    SELECT *, together / baskets_a AS confidence,
        together * (SELECT max(basket) FROM lines) / (baskets_a * baskets_b) AS lift
    FROM pairs WHERE together >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE {_BASKET_CTES},
    subsets AS (
        SELECT basket, [product_id] AS product_ids FROM lines
        UNION ALL
        SELECT basket, list_append(product_ids, product_id) FROM subsets JOIN lines USING (basket)
        WHERE product_id > product_ids[-1] AND len(product_ids) < 4)
    SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets
    FROM subsets WHERE set_size >= 2 GROUP BY product_ids HAVING count(*) >= 10
"""

COPURCHASE_GROUPS = f"""
    WITH RECURSIVE {_BASKET_CTES},
    strong AS (
        SELECT product_a, product_b FROM pairs
        WHERE together >= 3 AND together * 50 >= baskets_a AND together * 50 >= baskets_b),
    linked (product_id, partner) AS (FROM strong UNION ALL SELECT product_b, product_a FROM strong),
    reached AS (
        SELECT product_id, product_id AS via FROM linked
        UNION
        SELECT reached.product_id, partner FROM reached JOIN linked ON linked.product_id = via),
    grouped AS (SELECT product_id, min(via) AS group_id FROM reached GROUP BY product_id)
    SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
    FROM grouped
    JOIN (SELECT product_id, count(*) AS links FROM linked GROUP BY product_id) USING (product_id)
"""
