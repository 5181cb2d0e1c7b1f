"""DuckDB SQL equivalents of the queries in ``tillhouse.queries.slices``."""

from tillhouse.queries.common_sql import DATED_SALES, SEASON, derive_calendar_columns

_REVENUE_AGGREGATES = "count(*) AS orders, sum(sale) AS revenue"
_SALES_BY_ORDER_DATE = (
    f"(SELECT sale, {derive_calendar_columns('order_date')} FROM fact_sales)"
)

SALES_LEDGER = (
    "SELECT order_id, order_date::DATE AS order_day, sale AS amount FROM fact_sales"
)

SALES_WITH_PRODUCTS = """
    SELECT order_id, product_id, product_name, supplier_name, store_name, quantity, sale
    FROM fact_sales JOIN dim_product USING (product_id)
"""

REPORT_YEAR_ORDERS = """
    SELECT order_id, product_id, cal_month AS month, sale
    FROM fact_sales JOIN dim_time USING (time_id) WHERE cal_year = 2019
"""

FIRST_HALF_STORE_REVENUE = f"""
    SELECT store_id, cal_year AS year, {_REVENUE_AGGREGATES} FROM {DATED_SALES}
    WHERE cal_month <= 6 GROUP BY ALL
"""

WEEKEND_STORE_REVENUE = f"""
    SELECT store_id, cal_year AS year, {_REVENUE_AGGREGATES} FROM {DATED_SALES}
    WHERE day_of_week >= 6 GROUP BY ALL
"""

ORDER_KINDS = f"""
    SELECT product_id, ['return', 'empty', 'purchase'][sign(quantity) + 2] AS kind, {_REVENUE_AGGREGATES}
    FROM fact_sales GROUP BY ALL
"""

PRODUCT_TOTALS = """
    SELECT product_id, sum(quantity)::BIGINT AS units, sum(sale) AS revenue
    FROM fact_sales GROUP BY ALL
"""

SUPPLIER_LIST_VALUE = """
    SELECT supplier_id, sum(quantity * product_price::DECIMAL(28, 2)) AS list_value
    FROM fact_sales JOIN dim_product USING (product_id) GROUP BY ALL
"""

GROSS_SALES_AND_REFUNDS = """
    SELECT product_id, coalesce(sum(sale) FILTER (quantity >= 0), 0) AS gross_sales,
        coalesce(sum(-sale) FILTER (quantity < 0), 0) AS refunds
    FROM fact_sales GROUP BY ALL
"""

REVENUE_BY_HOUR_OF_DAY = f"""
    SELECT hour(order_date)::INT AS hour, {_REVENUE_AGGREGATES} FROM fact_sales GROUP BY ALL
"""

CALENDAR_ROLLUP = """
    SELECT cal_year AS year, cal_quarter AS quarter, cal_month AS month, sum(sale) AS revenue
    FROM fact_sales JOIN dim_time USING (time_id)
    GROUP BY ROLLUP (cal_year, cal_quarter, cal_month) HAVING count(*) > 0
"""

STORE_PRICE_LISTS = """
    SELECT store_name, supplier_name, product_name, product_id, product_price
    FROM dim_product ORDER BY ALL
"""

TOP_CUSTOMERS = """
    SELECT customer_id, sum(sale) AS spend FROM fact_sales
    GROUP BY ALL ORDER BY spend DESC, customer_id LIMIT 50
"""

SUPPLIER_YEARLY_SALES = f"""
    SELECT supplier_id, cal_year AS year, {_REVENUE_AGGREGATES} FROM {DATED_SALES} GROUP BY ALL
"""

SEASONAL_STORE_REVENUE = f"""
    SELECT store_id, {SEASON} AS season, {_REVENUE_AGGREGATES} FROM {DATED_SALES} GROUP BY ALL
"""

REVENUE_BY_ORDER_DAY = f"""
    SELECT cal_year, cal_quarter, cal_month, cal_day, {_REVENUE_AGGREGATES} FROM {_SALES_BY_ORDER_DATE} GROUP BY ALL
"""

REVENUE_BY_ORDER_WEEK = f"SELECT cal_year, cal_week, {_REVENUE_AGGREGATES} FROM {_SALES_BY_ORDER_DATE} GROUP BY ALL"

REVENUE_BY_DAY_OF_WEEK = f"""
    SELECT cal_year, day_of_week, {_REVENUE_AGGREGATES} FROM {_SALES_BY_ORDER_DATE} GROUP BY ALL
"""
