"""DuckDB SQL equivalents of the queries in ``tillhouse.queries.reporting``."""

from tillhouse.queries.common_sql import (
    CSV_LOAD_CTES,
    DATED_SALES,
    FEED_LOAD_CTES,
    SEASON,
)

TOP_PRODUCT_MONTHS = f"""
    SELECT product_name, cal_month AS month,
        coalesce(sum(sale) FILTER (day_of_week <= 5), 0) AS total_weekday_revenue,
        coalesce(sum(sale) FILTER (day_of_week >= 6), 0) AS total_weekend_revenue,
        sum(sale) AS total_revenue
    FROM {DATED_SALES} WHERE cal_year = 2019
    GROUP BY ALL ORDER BY total_revenue DESC, product_name, month LIMIT 50
"""

STORE_QUARTER_REVENUE = f"""
    SELECT store_name, cal_quarter AS quarter, sum(sale) AS total_revenue
    FROM {DATED_SALES} WHERE cal_year = 2019
    GROUP BY ALL ORDER BY ALL
"""

SUPPLIER_CONTRIBUTION = """
    SELECT store_id, store_name, supplier_id, supplier_name, product_name,
        sum(quantity * product_price::DECIMAL(28, 2)) AS total_sales_contributed
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY ALL ORDER BY store_id, supplier_id, product_name, store_name, supplier_name
"""

SEASONAL_PRODUCT_SALES = f"""
    SELECT product_name, {SEASON} AS season, sum(sale) AS total_sales
    FROM {DATED_SALES} GROUP BY ALL ORDER BY ALL
"""

REVENUE_ROLLUP = f"""
    SELECT store_name, supplier_name, product_name, cal_year AS year, sum(sale) AS total_revenue
    FROM {DATED_SALES}
    GROUP BY ROLLUP (store_name, supplier_name, product_name, cal_year) HAVING count(*) > 0
    ORDER BY ALL NULLS FIRST
"""

HALF_YEAR_PRODUCT_SALES = f"""
    SELECT product_name,
        coalesce(sum(sale) FILTER (month(orderdate) <= 6), 0) AS h1_revenue,
        coalesce(sum(quantity) FILTER (month(orderdate) <= 6), 0)::BIGINT AS h1_quantity,
        coalesce(sum(sale) FILTER (month(orderdate) > 6), 0) AS h2_revenue,
        coalesce(sum(quantity) FILTER (month(orderdate) > 6), 0)::BIGINT AS h2_quantity,
        sum(sale) AS yearly_revenue, sum(quantity)::BIGINT AS yearly_quantity
    FROM {DATED_SALES} GROUP BY ALL ORDER BY ALL
"""

STORE_QUARTERLY_SALES = f"""
    SELECT store_id, store_name, cal_year AS year, cal_quarter AS quarter, sum(sale) AS total_sales
    FROM {DATED_SALES} GROUP BY ALL ORDER BY store_name, year, quarter, store_id
"""

RUN_REPORT_SUITE = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({measure}), 0) AS total
        FROM ({report_sql})"""
    for name, measure, report_sql in (
        ("top_product_months", "total_revenue", TOP_PRODUCT_MONTHS),
        ("store_quarter_revenue", "total_revenue", STORE_QUARTER_REVENUE),
        ("supplier_contribution", "total_sales_contributed", SUPPLIER_CONTRIBUTION),
        ("seasonal_product_sales", "total_sales", SEASONAL_PRODUCT_SALES),
        ("revenue_rollup", "total_revenue", REVENUE_ROLLUP),
        ("half_year_product_sales", "yearly_revenue", HALF_YEAR_PRODUCT_SALES),
        ("store_quarterly_sales", "total_sales", STORE_QUARTERLY_SALES),
    )
)

CSV_TO_REPORTS = f"""{CSV_LOAD_CTES}
    SELECT store_id, store_name, cal_year AS year, cal_quarter AS quarter, sum(sale) AS total_sales
    FROM new_facts JOIN new_products USING (product_id) JOIN new_days USING (time_id)
    GROUP BY ALL
"""

REFRESH_STORE_QUARTERLY_SALES = f"""{FEED_LOAD_CTES}
    SELECT store_id, store_name, cal_year AS year, cal_quarter AS quarter,
        sum(sale) FILTER (NOT loaded) AS total_before, sum(sale) FILTER (loaded) AS total_after
    FROM (
        SELECT *, false AS loaded FROM {DATED_SALES}
        UNION ALL BY NAME
        SELECT *, true AS loaded
        FROM facts JOIN products USING (product_id) JOIN days USING (time_id))
    GROUP BY ALL
"""

QUERY_STORED_WAREHOUSE = f"""{FEED_LOAD_CTES}
    SELECT store_id, store_name, cal_year AS year, cal_quarter AS quarter, sum(sale) AS total_sales
    FROM facts JOIN products USING (product_id) JOIN days USING (time_id) GROUP BY ALL
"""
