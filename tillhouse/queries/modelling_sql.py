"""DuckDB SQL for the expected result of the only exact query in ``tillhouse.queries.modelling``."""

PRICE_ELASTICITY = """
    WITH priced AS (
        SELECT store_id, product_id, quantity,
            ((sale * 200)::BIGINT + quantity) // (2 * quantity::BIGINT) AS unit_cents
        FROM fact_sales JOIN dim_product USING (product_id) WHERE quantity > 0 AND sale > 0),
    centred AS (
        SELECT store_id, product_id, ln(unit_cents) - avg(ln(unit_cents)) OVER p AS x,
            ln(quantity) - avg(ln(quantity)) OVER p AS y,
            min(unit_cents) OVER p < max(unit_cents) OVER p AS repriced
        FROM priced WHERE unit_cents > 0 WINDOW p AS (PARTITION BY product_id))
    SELECT store_id, count(*) AS observations,
        count(DISTINCT product_id) FILTER (repriced) AS repriced_products,
        round(sum(x * y) FILTER (repriced) / sum(x * x) FILTER (repriced), 6) AS elasticity
    FROM centred GROUP BY store_id
"""
