"""Product analytics: top sellers, sales spikes, ABC classification and repeat purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    row_number,
    when,
)

from tillhouse.functions.money import total
from tillhouse.operators.ranking import top_n_per_group, with_running_totals
from tillhouse.warehouse.star import Star, filter_purchases

# Cumulative revenue thresholds, in percent, for class A and for classes A and B combined.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def detect_daily_sales_spikes(star: Star, factor: int = 2) -> DataFrame:
    """Find days on which a product's revenue exceeded ``factor`` times its mean per active day."""
    product_window = Window.partitionBy("product_id")
    revenue = col("revenue")
    total_revenue = col("overall")
    active_days = col("active_days")
    mean_revenue = (total_revenue.cast("double") / active_days).alias("mean_revenue")
    return (
        star.orders(sale_day=col("orderdate").cast("date"))
        .groupBy("product_id", "sale_day")
        .agg(total("sale").alias("revenue"))
        .select(
            "*",
            F.sum(revenue).over(product_window).alias("overall"),
            count("*").over(product_window).alias("active_days"),
        )
        .filter((total_revenue > 0) & (revenue * active_days > total_revenue * factor))
        .select("product_id", "sale_day", "revenue", "active_days", mean_revenue)
    )


def get_top_products_per_store_month(star: Star, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by revenue per store and month, with the store's total."""
    group_cols = ["store_id", "year", "month"]
    revenues = (
        star.sales(["store_id", "product_name"], year="cal_year", month="cal_month")
        .groupBy(*group_cols, "product_id", "product_name")
        .agg(total("sale").alias("revenue"))
    )
    store_totals = revenues.groupBy(*group_cols).agg(
        total("revenue").alias("store_revenue")
    )
    return (
        top_n_per_group(revenues, group_cols, [desc("revenue"), "product_id"], n)
        .join(store_totals, group_cols)
        .select(
            *group_cols,
            "place",
            "product_id",
            "product_name",
            "revenue",
            "store_revenue",
        )
    )


def assign_abc_classes(facts: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify each by the preceding cumulative share."""
    revenue = col("revenue")
    revenues = (
        facts.groupBy("product_id")
        .agg(total("sale").alias("revenue"))
        .filter(revenue > 0)
    )
    order_by = [desc("revenue"), "product_id"]
    ranked = with_running_totals(
        revenues, order_by, place=lit(1), running_revenue=revenue
    )
    total_revenue = lit(ranked.agg(F.sum(revenue)).first()[0])
    scaled_preceding_revenue = (col("running_revenue") - revenue) * 100
    abc_class = (
        when(scaled_preceding_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class)


def aggregate_sales_by_normalized_name(star: Star) -> DataFrame:
    """Aggregate sales by product name, ignoring case and accents like many database collations.

    Collation keys are expensive, so they are computed per distinct spelling rather than per sale.
    """
    per_product = star.facts.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"), total("sale").alias("sale")
    )
    per_spelling = (
        per_product.join(star.products, "product_id")
        .groupBy("product_name")
        .agg(
            count("*").alias("products"),
            F.sum("quantity").alias("quantity"),
            total("sale").alias("sale"),
        )
    )
    return (
        per_spelling.groupBy(collate("product_name", "UNICODE_CI_AI").alias("folded"))
        .agg(
            F.min("product_name").alias("product_name"),
            count("*").alias("spellings"),
            F.sum("products").alias("products"),
            F.sum("quantity").alias("total_quantity"),
            total("sale").alias("total_sales"),
        )
        .drop("folded")
    )


def compute_repeat_purchase_intervals(facts: DataFrame) -> DataFrame:
    """Compute repeat buyer counts and the median and maximum days between purchases per product.

    The exact median is computed from a histogram of intervals, which has at most one row per
    product and interval length in days.
    """
    purchase_window = Window.partitionBy("product_id", "customer_id").orderBy("day")
    gap, frequency = col("gap"), col("times")
    histogram = (
        filter_purchases(facts)
        .select(
            "product_id", "customer_id", col("order_date").cast("date").alias("day")
        )
        .distinct()
        .select(
            "product_id",
            datediff("day", lag("day").over(purchase_window)).alias("gap"),
            row_number().over(purchase_window).alias("visit"),
        )
        .groupBy("product_id", "gap")
        .agg(
            count(gap).alias("times"),
            count_if(col("visit") == 1).alias("buyers"),
            count_if(col("visit") == 2).alias("repeat_buyers"),
        )
    )

    def min_gap_where(condition: Column) -> Column:
        return F.min(when(condition, gap))

    product_window = Window.partitionBy("product_id")
    twice_running_count = col("so_far") * 2
    num_gaps = col("gaps")
    median = (
        min_gap_where(twice_running_count >= num_gaps)
        + min_gap_where(twice_running_count > num_gaps)
    ) / 2
    return (
        histogram.withColumn(
            "so_far", F.sum(frequency).over(product_window.orderBy(gap))
        )
        .withColumn("gaps", F.sum(frequency).over(product_window))
        .groupBy("product_id")
        .agg(
            F.sum("buyers").alias("buyers"),
            F.sum("repeat_buyers").alias("repeat_buyers"),
            F.sum(frequency).alias("gaps"),
            median.alias("median_gap_days"),
            F.max(gap).alias("max_gap_days"),
        )
    )
