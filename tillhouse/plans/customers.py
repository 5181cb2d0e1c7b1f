"""Customer analytics: demographics, RFM scoring, cohort retention and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    posexplode,
    trunc,
    when,
)

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import total
from tillhouse.operators.asof import asof_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schemas import MONEY_TOTAL
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star, filter_purchases

SCORE_LEVELS = 5


def build_gender_sales_cube(star: Star) -> DataFrame:
    """Build a cube of orders, distinct customers and revenue by gender, store and year.

    Each customer has one gender, so distinct counts are additive across genders. Only the four
    store/year grouping sets need per-customer rows; gender is rolled up from that small result.
    """
    sum_aggs = [F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")]
    genders = star.customers.select("customer_id", "gender")
    grouping_sets = [["store_id", "year"], ["store_id"], ["year"], []]
    customer_cols = ["customer_id", "gender"]
    cube_cols = ["gender", "store_id", "year"]
    per_gender = (
        star.orders(["store_id"], year="cal_year")
        .groupBy("customer_id", "store_id", "year")
        .agg(count("*").alias("orders"), total("sale").alias("revenue"))
        .repartition("customer_id")
        .join(genders, "customer_id")
        .groupingSets(
            [customer_cols + cols for cols in grouping_sets],
            *customer_cols,
            *grouping_sets[0],
        )
        .agg(*sum_aggs)
        .groupBy(*cube_cols)
        .agg(count("*").alias("customers"), *sum_aggs)
    )
    return per_gender.groupingSets([cube_cols, grouping_sets[0]], *cube_cols).agg(
        F.sum("orders").alias("orders"),
        F.sum("customers").alias("customers"),
        total("revenue").alias("revenue"),
    )


def build_purchase_profiles(facts: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``checkouts``, ``units`` and ``spend`` for each buyer.

    Recency is relative to the latest purchase date in the dataset. Orders with the same customer
    and timestamp count as one checkout.
    """
    per_customer = (
        filter_purchases(facts)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").cast("date").alias("last_day"),
            count_distinct("order_date").alias("checkouts"),
            F.sum("quantity").alias("units"),
            total("sale").alias("spend"),
        )
    )
    profiles = materialize(per_customer, "profiles")
    reference_date = profiles.agg(F.max("last_day")).first()[0]
    recency = datediff(lit(reference_date), "last_day").alias("recency_days")
    return profiles.select("customer_id", recency, "checkouts", "units", "spend")


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by the fraction of buyers ranked lower.

    Exact score thresholds are computed from histograms with one row per distinct value. Customers
    are then compared against those few thresholds, which avoids sorting them.
    """
    profiles = build_purchase_profiles(facts).drop("units")
    num_buyers = profiles.count()
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("checkouts"),
        "spend_score": col("spend"),
    }
    values = array(*(metric.cast(MONEY_TOTAL) for metric in metrics.values()))
    histograms = profiles.select(posexplode(values).alias("measure", "merit"))
    histograms = histograms.groupBy("measure", "merit").count()

    # Each histogram counts every buyer once, so the modulo resets the running total per metric.
    num_ranked_lower = (col("through") - col("count")) % num_buyers
    thresholds = (
        with_running_totals(histograms, ["measure", "merit"], through=col("count"))
        .withColumn(
            "score",
            1 + call_function("div", num_ranked_lower * SCORE_LEVELS, lit(num_buyers)),
        )
        .groupBy("measure", "score")
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def score_metric(metric_index: int, metric: Column) -> Column:
        eligible_scores = [
            when(metric >= t.lowest, t.score)
            for t in thresholds
            if t.measure == metric_index
        ]
        return array_max(array(lit(1), *eligible_scores))

    scores = {
        name: score_metric(index, metric)
        for index, (name, metric) in enumerate(metrics.items())
    }
    return profiles.withColumns(scores)


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue by first-purchase month cohort."""
    month = col("month")
    cohort = col("cohort_month")
    active_customers = col("active_customers")
    # Every customer is active in their first month, so a cohort's largest count is its size.
    cohort_size = F.max(active_customers).over(Window.partitionBy(cohort))
    return (
        filter_purchases(facts)
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(total("sale").alias("sale"))
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            cohort, (month_index(month) - month_index(cohort)).alias("months_since")
        )
        .agg(count("*").alias("active_customers"), total("sale").alias("revenue"))
        .select(
            cohort,
            "months_since",
            active_customers,
            cohort_size.alias("cohort_size"),
            "revenue",
        )
        .withColumn("retention", active_customers / col("cohort_size"))
    )


def match_returns(facts: DataFrame) -> DataFrame:
    """As-of join each return to the customer's latest purchase of that product, if any."""
    join_key = ["customer_id", "product_id"]
    returns = facts.filter(col("quantity") < 0)
    matched = asof_join(
        returns,
        filter_purchases(facts),
        join_key,
        "order_date",
        ["order_id", "quantity"],
    )
    return matched.select(
        col("order_id").alias("return_order_id"),
        *join_key,
        (-col("quantity").cast("long")).alias("returned_units"),
        col("match.order_id").alias("purchase_order_id"),
        col("match.quantity").cast("long").alias("purchased_units"),
        datediff("order_date", "match.order_date").alias("days_between"),
    )
