"""Sketch-based estimates and models trained on sales data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import elasticity, forecast, propensity, recommendations, segments
from tillhouse.plans import estimates
from tillhouse.queries import inputs
from tillhouse.sources.scratch import generate_scratch_path, write_and_read


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per store and month, and estimate distinct customers at four granularities."""
    sketches_df = estimates.build_reach_sketches(inputs.star(spark, data_dir))
    return estimates.estimate_customer_reach(
        write_and_read(sketches_df, generate_scratch_path(spark, "reach"))
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per store and year."""
    return estimates.estimate_sale_quantiles(inputs.star(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products and customers in the feed, with estimated row counts."""
    return estimates.find_heavy_hitters(
        inputs.feed(spark, data_dir), ["product_id", "customer_id"]
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchasing customer to one of five segments by recency, frequency and quantity."""
    model_root = generate_scratch_path(spark, "segments")
    return segments.segment_customers(inputs.facts(spark, data_dir), model_root)


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per store for December 2019."""
    return forecast.forecast_month(inputs.star(spark, data_dir))


def repurchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome for Q4 2019."""
    return propensity.score_repurchase_propensity(inputs.facts(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, based on purchases before October 2019."""
    return recommendations.recommend(inputs.facts(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each store."""
    return elasticity.price_elasticity(inputs.star(spark, data_dir))
