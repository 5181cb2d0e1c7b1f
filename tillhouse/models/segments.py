"""Customer segmentation using k-means on recency, frequency and quantity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    count,
    inline,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.plans.customers import build_purchase_profiles
from tillhouse.session import run_concurrently
from tillhouse.sources.published import WriteTransaction, Snapshot
from tillhouse.sources.scratch import materialize

FEATURES = ("recency_days", "checkouts", "units")
CENTRES_TABLE = "segment_centres"
SCALING_TABLE = "segment_scaling"


def _create_literal_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from literals, as ``createDataFrame`` would start Python workers."""
    literals = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(inline(literals))


def segment_customers(
    facts: DataFrame, model_root: str, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each buyer's features and ``segment``, saving centres and scaling to ``model_root``.

    The features are long-tailed, so each is transformed with ``ln(1 + x)`` and standardized to mean
    0 and variance 1. The raw values are small integers, so most customers of a large chain share a
    feature vector with others, and k-means runs on the distinct vectors weighted by count. It can
    converge to a poor local optimum, so the lowest-cost model of ``num_runs`` seeded runs is used.
    """
    spark = facts.sparkSession
    profiles = build_purchase_profiles(facts).select("customer_id", *FEATURES)
    log_features = [log1p(name) for name in FEATURES]
    moments = [struct(avg(feature), stddev_pop(feature)) for feature in log_features]
    num_buyers, *scaling_stats = profiles.agg(count("*"), *moments).first()
    if not num_buyers:
        return profiles.withColumn("segment", lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, scaling_stats)
    ]
    features = array_to_vector(array(*scaled_features))
    weighted_points = materialize(profiles.groupBy(*FEATURES).count(), "points")

    def fit(seed: int) -> KMeansModel:
        # The block solver would fail if there were fewer distinct points than segments.
        k_means = KMeans(k=num_segments, seed=seed, tol=0.01, maxIter=100, solver="row")
        k_means.setWeightCol("count").setPredictionCol("segment")
        return k_means.fit(weighted_points.withColumn("features", features))

    models = run_concurrently(spark, [partial(fit, seed) for seed in range(num_runs)])
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centre_rows = [
        (segment_id, *centre.tolist())
        for segment_id, centre in enumerate(best_model.clusterCenters())
    ]
    scaling_rows = [(name, *stats) for name, stats in zip(FEATURES, scaling_stats)]
    txn = WriteTransaction(Snapshot.open(spark, model_root))
    txn.replace(
        CENTRES_TABLE, _create_literal_df(spark, centre_rows).toDF("segment", *FEATURES)
    )
    txn.replace(
        SCALING_TABLE,
        _create_literal_df(spark, scaling_rows).toDF(
            "feature", "log_mean", "log_deviation"
        ),
    )
    txn.publish()
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )
