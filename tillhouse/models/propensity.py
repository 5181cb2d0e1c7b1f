"""Predict each customer's probability of repurchasing within a quarter."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import filter_purchases

CUT_OFF = datetime.date(2019, 10, 1)
HORIZON_MONTHS = 3

FEATURES = ("recency_days", "checkouts", "tenure_days", "last_quarter", "last_year")

_QUARTER_DAYS = 91


def _features_and_label_at(cutoff: Column) -> Column:
    """Aggregate a customer's checkouts into features as of ``cutoff`` and a repurchase label."""
    day = col("day")
    age_days = when(day < cutoff, datediff(cutoff, day))
    in_horizon = (day >= cutoff) & (day < add_months(cutoff, HORIZON_MONTHS))
    return struct(
        F.min(age_days).alias("recency_days"),
        count(age_days).alias("checkouts"),
        F.max(age_days).alias("tenure_days"),
        count_if(age_days <= _QUARTER_DAYS).alias("last_quarter"),
        count_if(age_days <= 365).alias("last_year"),
        F.max(in_horizon).alias("bought_again"),
    )


def score_repurchase_propensity(
    facts: DataFrame, cutoff: datetime.date = CUT_OFF
) -> DataFrame:
    """Score each existing buyer's probability of purchasing in the quarter after ``cutoff``.

    Trains a logistic regression on a snapshot from one quarter earlier, so neither features nor
    labels leak data from after the cutoff. ``bought_again`` holds the actual outcome. If the
    training data does not contain both classes, the score falls back to a recency decay.
    """
    score_date = lit(cutoff)
    train_date = add_months(lit(cutoff), -HORIZON_MONTHS)
    snapshots = (
        filter_purchases(facts)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("day", col("order_date").cast("date"))
        .groupBy("customer_id")
        .agg(
            _features_and_label_at(score_date).alias("now"),
            _features_and_label_at(train_date).alias("then"),
        )
    )
    snapshots = materialize(snapshots, "histories")

    def get_buyers(snapshot_col: str) -> DataFrame:
        return snapshots.select("customer_id", f"{snapshot_col}.*").filter(
            col("checkouts") > 0
        )

    score = _fit_score_expression(get_buyers("then")).alias("score")
    return get_buyers("now").select(
        "customer_id", "recency_days", "checkouts", "bought_again", score
    )


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit the model and return the probability of ``bought_again`` as a column expression."""
    features = [log1p(name) for name in FEATURES]
    training_data = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    if not training_data.agg(F.min("label") < F.max("label")).first()[0]:
        return 1 / (1 + col("recency_days") / _QUARTER_DAYS)
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_data)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
