"""An as-of join that stays parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before its timestamp.

    Adds ``match``, a struct of the event's ``time_col`` and ``value_cols``, or null if there is no
    such event. The first of ``value_cols`` is the event ID, and the highest ID breaks timestamp
    ties. Event IDs, join keys and timestamps must not be null.

    To avoid a range join, probes and events are merged into one row per key and timestamp. The
    latest event is then forward-filled in two steps: within each day, and across days. A window
    partition holds at most one day of a key's timestamps, or one row per day.
    """
    # Materializing gives the probes a known size. If small, most events are filtered pre-shuffle.
    probes = materialize(probes, "probes")
    event_id = value_cols[0]
    relevant_events = lookup(
        events, {tuple(key_cols): probes.select(*key_cols).distinct()}, "left_semi"
    )
    timeline = relevant_events.select(*key_cols, time_col, *value_cols).unionByName(
        probes.select(*key_cols, time_col, lit(True).alias("probed")),
        allowMissingColumns=True,
    )
    merged = timeline.groupBy(*key_cols, time_col).agg(
        *(max_by(name, event_id).alias(name) for name in value_cols),
        F.max("probed").alias("probed"),
    )
    event = when(col(event_id).isNotNull(), struct(time_col, *value_cols))
    time_points = materialize(merged, "moments").withColumns(
        {"event": event, "day": col(time_col).cast("date")}
    )

    daily_window = Window.partitionBy(*key_cols).orderBy("day")
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_events = (
        time_points.groupBy(*key_cols, "day")
        .agg(F.max("event").alias("event"))
        .select(
            *key_cols, "day", F.max("event").over(prior_days_window).alias("carried")
        )
    )
    intraday_window = Window.partitionBy(*key_cols, "day").orderBy(time_col)
    matches = (
        time_points.withColumn("today", F.max("event").over(intraday_window))
        .filter("probed")
        .join(prior_events, [*key_cols, "day"])
        .select(*key_cols, time_col, coalesce("today", "carried").alias("match"))
    )
    return lookup(probes, {(*key_cols, time_col): materialize(matches, "matches")})
