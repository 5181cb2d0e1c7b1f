"""DataFrame size estimates and related session settings. Nothing here triggers a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's estimate of the DataFrame's size in bytes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(rows: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= broadcast_limit(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
