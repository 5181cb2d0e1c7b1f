"""Find gaps in an ID sequence without sorting the individual IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit, shiftright

from tillhouse.operators.ranking import with_running_totals


def _decode_bitmap_ids(mask_expr: str) -> Column:
    """Decode the set bits of a 64-bit SQL expression into IDs, offset by ``word * 64``."""
    bit_positions = f"filter(sequence(0, 63), place -> getbit({mask_expr}, place) = 1)"
    return expr(f"transform({bit_positions}, place -> word * 64 + place)")


def find_id_gaps(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per gap, with the IDs ``before`` and ``after`` it and the ``missing`` count.

    IDs are aggregated into 64-bit bitmaps, which deduplicates them before the shuffle. Only the
    runs of set bits are then sorted, and each run is compared with the next.
    """
    bits = expr(f"bit_or(shiftleft(1L, cast({id_col} & 63 AS int))) AS bits")
    bitmaps = (
        df.dropna(subset=id_col).groupBy(shiftright(id_col, 6).alias("word")).agg(bits)
    )
    run_starts = _decode_bitmap_ids("bits & ~(bits << 1)")
    run_ends = _decode_bitmap_ids("bits & ~(bits >>> 1)")
    runs = bitmaps.select(inline(arrays_zip(run_starts, run_ends)).alias("low", "high"))
    return (
        with_running_totals(runs, ["low"], run=lit(1))
        .selectExpr(
            "stack(2, run, high, NULL, run - 1, NULL, low) AS (gap, before, after)"
        )
        .groupBy("gap")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .selectExpr(
            "before", "after", "cast(after AS decimal(20)) - before - 1 AS missing"
        )
        .filter(col("missing") > 0)
    )
