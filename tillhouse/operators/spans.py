"""Summarize a set of ids as a few range predicates for Parquet row group skipping."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

_LISTED_SPANS = 100_000
_PUSHED_RANGES = 32
_HIGHEST_ID = 2**63 - 1


@dataclass(frozen=True)
class IdRanges:
    """Ascending, inclusive ranges that cover every id in a set and may include other ids.

    If ``complete`` is false, the list was truncated and an open-ended last range covers the rest.
    """

    bounds: list[tuple[int, int]]
    complete: bool

    @classmethod
    def of(cls, ranges: DataFrame) -> IdRanges:
        """Build from a DataFrame of disjoint ranges with two columns: minimum and maximum id."""
        range_rows = (
            ranges.toDF("low", "high").dropna().orderBy("low").take(_LISTED_SPANS)
        )
        bounds = list(map(tuple, range_rows))
        complete = len(range_rows) < _LISTED_SPANS
        return cls(
            bounds if complete else [*bounds[:-1], (bounds[-1][0], _HIGHEST_ID)],
            complete,
        )

    def cover(self, column: str) -> Column:
        """Return a compact predicate that matches all the ids and excludes the widest gaps."""
        if not self.bounds:
            return lit(False)
        gaps = [
            (end, start)
            for (_, end), (start, _) in pairwise(self.bounds)
            if start > end + 1
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _PUSHED_RANGES - 1]
        )
        starts = [self.bounds[0][0], *(start for _, start in widest_gaps)]
        ends = [*(end for end, _ in widest_gaps), self.bounds[-1][1]]
        predicates = (
            f"{column} >= {low}L AND {column} <= {high}L"
            for low, high in zip(starts, ends)
        )
        return expr(" OR ".join(predicates))
