"""Prune table scans to the time ranges needed by a set of requests or a micro-batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.times import MICROS_PER_DAY, window_start

# A predicate with more ranges would cost more per row than it saves, so the closest ranges are merged.
MOST_STRETCHES = 32


def during(
    table: DataFrame,
    time: str,
    periods: DataFrame,
    start: Column | str,
    end: Column | str,
) -> DataFrame:
    """Prune ``table`` to rows whose ``time`` may fall in one of the ``periods`` (``start`` to ``end``, inclusive).

    The bounds are pushed down as literals, so the scan skips row groups and, if present, ``day`` partitions.
    This is only an optimization, so the caller must still match exactly. The driver collects one row per distinct
    start hour, regardless of the number of periods.
    """
    bounds = periods.select(
        F.unix_micros(start), F.unix_micros(end), window_start(start, 60)
    ).toDF("a", "b", "hour")
    time_ranges = _merge_ranges(
        bounds.groupBy("hour")
        .agg(F.min("a"), F.max("b"))
        .drop("hour")
        .dropna()
        .collect()
    )
    rows = table.filter(_build_range_predicate(time, "timestamp_micros", time_ranges))
    if "day" not in table.columns:
        return rows
    day_ranges = _merge_ranges(
        [
            (lower // MICROS_PER_DAY, upper // MICROS_PER_DAY)
            for lower, upper in time_ranges
        ]
    )
    return rows.filter(_build_range_predicate("day", "date_from_unix_date", day_ranges))


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most ``MOST_STRETCHES`` covering ranges, preserving the widest gaps."""
    if not ranges:
        return []
    (min_lower, max_upper), *remaining = sorted(ranges)
    gaps = []
    for lower, upper in remaining:
        if lower > max_upper + 1:
            gaps.append((max_upper, lower))
        max_upper = max(max_upper, upper)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MOST_STRETCHES - 1]
    bounds = [
        min_lower,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_upper,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _build_range_predicate(
    column: str, sql_func: str, ranges: list[tuple[int, int]]
) -> str:
    predicates = (
        f"({column} >= {sql_func}({lower}) AND {column} <= {sql_func}({upper}))"
        for lower, upper in ranges
    )
    return " OR ".join(predicates) or "false"
