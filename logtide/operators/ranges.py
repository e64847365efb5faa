"""Batch time-range queries that avoid joining every request to every window of its subject.

``series`` has one row per ``metric``, ``subject`` and ``window_start``; its other columns, except the
``day`` partition column, are measures.
``ranges`` has distinct rows with ``metric``, ``subject`` and the inclusive bounds ``from_time`` and ``to_time``.

Hot subjects have both the longest series and the most requests, so a join on the subject would grow with
their product. Instead, the distinct bounds are sorted into the series, and a range's totals are the difference
between the running totals (prefix sums) at its two bounds. The cost is one sort plus the size of the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.functions.times import to_inclusive_end, utc_midnight, utc_day, utc_month
from logtide.relational import with_running_totals, union_all
from logtide.session import SHUFFLE_PARTITIONS
from logtide.sources.pruning import during

# Maximum number of windows per range query; the most recent are kept.
RANGE_LIMIT = 10_000

_SUBJECT = ["metric", "subject"]
_FROM, _STORED, _TO = -1, 0, 1


def get_range_rows(
    ranges: DataFrame, series: DataFrame, limit: int | None = RANGE_LIMIT
) -> DataFrame:
    """Join each range to its latest ``limit`` windows, with ``position`` numbered from the most recent."""
    ranges, series = _materialize_inputs(ranges, series)
    window_count = (
        F.col("matched") if limit is None else F.least("matched", F.lit(limit))
    )
    # Repartition before the explode: each request can yield thousands of rows, but Spark sizes tasks by input.
    num_partitions = int(ranges.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    requested_windows = (
        _spans(ranges, series, [])
        .filter(F.col("matched") > 0)
        .repartition(num_partitions, "ordinal", *ranges.columns)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(1), window_count.cast("int")))
        )
        .withColumn("ordinal", F.col("ordinal") - F.col("position") + 1)
    )
    numbered_series = series.withColumn(
        "ordinal", F.row_number().over(_subject_window()).cast("long")
    )
    return requested_windows.join(numbered_series, [*_SUBJECT, "ordinal"]).drop(
        "ordinal", "matched"
    )


def compute_range_totals(
    ranges: DataFrame, series: DataFrame, limit: int | None = RANGE_LIMIT
) -> DataFrame:
    """Sum the measures over each range's latest ``limit`` windows and add ``windows_aggregated``.

    Sums are null for ranges with no matching windows.
    """
    ranges, series = _materialize_inputs(ranges, series)
    measure_cols = [
        name for name in series.columns if name not in (*_SUBJECT, "window_start")
    ]
    spans = _spans(ranges, series, measure_cols)
    exceeds_limit = F.col("matched") > F.lit(limit)
    subjects_over_limit = (
        series.groupBy(_SUBJECT)
        .agg(F.count("*").alias("matched"))
        .filter(exceeds_limit)
    )
    if limit is not None and not subjects_over_limit.isEmpty():
        trailing_totals = _compute_trailing_totals(
            series.join(subjects_over_limit, _SUBJECT, "left_semi"), measure_cols, limit
        )
        spans = spans.join(trailing_totals, [*_SUBJECT, "ordinal"], "left").withColumns(
            {
                name: F.when(exceeds_limit, F.col(f"trailing_{name}")).otherwise(
                    F.col(name)
                )
                for name in measure_cols
            }
            | {"matched": F.least("matched", F.lit(limit))}
        )
    return spans.select(
        *ranges.columns,
        *(
            F.when(F.col("matched") > 0, F.col(name).cast("bigint")).alias(name)
            for name in measure_cols
        ),
        F.col("matched").alias("windows_aggregated"),
    )


def compute_totals_with_fallback(
    ranges: DataFrame,
    series: DataFrame,
    limit: int | None = RANGE_LIMIT,
    end_at_midnight: bool = True,
) -> DataFrame:
    """Run ``compute_range_totals`` per ``request_id``, widening empty ranges to whole UTC days, then whole months.

    ``refine_count`` is the number of retries used, and the bounds are those of the last attempt. A widened range
    includes its closing midnight unless ``end_at_midnight`` is false.
    """

    def upper_bound(day: Column) -> Column:
        return (
            utc_midnight(day)
            if end_at_midnight
            else to_inclusive_end(utc_midnight(day))
        )

    bounds = [
        (F.col("from_time"), F.col("to_time")),
        (
            utc_midnight(utc_day("from_time")),
            upper_bound(F.date_add(utc_day("to_time"), 1)),
        ),
        (
            utc_midnight(utc_month("from_time")),
            upper_bound(F.add_months(utc_month("to_time"), 1)),
        ),
    ]
    attempts = [
        F.struct(
            F.lit(refine_count).alias("refine_count"),
            start.alias("from_time"),
            end.alias("to_time"),
        )
        for refine_count, (start, end) in enumerate(bounds)
    ]
    totals = compute_range_totals(
        ranges.select("request_id", *_SUBJECT, F.inline(F.array(*attempts))),
        series,
        limit,
    )
    candidates = totals.filter(
        (F.col("windows_aggregated") > 0) | (F.col("refine_count") == len(bounds) - 1)
    )
    first_candidate = F.min_by(F.struct(*totals.columns), "refine_count")
    return (
        candidates.groupBy("request_id")
        .agg(first_candidate.alias("attempt"))
        .select("attempt.*")
    )


def _materialize_inputs(
    ranges: DataFrame, series: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the ranges and the series pruned to their subjects and periods.

    Both are reused several times, so this keeps the store to a single scan.
    """
    ranges = materialize(ranges)
    pruned_series = during(series, "window_start", ranges, "from_time", "to_time").drop(
        "day"
    )
    return ranges, materialize(
        pruned_series.join(ranges.select(_SUBJECT).distinct(), _SUBJECT, "left_semi")
    )


def _subject_window() -> WindowSpec:
    return Window.partitionBy(*_SUBJECT).orderBy("window_start")


def _cast_to_decimal(col_name: str) -> Column:
    """Cast to decimal, since a subject's running total can overflow bigint even if no range total does."""
    return F.col(col_name).cast("decimal(20,0)")


def _spans(ranges: DataFrame, series: DataFrame, measure_cols: list[str]) -> DataFrame:
    """Compute each range's latest window ``ordinal``, ``matched`` window count and measure totals."""
    bound_structs = [
        F.struct(F.col(bound).alias("window_start"), F.lit(side).alias("side"))
        for bound, side in (("from_time", _FROM), ("to_time", _TO))
    ]
    bounds = ranges.select("*", F.inline(F.array(*bound_structs)))
    join_keys = [*_SUBJECT, "window_start", "side"]
    series_rows = series.select(
        *_SUBJECT, "window_start", F.lit(_STORED).alias("side"), *measure_cols
    )
    side = F.col("side")
    timeline = with_running_totals(
        union_all([series_rows, bounds.select(join_keys).distinct()]),
        _SUBJECT,
        utc_day("window_start"),
        ["window_start", "side"],
        {
            "windows": (side == _STORED).cast("long"),
            **{f"running_{name}": _cast_to_decimal(name) for name in measure_cols},
        },
    )
    return (
        bounds.join(timeline.filter(side != _STORED), join_keys)
        .groupBy(ranges.columns)
        .agg(
            F.max("windows").alias("ordinal"),
            F.sum(side * F.col("windows")).alias("matched"),
            *(
                F.sum(side * F.col(f"running_{name}")).alias(name)
                for name in measure_cols
            ),
        )
    )


def _compute_trailing_totals(
    series: DataFrame, measure_cols: list[str], num_windows: int
) -> DataFrame:
    """Compute rolling sums over the last ``num_windows`` windows, for rows whose ordinal exceeds ``num_windows``."""
    window_spec = _subject_window()
    cumulative_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_frame = window_spec.rowsBetween(Window.unboundedPreceding, -num_windows)
    return series.select(
        *_SUBJECT,
        F.row_number().over(window_spec).cast("long").alias("ordinal"),
        *(
            (
                F.sum(_cast_to_decimal(name)).over(cumulative_frame)
                - F.sum(_cast_to_decimal(name)).over(expired_frame)
            ).alias(f"trailing_{name}")
            for name in measure_cols
        ),
    ).filter(F.col("ordinal") > num_windows)
