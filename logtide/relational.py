"""Skew-resistant DataFrame helpers for window functions and joins.

Stored metrics have at most one row per subject and window, so a window function over one subject's *windows*
is bounded by the time range. Ordering raw events, clients or requests has no such bound and should use
the helpers in this module.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.folders import materialize

# Keys are broadcast as 8-byte hashes, so this caps the broadcast at a few tens of megabytes.
BROADCAST_KEY_LIMIT = 1_000_000

# Larger key sets are broadcast as a Bloom filter with 16 bits per key, capped at this many 128-byte blocks.
FILTER_BLOCK_LIMIT = 250_000
_KEYS_PER_BLOCK = 64
_WORDS_PER_BLOCK = 16

# A key is hot if it has at least BUSY_KEY_ROWS rows and is among the BUSY_KEYS most frequent keys.
BUSY_KEY_ROWS = 5_000
BUSY_KEYS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Partitions on a lost executor are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so expensive per-row work uses every core. Large scans are unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so downstream filters reuse their values.

    Spark pushes a filter below a projection by inlining the projected expression at every reference in the
    filter, which would run a parser many times per row. It does not push such filters below a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a ``rank`` column.

    For limits up to 1,000, Spark applies the limit per task first, so a large group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= limit)


def with_running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    slice_by: Column,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``measures``.

    Rows are ordered by ``slice_by`` and then by ``order``. Each slice is summed independently, so the group-wide
    window only processes one subtotal per slice. Group and slice keys must not be null.
    """
    keys = [*group_by, "_slice"]
    sliced = rows.withColumn("_slice", slice_by)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy(*keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *keys,
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in measures
            ),
        )
    )
    return (
        sliced.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .join(slice_offsets, keys)
        .select(
            *rows.columns,
            *(
                (F.zeroifnull(name) + F.zeroifnull(f"_carried_{name}")).alias(name)
                for name in measures
            ),
        )
    )


def with_row_numbers(
    rows: DataFrame,
    group_by: Sequence[str],
    slice_by: Column,
    order: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add 1-based row numbers per group, ordered by ``slice_by`` then ``order``, without a single-task sort."""
    numbered = with_running_totals(rows, group_by, slice_by, order, {name: F.lit(1)})
    return numbered.withColumn(name, F.col(name).cast("int"))


def pair_consecutive_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Return consecutive row pairs per group, as ``earlier`` and ``later`` structs of the ``order`` columns.

    Potentially large groups need a ``slice_by`` that is non-decreasing in sort order. Rows are then paired within
    each slice, and only the first and last row of each slice are shuffled by group to pair across boundaries.
    """
    slice_cols = [] if slice_by is None else [slice_by]
    slice_window = Window.partitionBy(*group_by, *slice_cols).orderBy(*order)
    lagged = rows.select(
        *group_by,
        F.lag(F.struct(*order)).over(slice_window).alias("earlier"),
        F.struct(*order).alias("later"),
        F.lead(F.lit(False), default=True).over(slice_window).alias("_closes"),
    )
    is_first = F.col("earlier").isNull()
    pairs = lagged.filter(~is_first).drop("_closes")
    if slice_by is None:
        return pairs
    bounds = lagged.filter(is_first | F.col("_closes")).withColumn("_opens", is_first)
    links = bounds.withColumn(
        "earlier",
        F.lag("later").over(Window.partitionBy(*group_by).orderBy("later", "_closes")),
    )
    return pairs.union(
        links.filter(F.col("_opens") & F.col("earlier").isNotNull()).select(
            pairs.columns
        )
    )


def split_hot_keys(
    rows: DataFrame, key: str, min_rows: int = BUSY_KEY_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular keys, whose groups each fit in one task, and hot keys, which need slicing.

    At most ``BUSY_KEYS`` hashes are broadcast. Any key beyond that limit holds at most ``1 / BUSY_KEYS`` of the rows.
    """
    counts = (
        rows.groupBy(F.xxhash64(key).alias("_busy"))
        .count()
        .filter(F.col("count") >= min_rows)
    )
    hot_keys = F.broadcast(
        materialize(counts.orderBy(F.desc("count")).limit(BUSY_KEYS).select("_busy"))
    )
    is_hot = F.xxhash64(key) == F.col("_busy")
    return rows.join(hot_keys, is_hot, "left_anti"), rows.join(
        hot_keys, is_hot, "left_semi"
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a ``summary`` aggregated by ``keys``, allowing a hot key to be split across tasks.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle. The summary is
    already partitioned by the join keys and would skip that shuffle, so it passes through a generator to force one.
    """
    return rows.join(
        summary.select(F.inline(F.array(F.struct(*summary.columns)))), list(keys), how
    )


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are not in ``lookup`` before a shuffle, using a broadcast of bounded size.

    This is only an optimization, so the caller must still match exactly. The false positive rate is under 1% for up
    to 16 million lookup keys and rises gradually beyond that. ``lookup`` is read twice and should be materialized.
    """
    key_count = lookup.count()
    hashes = lookup.select(F.xxhash64(*keys).alias("_wanted"))
    if key_count <= BROADCAST_KEY_LIMIT:
        return rows.join(
            F.broadcast(hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
        )
    num_blocks = min(key_count // _KEYS_PER_BLOCK + 1, FILTER_BLOCK_LIMIT)
    block, word, mask = _bloom_position("_wanted", num_blocks)
    words = (
        F.bit_or(F.when(word == index, mask).otherwise(0))
        for index in range(_WORDS_PER_BLOCK)
    )
    bloom_filter = hashes.groupBy(block.alias("_block")).agg(
        F.array(*words).alias("_words")
    )
    block, word, mask = _bloom_position("_hash", num_blocks)
    might_contain = (block == F.col("_block")) & (
        F.get("_words", word).bitwiseAND(mask) == mask
    )
    hashed = with_columns_no_pushdown(rows, _hash=F.xxhash64(*keys))
    return hashed.join(F.broadcast(bloom_filter), might_contain, "left_semi").drop(
        "_hash"
    )


def _bloom_position(hash_col: str, num_blocks: int) -> tuple[Column, Column, Column]:
    """Map a 64-bit hash to its Bloom filter block index, word index and mask of up to four bits."""

    def hash_index(offset: int, modulus: int) -> Column:
        return (F.shiftrightunsigned(hash_col, offset) % modulus).cast("int")

    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), hash_index(offset, 64))
        for offset in (0, 6, 12, 18)
    )
    return (
        hash_index(32, num_blocks),
        hash_index(24, _WORDS_PER_BLOCK),
        reduce(lambda acc, x: acc.bitwiseOR(x), bits),
    )


def latest_per_key(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the highest ``version``. Rows with the same key and version must be identical."""
    values = [
        F.max_by(name, version).alias(name)
        for name in rows.columns
        if name not in (*key, version)
    ]
    return (
        rows.groupBy(*key)
        .agg(F.max(version).alias(version), *values)
        .select(rows.columns)
    )
