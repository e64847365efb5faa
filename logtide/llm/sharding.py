"""Partition documents into shards of similar byte size using histogram sort.

Documents are sorted by text hash and then id hash, which randomizes their order and keeps identical texts
together. Each pass computes the exact cumulative bytes at candidate boundaries, and bins are refined only where a
splitter is still too far from its target. These passes read only keys and sizes; the documents are shuffled once.
See Kalé and Krishnan, "A comparison based parallel sorting algorithm" (1993).
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.llm.texts import utf8_values, text_or_empty
from logtide.session import SHUFFLE_PARTITIONS

# Bytes each document adds to a shard in addition to its text.
ROW_OVERHEAD_BYTES = 8

# Keys are concatenated hex hashes. Each refinement adds two prefix digits, splitting a bin up to 256 ways.
_HASH_DIGITS = 16
_PROBE_DIGITS = 2


class _HistogramBin(NamedTuple):
    """Statistics for the documents between two adjacent candidate boundaries."""

    first_key: str
    last_key: str
    size: int
    rows: int
    largest: int

    @property
    def shared_digits(self) -> int:
        return len(commonprefix([self.first_key, self.last_key]))


def shard_documents(
    docs: DataFrame, num_shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the zero-based position within the shard) columns to ``docs``.

    ``size`` is the text's UTF-8 byte length (0 if null) plus ``ROW_OVERHEAD_BYTES``. Shard sizes deviate from the
    mean by at most ``tolerance`` times the mean or the size of the largest document, whichever is greater.
    Identical texts share a shard unless that would violate this bound. Every row is assigned, including duplicates
    and rows with null ids. Small inputs may leave shards empty. Existing columns with these names are overwritten.

    If an (id, text) pair has too many duplicates for one shard or task, the corpus is first materialized with
    keys salted by row id, so that the duplicates can also be split.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = docs.drop("size", "shard", "slot").select(
        F.struct("*").alias("document"),
        F.concat(
            _hex_hash(text_or_empty(), seed), _hex_hash(F.col("doc_id"), seed)
        ).alias("key"),
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
    )
    num_tasks = int(docs.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    bins, splitters, needs_salt = _find_splitters(
        materialize(keyed.select("key", "size")), num_shards, tolerance, num_tasks
    )
    if needs_salt:
        keyed = materialize(
            keyed.withColumn(
                "key", F.concat("key", _hex_hash(F.monotonically_increasing_id(), seed))
            )
        )
        bins, splitters, _ = _find_splitters(keyed, num_shards, tolerance, num_tasks)
    ranges = _plan_task_ranges(bins, splitters, num_tasks)
    assignment = _range_lookup(
        ranges, "struct<task: long, shard: long, first_slot: long>"
    )
    assigned = keyed.withColumn("place", assignment).select(*keyed.columns, "place.*")
    repartitioned = assigned.withColumn(
        "task", F.col("task").cast("int")
    ).repartitionById(len(ranges), "task")
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("task").orderBy("key"))
        - 1
    )
    return repartitioned.select(
        "document.*", "size", F.col("shard").cast("int"), slot.alias("slot")
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    tolerance: float = 0.001,
    seed: int = 0,
) -> None:
    """Shard ``docs`` and write them to a new ``folder`` as Parquet, partitioned into ``shard=N`` directories."""
    sharded = shard_documents(docs, num_shards, tolerance, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _hex_hash(value: Column, seed: int) -> Column:
    return F.lpad(F.hex(F.xxhash64(F.lit(seed), value)), _HASH_DIGITS, "0")


def _find_splitters(
    keys: DataFrame, num_shards: int, tolerance: float, num_tasks: int
) -> tuple[list[_HistogramBin], list[int], bool]:
    """Return the histogram, the starting bin of each shard after the first, and whether duplicate keys need salting.

    Each pass refines at most one bin per shard and one per task, so the histogram does not grow with the corpus.
    """
    bins = _build_histogram(keys, F.lit(_PROBE_DIGITS + 1))
    max_doc_size = max((bin_.largest for bin_ in bins), default=0)
    while bins:
        byte_offsets = [0, *accumulate(bin_.size for bin_ in bins)]
        mean_size = byte_offsets[-1] / num_shards
        coarse_bins, splitters = {
            bin_ for bin_ in bins if bin_.size > byte_offsets[-1] / num_tasks
        }, []
        for target in (mean_size * shard for shard in range(1, num_shards)):
            index = bisect_right(byte_offsets, target) - 1
            error, splitter = min(
                (target - byte_offsets[index], index),
                (byte_offsets[index + 1] - target, index + 1),
            )
            splitters.append(splitter)
            is_single_text = bins[index].shared_digits >= _HASH_DIGITS
            if 2 * error > max(
                tolerance * mean_size, max_doc_size if is_single_text else 0
            ):
                coarse_bins.add(bins[index])
        single_key_bins = {
            bin_ for bin_ in coarse_bins if bin_.first_key == bin_.last_key
        }
        coarse_bins -= single_key_bins
        if not coarse_bins:
            return (
                bins,
                splitters,
                any(bin_.size > max_doc_size for bin_ in single_key_bins),
            )
        prefix_lengths = {
            bin_.first_key: (
                bin_.shared_digits + _PROBE_DIGITS if bin_ in coarse_bins else 0
            )
            for bin_ in bins
        }
        bins = sorted(
            [bin_ for bin_ in bins if bin_ not in coarse_bins]
            + _build_histogram(keys, _range_lookup(prefix_lengths, "long"))
        )
    return [], [], False


def _build_histogram(keys: DataFrame, prefix_length: Column) -> list[_HistogramBin]:
    """Group keys into sorted bins by prefix, skipping keys whose ``prefix_length`` is 0."""
    bin_stats = keys.groupBy(
        F.left("key", prefix_length.cast("int")).alias("prefix")
    ).agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size"))
    return sorted(
        _HistogramBin(*stats) for prefix, *stats in bin_stats.collect() if prefix
    )


def _plan_task_ranges(
    bins: list[_HistogramBin], splitters: list[int], num_tasks: int
) -> dict[str, dict]:
    """Split shards into one key range per task, indexed by first key. Starting slots come from the bin row counts."""
    target_bytes = sum(bin_.size for bin_ in bins) / num_tasks
    ranges: dict[str, dict] = {}
    for shard, (start, stop) in enumerate(
        zip([0, *splitters], [*splitters, len(bins)])
    ):
        slot, task_bytes = 0, target_bytes
        for bin_ in bins[start:stop]:
            if task_bytes >= target_bytes:
                ranges[bin_.first_key], task_bytes = {
                    "task": len(ranges),
                    "shard": shard,
                    "first_slot": slot,
                }, 0
            slot = slot + bin_.rows
            task_bytes = task_bytes + bin_.size
    return ranges or {"": {"task": 0, "shard": 0, "first_slot": 0}}


def _range_lookup(values_by_first_key: dict, data_type: str) -> Column:
    """Look up the value for the range containing each row's ``key``."""
    first_keys = np.array(list(values_by_first_key), "S")
    values = pa.array(values_by_first_key.values())

    def lookup_batch(keys: pa.Array) -> pa.Array:
        return values.take(
            np.searchsorted(first_keys, np.array(utf8_values(keys)), side="right") - 1
        )

    return F.arrow_udf(lookup_batch, data_type)("key")
