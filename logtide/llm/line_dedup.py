"""Cross-document line deduplication that scans sorted line hashes and produces bitmaps of the lines to keep.

Text is split on line feeds; a null or empty text counts as one empty line. The deduplication key is the line with
ASCII whitespace trimmed and A to Z lowercased. If a key has at least ``min_length`` characters and occurs in at
least ``min_documents`` documents, its lines are dropped from all but the document with the largest id. Rows that
share an id must be duplicates and count as one document. Rows with a null id are not counted and keep their lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.llm.texts import (
    ASCII_SPACE,
    broadcast_if_small,
    select_id_and_text,
    lower_ascii,
)

_HASH_BYTES = 16


def keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id`` and ``keep_runs`` for each document with lines to drop. No text is shuffled.

    ``keep_runs`` is a run-length encoded bitmap: alternating counts of kept and dropped lines, starting with kept.
    Lines after the last run are kept.
    """
    sort_keys = [F.col("hash"), F.desc("doc_id"), F.col("position")]
    # Range-partition on the full sort key so that very common lines spread over many tasks instead of causing skew.
    # The input partition id breaks ties between duplicate rows that also share an id.
    hashes = materialize(
        _line_hashes(docs, min_length).withColumn("origin", F.spark_partition_id())
    )
    sorted_hashes = (
        hashes.repartitionByRange(*sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
    )
    scan = partial(_scan_range, min_documents=min_documents)
    candidates = materialize(
        sorted_hashes.mapInArrow(
            scan, "hash binary, doc_id long, position int, settled boolean"
        )
    )

    hash_window = Window.partitionBy("hash")
    boundary_duplicates = (
        candidates.filter(~F.col("settled"))
        .withColumn("rank", F.dense_rank().over(hash_window.orderBy(F.desc("doc_id"))))
        .withColumn("documents", F.max("rank").over(hash_window))
        .filter((F.col("rank") > 1) & (F.col("documents") >= min_documents))
    )
    duplicates = candidates.filter("settled").union(
        boundary_duplicates.select(candidates.columns)
    )
    dropped_positions = duplicates.groupBy("doc_id").agg(
        F.collect_set("position").alias("dropped")
    )
    return dropped_positions.select(
        "doc_id", _run_lengths(F.col("dropped")).alias("keep_runs")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, filtered ``text``, original line count ``n_lines`` and ``n_dropped``."""
    line_count = (
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    )
    dropped_runs = F.filter("keep_runs", lambda _, index: index % 2 == 1)
    return _with_bitmaps(select_id_and_text(docs), bitmaps).select(
        "doc_id",
        _filter_lines(F.col("text")).alias("text"),
        line_count.cast("long").alias("n_lines"),
        F.zeroifnull(F.aggregate(dropped_runs, F.lit(0), lambda acc, x: acc + x))
        .cast("long")
        .alias("n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all rows and columns of ``docs``. Null text stays null."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("document")
    )
    joined = _with_bitmaps(rows, keep_bitmaps(docs, min_length, min_documents))
    deduplicated_doc = F.col("document").withField(
        "text", _filter_lines(F.col("document.text"))
    )
    return joined.select(deduplicated_doc.alias("document")).select("document.*")


def _with_bitmaps(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(bitmaps, 56 + 4 * F.size("keep_runs")), "doc_id", "left"
    )


def _filter_lines(text: Column) -> Column:
    """Filter the lines of ``text`` by the row's ``keep_runs``. Text with no lines to drop stays in the JVM."""
    udf_input = F.when(F.col("keep_runs").isNotNull(), text.cast("binary"))
    return F.coalesce(
        F.arrow_udf(_filter_lines_batch, "binary")(udf_input, "keep_runs").cast(
            "string"
        ),
        text,
    )


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    docs_with_id = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    lines = docs_with_id.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed_line = F.btrim("line", F.lit(ASCII_SPACE))
    digest = F.unhex(
        F.substring(F.sha2(lower_ascii(F.col("line")), 256), 1, 2 * _HASH_BYTES)
    )
    eligible_lines = lines.withColumn("line", trimmed_line).filter(
        F.length("line") >= min_length
    )
    return eligible_lines.select(digest.alias("hash"), "doc_id", "position")


def _scan_range(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition and emit each frequent key's lines as ``settled``, except those in its first document.

    The first and last keys may span adjacent partitions. Their first ``min_documents`` documents are enough to
    resolve them later and are emitted with ``settled`` false. Only these documents' distinct lines are buffered
    between batches.
    """
    first_hash = pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        first_hash = rows["hash"][0] if first_hash is None else first_hash
        is_new_key = np.append(
            True,
            pc.not_equal(rows["hash"][1:], rows["hash"][:-1]).to_numpy(
                zero_copy_only=False
            ),
        )
        doc_ids = rows["doc_id"].to_numpy()
        is_new_doc = is_new_key | np.append(True, doc_ids[1:] != doc_ids[:-1])
        is_new_line = is_new_doc | np.append(
            True, np.diff(rows["position"].to_numpy()) != 0
        )
        doc_index = np.cumsum(is_new_doc)
        key_index = np.cumsum(is_new_key) - 1
        rank = doc_index - doc_index[is_new_key][key_index]
        doc_counts = (
            np.maximum.reduceat(rank, np.flatnonzero(is_new_key))[key_index] + 1
        )

        is_top_ranked = rank < min_documents
        is_trailing = is_top_ranked & (key_index == key_index[-1])
        is_leading = (
            is_top_ranked
            & ~is_trailing
            & (key_index == 0)
            & (rows["hash"][0] == first_hash)
        )
        yield _with_settled_flag(
            rows.filter(
                (rank > 0) & (doc_counts >= min_documents) & ~is_trailing & ~is_leading
            ),
            True,
        )
        yield _with_settled_flag(rows.filter(is_leading), False)
        pending = rows.filter(is_trailing & is_new_line)
    if pending is not None:
        yield _with_settled_flag(pending, False)


def _with_settled_flag(rows: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return rows.append_column("settled", pa.repeat(settled, len(rows)))


def _run_lengths(dropped: Column) -> Column:
    shifted = F.transform(dropped, lambda position: position + 1)
    boundaries = F.sort_array(
        F.concat(F.array_except(dropped, shifted), F.array_except(shifted, dropped))
    )
    return F.array_compact(
        F.zip_with(
            boundaries, F.array_prepend(boundaries, 0), lambda end, start: end - start
        )
    )


def _filter_lines_batch(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_runs(text: bytes, runs: list[int]) -> bytes:
        lines = text.split(b"\n")
        offsets = [0, *accumulate(runs), None]
        return b"\n".join(
            line
            for start, stop in zip(offsets[::2], offsets[1::2])
            for line in lines[start:stop]
        )

    pairs = zip(texts, bitmaps.to_pylist())
    return pa.array(
        [
            None if runs is None else apply_runs(text.as_py(), runs)
            for text, runs in pairs
        ],
        pa.binary(),
    )
