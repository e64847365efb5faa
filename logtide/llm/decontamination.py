"""Benchmark decontamination using size-partitioned MinHash containment search with exact verification.

Containment is the fraction of a benchmark item's distinct word shingles that appear anywhere in a document.
Jaccard similarity is uninformative when the item is short and the document long. However, each of an item's
smallest shingle hashes occurs in a document with probability equal to the containment, regardless of length.

Items are therefore partitioned by size, and a partition's upper bound sets the length of its bottom-k sketches.
That length exceeds the number of shingles a match may be missing, so there are no false negatives. A document's
sketch for a partition is its hashes up to that partition's maximum; partitions it is too short to match are skipped.

Words are lowercased runs of letters and digits. An item shorter than a shingle must appear in full; null texts and
texts without words match nothing. Items are deduplicated, and each document row is searched independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.llm.sharding import ROW_OVERHEAD_BYTES, shard_documents
from logtide.llm.texts import select_id_and_text, iter_batch_slices, apply_text_udf
from logtide.llm.words import HashSet, TokenizedTexts, shingle_hashes
from logtide.relational import union_all

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Items are sent to tasks in blocks of at most this many bytes, plus one item. Each block costs one corpus scan.
BLOCK_BYTES = 32 << 20

# A candidate must share at least this many sketch hashes with the item, provided the item is large enough.
_MIN_SHARED_SHINGLES = 3

_HITS_SCHEMA = (
    "array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
)
_HITS_ARROW_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("item_id", "shared_shingles", "item_shingles")]
    )
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs whose ``containment`` is at least ``threshold``.

    ``items`` must have ``item_id`` and ``text`` columns. Containment is ``shared_shingles / item_shingles``.
    The corpus is not shuffled.
    """
    texts = select_id_and_text(docs)
    match_columns = _iter_block_match_columns(
        items, threshold, shingle_words, block_bytes
    )
    leaks = union_all(
        materialize(texts.select("doc_id", F.inline(hits))) for hits in match_columns
    )
    return leaks.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_leaks`` finds no benchmark item."""
    for block_idx, hits in enumerate(
        _iter_block_match_columns(items, threshold, shingle_words, block_bytes)
    ):
        # Materialize between passes so that a task never holds two blocks in memory.
        docs = (materialize(docs) if block_idx else docs).filter(F.size(hits) == 0)
    return docs


def _iter_block_match_columns(
    items: DataFrame, threshold: float, shingle_words: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one column per block of items, listing the items contained in each row's text."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    items = select_id_and_text(items.select(F.col("item_id").alias("doc_id"), "text"))
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    blocks = [items]
    if (num_blocks := math.ceil(total_bytes / block_bytes)) > 1:
        sharded = materialize(
            shard_documents(items.distinct(), num_blocks, tolerance=0)
        )
        blocks = [
            sharded.filter(F.col("shard") == shard).select(items.columns)
            for shard in range(num_blocks)
        ]
    for block in blocks:
        table = block.toArrow().group_by(items.columns, use_threads=False).aggregate([])
        index = ItemIndex(
            table["doc_id"].combine_chunks(),
            table["text"].combine_chunks(),
            threshold,
            shingle_words,
        )
        yield apply_text_udf(index.search, _HITS_SCHEMA)


def _min_overlap(size, threshold: float):
    """Return how many of ``size`` shingles a match must share. The epsilon offsets floating-point error."""
    return np.maximum(np.ceil(size * threshold - 1e-9), 1).astype(np.int64)


class _IndexPartition:
    """An inverted index from sketch hash to items, for items of similar size."""

    def __init__(
        self,
        width: int,
        items: np.ndarray,
        hashes: np.ndarray,
        sizes: np.ndarray,
        threshold: float,
    ):
        """``items`` and ``hashes`` list each item's distinct shingles in ascending order; ``sizes`` counts them."""
        members, start_offsets = np.unique(items, return_index=True)
        sizes = sizes[members]
        max_missing = sizes - _min_overlap(sizes, threshold)
        sketch_length = max_missing.max() + _MIN_SHARED_SHINGLES
        member_idx = np.repeat(np.arange(len(members)), sizes)
        sketch_idx = np.flatnonzero(
            np.arange(len(items)) - start_offsets[member_idx] < sketch_length
        )
        sketch_idx = sketch_idx[np.argsort(hashes[sketch_idx])]

        self.width, self._members = width, members
        self._least_shingles = (sizes - max_missing).min()
        self._least_shared = np.minimum(sizes, sketch_length) - max_missing
        self._values = HashSet(hashes[sketch_idx])
        self._holders = member_idx[sketch_idx]
        self._offsets = np.append(
            np.searchsorted(hashes[sketch_idx], self._values.hashes), len(sketch_idx)
        )

    def candidates(
        self, rows: np.ndarray, hashes: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (document row, item) pairs whose sketches overlap enough that they could reach the threshold."""
        sketch_idx = np.flatnonzero(hashes <= self._values.hashes[-1])
        matched, slots = self._values.find(hashes[sketch_idx])
        matched_rows, start_offsets = np.unique(
            rows[sketch_idx[matched]], return_index=True
        )
        for row, row_slots in zip(
            matched_rows.tolist(), np.split(slots, start_offsets[1:])
        ):
            if word_counts[row] - self.width + 1 >= self._least_shingles:
                postings = [
                    self._holders[self._offsets[slot] : self._offsets[slot + 1]]
                    for slot in np.unique(row_slots)
                ]
                members, overlaps = np.unique(
                    np.concatenate(postings), return_counts=True
                )
                for item in self._members[
                    members[overlaps >= self._least_shared[members]]
                ].tolist():
                    yield row, item


class ItemIndex:
    """A search index over one block of items, partitioned by shingle width and power-of-two size class."""

    def __init__(
        self, ids: pa.Array, texts: pa.Array, threshold: float, shingle_words: int
    ):
        self._ids = ids
        self._texts = texts
        self._threshold = threshold
        self.partitions = []
        for width in range(1, shingle_words + 1):
            items, hashes = _distinct_shingles(texts, width, shingle_words)
            sizes = np.bincount(items)
            size_classes = np.log2(sizes[items]).astype(int)
            for mask in (
                size_classes == size_class for size_class in np.unique(size_classes)
            ):
                self.partitions.append(
                    _IndexPartition(width, items[mask], hashes[mask], sizes, threshold)
                )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items contained in each text. Candidates are verified by comparing words, not hashes."""
        tokenized = TokenizedTexts(texts)
        hits = [[] for _ in range(len(texts))]
        word_hashes = tokenized.hashes()
        for width in sorted({partition.width for partition in self.partitions}):
            rows, hashes = shingle_hashes(tokenized.rows, word_hashes, width)
            candidates: dict[int, list[int]] = {}
            for partition in (
                partition for partition in self.partitions if partition.width == width
            ):
                for row, item in partition.candidates(rows, hashes, tokenized.counts):
                    candidates.setdefault(row, []).append(item)
            for row, items in candidates.items():
                hits[row] += self._verify(tokenized.spelled(row), items, width)
        return pa.array(hits, _HITS_ARROW_TYPE)

    def _verify(
        self, doc_words: list[bytes], items: list[int], width: int
    ) -> Iterator[tuple]:
        tokenized = TokenizedTexts(self._texts.take(items))
        item_shingles = [
            set(_iter_shingles(tokenized.spelled(i), width)) for i in range(len(items))
        ]
        shared_shingles = (
            set().union(*item_shingles).intersection(_iter_shingles(doc_words, width))
        )
        for item, shingles in zip(items, item_shingles):
            if (overlap := len(shingles & shared_shingles)) >= _min_overlap(
                len(shingles), self._threshold
            ):
                yield self._ids[item].as_py(), overlap, len(shingles)


def _iter_shingles(words: list[bytes], width: int) -> Iterator[tuple]:
    return zip(*(islice(words, offset, None) for offset in range(width)))


def _distinct_shingles(
    texts: pa.Array, width: int, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and distinct shingle hashes, sorted per row, for texts whose shingle width is ``width``."""
    all_rows = [np.zeros(0, np.int64)]
    all_hashes = [np.zeros(0, np.uint64)]
    for batch_slice in iter_batch_slices(texts):
        tokenized = TokenizedTexts(texts[batch_slice])
        mask = np.minimum(tokenized.counts, shingle_words)[tokenized.rows] == width
        rows, hashes = shingle_hashes(
            tokenized.rows[mask], tokenized.hashes()[mask], width
        )
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        is_first = (np.diff(rows, prepend=-1) != 0) | (hashes != np.roll(hashes, 1))
        all_rows.append(rows[is_first] + batch_slice.start)
        all_hashes.append(hashes[is_first])
    return np.concatenate(all_rows), np.concatenate(all_hashes)
