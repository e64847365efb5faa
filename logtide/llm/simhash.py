"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logtide.folders import materialize
from logtide.llm.hamming import BITS, find_similar_pairs
from logtide.llm.texts import (
    SLICE_BYTES,
    select_id_and_text,
    map_last_column,
    utf8_values,
    exclude_ids,
)
from logtide.operators.graphs import connected_components
from logtide.relational import join_summary

HASH_SEED = 42

_SPACE = re.compile(rb"\s")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each row's full text.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 hash of
    more than half the shingles, including duplicates. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [[_compute_simhash(text, shingle_words) for text in utf8_values(texts)]]

    return map_last_column(
        select_id_and_text(docs), fingerprint_batch, "fingerprint long"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Only distinct fingerprints are
    searched, so a group of duplicates, such as all texts with no words, costs the same as one document. Duplicate
    rows are preserved. Rows with a null id are linked like any other but never supply the component id.
    """
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        materialize(find_similar_pairs(fingerprints, max_distance).distinct())
    )
    members = materialize(
        fingerprints.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("linked_id")
    )
    linked_ids = join_summary(members, component_ids, ["component"]).select(
        "fingerprint", "linked_id"
    )
    assignments = fingerprints.join(linked_ids, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    return join_summary(doc_fingerprints, assignments, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Drop near-duplicates, keeping rows with the smallest id in their component and rows with a null id."""
    assignments = near_duplicates(docs, shingle_words, max_distance)
    return exclude_ids(
        docs, assignments.filter(F.col("doc_id") != F.col("component_id"))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of ``text`` in batches, reading about ``SLICE_BYTES`` at a time."""
    words, start, is_short_text = [], 0, True
    while start < len(text):
        space_match = _SPACE.search(text, start + SLICE_BYTES)
        stop = space_match.end() if space_match else len(text)
        words, start = words + text[start:stop].lower().split(), stop
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short_text = words[len(words) - shingle_words + 1 :], False
    if is_short_text and words:
        yield iter([b" ".join(words)])
