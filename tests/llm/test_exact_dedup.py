from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from logtide.llm import exact_dedup, jobs, jobs_sql
from tests.llm.support import make_documents_df, lower_ascii, run_duckdb_query
from tests.support import sorted_rows


def make_similar_texts():
    """Return texts that share blocks, differ at one position or are prefixes of each other. One hot key is a third of the rows."""
    rng = Random(4)
    texts = [
        "".join(rng.choices(["ab", "AB", "é", "É", "\x00"], k=rng.randrange(7)))
        for _ in range(190)
    ]
    return (
        texts
        + ["a" * length for length in range(9, 19)]
        + ["the hot text"] * 100
        + [None]
    )


def expected_groups(texts):
    doc_ids_by_text = {}
    for doc_id, text in enumerate(texts):
        doc_ids_by_text.setdefault(lower_ascii(text), []).append(doc_id)
    return sorted(
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in doc_ids_by_text.values()
        for doc_id in ids
    )


@pytest.mark.parametrize("block_bytes, rows_per_lane", [(3, 1000), (5, 10)])
def test_groups_documents_by_exact_normalized_text(spark, block_bytes, rows_per_lane):
    texts = make_similar_texts()
    groups_df = exact_dedup.exact_duplicates(
        make_documents_df(spark, texts), block_bytes, rows_per_lane, digests=True
    )
    digests = [sha256(lower_ascii(text).encode()).hexdigest() for text in texts]
    assert sorted_rows(groups_df) == [
        (*group, digest) for group, digest in zip(expected_groups(texts), digests)
    ]


def test_duplicate_row_is_reported_once(spark):
    docs = make_documents_df(
        spark, [(1, "two blocks"), (2, "Two Blocks"), (2, "Two Blocks")]
    )
    digest = sha256(b"two blocks").hexdigest()
    groups_df = exact_dedup.exact_duplicates(docs, block_bytes=8, digests=True)
    assert sorted_rows(groups_df) == [(1, 2, 2, False, digest), (2, 2, 2, True, digest)]


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 3)
    groups_df = exact_dedup.exact_duplicates(
        make_documents_df(spark, make_similar_texts()), block_bytes=9, rows_per_lane=50
    )
    assert sorted_rows(groups_df) == expected_groups(make_similar_texts())


def test_removes_duplicates_and_preserves_columns(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "a"),
            (2, "A"),
            (2, "A"),
            (3, None),
            (-(2**63), ""),
            (None, "a"),
            (None, "b"),
        ],
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df, "doc_id", "text", "name") == [
        (None, "a", "extra"),
        (None, "b", "extra"),
        (2, "A", "extra"),
        (3, None, "extra"),
    ]


def test_job_matches_reference_sql(spark, odd_corpus):
    actual = sorted_rows(jobs.group_exact_duplicates(spark, odd_corpus))
    assert actual == run_duckdb_query(odd_corpus, jobs_sql.GROUP_EXACT_DUPLICATES)
