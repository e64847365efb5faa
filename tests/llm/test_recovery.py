"""Verify that operators that shuffle return the same result after executor loss. All credentials are synthetic."""

import pytest

from logtide.llm import credentials, exact_dedup, line_dedup, sharding, simhash
from tests.llm.support import make_documents_df, generate_text
from tests.support import losing_shuffle_output, sorted_rows

TEXTS = [
    f"{generate_text(i % 20, 400)}\nuser=ann pwd=made-up-{i % 3}" for i in range(90)
]


def five_shards(docs):
    return sharding.shard_documents(docs, 5).select("doc_id", "shard", "slot")


@pytest.mark.parametrize(
    "operator",
    [
        credentials.find_secrets,
        exact_dedup.exact_duplicates,
        line_dedup.keep_bitmaps,
        five_shards,
        simhash.near_duplicates,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator):
    docs = make_documents_df(spark, TEXTS)
    with losing_shuffle_output(spark) as injected_failures:
        recovered_rows = sorted_rows(operator(docs))
    assert len(injected_failures) > 1
    assert recovered_rows == sorted_rows(operator(docs)) != []
