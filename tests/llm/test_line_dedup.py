from random import Random

import pytest

from logtide.folders import materialize
from logtide.llm import jobs, jobs_sql, line_dedup
from logtide.session import SHUFFLE_PARTITIONS, session_options
from tests.llm.support import make_documents_df, lower_ascii, run_duckdb_query
from tests.support import get_executed_plan, sorted_rows

TWENTY_CHAR_LINE = "é" * 20


def reference_line_dedup(texts, min_documents):
    doc_ids_by_line = {}
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line.setdefault(lower_ascii(line).strip(), set()).add(doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 2 and len(ids) >= min_documents
    }
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(lower_ascii(line).strip(), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("min_documents, batch_rows", [(1, 1000), (3, 2), (5, 7)])
def test_deduplicates_lines_across_partition_and_batch_boundaries(
    spark, min_documents, batch_rows
):
    rng = Random(min_documents)
    lines = ["hot"] * 30 + [" HOT\t", "", "x"] + [f"line {n}" for n in range(60)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(50)]
    options = {
        SHUFFLE_PARTITIONS: "17",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    docs = make_documents_df(spark, texts)
    with session_options(spark, options):
        bitmaps = line_dedup.keep_bitmaps(docs, 2, min_documents)
    assert sorted_rows(line_dedup.apply_bitmaps(docs, bitmaps)) == list(
        reference_line_dedup(texts, min_documents)
    )


def test_bitmaps_are_run_length_encoded_and_count_only_distinct_non_null_ids(spark):
    short_line = "é" * 19
    rare_line = "held by just two documents"
    first_doc = (
        1,
        "\n".join(
            [
                TWENTY_CHAR_LINE,
                TWENTY_CHAR_LINE,
                short_line,
                rare_line,
                TWENTY_CHAR_LINE,
                "end",
            ]
        ),
    )
    other_docs = [
        (2, f"{TWENTY_CHAR_LINE}\n{short_line}"),
        (3, f"{TWENTY_CHAR_LINE}\n{TWENTY_CHAR_LINE}\n{short_line}\n{rare_line}"),
        (None, f"{TWENTY_CHAR_LINE}\n{rare_line}"),
    ]
    docs = make_documents_df(
        spark, [first_doc, first_doc, *other_docs, (0, TWENTY_CHAR_LINE), (4, None)]
    )

    bitmaps = line_dedup.keep_bitmaps(docs)

    assert sorted_rows(bitmaps) == [(0, [0, 1]), (1, [0, 2, 2, 1]), (2, [0, 1])]
    assert sorted_rows(line_dedup.apply_bitmaps(docs, bitmaps)) == [
        (*other_docs[2], 2, 0),
        (0, "", 1, 1),
        *[(1, f"{short_line}\n{rare_line}\nend", 6, 3)] * 2,
        (2, short_line, 2, 1),
        (*other_docs[1], 4, 0),
        (4, "", 1, 0),
    ]


def test_drop_repeated_lines_preserves_all_rows_and_other_columns(spark):
    texts = [
        (None, TWENTY_CHAR_LINE),
        (1, f"a\n{TWENTY_CHAR_LINE}\nb"),
        (2, TWENTY_CHAR_LINE),
        (2, TWENTY_CHAR_LINE),
        (3, TWENTY_CHAR_LINE),
        (4, None),
        (5, ""),
    ]
    docs = make_documents_df(spark, texts)

    deduped_df = line_dedup.drop_repeated_lines(docs)

    assert deduped_df.dtypes == docs.dtypes
    expected = [texts[0], (1, "a\nb"), (2, ""), (2, ""), *texts[4:]]
    actual = sorted_rows(deduped_df, "doc_id", "text", "keep_runs", "document")
    assert actual == [(*row, "extra", "extra") for row in expected]


def test_heavily_duplicated_row_spans_range_partitions_and_counts_once(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    docs = make_documents_df(
        spark,
        [(1, TWENTY_CHAR_LINE), *[(2, TWENTY_CHAR_LINE)] * 4000, (3, TWENTY_CHAR_LINE)],
        partitions=4,
    )
    options = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with session_options(spark, options):
        assert sorted_rows(line_dedup.keep_bitmaps(docs)) == [(1, [0, 1]), (2, [0, 1])]
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    assert 1 < materialized_dfs[-1].filter("doc_id = 2").count() <= num_partitions


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_job_matches_reference_sql_and_shuffles_text_only_for_large_bitmaps(
    spark, odd_corpus, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("logtide.llm.texts.BROADCAST_BYTES", broadcast_bytes)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = jobs.drop_repeated_lines(spark, odd_corpus)
        assert ("Exchange hashpartitioning" in get_executed_plan(result)) == (
            broadcast_bytes == 0
        )
        assert sorted_rows(result) == run_duckdb_query(
            odd_corpus, jobs_sql.DROP_REPEATED_LINES
        )
