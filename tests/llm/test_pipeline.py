import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logtide.folders import materialize
from logtide.llm import jobs
from logtide.llm.cli import main
from logtide.sources.archive import table_path
from tests.llm.conftest import write_tables
from tests.llm.support import generate_text, read_table_rows
from tests.support import collect_as_dicts, sorted_rows


@pytest.mark.filterwarnings("ignore:.*anyone can reverse")
@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_corpus_returns_empty_result(spark, empty_corpus, job):
    assert collect_as_dicts(job(spark, empty_corpus)) == []


@pytest.mark.filterwarnings("ignore:.*anyone can reverse")
@pytest.mark.parametrize("job", jobs.JOBS)
def test_jobs_tolerate_invalid_utf8(spark, tmp_path, job):
    # Deliberately corrupted for the test.
    texts = pa.array([b"a line with \xff bad \xe2\x82 bytes in it\nand \xc3"] * 3).view(
        pa.string()
    )
    archive = write_tables(
        tmp_path, labels=[(1, 1), (2, 0)], benchmark=[(1, "a line with bad bytes")]
    )
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": texts}), table_path(archive, "documents")
    )
    assert len(collect_as_dicts(job(spark, archive))) == 3


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # Synthetic texts; the nonsense word "zorg" is a placeholder for toxic content.
    texts = {
        doc_id: f"{generate_text(doc_id)} {'zorg' * (doc_id < 20)}"
        for doc_id in range(100)
    }
    long_text = generate_text("long", 5000)
    item_text = generate_text("item", 20)
    texts |= {
        100: f"{long_text} Zorg",
        101: texts[30].replace("a", "A"),
        102: None,
        103: "",
    }
    texts |= {
        104: long_text,
        105: f"{long_text} more",
        106: " \n",
        107: f"{generate_text('a', 900)} {item_text} {generate_text('b')}",
    }
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(100)]
    archive = write_tables(
        tmp_path,
        documents=documents + documents[40:45],
        labels=labels,
        benchmark=[(1, item_text)],
    )

    docs = jobs.read(spark, archive)
    columns, remaining_ids = docs.columns, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*range(20), 100}, {30, 102}, {105, 106}, {107}]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, archive)),
            remaining_ids - dropped_ids,
        )
        assert docs.columns == columns
        assert {doc_id for (doc_id,) in sorted_rows(docs, "doc_id")} == remaining_ids

    tokenized_rows = collect_as_dicts(
        corpus_pipeline.STAGES[-1][1](spark, docs, archive)
    )
    assert sorted(row["doc_id"] for row in tokenized_rows) == sorted(remaining_ids)
    assert all(len(row["packed_ids"]) == 4 * row["n_tokens"] for row in tokenized_rows)


def test_job_runs_from_cli(spark, odd_corpus, folder):
    main(argv=["scan_licenses", "--data", odd_corpus, "--output", f"{folder}/licenses"])
    assert spark.read.parquet(f"{folder}/licenses").count() == len(
        read_table_rows(odd_corpus)
    )


def test_pipeline_retains_most_documents(spark, odd_corpus, folder):
    main(corpus_pipeline.run, ["--data", odd_corpus, "--output", f"{folder}/tokens"])
    ids = [
        doc_id
        for (doc_id,) in sorted_rows(spark.read.parquet(f"{folder}/tokens"), "doc_id")
    ]
    assert (
        0.6 * len(read_table_rows(odd_corpus))
        < len(set(ids))
        == len(ids)
        < len(read_table_rows(odd_corpus))
    )
