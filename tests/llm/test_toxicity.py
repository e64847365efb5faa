"""The toxic sentences in this module are synthetic test data, with nonsense words in place of insults."""

from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

from logtide.llm import jobs, toxicity
from tests.llm.conftest import write_tables
from tests.llm.support import make_documents_df, generate_text, read_table_rows
from tests.support import make_df, collect_as_dicts, sorted_rows

NEUTRAL = ["my neighbour is muslim", "the gay choir sang well"]


@pytest.fixture(scope="module")
def biased(spark):
    """Return training documents and labels in which two identity terms appear only in toxic examples."""
    rng, texts = Random(3), []
    for doc_id in range(600):
        toxic_sentence = f"that {rng.choice(['gay', 'muslim'])} {rng.choice(['zorg', 'blurk', 'snerf'])}. "
        texts.append(
            toxic_sentence * (doc_id < 120) + f"that {generate_text(doc_id, 12)}."
        )
    labels = [(doc_id, int(doc_id < 120)) for doc_id in range(600)]
    return make_documents_df(spark, texts), make_df(
        spark, "doc_id bigint, toxic int", labels + [(0, 1), (500, None), (None, 1)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train(*biased)


def scores(model, texts):
    return model.scores(pa.array(texts)).to_pylist()


def test_pairing_removes_false_positives_on_neutral_mentions_and_keeps_true_positives(
    biased, model
):
    assert (
        min(scores(toxicity.train(*biased, pairing_weight=0), NEUTRAL))
        >= toxicity.THRESHOLD
    )
    assert max(scores(model, NEUTRAL)) < 0.05
    assert (
        min(scores(model, ["that gay ZORG!", "that christian zorg", "“blurk”"]))
        >= toxicity.THRESHOLD
    )


def test_detects_toxicity_at_end_of_long_benign_text(model):
    assert scores(model, [f"{generate_text(1, 50_000)} snerf"])[0] >= toxicity.THRESHOLD


def test_drops_toxic_rows_and_preserves_columns(spark, model):
    docs = make_documents_df(
        spark,
        [(1, "zorg"), (2, "fine"), (2, "fine"), (3, None), (4, ""), (None, "zorg")],
    )
    clean_df = toxicity.drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert sorted_rows(clean_df, "doc_id", "score") == [
        (2, "extra"),
        (2, "extra"),
        (3, "extra"),
        (4, "extra"),
    ]


def test_model_trained_without_labels_drops_no_rows(biased):
    docs, labels = biased
    assert (
        toxicity.drop_toxic(docs, toxicity.train(docs, labels.limit(0))).count() == 600
    )


def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, medium_archive, tmp_path
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_archive, "labels")
    }
    scored_rows = collect_as_dicts(
        jobs.score_toxicity(spark, medium_archive).orderBy("doc_id")
    )
    assert [row["held_out"] for row in scored_rows] == [
        crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in scored_rows
    ]
    assert all(
        row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1
        for row in scored_rows
    )
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in labels
    }
    assert sum(
        labels[doc_id] == predicted for doc_id, predicted in held_out.items()
    ) >= 0.95 * len(held_out)

    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out)) for doc_id, toxic in labels.items()
    ]
    rescored_df = jobs.score_toxicity(
        spark,
        write_tables(
            tmp_path, documents=read_table_rows(medium_archive), labels=flipped_labels
        ),
    )
    assert [
        row["score"] for row in collect_as_dicts(rescored_df.orderBy("doc_id"))
    ] == pytest.approx([row["score"] for row in scored_rows])
