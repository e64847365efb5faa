import re
from fractions import Fraction
from random import Random

import pytest

from logtide.llm import decontamination, jobs
from tests.llm.support import make_documents_df, generate_text, read_table_rows
from tests.support import make_df, sorted_rows


def shingles(words, width):
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def find_leaks_brute_force(docs, items, threshold=Fraction(4, 5)):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    tokenized_items = {
        (item_id, min(len(tokenize(text)), 5)): tokenize(text)
        for item_id, text in items
        if tokenize(text)
    }
    for doc_id, text in sorted(docs):
        doc_shingles = {
            width: shingles(tokenize(text), width)
            for width in {width for _, width in tokenized_items}
        }
        for (item_id, width), item_words in sorted(tokenized_items.items()):
            item_shingles = shingles(item_words, width)
            if (overlap := len(item_shingles & doc_shingles[width])) >= threshold * len(
                item_shingles
            ):
                yield doc_id, item_id, overlap, len(item_shingles), overlap / len(
                    item_shingles
                )


def make_items_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


@pytest.mark.parametrize(
    "threshold, block_bytes",
    [("4/5", 1 << 20), ("4/5", 9000), ("1/2", 1 << 20), ("1", 1 << 20)],
)
def test_find_leaks_matches_brute_force_near_threshold(spark, threshold, block_bytes):
    rng, threshold = Random(5), Fraction(threshold)
    lengths = [2, 4, 5, 6, 9, 14, 30, 64, 300] * 4
    items = [
        (item_id, generate_text(item_id, length))
        for item_id, length in enumerate(lengths)
    ] + [(99, "ha " * 30)]
    texts = ["HA, ha ha! Ha-ha"]
    for i in range(250):
        words = rng.choice(items)[1].split()
        split_index = rng.randint(0, len(words))
        filler = generate_text(f"filler {i}", rng.choice([0, 5, 900]))
        del words[: rng.randint(0, len(words) // 3)]
        prefix = " ".join(words[:split_index]).upper()
        suffix = ", ".join(words[split_index:])
        texts.append(f"{filler} “{prefix}” {rng.choice(['', filler])} {suffix}")

    docs = make_documents_df(spark, texts)
    leaks_df = decontamination.find_leaks(
        docs, make_items_df(spark, items), float(threshold), block_bytes=block_bytes
    )

    assert (
        sorted_rows(leaks_df)
        == list(find_leaks_brute_force(enumerate(texts), items, threshold))
        != []
    )


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_drop_contaminated_preserves_clean_rows_and_columns(spark, block_bytes):
    item_text = generate_text(1, 14)
    at_threshold, below_threshold = (
        " ".join(item_text.split()[:length]) for length in (12, 11)
    )
    docs = make_documents_df(
        spark,
        [
            (1, at_threshold),
            (2, below_threshold),
            (2, below_threshold),
            (3, None),
            (None, item_text),
        ],
    )
    items = make_items_df(spark, [(None, item_text), (1, None), (2, "")])
    clean_df = decontamination.drop_contaminated(docs, items, block_bytes=block_bytes)
    assert clean_df.columns == docs.columns
    assert sorted_rows(clean_df, "doc_id") == [(2,), (2,), (3,)]
    assert (
        decontamination.drop_contaminated(docs, make_items_df(spark, [])).count() == 5
    )


def test_job_matches_brute_force_comparison(spark, odd_corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_table_rows(odd_corpus)]
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(odd_corpus, "benchmark")
    ]
    assert (
        sorted_rows(jobs.find_benchmark_leaks(spark, odd_corpus))
        == list(find_leaks_brute_force(docs, items))
        != []
    )
