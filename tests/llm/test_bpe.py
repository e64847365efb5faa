import json
import struct
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logtide.llm import bpe, jobs
from logtide.llm.transducers import TextDecoder, TextEncoder, WordEncoder
from logtide.llm.vocabulary import Vocabulary, compute_safe_lookahead
from tests.llm.support import make_documents_df, read_table_rows
from tests.support import sorted_rows

FRAGMENTS = [
    "<|endoftext|>",
    "<|start",
    "oftext|>",
    "<|ENDOFTEXT|>",
    "'",
    "'s",
    "'LL",
    "r",
    "e",
    "́",
    "̣",
]
FRAGMENTS += [
    *" \n\t\x1c\x85\xa0　​",
    "İ",
    "Σ",
    "ß",
    "²",
    "1",
    "!!!!!",
    "≮",
    "ᄀ",
    "ᅡ",
    "😀",
    "’",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=6) | st.text("theing", max_size=12)
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def machines(request):
    path = bpe.resolve_tokenizer_path(request.param)
    vocabulary = Vocabulary(path)
    return (
        Tokenizer.from_file(path),
        TextEncoder(vocabulary),
        TextDecoder(vocabulary),
        vocabulary,
    )


def unpack_tokens(packed):
    return [token for (token,) in struct.iter_unpack("<I", packed)]


def feed_in_chunks(transducer, values, step):
    results = [
        transducer.feed(values[offset : offset + step])
        for offset in range(0, len(values), step)
    ]
    return results + [transducer.feed(values[:0], True)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=TEXTS, step=st.integers(1, 40))
def test_chunked_encoding_matches_reference(machines, text, step):
    reference, encoder, _, _ = machines
    assert (
        unpack_tokens(b"".join(feed_in_chunks(encoder, text, step)))
        == reference.encode(text, add_special_tokens=False).ids
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=6), step=st.integers(1, 40))
def test_batched_texts_are_encoded_independently(machines, texts, step):
    reference, encoder, _, _ = machines
    chunks = [
        (text[offset : offset + step], offset + step > len(text))
        for text in texts
        for offset in range(0, len(text) + 1, step)
    ]
    encoded = [[]]
    for (_, is_last), tokens in zip(chunks, encoder.feed_all(chunks), strict=True):
        encoded[-1] += unpack_tokens(tokens)
        encoded += [[]] * is_last
    assert encoded[:-1] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_mixed_length_words_with_trailing_partial_word_match_reference(machines):
    reference, encoder, _, _ = machines
    rng = Random(2)
    words = [
        "".join(rng.choices("etaoinéh", k=length))
        for length in (*range(1, 140), 2500, 30)
    ]
    text = " ".join(words + ["a" * length for length in range(1, 20)] + words)
    tokens = encoder.feed(text) + encoder.feed("s", True)
    assert (
        unpack_tokens(tokens)
        == reference.encode(f"{text}s", add_special_tokens=False).ids
    )


def test_latin_character_classes_and_casing_match_reference(machines):
    reference, encoder, _, _ = machines
    for code_point in (*range(0x300), *range(0x2000, 0x2070)):
        text = "a{0}b 1{0}2 !{0}? {0}{0} '{0}".format(chr(code_point))
        assert (
            unpack_tokens(encoder.feed(text, True))
            == reference.encode(text, add_special_tokens=False).ids
        ), hex(code_point)


@pytest.mark.parametrize("letters", ["a", "ha", "etaoinshr", "!.?'-", "日本語é", " \n"])
def test_very_long_word_is_encoded_in_constant_memory(machines, letters):
    reference, encoder, _, vocabulary = machines
    text = "".join(Random(1).choices(letters, k=12_000))
    tokens = b""
    for offset in range(0, len(text), 97):
        tokens += encoder.feed(text[offset : offset + 97])
        assert encoder.held <= 3 * vocabulary.lookahead + 40 < 4000
    assert (
        unpack_tokens(tokens + encoder.feed("", True))
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_lookahead_covers_merge_chain_where_last_letter_changes_first_token(tmp_path):
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [[left, right] for left, right in zip(letters, letters[1:])][::-1]
    config = json.loads(
        Tokenizer.from_file(bpe.resolve_tokenizer_path("byte_bpe_50k.json")).to_str()
    )
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1] + list(
        map("".join, merges)
    )
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    path = tmp_path / "chain.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    reference = Tokenizer.from_file(str(path))
    vocabulary = Vocabulary(str(path))
    words = [
        "z" * padding + letters[:length] + "A" * 80
        for padding in range(90)
        for length in (25, 26)
    ]

    def matches_reference():
        return all(
            unpack_tokens(WordEncoder(vocabulary).finish(word.encode()))
            == reference.encode(word).ids
            for word in words
        )

    assert vocabulary.lookahead == 25 and matches_reference()
    vocabulary.lookahead = 20
    assert not matches_reference()


def test_out_of_order_merges_are_rejected():
    assert compute_safe_lookahead([]) == 0
    with pytest.raises(ValueError):
        compute_safe_lookahead([("ab", "c"), ("a", "b")])


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    ids=st.lists(st.integers(0, 300) | st.integers(0, 51_000) | st.just(49_407)),
    step=st.integers(1, 5),
)
def test_chunked_decoding_matches_reference(machines, ids, step):
    reference, _, decoder, _ = machines
    assert "".join(feed_in_chunks(decoder, ids, step)) == reference.decode(
        ids, skip_special_tokens=False
    )


def test_byte_level_round_trip_preserves_all_rows(spark):
    path = bpe.resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [
        (None, "no id"),
        (1, " Grüße,\n\n😀 "),
        (1, " Grüße,\n\n😀 "),
        (2, ""),
        (3, "long " * 9000),
    ]
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, [*texts, (4, None)]), path), path
    )
    assert sorted_rows(decoded) == [*texts, (4, "")]


def test_readable_decoding_restores_words_and_skips_nulls(spark):
    path = bpe.resolve_tokenizer_path()
    ids = Tokenizer.from_file(path).encode("Grüße,  World").ids
    tokens = spark.createDataFrame(
        [(1, [None, *ids, -1]), (2, None)], "doc_id long, ids array<int>"
    )
    assert sorted_rows(bpe.decode(tokens, path, readable=True)) == [
        (1, "grüße , world "),
        (2, ""),
    ]


def test_tokenize_documents_digests_match_reference(spark, odd_corpus):
    reference = Tokenizer.from_file(bpe.resolve_tokenizer_path())
    expected = []
    for doc in read_table_rows(odd_corpus):
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        results = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(sha256(result).hexdigest() for result in results),
            )
        )
    assert sorted_rows(jobs.tokenize_documents(spark, odd_corpus)) == sorted(expected)
