"""All names, keys, passwords and addresses in this module are synthetic test data."""

import re
from hashlib import sha256
from random import Random

from logtide.llm import credentials, jobs
from tests.llm.conftest import write_tables
from tests.llm.support import make_documents_df, read_table_rows
from tests.support import rows, sorted_rows

ACCESS = "AKIA" + "MADEUP" * 2 + "0123"
KEY = "Made/Up+Key0" * 3 + "Test"
HEX = "0123456789abcdef" * 2

# Maps each input text to its expected (kind, matched text) spans.
EXPECTED_SPANS = {
    "user=ann\npwd=hunter2": [("user", "user=ann"), ("password", "pwd=hunter2")],
    "user=ann\n \npwd=hunter2": [],
    "user=ann\n[other]\npwd=hunter2": [],
    "😀 password: abc": [],
    "user=ann host=db.example": [],
    f"user=ann{' ' * 200}pwd=abc": [("user", "user=ann"), ("password", "pwd=abc")],
    f"user=ann{' ' * 201}pwd=abc": [],
    f"😀 {ACCESS} and {KEY}": [("access", ACCESS), ("key", KEY)],
    f"just {KEY}": [],
    f"see https://example.org/{HEX}": [("hex", HEX)],
    "mysql://ann:pw@db.example/x": [
        ("endpoint", "mysql://ann:pw@db.example/x"),
        ("user", "ann"),
        ("password", "pw"),
    ],
    "host: db.example, token=abcdefgh": [
        ("endpoint", "host: db.example"),
        ("assign", "token=abcdefgh"),
    ],
}

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def find_base_spans(text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in matches]


def test_weak_matches_require_nearby_related_match_in_same_scope(spark):
    actual = sorted_rows(
        credentials.find_secrets(make_documents_df(spark, list(EXPECTED_SPANS)))
    )
    assert {
        text: [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, (_, spans) in zip(EXPECTED_SPANS, actual, strict=True)
    } == EXPECTED_SPANS


def test_handles_dense_credential_dump_duplicate_rows_and_null_ids(spark):
    dump_row = (1, "user=ann pwd=abc\n" * 5000)
    actual = rows(
        credentials.find_secrets(
            make_documents_df(spark, [dump_row, dump_row, (None, HEX), (None, None)])
        )
    )
    assert sorted((doc_id or 0, len(spans)) for doc_id, spans in actual) == [
        (0, 0),
        (0, 1),
        (1, 10_000),
    ]


def test_job_matches_reference_regex_search_for_standalone_secrets(
    spark, odd_corpus, tmp_path
):
    rng = Random(8)
    fragments = [
        "token",
        "SECRET",
        "Api_Key",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ]
    fragments += ["😀", "abc", "AKIA", "user", ACCESS[:15], "7", HEX[:31], HEX]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)] + [
        doc["text"] for doc in read_table_rows(odd_corpus)
    ]
    archive = write_tables(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )

    for text, (_, *counts, digest, spans) in zip(
        texts, sorted_rows(jobs.scan_secrets(spark, archive)), strict=True
    ):
        base_spans = find_base_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind, *_ in BASE_RULES
        ]
        assert digest == sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
