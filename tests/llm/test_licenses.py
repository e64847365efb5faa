import re
from random import Random

import pytest

from logtide.llm import jobs, licenses
from logtide.llm.license_templates import TEMPLATES
from tests.llm.support import make_documents_df, lower_ascii, read_table_rows
from tests.support import collect_as_dicts, sorted_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The copyright holder is fictional.
HEADER = """
# Copyright 2024 Example Widgets Ltd.
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
# Unless required by applicable law or agreed to in writing, software distributed under the License is
# distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
"""


def find(template, text):
    words = text.encode().split()
    return licenses.TemplateAutomaton(template).find(words, set(words))


@pytest.mark.parametrize(
    "template, pattern",
    [
        ("a b a", "aba"),
        ("[[c]] a {{any:2}} b [[c c]]", "c?a.{0,2}b(cc)?"),
        ("a [[b [[{{any:1}} c]] a]] [[b]] c", "a(b(.?c)?a)?b?c"),
        ("{{any:1}} c c", ".?cc"),
    ],
)
def test_automaton_matches_equivalent_regex(template, pattern):
    text = "".join(Random(1).choices("abc", k=400))
    expected = {}
    for end in range(len(text) + 1):
        if starts := [
            start
            for start in range(max(end - 9, 0), end)
            if re.fullmatch(pattern, text[start:end])
        ]:
            expected[starts[0]] = end
    assert find(template, " ".join(text)) == expected != {}


@pytest.mark.parametrize("template", ["[[a", "a]]", "[[a]] {{any:3}}", ""])
def test_rejects_malformed_or_fully_optional_template(template):
    with pytest.raises(ValueError):
        licenses.TemplateAutomaton(template)


def test_every_template_matches_its_own_text(spark):
    texts = [re.sub(r"\{\{.*?\}\}", " someone ", template) for _, template in TEMPLATES]
    for doc_id, _, matches in sorted_rows(
        licenses.find_licenses(make_documents_df(spark, texts))
    ):
        assert doc_id in [match["template"] for match in matches]


def test_commented_header_matches_unless_required_word_changes(spark):
    docs = make_documents_df(
        spark,
        [(1, HEADER), (1, HEADER), (None, HEADER.replace("may not use", "may use"))],
    )
    actual = [
        (
            row["doc_id"],
            [
                (match["label"], match["start"], match["end"])
                for match in row["matches"]
            ],
        )
        for row in collect_as_dicts(licenses.find_licenses(docs).orderBy("doc_id"))
    ]
    assert actual == [
        (None, [("apache-2", 8, 12)]),
        *[(1, [("apache-2", 8, 12), ("apache-2", 0, 77)])] * 2,
    ]


def test_job_matches_reference_phrase_search(spark, odd_corpus):
    rows_by_doc_id = {
        row["doc_id"]: row
        for row in collect_as_dicts(jobs.scan_licenses(spark, odd_corpus))
    }
    for doc in read_table_rows(odd_corpus):
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(doc["text"]))
        matches = [
            (start, label)
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        row, labels = rows_by_doc_id.pop(doc["doc_id"]), sorted(
            {label for _, label in matches}
        )
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        assert set(labels) <= set(row["labels"].split(","))
        assert ("gpl-3" in row["labels"]) == (
            "gnu general public license version 3" in " ".join(words)
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])
    assert not rows_by_doc_id
