"""License detection using templates with optional regions and wildcards, compiled into word-level automata.

A match requires all mandatory words of a template to appear exactly and in order. Text is tokenized on ASCII
control characters, punctuation and whitespace, with A to Z lowercased, so formatting and comment markers are
ignored. Rows are scanned independently, without a shuffle. Duplicate rows and null ids are preserved, and a null
or empty text has no words and no matches.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from logtide.llm.license_templates import TEMPLATES
from logtide.llm.texts import select_id_and_text, map_last_column, utf8_values
from logtide.llm.words import FOLD_ASCII

_MARKUP = re.compile(r"(\[\[|\]\]|\{\{\w+:\d+\}\})")
_MATCH_SCHEMA = (
    "struct<label: string, template: int, start: long, end: long, mandatory_words: int>"
)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(FOLD_ASCII).split()


class TemplateAutomaton:
    """A nondeterministic automaton (NFA) for one template. State i matches ``_expected[i]``, or any word if None."""

    def __init__(self, template: str):
        self._expected: list[bytes | None] = []
        self.mandatory: list[bytes] = []
        epsilon_transitions, optional_starts = [], []
        for index, segment in enumerate(_MARKUP.split(template)):
            current_state = len(self._expected)
            if index % 2 == 0:
                words = _split_words(segment.encode())
                self._expected += words
                self.mandatory += [] if optional_starts else words
            elif segment == "[[":
                optional_starts.append(current_state)
            elif segment == "]]":
                if not optional_starts:
                    raise ValueError(
                        "the template closes an optional region that it has not opened"
                    )
                epsilon_transitions.append((optional_starts.pop(), current_state))
            else:
                self._expected += [None] * int(segment[2:-2].split(":")[1])
                epsilon_transitions += [
                    (state, len(self._expected))
                    for state in range(current_state, len(self._expected))
                ]
        if optional_starts or not self.mandatory:
            raise ValueError(
                "a template must close its optional regions and have a mandatory word"
            )
        self._vocabulary = frozenset(self.mandatory)
        self._reachable = [{state} for state in range(len(self._expected) + 1)]
        for state, target in sorted(epsilon_transitions, reverse=True):
            self._reachable[state] |= self._reachable[target]

    def find(
        self, words: Sequence[bytes], distinct_words: set[bytes]
    ) -> dict[int, int]:
        """Map each match start to its farthest end. For matches with the same end, keep the earliest start."""
        if not self._vocabulary <= distinct_words:
            return {}
        accept_state = len(self._expected)
        initial_states = self._reachable[0]
        first_words = {self._expected[state] for state in initial_states}
        active_states: dict[int, int] = {}
        spans = {}
        for position, word in enumerate(words):
            if (
                not active_states
                and word not in first_words
                and None not in first_words
            ):
                continue
            next_states: dict[int, int] = {}
            # Partial matches are ordered by start position, so each state keeps the earliest start.
            for state, start in (
                *active_states.items(),
                *((state, position) for state in initial_states),
            ):
                if self._expected[state] in (word, None):
                    for target in self._reachable[state + 1]:
                        next_states.setdefault(target, start)
            if accept_state in next_states:
                spans[next_states.pop(accept_state)] = position + 1
            active_states = next_states
        return spans


def find_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` for each row, with matches in template order.

    Each match has a ``label``, a ``template`` index, zero-based word offsets ``start`` and ``end`` (exclusive),
    and the template's number of ``mandatory_words``.
    """
    automata = [(label, TemplateAutomaton(template)) for label, template in templates]

    def match_templates(texts: pa.Array) -> tuple[list[int], list[list[tuple]]]:
        word_counts, matches = [], []
        for words in map(_split_words, utf8_values(texts)):
            distinct_words = set(words)
            word_counts.append(len(words))
            matches.append(
                [
                    (label, template_index, start, end, len(automaton.mandatory))
                    for template_index, (label, automaton) in enumerate(automata)
                    for start, end in automaton.find(words, distinct_words).items()
                ]
            )
        return word_counts, matches

    return map_last_column(
        select_id_and_text(docs),
        match_templates,
        f"n_words long, matches array<{_MATCH_SCHEMA}>",
    )
