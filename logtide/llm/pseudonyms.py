"""Keyed, format-preserving pseudonymization of personal identifiers, dates and email addresses.

Only values that pass checksum, range or calendar validation are replaced, and their pseudonyms are also valid.
For a given key, the mapping is one-to-one and consistent across documents. It needs no shared lookup table, so
there is no shuffle. Anyone with the key can restore the original values, so protect it like the data itself.
Rows are processed independently. Duplicate rows and null ids are preserved, and null text becomes an empty
string.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from logtide.llm.feistel import FeistelCipher
from logtide.llm.personal_formats import FORMATS
from logtide.llm.texts import select_id_and_text, map_last_column

# Every format contains a digit or an at sign, and none spans multiple lines.
_PREFILTER_PATTERN = re.compile("[0-9@].*")


def pseudonymize(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the replacement ``spans`` for each row.

    Each span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive) into the output text. When
    values overlap, the leftmost is replaced, with ties going to the longest.
    """
    return _rewrite_documents(docs, FeistelCipher(key))


def restore(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Restore the values replaced by ``pseudonymize``.

    Restored dates use their layout's standard zero padding, regardless of the original padding. In space-separated
    dates, an abbreviated month is restored as the full name if its pseudonym was "May".
    """
    return _rewrite_documents(docs, FeistelCipher(key, inverse=True))


def rewrite_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Apply ``cipher`` to each valid PII value and return the rewritten text and replacement spans."""
    parts, spans, cursor, shift = [], [], 0, 0
    for prefilter_match in _PREFILTER_PATTERN.finditer(text):
        line_bounds = (
            text.rfind("\n", 0, prefilter_match.start()) + 1,
            prefilter_match.end(),
        )
        candidates = [
            (match, fmt)
            for fmt in FORMATS
            for match in fmt.pattern.finditer(text, *line_bounds)
        ]
        for match, fmt in sorted(
            candidates,
            key=lambda candidate: (candidate[0].start(), -candidate[0].end()),
        ):
            if (
                match.start() >= cursor
                and (replacement := fmt.replace(match, cipher)) is not None
            ):
                parts += [text[cursor : match.start()], replacement]
                spans.append(
                    (
                        fmt.kind,
                        match.start() + shift,
                        match.start() + shift + len(replacement),
                    )
                )
                cursor = match.end()
                shift = shift + len(replacement) - len(match[0])
    return "".join(parts) + text[cursor:], spans


def _rewrite_documents(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*(rewrite_text(text, cipher) for text in texts.to_pylist())))

    output_ddl = (
        "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    return map_last_column(select_id_and_text(docs), rewrite_batch, output_ddl)
