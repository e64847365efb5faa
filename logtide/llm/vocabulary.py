"""Load a byte-level BPE tokenizer file into lookup tables for the streaming encoder and decoder."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence

from tokenizers import Tokenizer

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]

# Preprocessing steps that are safe for streaming, in the tokenizer file format.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_VERBATIM_STEPS = [_BYTE_LEVEL | {"use_regex": True}]
_LOWER_CASE_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]

# The built-in word pattern of the ByteLevel pre-tokenizer.
_VERBATIM_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

# Fast path: Latin letters and common punctuation, whose handling depends on neither context nor Unicode version.
# Any other text falls back to the tokenizer's normaliser and pre-tokenizer, so that their Unicode tables apply.
_PLAIN_CHARS = "".join(
    chr(code)
    for code in (*range(0x250), *range(0x2010, 0x2028))
    if len(chr(code).lower()) == 1
)
_NON_PLAIN_PATTERN = re.compile(f"[^{re.escape(_PLAIN_CHARS)}]")


def _is_plain(text: str) -> bool:
    return text.isascii() or not _NON_PLAIN_PATTERN.search(text)


def _compile_for_plain_text(pattern: str) -> re.Pattern:
    for category in "LN":
        category_chars = "".join(
            char
            for char in _PLAIN_CHARS
            if unicodedata.category(char).startswith(category)
        )
        pattern = pattern.replace(rf"\p{{{category}}}", category_chars)
    return re.compile(pattern.replace(r"\s", r"\t-\r \x85\xa0"))


def compute_safe_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of symbols that must follow a token before further input can no longer change it.

    Appending input changes the tokenization from the end. A change propagates left only when a merge joins the
    last unaffected token to an affected one, and it moves by that token's length. The next such merge comes later
    in the list, and its right side is built from that token. The chain with the greatest total length is the bound.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    is_ordered = all(
        rank_by_token.get(token, -1) < rank
        for rank, pair in enumerate(merges)
        for token in pair
    )
    if len(rank_by_token) < len(merges) or not is_ordered:
        raise ValueError(
            "each token must be made by one merge, ahead of the merges that use it"
        )
    max_chain_lengths: dict[str, int] = {}
    for left, right in reversed(merges):
        chain_length = len(left) + max_chain_lengths.get(left, 0)
        while right and max_chain_lengths.get(right, 0) < chain_length:
            max_chain_lengths[right] = chain_length
            right = merges[rank_by_token[right]][0] if right in rank_by_token else ""
    return max(max_chain_lengths.values(), default=0)


class Vocabulary:
    """Tokens and merges loaded from a ``tokenizers`` JSON file. Truncation and padding settings are ignored."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._plain_word = _compile_for_plain_text(
            _VERBATIM_PATTERN if self._normalizer is None else _WORD_PATTERN
        )

        model = config["model"]
        ids = self._ids = model["vocab"]
        suffix = self._suffix = model["end_of_word_suffix"] or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.byte_ids = [ids[char] for char in _BYTE_TO_CHAR]
        self.last_byte_ids = [ids[char + suffix] for char in _BYTE_TO_CHAR]
        self.merges = [(ids[left], ids[right]) for left, right in model["merges"]]
        self.merge_ranks: list[dict[int, int]] = [
            {} for _ in range(max(ids.values()) + 1)
        ]
        for rank, (left, right) in enumerate(self.merges):
            self.merge_ranks[left][right] = rank
        self.merged_ids = [ids[left + right] for left, right in model["merges"]]
        self.token_lengths = [0] * len(self.merge_ranks)
        for token, token_id in ids.items():
            self.token_lengths[token_id] = len(token)
        self.lookahead = compute_safe_lookahead(model["merges"])
        self.decodes_bytes = config["decoder"] is not None

    def normalize(self, text: str) -> str:
        if self._normalizer is None:
            return text
        return text.lower() if _is_plain(text) else self._normalizer.normalize_str(text)

    def words(self, text: str) -> list[str]:
        """Split normalised text into words. Merges never cross word boundaries, and only whitespace is dropped."""
        if not _is_plain(text):
            return [
                text[start:end]
                for _, (start, end) in self._splitter.pre_tokenize_str(text)
            ]
        return self._plain_word.findall(text)

    def spellings(self) -> dict[int, bytes]:
        """Map each token id to its raw token string from the tokenizer file, encoded as UTF-8."""
        return {
            token_id: token.encode()
            for token, token_id in (self._ids | self.special_ids).items()
        }

    def contents(self) -> dict[int, bytes]:
        """Map each token id to its decoded bytes. The end-of-word suffix decodes to a space."""
        char_to_byte = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
        bytes_by_id = {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        for token, token_id in self._ids.items():
            if token_id not in bytes_by_id:
                word = token.removesuffix(self._suffix)
                bytes_by_id[token_id] = word.translate(char_to_byte).encode(
                    "latin-1"
                ) + b" " * (word != token)
        return bytes_by_id


def _check_supported(config: dict) -> None:
    model, steps = config["model"], []
    for component, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[component] is not None:
            steps += config[component].get(sequence_key, [config[component]])
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or model["continuing_subword_prefix"]
        or model["ignore_merges"]
    ):
        raise ValueError("only plain byte-pair encoding is supported")
    if steps not in (_VERBATIM_STEPS, _LOWER_CASE_WORD_STEPS):
        raise ValueError(
            "the file normalises or splits text in a way that is not known to be safe on a stream"
        )
    if config["decoder"] is not None and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("only the byte-level decoder, or none, is supported")
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[option] for token in config["added_tokens"] for option in options):
        raise ValueError("added tokens must match verbatim")
