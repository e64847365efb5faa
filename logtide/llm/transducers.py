"""Streaming byte-pair encoding and decoding, implemented as state machines that accept chunks of any size."""

from __future__ import annotations

import codecs
import re
import struct
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from logtide.llm.vocabulary import Vocabulary

# The word patterns need fewer lookahead characters than this, e.g. to distinguish "'re" from "'" followed by "r".
_PATTERN_LOOKAHEAD = 4

# Vectorised merging takes one step per byte of the longest word, so longer words are encoded individually.
_MAX_VECTORIZED_BYTES = 128


class _WordSegment(NamedTuple):
    """A run of complete words, with the stable tokens that precede and follow it."""

    before: bytes
    words: list[str]
    after: bytes = b""


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of an unsliced ``large_string`` or ``large_binary`` array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _delete_per_column(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return ``matrix`` with one entry removed per column, at the row given by ``row_indices``."""
    shift_mask = np.arange(len(matrix) - 1, dtype=np.int32)[:, None] >= row_indices
    return matrix[:-1] + shift_mask * (matrix[1:] - matrix[:-1])


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Incrementally encodes a word into packed token ids, buffering at most three lookahead lengths of bytes.

    A token is emitted once it is stable: ``lookahead`` bytes follow it, so no later byte can change it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._window = 3 * max(vocabulary.lookahead, *vocabulary.token_lengths)
        self._byte_ids = np.array(
            [vocabulary.byte_ids, vocabulary.last_byte_ids], np.int32
        )
        self._merged_ids = np.array(vocabulary.merged_ids, np.int32)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in vocabulary.merges]
        )
        self.held = b""

    def feed(self, data: bytes) -> bytes:
        """Consume the next bytes of the word and return the newly stable tokens."""
        vocabulary, stable_tokens, start = self._vocabulary, [], 0
        data = self.held + data
        while len(data) - start > self._window:
            stable_end = start + self._window - vocabulary.lookahead
            for token in self._merge(
                [
                    vocabulary.byte_ids[byte]
                    for byte in data[start : start + self._window]
                ]
            ):
                if start + vocabulary.token_lengths[token] > stable_end:
                    break
                stable_tokens.append(token)
                start += vocabulary.token_lengths[token]
        self.held = data[start:]
        return _pack_token_ids(stable_tokens)

    def finish(self, data: bytes) -> bytes:
        """Consume the final bytes of the word and return all remaining tokens."""
        stable_tokens = b""
        if self.held or len(data) > self._window:
            stable_tokens = self.feed(data)
            data, self.held = self.held, b""
        byte_ids = self._vocabulary.byte_ids
        symbols = [byte_ids[byte] for byte in data]
        symbols[-1] = self._vocabulary.last_byte_ids[data[-1]]
        return stable_tokens + _pack_token_ids(self._merge(symbols))

    def encode_ended(self, words: list[str]) -> pa.Array:
        """Return packed tokens per word. Words must be complete, so all tokens are stable; duplicates are encoded once."""
        distinct = pa.array(words, pa.large_string()).dictionary_encode()
        data, offsets = _to_bytes_and_offsets(distinct.dictionary)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        last_indices = offsets[1:] - 1
        tokens = self._byte_ids[0][data]
        tokens[last_indices] = self._byte_ids[1][data[last_indices]]
        is_short = lengths <= _MAX_VECTORIZED_BYTES
        self._merge_side_by_side(tokens, starts[is_short], lengths[is_short])
        saved_buffer, self.held = self.held, b""
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            word_tokens = np.frombuffer(
                self.finish(data[start : start + length].tobytes()), "<i4"
            )
            tokens[start : start + length] = np.pad(
                word_tokens, (0, length - len(word_tokens)), constant_values=-1
            )
        self.held = saved_buffer
        valid_indices = np.flatnonzero(tokens >= 0)
        buffers = [
            None,
            pa.py_buffer(4 * np.searchsorted(valid_indices, offsets)),
            pa.py_buffer(tokens[valid_indices].astype("<u4")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).take(
            distinct.indices
        )

    def _merge_side_by_side(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorised BPE merges to ``tokens`` in place, padding each word's unused slots with -1.

        Words of equal length form the columns of a matrix. Each step applies every word's lowest-ranked merge
        (leftmost on ties) and moves it to the batch that is one token shorter. Words with no merge are written back.
        """
        max_length = int(lengths.max(initial=1))
        no_merge_rank = len(self._merged_ids)
        active_starts = np.zeros(0, np.int64)
        symbols, ranks = np.zeros((max_length, 0), np.int32), np.zeros(
            (max_length - 1, 0), np.int32
        )
        for length in range(max_length, 1, -1):
            positions = np.arange(length, dtype=np.int32)[:, None]
            new_starts = starts[lengths == length]
            new_symbols = tokens[new_starts + positions]
            tokens[new_starts + positions] = -1
            active_starts, symbols = np.append(active_starts, new_starts), np.hstack(
                [symbols, new_symbols]
            )
            ranks = np.hstack([ranks, self._ranks(new_symbols[:-1], new_symbols[1:])])

            best_ranks, merge_pos = np.divmod(
                (ranks * length + positions[:-1]).min(axis=0), length
            )
            finished, mergeable = np.flatnonzero(
                best_ranks == no_merge_rank
            ), np.flatnonzero(best_ranks < no_merge_rank)
            tokens[active_starts[finished] + positions] = symbols.take(finished, axis=1)
            active_starts, merge_pos, merged_ids = (
                active_starts[mergeable],
                merge_pos[mergeable],
                self._merged_ids[best_ranks[mergeable]],
            )
            symbols, ranks = (
                _delete_per_column(matrix.take(mergeable, axis=1), merge_pos)
                for matrix in (symbols, ranks)
            )
            symbols[merge_pos, np.arange(len(merge_pos))] = merged_ids
            columns = np.flatnonzero(merge_pos > 0)
            ranks[merge_pos[columns] - 1, columns] = self._ranks(
                symbols[merge_pos[columns] - 1, columns], merged_ids[columns]
            )
            columns = np.flatnonzero(merge_pos < length - 2)
            ranks[merge_pos[columns], columns] = self._ranks(
                merged_ids[columns], symbols[merge_pos[columns] + 1, columns]
            )
        tokens[active_starts] = symbols[0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if the pair has none."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(indices < 0, len(self._pairs), indices)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge(self, symbols: list[int]) -> list[int]:
        merge_ranks = self._vocabulary.merge_ranks
        merged_ids = self._vocabulary.merged_ids
        no_merge_rank = len(merged_ids)
        ranks = [
            merge_ranks[left].get(right, no_merge_rank)
            for left, right in pairwise(symbols)
        ]
        while ranks and (best_rank := min(ranks)) < no_merge_rank:
            merge_pos = ranks.index(best_rank)
            token = symbols[merge_pos] = merged_ids[best_rank]
            del symbols[merge_pos + 1], ranks[merge_pos]
            if merge_pos:
                ranks[merge_pos - 1] = merge_ranks[symbols[merge_pos - 1]].get(
                    token, no_merge_rank
                )
            if merge_pos < len(ranks):
                ranks[merge_pos] = merge_ranks[token].get(
                    symbols[merge_pos + 1], no_merge_rank
                )
        return symbols


class TextEncoder:
    """Incrementally encodes text into token ids, packed as little-endian unsigned 32-bit integers.

    Special token matching, normalisation and word splitting each buffer the few characters that later input could
    affect. Only a contiguous run of combining marks is buffered in full, because normalisation has to sort it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._word = WordEncoder(vocabulary)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._special_reach = max(map(len, special_tokens), default=1)
        self._raw = self._normalized = ""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes that have not been encoded yet."""
        return len(self._raw) + len(self._normalized) + len(self._word.held)

    def feed(self, text: str, final: bool = False) -> bytes:
        """Consume a chunk and return the newly stable tokens. A ``final`` chunk flushes and resets the encoder."""
        return self.feed_all([(text, final)])[0]

    def feed_all(self, chunks: Sequence[tuple[str, bool]]) -> list[bytes]:
        """Process ``(text, final)`` chunks in order like ``feed``, encoding all completed words in one batch."""
        segments_by_chunk = [list(self._take(text, final)) for text, final in chunks]
        words: list[str] = []
        for segments in segments_by_chunk:
            for segment in segments:
                words += segment.words
        tokens, offsets = _to_bytes_and_offsets(self._word.encode_ended(words))
        encoded_chunks, stop = [], 0
        for segments in segments_by_chunk:
            parts = []
            for before, segment_words, after in segments:
                start, stop = stop, stop + len(segment_words)
                parts += [before, tokens[offsets[start] : offsets[stop]], after]
            encoded_chunks.append(b"".join(parts))
        return encoded_chunks

    def _take(self, text: str, final: bool) -> Iterator[_WordSegment]:
        *complete_parts, remainder = self._special.split(self._raw + text)
        for plain_text, special_token in zip(complete_parts[::2], complete_parts[1::2]):
            yield self._take_words(plain_text, True)
            yield _WordSegment(
                _pack_token_ids([self._vocabulary.special_ids[special_token]]), []
            )
        boundary = (
            len(remainder)
            if final
            else _find_normalization_boundary(
                remainder, len(remainder) - self._special_reach
            )
        )
        self._raw = remainder[boundary:]
        yield self._take_words(remainder[:boundary], final)

    def _take_words(self, raw: str, final: bool) -> _WordSegment:
        text = self._normalized + self._vocabulary.normalize(raw)
        words = self._vocabulary.words(text)
        start = resume_pos = len(text)
        while words and not final:
            end = text.rindex(words[-1], 0, start) + len(words[-1])
            if end + _PATTERN_LOOKAHEAD <= len(text):
                break
            start = end - len(words.pop())
            resume_pos = max(start, end - _PATTERN_LOOKAHEAD)
        self._normalized = text[resume_pos:]
        leading_tokens = (
            self._word.finish(words.pop(0).encode())
            if words and self._word.held
            else b""
        )
        return _WordSegment(
            leading_tokens, words, self._word.feed(text[start:resume_pos].encode())
        )


def _find_normalization_boundary(text: str, pos: int) -> int:
    """Return the last safe split index up to ``pos``, skipping combining characters such as marks and Hangul vowels."""
    while pos > 0 and (
        unicodedata.category(text[pos]) in ("Mn", "Mc", "Cn")
        or 0x1160 <= ord(text[pos]) <= 0x11FF
    ):
        pos -= 1
    return max(pos, 0)


class TextDecoder:
    """Incrementally decodes token ids into text, buffering up to three bytes of an incomplete UTF-8 character.

    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        use_raw_tokens = not (readable or vocabulary.decodes_bytes)
        bytes_by_id = (
            vocabulary.spellings() if use_raw_tokens else vocabulary.contents()
        )
        self._separator = b" " if use_raw_tokens else b""
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        entries = [
            self._separator + bytes_by_id[token] if token in bytes_by_id else b""
            for token in range(max(bytes_by_id) + 2)
        ]
        self._bytes = pa.array(entries, pa.large_binary())
        self._unfinished, self._started = b"", False

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Consume ids and return the completed characters. A ``final`` chunk flushes and resets the decoder."""
        indices = np.minimum(
            np.asarray(ids, np.int64).view(np.uint64), len(self._bytes) - 1
        )
        data = _to_bytes_and_offsets(self._bytes.take(indices))[0].tobytes()
        prefix_length = 0 if self._started else len(self._separator)
        self._started = not final and (self._started or bool(data))
        data = self._unfinished + data[prefix_length:]
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text
