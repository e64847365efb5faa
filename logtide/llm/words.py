"""Vectorised tokenization of text batches into NumPy arrays of 64-bit word hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logtide.llm.texts import utf8_values

# ``bytes.translate`` table that lowercases A-Z and replaces non-alphanumeric ASCII with a space.
FOLD_ASCII = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts:
    """Splits ``texts`` into lowercase runs of letters, digits and marks. ``rows`` holds each word's row index."""

    def __init__(self, texts: pa.Array):
        lowercased = utf8_values(
            pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
        )
        self._texts = [text.translate(FOLD_ASCII) for text in lowercased]
        joined = b" ".join([b"", *self._texts, b" " * 8])
        in_word = np.frombuffer(joined, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._eight_bytes = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
        text_ends = np.cumsum([len(text) + 1 for text in self._texts])
        self.counts = np.diff(np.searchsorted(self._starts, text_ends), prepend=0)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def spelled(self, row: int) -> list[bytes]:
        return self._texts[row].split()

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the position-dependent hashes of its 8-byte blocks."""
        block_counts = (self._lengths + 7) // 8
        first_blocks = np.cumsum(block_counts) - block_counts
        word_indices = np.repeat(np.arange(len(block_counts)), block_counts)
        offsets = 8 * (np.arange(len(word_indices)) - first_blocks[word_indices])
        blocks = self._eight_bytes[self._starts[word_indices] + offsets]
        blocks &= _PREFIX_MASKS[np.minimum(self._lengths[word_indices] - offsets, 8)]
        return np.add.reduceat(
            mix64(blocks + offsets.astype(np.uint64) * _GOLDEN_RATIO), first_blocks
        )

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and hashes of the ``length``-byte prefixes (at most 8) of words longer than that."""
        word_indices = np.flatnonzero(self._lengths > length)
        return self.rows[word_indices], mix64(
            (self._eight_bytes[self._starts[word_indices]] & _PREFIX_MASKS[length])
            + _GOLDEN_RATIO
        )


def shingle_hashes(
    rows: np.ndarray, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of all ``width``-word shingles that do not cross a text boundary."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = combined * _GOLDEN_RATIO + hashes[shift : shift + count]
    same_row = rows[:count] == rows[width - 1 : width - 1 + count]
    return rows[:count][same_row], mix64(combined[same_row])


class HashSet:
    """Sorted distinct hashes, with a prefilter on the low bits that rejects most misses without a binary search."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._taken = np.zeros(16 << len(self.hashes).bit_length(), bool)
        self._taken[self._slots(self.hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._taken) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their corresponding indices in this set."""
        candidates = np.flatnonzero(self._taken[self._slots(hashes)])
        set_indices = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[set_indices] == hashes[candidates]
        return candidates[is_match], set_indices[is_match]
