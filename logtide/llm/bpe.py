"""Byte-pair encoding and decoding of a corpus, using a streaming transducer with bounded lookahead.

Output matches the ``tokenizers`` library without added special tokens, truncation or padding. Rows are processed
independently with no shuffle, so duplicate rows and null ids are preserved. Null or empty text produces no tokens.
Apart from a row's input and output, task memory usage does not depend on text or word length. The tokenizer file
is read on the driver, and its lookup tables are serialized with the tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.texts import SLICE_BYTES, select_id_and_text, map_last_column
from logtide.llm.transducers import TextDecoder, TextEncoder
from logtide.llm.vocabulary import Vocabulary

# Maximum number of characters or token ids per chunk passed to a transducer.
_CHUNK_SIZE = 16_384


def resolve_tokenizer_path(
    name: str = "word_bpe_49k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class _Codec:
    """Encodes and decodes full texts using transducers that are lazily initialized in each task."""

    def __init__(self, path: str, readable: bool = False):
        self._vocabulary = Vocabulary(path)
        self._readable = readable
        self._encoder = self._decoder = None

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        encoder = self._encoder = self._encoder or TextEncoder(self._vocabulary)
        encoded_chunks = (
            tokens
            for batch in _iter_chunk_batches(texts)
            for tokens in encoder.feed_all(batch)
        )
        return [
            np.frombuffer(
                b"".join(islice(encoded_chunks, len(_chunk_offsets(text)))), "<i4"
            )
            for text in texts
        ]

    def decode(self, ids: np.ndarray) -> str:
        decoder = self._decoder = self._decoder or TextDecoder(
            self._vocabulary, self._readable
        )
        return "".join(
            decoder.feed(
                ids[offset : offset + _CHUNK_SIZE], offset + _CHUNK_SIZE >= len(ids)
            )
            for offset in _chunk_offsets(ids)
        )


def _chunk_offsets(values: str | np.ndarray) -> range:
    return range(0, len(values), _CHUNK_SIZE)


def _iter_chunk_batches(texts: list[str]) -> Iterator[list[tuple[str, bool]]]:
    """Yield size-bounded batches of ``(chunk, is_last)`` pairs, where ``is_last`` marks a text's final chunk."""
    batch, batch_chars = [], 0
    for text in texts:
        for offset in _chunk_offsets(text):
            batch.append(
                (text[offset : offset + _CHUNK_SIZE], offset + _CHUNK_SIZE >= len(text))
            )
            batch_chars += len(batch[-1][0])
            if batch_chars >= 2 * SLICE_BYTES:
                yield batch
                batch, batch_chars = [], 0
    yield batch


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Tokenize each document's full text, returning ``doc_id`` and token ``ids``."""
    codec = _Codec(path)

    def encode_batch(texts: pa.Array) -> list[list[np.ndarray]]:
        return [codec.encode(texts.to_pylist())]

    return map_last_column(select_id_and_text(docs), encode_batch, "ids array<int>")


def decode(tokens: DataFrame, path: str, readable: bool = False) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null array is treated as empty, and null or unknown ids are skipped. If the tokenizer file defines no decoder,
    the output is the token strings joined by spaces, or the normalized words when ``readable`` is set.
    """
    codec = _Codec(path, readable)

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        return [[codec.decode(ids.values.to_numpy()) for ids in id_lists]]

    non_null_ids = F.coalesce(F.array_compact("ids"), F.array())
    return map_last_column(
        tokens.select("doc_id", non_null_ids.alias("ids")), decode_batch, "text string"
    )


def round_trip(docs: DataFrame, path: str, readable: bool = False) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` and the ``decoded`` text.

    The ids are packed as little-endian unsigned 32-bit integers so that a training job can memory-map them.
    """
    codec = _Codec(path, readable)

    def round_trip_batch(texts: pa.Array) -> tuple[list[bytes], list[str]]:
        encoded = codec.encode(texts.to_pylist())
        return [ids.tobytes() for ids in encoded], [
            codec.decode(ids) for ids in encoded
        ]

    return map_last_column(
        select_id_and_text(docs), round_trip_batch, "packed_ids binary, decoded string"
    )
