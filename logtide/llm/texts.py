"""Reading the texts of a corpus, as columns and in small Arrow slices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtide.folders import materialize

ASCII_SPACE = " \t\n\x0b\x0c\r"

# A task works on about this much text at a time, or on one document if that is longer.
SLICE_BYTES = 1 << 19

# Decisions about documents are sent to the corpus up to this size in memory. Beyond it, the corpus is shuffled.
BROADCAST_BYTES = 32 << 20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and a non-null ``text``, so that no other column can clash with an operator's own."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def broadcast_if_small(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Store ``rows``, and mark them for broadcast if their ``row_bytes`` add up to at most ``BROADCAST_BYTES``."""
    stored = materialize(rows)
    size = stored.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(stored) if size <= BROADCAST_BYTES else stored


def exclude_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not ``dropped``."""
    ids = broadcast_if_small(dropped.select("doc_id"), F.lit(32))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else. ``lower`` is much faster, and does just that on ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def utf8_values(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Cut non-null texts or lists into runs of rows whose lengths add up to about ``SLICE_BYTES``."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    ends = np.cumsum(measure(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop = int(np.searchsorted(ends, ends[start] + SLICE_BYTES, side="right"))
        yield slice(start, stop)
        start = stop


def map_last_column(
    rows: DataFrame, compute: Callable[[pa.Array], Sequence], columns: str
) -> DataFrame:
    """Replace the last column of ``rows`` with the ``columns`` that ``compute`` makes of each small slice of it."""
    if rows.columns[-1] == "text":
        rows = rows.withColumn("text", F.make_valid_utf8("text"))
    added = StructType.fromDDL(columns)
    types = to_arrow_schema(added).types
    schema = StructType(rows.schema.fields[:-1] + added.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_batch_slices(batch.columns[-1]):
                *kept, values = batch[part].columns
                made = [
                    pa.array(column, kind)
                    for column, kind in zip(compute(values), types, strict=True)
                ]
                yield pa.record_batch(kept + made, names)

    return rows.mapInArrow(run, schema)


def apply_text_udf(compute: Callable[[pa.Array], pa.Array], data_type: str) -> Column:
    """What ``compute`` makes of each whole text, as a column by which a corpus can be filtered without a shuffle."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in iter_batch_slices(texts)]
        )

    return F.arrow_udf(run, data_type)(F.make_valid_utf8(text_or_empty()))
