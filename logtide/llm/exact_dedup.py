"""Exact deduplication by deterministic block naming, using only built-in Spark functions.

Texts are split into fixed-size blocks, which are sorted so that two blocks get the same integer content id (the
``name`` column) if and only if they are equal. Adjacent pairs of ids are then assigned ids in the same way, level by
level, until one id represents the whole text. Hashes are used only for partitioning, so a collision cannot merge two
different texts. See Karp, Miller and Rosenberg, "Rapid identification of repeated patterns in strings, trees and
arrays" (1972).

Texts are compared after ASCII lowercasing, and a null text equals the empty string. Rows that share a ``doc_id``
must be duplicates and count as one document. Rows with a null ``doc_id`` cannot be identified and are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.folders import materialize
from logtide.llm.texts import select_id_and_text, lower_ascii, exclude_ids
from logtide.relational import join_summary, union_all

BLOCK_BYTES = 2048

# Content with more rows than this is salted across several buckets, which are sorted separately and then reconciled.
ROWS_PER_SALT = 1000

# Caps the size of the hot key broadcast. Any key left out accounts for at most 1 / _MAX_HOT_KEYS of all rows.
_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 65_536
_NUM_BUCKETS = 2**32


def assign_content_ids(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    rows_per_lane: int = ROWS_PER_SALT,
    digests: bool = False,
) -> DataFrame:
    """Return each ``doc_id`` with a (``level``, ``name``) key that is equal if and only if the texts are equal.

    The text is read twice and shuffled once. A document is complete at the level where it has a single id, and each
    level halves the remaining ids. Content ids are valid within one run only. With ``digests``, the ``text_sha256``
    of the normalised text is also computed so that runs can be compared; it is not used for matching.
    """
    block_ids, has_hot_keys = _replace_content_with_ids(
        _split_into_blocks(docs, block_bytes, digests), rows_per_lane
    )
    max_blocks = block_ids.agg(F.max("parts")).first()[0] or 1
    levels = [block_ids]
    for _ in range((max_blocks - 1).bit_length()):
        # A pair is never more frequent than its left id, so once a level has no hot keys, no later level does.
        block_ids, has_hot_keys = _replace_content_with_ids(
            _pairs(block_ids.filter(F.col("parts") > 1)),
            rows_per_lane if has_hot_keys else None,
        )
        levels.append(block_ids)
    return union_all(
        block_ids.filter(F.col("parts") == 1).select(
            "doc_id",
            F.lit(level).alias("level"),
            "name",
            *_passthrough_columns(block_ids),
        )
        for level, block_ids in enumerate(levels)
    ).distinct()


def exact_duplicates(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    rows_per_lane: int = ROWS_PER_SALT,
    digests: bool = False,
) -> DataFrame:
    """Return each ``doc_id`` with its duplicate group's largest id (``keep_id``), ``group_size`` and a ``kept`` flag.

    With ``digests``, the ``text_sha256`` of the normalised text is appended.
    """
    content_ids = materialize(
        assign_content_ids(docs, block_bytes, rows_per_lane, digests)
    )
    groups = content_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return join_summary(content_ids, groups, ["level", "name"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        *_passthrough_columns(content_ids),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the largest id. Null-id rows are only deduplicated against each other."""
    deduplicated = exclude_ids(
        docs, exact_duplicates(docs, block_bytes).filter(~F.col("kept"))
    )
    # Check the ids first, to avoid a second shuffle of the texts when there are no duplicate rows.
    duplicate_ids = docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    return (
        deduplicated
        if duplicate_ids.isEmpty()
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )


def _passthrough_columns(df: DataFrame) -> list[str]:
    """Return the columns propagated from level to level on a document's first block."""
    return [name for name in df.columns if name == "text_sha256"]


def _split_into_blocks(docs: DataFrame, block_bytes: int, digests: bool) -> DataFrame:
    """Split each text into ``parts`` blocks of ``content``. An empty text produces one empty block."""
    valid_docs = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    texts = valid_docs.select(
        "doc_id", lower_ascii(F.col("text")).cast("binary").alias("bytes")
    )
    num_blocks = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast(
        "int"
    )
    positions = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("position")
    block = F.col("bytes").substr(
        F.col("position") * block_bytes + 1, F.lit(block_bytes)
    )
    digest_columns = (
        [F.when(F.col("position") == 0, F.sha2("bytes", 256)).alias("text_sha256")]
        if digests
        else []
    )
    blocks = texts.select("*", positions)
    return blocks.select(
        "doc_id",
        "position",
        num_blocks.alias("parts"),
        block.alias("content"),
        *digest_columns,
    )


def _pairs(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids as the next level's ``content``. An unpaired last id is padded with 0, never a valid id."""

    def get_child_id(parity: int) -> Column:
        return F.max(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(0)
        )

    parent_keys = [
        F.shiftright("position", 1).alias("position"),
        F.shiftright(F.col("parts") + 1, 1).alias("parts"),
    ]
    passthrough_aggs = [
        F.max(name).alias(name) for name in _passthrough_columns(block_ids)
    ]
    return block_ids.groupBy("doc_id", *parent_keys).agg(
        F.array(get_child_id(0), get_child_id(1)).alias("content"), *passthrough_aggs
    )


def _replace_content_with_ids(
    blocks: DataFrame, rows_per_lane: int | None
) -> tuple[DataFrame, bool]:
    """Replace each row's ``content`` with its id (``name``), and also return whether any hot keys were found."""
    blocks = blocks.withColumn("hash", F.xxhash64("content"))
    base_columns = ["doc_id", "position", "parts", *_passthrough_columns(blocks)]
    hot_keys = None if rows_per_lane is None else _find_hot_keys(blocks, rows_per_lane)
    if hot_keys is None or hot_keys.isEmpty():
        return (
            materialize(
                _rank_within_buckets(blocks, F.col("hash")).select(
                    *base_columns, "name"
                )
            ),
            False,
        )

    salt = F.pmod(F.xxhash64("doc_id", "position"), F.col("lanes"))
    ranked = _rank_within_buckets(
        blocks.join(F.broadcast(hot_keys), "hash", "left"), F.xxhash64("hash", salt)
    )
    is_hot = F.col("lanes").isNotNull()
    representative = F.when(is_hot & F.col("leads"), F.col("content")).alias("witness")
    block_ids = materialize(
        ranked.select(*base_columns, "name", "lanes", representative)
    )
    # Salted content gets one id per salt. Compare one representative per salt and map equal content to its minimum id.
    canonical_ids = block_ids.filter(F.col("witness").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("witness")).alias("agreed")
    )
    remapped = materialize(
        block_ids.filter(is_hot)
        .join(canonical_ids, "name")
        .select(*base_columns, F.col("agreed").alias("name"))
    )
    return block_ids.filter(~is_hot).select(*base_columns, "name").union(remapped), True


def _find_hot_keys(blocks: DataFrame, rows_per_lane: int) -> DataFrame:
    """Return the hashes with too many rows for one task, and the number of salts (``lanes``) that each needs."""
    counts = blocks.groupBy("hash").count().filter(F.col("count") > rows_per_lane)
    num_salts = F.least(
        F.ceil(F.col("count") / rows_per_lane), F.lit(_MAX_SALTS)
    ).alias("lanes")
    return materialize(
        counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).select("hash", num_salts)
    )


def _rank_within_buckets(blocks: DataFrame, bucket_key: Column) -> DataFrame:
    """Rank content within each bucket. The id (``name``) packs a 31-bit rank above a 32-bit bucket number."""
    bucket_window = Window.partitionBy("bucket").orderBy("content")
    return blocks.withColumn(
        "bucket", F.pmod(bucket_key, F.lit(_NUM_BUCKETS))
    ).withColumns(
        {
            "name": F.dense_rank().over(bucket_window) * _NUM_BUCKETS + F.col("bucket"),
            "leads": F.row_number().over(bucket_window) == F.rank().over(bucket_window),
        }
    )
