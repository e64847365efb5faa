"""Jobs with the signature ``(spark, data_dir)`` that run each corpus operator on a stored corpus.

``data_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Where an operator's output is
as large as the corpus, the job reports a digest of it so that two runs can be compared.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import (
    bpe,
    credentials,
    decontamination,
    exact_dedup,
    licenses,
    line_dedup,
    pseudonyms,
    sharding,
    simhash,
    toxicity,
)
from logtide.llm.license_templates import MENTIONS
from logtide.llm.texts import text_or_empty
from logtide.relational import spread
from logtide.sources.archive import table_path

SHARDS = 24

# Spark redacts config keys containing "secret" in its logs.
PSEUDONYM_KEY_SETTING = "spark.logtide.pseudonym.secret"
_DEMO_KEY = "a public key for trial runs"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def compute_token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and the packed ids."""
    return bpe.round_trip(spread(docs), bpe.resolve_tokenizer_path()).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and report its token count and the digests of both results."""
    return compute_token_digests(read(spark, data_dir)).drop("packed_ids")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles, and cluster by Hamming distance of at most two."""
    groups = simhash.near_duplicates(read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, and report line counts and a digest of the remaining text."""
    docs = read(spark, data_dir)
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    return toxicity.train(docs, read(spark, data_dir, "labels").filter(~is_held_out()))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels that are not held out, and score every document."""
    docs = read(spark, data_dir)
    scores = toxicity.score_documents(docs, train_toxicity(spark, docs, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every text with pseudonyms, using the key in ``spark.logtide.pseudonym.secret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    pseudonymized = pseudonyms.pseudonymize(
        read(spark, data_dir), _DEMO_KEY if key is None else key
    )
    return pseudonymized.withColumn("n_replaced", F.size("spans").cast("long"))


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group, the id to keep, and a digest of the normalised text."""
    return exact_dedup.exact_duplicates(read(spark, data_dir), digests=True)


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of near-equal byte size.

    ``grown_shard`` is null, because adding a shard moves every size-balanced boundary.
    """
    return sharding.shard_documents(
        read(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of strong spans, and all spans including linked weak ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return credentials.find_secrets(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*credentials.STRONG_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's short licence mentions (the base matches), all its licence labels, and a score.

    The score is ``1 - 0.5 ** (n / 4)``, where n is the most mandatory words in any match, or 0 without a match.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    mentions = F.filter("matches", lambda match: match["template"] < len(MENTIONS))
    return licenses.find_licenses(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        (
            1 - F.pow(0.5, F.zeroifnull(F.array_max("matches.mandatory_words")) / 4)
        ).alias("score"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return decontamination.find_leaks(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )


JOBS = (
    tokenize_documents,
    group_exact_duplicates,
    group_near_duplicates,
    drop_repeated_lines,
    find_benchmark_leaks,
    score_toxicity,
    pseudonymize_documents,
    scan_secrets,
    scan_licenses,
    assign_shards,
)
