"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logtide.sources.archive import table_path
from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "hash name key size shard slot score position content fingerprint component_id spans kind start line level "
    "keep_runs toxic item_id document matches"
).split()


def make_documents_df(spark, texts, partitions=3):
    """Build documents from texts (IDs from 0) or ``(doc_id, text)`` tuples, with extra columns to test name collisions."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def generate_text(seed, num_words=60):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(num_words)
    )


def read_table_rows(archive, table="documents"):
    return pq.read_table(table_path(archive, table)).to_pylist()


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def run_duckdb_query(archive, sql):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{table_path(archive, 'documents')}'"
        )
        return sorted(conn.execute(sql).fetchall())
