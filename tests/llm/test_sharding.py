from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from logtide.llm import jobs, sharding
from tests.llm.support import make_documents_df, read_table_rows
from tests.support import get_executed_plan, collect_as_dicts, sorted_rows


def assert_balanced_and_gapless(assignments, num_shards, tolerance):
    shard_sizes, slots_by_shard = Counter(), {}
    for row in assignments:
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard.setdefault(row["shard"], []).append(row["slot"])
    mean_size = shard_sizes.total() / num_shards
    max_deviation = max(tolerance * mean_size, *(row["size"] for row in assignments))
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= max_deviation
        for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("tolerance", [0, 0.02])
def test_shards_are_balanced_with_skewed_text(spark, tolerance):
    text = F.when(F.col("id") % 3 == 0, "the hot text " * 4).otherwise(
        F.repeat(F.col("id").cast("string"), 9)
    )
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assignments = collect_as_dicts(sharding.shard_documents(docs, 11, tolerance))
    assert sorted(row["doc_id"] for row in assignments) == list(range(30_000))
    assert_balanced_and_gapless(assignments, 11, tolerance)


def test_shards_are_balanced_when_many_rows_have_null_id_and_text(spark):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id"))
    docs = spark.range(6000).select(
        doc_id.alias("doc_id"), doc_id.cast("string").alias("text"), "id"
    )
    assignments = collect_as_dicts(sharding.shard_documents(docs, 11, 0.02))
    assert sorted(row["id"] for row in assignments) == list(range(6000))
    assert_balanced_and_gapless(assignments, 11, 0.02)


def test_sharding_colocates_small_duplicate_groups_and_ignores_input_partitioning(
    spark,
):
    texts = [f"text {i % 150}" for i in range(450)] + ["long" * 30]
    columns = ["doc_id", "text", "shard", "slot"]
    assignments = sorted_rows(
        sharding.shard_documents(make_documents_df(spark, texts), 7), *columns
    )
    assert len({(text, shard) for _, text, shard, _ in assignments}) == 151
    assert assignments == sorted_rows(
        sharding.shard_documents(make_documents_df(spark, texts, 1), 7), *columns
    )


def test_shard_slots_are_assigned_by_multiple_tasks_after_single_shuffle(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    sharded_df = sharding.shard_documents(docs, 1).withColumn(
        "task", F.spark_partition_id()
    )
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    assert len({row["task"] for row in collect_as_dicts(sharded_df)}) > 1
    assert_balanced_and_gapless(collect_as_dicts(sharded_df), 1, 0)


def test_write_shards_preserves_duplicate_rows_null_ids_and_columns(spark, folder):
    sharding.write_shards(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)]),
        f"{folder}/shards",
        5,
    )
    output_df = spark.read.parquet(f"{folder}/shards")
    assert sorted_rows(output_df, "doc_id", "size", "key") == [
        (None, 8, "extra"),
        (1, 9, "extra"),
        (1, 9, "extra"),
    ]
    assert len(set(sorted_rows(output_df, "shard", "slot"))) == 3


def test_job_assigns_every_document_to_a_shard(spark, odd_corpus):
    assignments = collect_as_dicts(jobs.assign_shards(spark, odd_corpus))
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_table_rows(odd_corpus)
    }
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == [
        (doc_id, len(text) + 8, crc32(text)) for doc_id, text in sorted(texts.items())
    ]
    assert {(row["law"], row["grown_shard"]) for row in assignments} == {
        ("bytes", None)
    }
    assert_balanced_and_gapless(assignments, jobs.SHARDS, 0.001)
