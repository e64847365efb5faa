import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from logtide.llm import hamming, jobs, simhash
from tests.llm.support import (
    make_documents_df,
    lower_ascii,
    generate_text,
    read_table_rows,
)
from tests.support import make_df, rows, sorted_rows


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def make_clustered_fingerprints():
    """Return boundary fingerprints, bit-flip chains from random starting points, and one dense cluster."""
    rng = Random(2)
    fingerprints = {0, 1, 2**63, 2**64 - 1, 2**64 - 2}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
    variable_bits = rng.sample(range(64), 11)
    fingerprints |= {
        value ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.4)
        for _ in range(300)
    }
    return sorted(np.array(list(fingerprints), np.uint64).view(np.int64).tolist())


@pytest.mark.parametrize(
    "distance, parts, probe_cost",
    [
        (0, 1, 20),
        (2, 3, 20),
        (2, 2, 20),
        (2, 3, 0.01),
        (2, 3, 0.2),
        (3, 4, 1),
        (3, 2, 1),
    ],
)
def test_similar_pairs_match_brute_force_across_partitionings_and_allocations(
    spark, monkeypatch, distance, parts, probe_cost
):
    monkeypatch.setattr(hamming, "partition_count", lambda *_: parts)
    fingerprints = make_clustered_fingerprints()
    expected = {
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    pairs_df = hamming.find_similar_pairs(
        make_df(spark, "fingerprint bigint", list(zip(fingerprints))),
        distance,
        probe_cost,
    )
    assert set(rows(pairs_df)) == expected


def test_threshold_allocation_minimizes_cost():
    marginal_costs = np.random.default_rng(1).random((3, 50, 3))
    costs = [
        np.hstack([np.zeros((50, 1)), partition_costs.cumsum(axis=1)])
        for partition_costs in marginal_costs
    ]
    thresholds, total_costs = hamming.allocate_thresholds(costs, distance=2)
    assert set(thresholds.sum(axis=1)) == {0} and len(set(map(tuple, thresholds))) > 3
    for query, (query_thresholds, total_cost) in enumerate(
        zip(thresholds, total_costs)
    ):
        allocation_costs = {
            allocation: sum(
                cost[query, budget] for cost, budget in zip(costs, allocation)
            )
            for allocation in product(range(4), repeat=3)
            if sum(allocation) == 3
        }
        assert (
            total_cost
            == pytest.approx(allocation_costs[tuple(query_thresholds + 1)])
            == pytest.approx(min(allocation_costs.values()))
        )


@pytest.mark.parametrize(
    "sizes, expected",
    [
        ((0, 0, 0), [0, 0, 0, -1]),
        ((5000, 0, 1), [-1, 1, 0, -1]),
        ((1e9, 1e9, 1e9), [-1, -1, -1, 2]),
    ],
)
def test_search_skips_partitions_with_large_buckets(sizes, expected):
    search = hamming.HammingSearch(
        hamming.group_bits(np.eye(64), 3),
        np.array(sizes)[:, None],
        2,
        hamming.PROBE_COST,
    )
    assert search.thresholds(np.array([7], np.uint64)).tolist() == [expected]


def test_correlated_bits_share_partition_and_larger_corpus_uses_fewer_partitions():
    correlation = np.eye(64)
    correlated_bits = list(range(1, 64, 4))
    correlation[np.ix_(correlated_bits, correlated_bits)] = 0.9
    partitions = hamming.group_bits(correlation, 4)
    assert correlated_bits in partitions and sorted(sum(partitions, [])) == list(
        range(64)
    )
    assert [
        hamming.partition_count(count, 2, hamming.PROBE_COST)
        for count in (10**6, 3 * 10**10)
    ] == [3, 2]


def test_job_matches_brute_force_comparison(spark, odd_corpus):
    fingerprints = {
        doc["doc_id"]: reference_fingerprint(doc["text"])
        for doc in read_table_rows(odd_corpus)
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    expected = sorted(
        (doc_id, f"{value:016x}", min(groups[doc_id]))
        for doc_id, value in fingerprints.items()
    )
    assert sorted_rows(jobs.group_near_duplicates(spark, odd_corpus)) == expected


def test_transitive_near_duplicates_are_reduced_to_one_document(spark):
    words = generate_text(1, 1500).split()
    texts = [" ".join(words[:1000])]
    for word in words[1000:1150]:
        if (
            reference_fingerprint(texts[-1])
            ^ reference_fingerprint(f"{texts[-1]} {word}")
        ).bit_count() <= 2:
            texts.append(f"{texts[-1]} {word}")
    assert (
        reference_fingerprint(texts[0]) ^ reference_fingerprint(texts[-1])
    ).bit_count() > 2
    docs = make_documents_df(
        spark,
        [
            *texts,
            (900, generate_text(2)),
            (900, generate_text(2)),
            (None, generate_text(3)),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df, "doc_id") == [(None,), (0,), (900,), (900,)]
