"""Tests for SimHash near-duplicate grouping and Hamming-distance search with covering masks."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from blockreach.llm import queries
from blockreach.llm.frames import join_skewed
from blockreach.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import read_rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & 1 << bit) > len(hashes)
    )


def components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_clusters(fingerprints, radius: int) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return components(fingerprints, edges)


def brute_force(rows: list[tuple]) -> list[tuple]:
    hashed = [(row[0], fingerprint(row[1])) for row in rows]
    groups = brute_force_clusters({fp for _, fp in hashed}, 2)
    ids = {
        group: [doc_id for doc_id, fp in hashed if fp in group and doc_id is not None]
        for group in groups.values()
    }
    return [
        (doc_id, f"{fp:016x}", min(ids[groups[fp]], default=None))
        for doc_id, fp in hashed
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_is_ignored_by_some_mask(radius):
    masks = covering_masks(radius)
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize("radius, bucket_limit", [(2, 4096), (2, 6), (3, 40)])
def test_oversized_buckets_preserve_connected_components(spark, radius, bucket_limit):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 5)))
        for _ in range(900)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    expected = brute_force_clusters(fingerprints, radius)
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100
    assert (
        components(fingerprints, link_fingerprints(df, radius, bucket_limit).collect())
        == expected
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(read_rows(sample_dir, "documents", "doc_id", "text"))
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_edge_case_rows_match_brute_force(odd_docs, odd_rows):
    expected = brute_force(odd_rows)
    groups = near_duplicate_groups(odd_docs).collect()
    assert_same_rows(
        [(row[0].doc_id, f"{row[1] % 2**64:016x}", row[2].doc_id) for row in groups],
        expected,
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    representatives = {row[:2] for row in expected if row[0] == row[2]}
    assert_same_rows(
        [(row.doc_id, f"{fingerprint(row.text):016x}") for row in deduped_df.collect()],
        representatives,
    )


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join_when_lookup_exceeds_broadcast_limit(spark, how):
    df = spark.range(300).selectExpr("id", "IF(id < 100, 0, id % 40) AS key")
    lookup_df = (
        df.filter("key < 30")
        .groupBy("key")
        .count()
        .withColumnRenamed("count", "n_rows")
    )
    assert_same_rows(
        join_skewed(df, lookup_df, "key", how, broadcast_rows=3),
        df.join(lookup_df, "key", how),
    )
