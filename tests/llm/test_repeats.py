"""Tests for finding and removing repeated passages with suffix arrays."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blockreach.llm import queries
from blockreach.llm.interval_tree import find_maximal_repeats, pack_strings
from blockreach.llm.repeats import remove_repeats, find_repeat_groups
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text, read_rows


def brute_force(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Return the expected (doc_id, retained bytes, removed spans) rows by indexing every ``length``-byte window."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    result = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"x" * length
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                retained,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
            )
        )
    return result


def collect_results(df) -> list[tuple]:
    return [
        (row.doc_id, bytes(row.kept), [*map(tuple, row.removed)])
        for row in df.collect()
    ]


@given(st.sets(st.text("ab\x00", min_size=3, max_size=12), min_size=1, max_size=6))
def test_maximal_repeats_and_occurrences_match_brute_force(texts):
    texts, occurrences = sorted(texts), defaultdict(set)
    for index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                occurrences[text[start:end]].add((index, start))
    expected = {
        (len(repeat), frozenset(positions))
        for repeat, positions in occurrences.items()
        if len(
            {texts[index][start - 1] if start else index for index, start in positions}
        )
        > 1
        and len(
            {
                texts[index][start + len(repeat) :][:1] or index
                for index, start in positions
            }
        )
        > 1
    }
    lengths = np.array([*map(len, texts)])
    all_true = np.ones(len(texts), bool)
    packed = pack_strings(
        np.frombuffer("".join(texts).encode(), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
        14,
    )
    actual = {
        (
            length,
            frozenset(
                zip(
                    segment[group == group_id].tolist(),
                    offset[group == group_id].tolist(),
                )
            ),
        )
        for length, group, segment, offset in find_maximal_repeats(
            packed, ~all_true, all_true, 3
        )
        for group_id in set(group)
    }
    assert actual == expected


def test_repeat_group_includes_every_document_containing_passage(spark):
    passage = generate_text(0, 20)[:50]
    rows = [(n, f"{generate_text(n + 1, n)}{n}{passage}{n}") for n in range(6)] + [
        (9, f"{passage[1:]}!")
    ]
    groups = find_repeat_groups(documents(spark, rows)).collect()
    assert len({row.repeat_id for row in groups}) == 1
    assert_same_rows(
        [row[1:] for row in groups],
        [(50, n, text.index(passage)) for n, text in rows[:6]],
    )


@pytest.mark.parametrize(
    "length, waves, bucket_segments", [(50, 2, 100_000), (50, 1, 8), (11, 1, 20)]
)
def test_frequent_and_periodic_passages_match_brute_force(
    spark, settings, length, waves, bucket_segments
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(0)
    shared = generate_text(0, 60, "bb")
    rows = []
    for n in range(150):
        start, end = sorted(rng.sample(range(len(shared)), 2))
        middle = [
            shared,
            shared[start:end],
            "ab" * start,
            "\x00" * end,
            shared[start : start + 49],
        ][n % 5]
        rows.append(
            (
                rng.randrange(120),
                generate_text(n + 1, n % 7) + middle + generate_text(-n - 1, n % 4),
            )
        )
    result = remove_repeats(documents(spark, rows), length, waves, bucket_segments)
    assert_same_rows(collect_results(result), brute_force(rows, length))


def test_edge_case_rows_match_brute_force(spark, odd_docs, odd_rows):
    longest_text = max((row[1] or "" for row in odd_rows), key=len)
    chunk_boundary_rows = [
        (0, longest_text[2**20 - 30 : 2**20 + 20]),
        (200, longest_text[2**20 - 900 : 2**20 + 900]),
    ]
    docs = odd_docs.unionByName(
        documents(spark, chunk_boundary_rows), allowMissingColumns=True
    )
    assert_same_rows(
        collect_results(remove_repeats(docs)),
        brute_force(odd_rows + chunk_boundary_rows),
    )


def test_long_periodic_duplicate_is_fully_removed(spark):
    result = remove_repeats(
        documents(spark, [(1, "word " * 400_000), (2, "word " * 400_000)]), waves=1
    )
    assert_same_rows(
        collect_results(result),
        [(1, b"word " * 400_000, []), (2, b"", [(0, 2_000_000)])],
    )


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, retained, spans in brute_force(
        read_rows(sample_dir, "documents", "doc_id", "text")
    ):
        removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained) + removed,
                removed,
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
