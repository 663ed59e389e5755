"""Tests for benchmark overlap detection using suffix arrays."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from blockreach.llm import queries, queries_sql, suffix_array
from blockreach.llm.decontamination import decontaminate, find_overlap
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import documents, generate_text

COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        if size := min(len(item_words := words(text)), window):
            for start in range(len(item_words) - size + 1):
                item_ids_by_ngram.setdefault(
                    item_words[start : start + size], set()
                ).add(item_id)
    result = []
    for doc_id, text, *_ in rows:
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_words) - size + 1):
                if item_ids := item_ids_by_ngram.get(doc_words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(map(str, item_ids - {None}))
        result.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
            )
        )
    return result


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    order = suffix_array.build(np.array([*symbols, suffix_array.BARRIER]))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [10_000, 150])
def test_repetitive_text_overlap_matches_brute_force_across_block_sizes(
    spark, block_bytes
):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("aAbcx", k=rng.randint(0, 60)))) for n in range(150)
    ]
    items = [
        (n, ", ".join(rng.choices("abc", k=rng.randint(3, 14)))) for n in range(14)
    ]
    overlap_rows = find_overlap(
        documents(spark, rows),
        benchmark(spark, items),
        window=5,
        block_bytes=block_bytes,
    ).collect()
    assert_same_rows(
        [[row[name] for name in COLUMNS] for row in overlap_rows],
        brute_force(rows, items, 5),
    )
    for row in overlap_rows:
        doc_words, normalized_items = words(rows[row.doc_id][1]), [
            b"".join(words(text)) for _, text in items
        ]
        for start, length, item_id, item_start in row.matches:
            assert (
                b"".join(doc_words[start : start + length])
                == normalized_items[int(item_id)][item_start : item_start + length]
            )
        probe_length = max([4, *(match.length for match in row.matches)]) + 1
        assert not any(
            b"".join(doc_words[n : n + probe_length]) in item
            for item in normalized_items
            for n in range(len(doc_words) - probe_length + 1)
        )


def test_contamination_requires_five_percent_overlap_and_full_window_match(spark):
    item = generate_text(1, 13, "bb")
    rows = [
        (1, f"{generate_text(2, 247)} {item}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (3, item.rpartition(" ")[0]),
    ]
    clean_df = decontaminate(documents(spark, rows), benchmark(spark, [(1, item)]))
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_edge_case_rows_match_brute_force(spark, odd_docs, odd_rows):
    longest_text = max((row[1] or "" for row in odd_rows), key=len)
    items = [
        (1, None),
        (2, "?!"),
        (10, "ONE"),
        (None, "ha " * 20),
        (9, longest_text[-9000:]),
        *[(4, odd_rows[7][1])] * 2,
    ]
    expected = brute_force(odd_rows, items, 13)
    assert_same_rows(
        find_overlap(odd_docs, benchmark(spark, items)).select(*COLUMNS), expected
    )
    clean_df = decontaminate(odd_docs, benchmark(spark, items))
    assert clean_df.schema == odd_docs.schema
    assert_same_rows(
        clean_df.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )


def test_empty_tables(spark, odd_docs, odd_rows, no_docs):
    assert find_overlap(no_docs, benchmark(spark, [(1, "word")])).collect() == []
    assert decontaminate(odd_docs, benchmark(spark, [])).count() == len(odd_rows)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.benchmark_overlap(spark, sample_dir),
        run_sql(sample_dir, queries_sql.BENCHMARK_OVERLAP),
    )
