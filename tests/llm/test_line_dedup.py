"""Tests for line deduplication with an edit-distance join."""

import random
import string
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from blockreach.filesystem import resolve_filesystem
from blockreach.llm import arrays, edit_join, frames, line_tiles, queries
from blockreach.llm.edit_distance import LowerBoundFilter, bounded_distance
from blockreach.llm.edit_join import EditThreshold, find_earliest_matches
from blockreach.llm.key_filter import KeyFilter, shared_filter
from blockreach.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from blockreach.scratch import get_checkpoint_folder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_near_duplicates,
    generate_text,
    read_rows,
    with_clashing_columns,
)


@cache
def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def damaged(line: str, edits: int, rng: random.Random) -> str:
    """Return the line with up to `edits` random insertions, deletions or substitutions."""
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "ж", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@hypothesis_settings(max_examples=1000, deadline=None)
@given(st.text("abж", max_size=25), st.integers(0, 7), st.integers(0, 5), st.integers())
def test_bounded_distance_matches_reference_levenshtein(line, edits, limit, seed):
    edited = damaged(line, edits, random.Random(seed))
    assert bounded_distance(line, edited, limit) == min(
        levenshtein(line, edited), limit + 1
    )


@hypothesis_settings(max_examples=1000, deadline=None)
@given(
    st.integers(0, 140), st.text("abж\0", max_size=25), st.integers(0, 7), st.integers()
)
def test_lower_bound_filter_accepts_all_pairs_within_limit(
    prefix_length, suffix, edits, seed
):
    edited = damaged(suffix, edits, random.Random(seed))
    prefilter = LowerBoundFilter(
        pa.array(["x" * (prefix_length + 1) + text for text in (suffix, edited)])
    )
    limits = np.full(2, levenshtein(suffix, edited))
    assert prefilter.passing(np.array([0, 1]), np.array([1, 0]), limits).tolist() == [
        0,
        1,
    ]


def test_lower_bound_filter_rejects_numbers_four_edits_apart():
    prefilter = LowerBoundFilter(
        pa.array(
            [f"{generate_text(0, 30)} {number} end" for number in (1234, 5678, 5674)]
        )
    )
    assert prefilter.passing(
        np.array([0, 0]), np.array([1, 2]), np.array([3, 3])
    ).tolist() == [1]


def test_join_short_circuits_at_earliest_match_for_numbered_lines(spark, monkeypatch):
    numbers = [
        str(number)
        for number in random.Random(0).sample(range(100_000, 1_000_000), 6000)
    ]
    lines = [f"{generate_text(0, 12)} {number}" for number in numbers]
    expected = []
    limit = len(lines[0]) // 16
    for idx, number in enumerate(numbers):
        if (
            match_idx := next(
                n for n in range(idx + 1) if levenshtein(number, numbers[n]) <= limit
            )
        ) < idx:
            expected.append(
                (lines[idx], match_idx, levenshtein(number, numbers[match_idx]))
            )
    member_counts = []

    def grid_spy(*args, grid=line_tiles._grid):
        tiles = grid(*args)
        member_counts.append(tiles.selectExpr("nvl(sum(size(members)), 0)").first()[0])
        return tiles

    monkeypatch.setattr(line_tiles, "_grid", grid_spy)
    lines_df = spark.createDataFrame([*enumerate(lines)], "place long, line string")
    assert_same_rows(
        find_earliest_matches(lines_df, len(lines), tile_lines=128), expected
    )
    # Pairing all slices of the three shared segments would replicate every line across 138 tiles.
    assert 0 < sum(member_counts) < 30 * len(lines)


@pytest.mark.parametrize("tile_lines, batch_rows", [(1024, 2), (4, 1000)])
def test_join_matches_brute_force(spark, settings, monkeypatch, tile_lines, batch_rows):
    monkeypatch.setattr(edit_join, "_BUCKET_ENTRIES", batch_rows)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = random.Random(0)
    tolerance = EditThreshold(3, 6)
    originals = (
        [generate_text(n, 1 + n % 5, "bb") for n in range(20)]
        + ["posted on 2020-01-01"] * 8
        + ["a" * 19]
    )
    lines = [damaged(rng.choice(originals), rng.randint(0, 5), rng) for _ in range(260)]
    first_indices = {line: lines.index(line) for line in lines}
    expected = []
    for line, idx in first_indices.items():
        for other, other_idx in first_indices.items():
            limit = min(len(line) // 6, len(other) // 6, 3)
            if (
                other_idx < idx
                and abs(len(line) - len(other)) <= limit
                and levenshtein(line, other) <= limit
            ):
                expected.append((line, other_idx, levenshtein(line, other)))
                break
    assert 60 < len(expected) < len(first_indices) - 60
    lines_df = spark.createDataFrame([*enumerate(lines)], "place long, line string")
    assert_same_rows(
        find_earliest_matches(lines_df, len(lines), tolerance, tile_lines), expected
    )


@hypothesis_settings(max_examples=300, deadline=None)
@given(
    st.text("ab\0", min_size=20, max_size=90),
    st.integers(0, 10),
    st.integers(0, 10),
    st.integers(),
)
def test_byte_distances_match_reference_levenshtein(line, edits, limit, seed):
    edited = damaged(line, edits, random.Random(seed))
    actual = LowerBoundFilter(pa.array([line, edited])).byte_distances(
        np.array([0, 1]), np.array([1, 0]), np.full(2, limit)
    )
    low_bytes = "".join(chr(ord(char) % 256) for char in edited)
    assert actual.tolist() == [min(levenshtein(line, low_bytes), limit + 1)] * 2
    assert actual.max() <= levenshtein(line, edited)


@hypothesis_settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(40, 6000), st.integers(0, 30), st.integers(0, 20)),
        min_size=1,
    ),
    st.integers(),
)
def test_byte_distances_handle_mixed_lengths_in_one_batch(pair_specs, seed):
    rng, lines, limits = random.Random(seed), [], []
    for length, edits, n_trimmed in pair_specs:
        period = rng.choice([3, length])
        line = ("".join(rng.choices("ab\0", k=period)) * (length // period + 1))[
            :length
        ]
        edited = (
            damaged(line[: length - n_trimmed], edits, rng)
            .encode("ascii", "replace")
            .decode()
            or "a"
        )
        lines += [line, edited]
        limits.append(
            min(rng.randint(0, 2 * (edits + n_trimmed)), len(line), len(edited))
        )
    left_indices = np.arange(0, len(lines), 2)
    actual = LowerBoundFilter(pa.array(lines)).byte_distances(
        left_indices, left_indices + 1, np.array(limits)
    )
    assert actual.tolist() == [*map(bounded_distance, lines[::2], lines[1::2], limits)]


def test_removes_near_duplicate_paragraph(spark):
    words = generate_text(4, 80).split()
    similar, dissimilar = (
        " ".join("WORD" if n % step == 1 else word for n, word in enumerate(words))
        for step in (30, 6)
    )
    docs = documents(spark, enumerate([" ".join(words), similar, dissimilar]))
    assert_same_rows(
        deduplicate_lines(docs).select("doc_id", "removed"),
        [(0, []), (1, [0]), (2, [])],
    )


@pytest.mark.parametrize("tile_lines", [4096, 16])
def test_edit_threshold_scales_with_line_length(spark, tile_lines):
    rng, lines = random.Random(0), []
    for length in (47, 62, 64, 79, 80, 110, 112, 175, 176, 250, 256, 400, 900):
        line, limit = (
            generate_text(length, 300, "aa" if length % 4 else "cc")[:length],
            length // 16,
        )
        lines += [
            line,
            *(damaged(line, rng.randint(1, 2 * limit), rng) for _ in range(16)),
        ]
        for edits in (limit, limit + 1):
            evenly_edited = "".join(
                "#" if n % (length // edits) == 3 else char
                for n, char in enumerate(line)
            )
            lines += [
                "<" * edits + line,
                line + ">" * edits,
                line[edits:],
                evenly_edited,
            ]
    lines = rng.sample(sorted(set(lines)), len(set(lines)))
    expected = []
    for idx, line in enumerate(lines):
        for other_idx, other in enumerate(lines[:idx]):
            if (
                distance := bounded_distance(
                    line, other, limit := min(len(line), len(other)) // 16
                )
            ) <= limit:
                expected.append((line, other_idx, distance))
                break
    assert sum(distance > 3 for *_, distance in expected) > 50
    lines_df = spark.createDataFrame([*enumerate(lines)], "place long, line string")
    assert_same_rows(
        find_earliest_matches(lines_df, len(lines), tile_lines=tile_lines), expected
    )


def test_splits_hot_keys_without_losing_matches(spark, monkeypatch):
    rng = random.Random(0)
    words = generate_text(0, 30).split()
    lines = []
    for _ in range(3000):
        pos = rng.randrange(30)
        random_word = "".join(rng.choices(string.ascii_letters, k=16))
        lines.append(" ".join([*words[:pos], random_word, *words[pos:]]))
    typos = {damaged(lines[idx], 2, rng) + "!": idx for idx in range(0, 3000, 20)}
    lines_df = spark.createDataFrame(
        [*enumerate([*lines, *typos])], "place long, line string"
    )

    def split_and_check_sizes(*args, split=edit_join.split_crowds, **kwargs):
        members = split(*args, **kwargs)
        assert members.filter("n_rows > 64").isEmpty()
        return members

    monkeypatch.setattr(edit_join, "split_crowds", split_and_check_sizes)
    matches = find_earliest_matches(
        lines_df, len(lines), EditThreshold(max_edits=3), tile_lines=512
    )
    assert_same_rows(matches.drop("distance"), typos.items())


@hypothesis_settings(max_examples=500, deadline=None)
@given(st.integers(30, 600), st.integers(0, 30), st.integers(0, 25), st.integers())
def test_lower_bound_filter_accepts_long_lines_at_exact_distance(
    length, edits, shift, seed
):
    line = "".join(random.Random(seed).choices(string.ascii_letters, k=length))
    edited = (
        damaged(line[shift:] + line[: shift // 2], edits, random.Random(seed)) or "a"
    )
    limits = np.full(2, bounded_distance(line, edited, 80))
    assert LowerBoundFilter(pa.array([line, edited])).passing(
        np.array([0, 1]), np.array([1, 0]), limits
    ).tolist() == [0, 1]


def test_lower_bound_filter_rejects_reordered_passages():
    head = generate_text(1, 80)
    tail = generate_text(2, 80, "bb")
    prefilter = LowerBoundFilter(
        pa.array([head + tail, tail + head, f"{head} and {tail}"])
    )
    assert prefilter.passing(
        np.array([0, 0]), np.array([1, 2]), np.full(2, len(head + tail) // 16)
    ).tolist() == [1]


@pytest.mark.parametrize("broadcast_rows", [0, frames.BROADCAST_ROWS])
def test_distributes_hot_key_probes_across_tiles(spark, monkeypatch, broadcast_rows):
    lines = generate_near_duplicates(0, 400)
    max_probe_counts = []

    def gather_spy(*args, gather=line_tiles._gather):
        tiles = gather(*args)
        max_probe_counts.append(
            tiles.selectExpr(
                "max(size(filter(members, member -> member.seeks)))"
            ).first()[0]
        )
        return tiles

    monkeypatch.setattr(line_tiles, "_gather", gather_spy)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    lines_df = spark.createDataFrame([*enumerate(lines)], "place long, line string")
    matches = find_earliest_matches(lines_df, len(lines), tile_lines=512)
    assert_same_rows(matches.drop("distance"), [(line, 0) for line in lines[1:]])
    assert max(max_probe_counts) < len(lines) // 4


def test_shared_filter_runs_at_most_three_jobs(spark):
    def hash_ids(batches):
        return (
            arrays.mix64(batch["id"].to_numpy().view(np.uint64)) for batch in batches
        )

    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "filter")
    with shared_filter(spark.range(5000), hash_ids, 5000) as uri:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        hits = KeyFilter(uri).may_hold(arrays.mix64(np.arange(10_000, dtype=np.uint64)))
    assert hits[:5000].all() and hits[5000:].mean() < 0.1
    assert 0 < len(get_job_ids("filter")) <= 3


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_keeps_only_first_occurrence_when_buckets_overflow(
    spark, settings, monkeypatch, batch_rows
):
    monkeypatch.setattr("blockreach.llm.line_repeats._BUCKET_OCCURRENCES", 10)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rng = random.Random(0)
    seen = set()
    rows = []
    expected = []
    for doc_id in [-(2**63), *range(-60, 60), 2**63 - 1, None]:
        lines = [rng.choice(["Home", str(rng.randrange(300))]) for _ in range(8)] + [
            f"id {doc_id}"
        ]
        removed = [
            n for n, line in enumerate(lines) if line in seen or line in lines[:n]
        ]
        seen.update(lines)
        rows += [(doc_id, "\n".join(lines))] * (copies := rng.randint(1, 3))
        expected += [(doc_id, removed)] * copies
    result = deduplicate_lines(documents(spark, rng.sample(rows, len(rows))))
    assert_same_rows(result.select("doc_id", "removed"), expected)


def test_join_avoids_all_pairs_comparison_of_near_duplicates(spark, join_rows):
    clusters = [
        generate_near_duplicates(seed, count)
        for seed, count in enumerate([40, 60, 400])
    ]
    lines = [line for cluster in clusters for line in cluster]
    lines_df = spark.createDataFrame([*enumerate(lines)], "place long, line string")
    expected = [
        (line, lines.index(original))
        for original, *duplicates in clusters
        for line in duplicates
    ]
    assert_same_rows(
        find_earliest_matches(lines_df, len(lines)).drop("distance"), expected
    )
    assert join_rows["pairs"] + join_rows["tiled"] < 4 * len(lines)


@pytest.mark.parametrize("length", [200, 800])
def test_join_prunes_pairs_that_only_share_a_phrase(spark, join_rows, length):
    phrase = generate_text(0, 20)[:45]
    positions = random.Random(0).choices(range(length - 45), k=400)
    lines = [
        f"{generate_text(n, 300)[:pos]}{phrase}{generate_text(-n, 300)}"[:length]
        for n, pos in enumerate(positions, 1)
    ]
    lines_df = spark.createDataFrame(
        [*enumerate([*lines, f"#{lines[7]}"])], "place long, line string"
    )
    assert_same_rows(
        find_earliest_matches(lines_df, len(lines)), [(f"#{lines[7]}", 7, 1)]
    )
    assert join_rows["pairs"] + join_rows["tiled"] < len(lines) // 2


@pytest.mark.parametrize(
    "tolerance",
    [
        EditThreshold(),
        EditThreshold(None, 7),
        EditThreshold(None, 30),
        EditThreshold(9),
    ],
)
def test_finds_all_matches_regardless_of_edit_positions(spark, tolerance):
    rng, lines, expected = random.Random(0), [], []
    for length in [*range(30, 500), *range(30, 500), 33_000]:
        line = "".join(rng.choices(string.ascii_letters + "éж語", k=length))
        limit, edited = int(tolerance.edits(np.int64(length))), list(line)
        # Inject the maximum number of typos, about one per segment, starting at a random offset and wrapping around.
        start, step = rng.randrange(length), rng.randint(
            tolerance.chars_per_edit * 3 // 4, tolerance.chars_per_edit
        )
        for pos in {(start + n * step) % length for n in range(limit)}:
            edited[pos] = rng.choice(
                ["#", "#", f"😀{edited[pos]}", f"{edited[pos]}#", ""]
            )
        lines += rng.sample([line, edited := "".join(edited)], 2)
        if (distance := bounded_distance(line, edited, limit)) <= tolerance.edits(
            np.int64(min(length, len(edited)))
        ):
            expected.append((lines[-1], len(lines) - 2, distance))
    assert len(expected) > 800
    lines_df = spark.createDataFrame([*enumerate(lines)], "place long, line string")
    assert_same_rows(find_earliest_matches(lines_df, 100_000, tolerance), expected)


def test_multi_pass_join_finds_all_matches_and_cleans_up_filter_files(
    spark, monkeypatch
):
    monkeypatch.setattr(edit_join, "BROADCAST_ROWS", 0, raising=False)
    originals = [generate_text(length, 300)[:length] for length in range(20, 900, 7)]
    near_duplicates = [line + "#" * (len(line) // 16) for line in originals]
    lines_df = spark.createDataFrame(
        [*enumerate(originals + near_duplicates)], "place long, line string"
    )
    initial_files = spark.sparkContext.listFiles
    matches = find_earliest_matches(lines_df, line_count=1_000_000)
    assert_same_rows(
        matches,
        [
            (edited, idx, edited.count("#"))
            for idx, edited in enumerate(near_duplicates)
        ],
    )
    assert spark.sparkContext.listFiles == initial_files
    assert not list(
        Path(resolve_filesystem(get_checkpoint_folder(spark))[1]).glob("*/key-filter-*")
    )


def test_removes_exact_and_near_duplicates_in_edge_case_rows(spark):
    line_a = generate_text(1, 12)
    line_b = generate_text(2, 12)
    long_line = generate_text(3, 200_000)
    cases = [
        ((5, f"{line_a}\n\nYes.\n{line_a}\n "), (f"{line_a}\n\nYes.\n ", 5, [3])),
        (
            (6, f"X{line_a[1:]}!\nYet.\n\nYes.\n{line_b}"),
            (f"Yet.\n\n{line_b}", 5, [0, 3]),
        ),
        ((7, f"{line_b} 1234"), (f"{line_b} 1234", 1, [])),
        ((8, f"{line_b}\r\n\n{line_a}"), ("", 3, [0, 2])),
        ((None, f"{line_b}\nno id"), ("no id", 2, [0])),
        ((1, long_line), (long_line, 1, [])),
        ((2, f"a{long_line[:500_000]}é{long_line[500_000:-1]}\nend"), ("end", 2, [0])),
        ((3, None), (None, 0, [])),
        ((4, ""), ("", 0, [])),
        *[((9, "the same row twice"), ("the same row twice", 1, []))] * 2,
    ]
    docs = with_clashing_columns(documents(spark, [row for row, _ in cases]))
    expected = [(row[0], *result) for row, result in cases]
    assert_same_rows(deduplicate_lines(docs), expected)
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text", "lines"),
        [(*row[:2], "extra") for row in expected if row[0] != 8],
    )


def test_scans_documents_once_to_extract_lines_and_once_to_rewrite(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 12)}\n{generate_text(0, 9, 'bb')}")
            for n in range(10)
        ],
    )
    result = deduplicate_lines(docs.mapInArrow(count_rows, docs.schema)).collect()
    assert {row.doc_id: row.removed for row in result} == {
        n: [1] if n else [] for n in range(10)
    }
    assert rows_read.value == 20


def test_empty_table(no_docs):
    assert drop_duplicate_lines(no_docs).collect() == []


def find_unmatched_lines(lines: list[str]) -> set[str]:
    """Return the distinct lines that match no earlier line.

    Candidates are pruned by shared 8-grams, since each edit changes at most one of a line's disjoint segments.
    """
    ngram_index, unmatched = defaultdict(list), set()
    for line in dict.fromkeys(lines):
        overlaps = Counter(
            other
            for pos in range(0, len(line) - 7, 8)
            for other in ngram_index[line[pos : pos + 8]]
        )
        limits = {
            other: min(len(line), len(other)) // 16
            for other, n in overlaps.items()
            if n >= len(line) // 16
        }
        if all(
            bounded_distance(line, other, limit) > limit
            for other, limit in limits.items()
        ):
            unmatched.add(line)
        for ngram in {line[pos : pos + 8] for pos in range(len(line) - 7)}:
            ngram_index[ngram].append(line)
    return unmatched


def test_keeps_one_copy_of_each_unmatched_sample_line(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    input_lines = [
        line for _, text in rows for line in text.split("\n") if line.strip()
    ]
    result = queries.deduplicated_lines(spark, sample_dir).collect()
    output_lines = [
        line for row in result for line in row.text.split("\n") if line.strip()
    ]
    assert (
        len(set(output_lines))
        == len(output_lines)
        == sum(row.n_lines - row.n_removed for row in result)
    )
    assert set(output_lines) == find_unmatched_lines(input_lines)
