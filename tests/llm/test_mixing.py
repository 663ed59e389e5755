"""Tests for source mixing with the cube method of balanced sampling."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from blockreach.llm import cube, mixing, queries
from blockreach.llm.frames import repeat_rows
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, read_rows

WEIGHTS = (5, 2, 1)


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_capped_targets(sizes: dict) -> dict:
    """Compute source targets by iteratively capping them at 3x the source size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: WEIGHTS[rank % 3] for rank, name in enumerate(names)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            over_cap := [
                name for name in weights if scale * weights[name] > 3 * sizes[name]
            ]
        ):
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del weights[name]


def check_mix(result: list, rows: list[tuple]) -> dict:
    """Validate a mix against its input and return the relative error of each source with a nonzero target.

    `result` holds (doc_id, size, source_size, target, source, copies) and `rows` holds (doc_id, text, source).
    """
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += size(text)
    targets = reference_capped_targets(sizes)
    expected = [
        (doc_id, size(text), sizes[source], float(targets[source]), source)
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:5] for row in result], expected)
    for row in result:
        assert 0 <= row.copies <= 3
        by_source[row.source].append(row)
    errors = {
        name: abs(sum(row.size * row.copies for row in group) - targets[name])
        for name, group in by_source.items()
    }
    assert all(
        errors[name] <= max(row.size for row in group) / 2 + 1e-6
        for name, group in by_source.items()
    )
    return {name: errors[name] / target for name, target in targets.items() if target}


def get_copies_per_row(plan):
    return mixing.copies_per_row(plan).select(
        "doc_key.doc_id", "size", "source_size", "target", "source", "copies"
    )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.sort(rng.integers(1, 60, 24) // 3 + 1).astype(float)
    probs = rng.uniform(0.1, 0.9, 24)
    trials = [
        cube.run_final_flight_phase(
            cube.run_fast_flight_phase(probs, sizes, 8, rng), sizes, rng
        )
        for _ in range(1500)
    ]
    assert (
        max(len(cube.find_undecided_units(trial)) for trial in trials)
        <= cube.NUM_CONSTRAINTS
    )
    assert np.allclose(np.sum(trials, axis=1), probs.sum()) and np.allclose(
        trials @ sizes, probs @ sizes
    )
    assert np.abs(np.mean(trials, axis=0) - probs).max() < 0.05


def test_landing_phase_balances_total_size_and_unit_count():
    # The target is half the total: three units and 16 words. The largest unit alone has 16 words but is two units short.
    sizes = np.array([1.0, 2, 3, 4, 6, 16])
    selected = cube.run_landing_phase(np.full(6, 0.5), sizes)
    assert abs(selected @ sizes - 16) == 1 and abs(selected.sum() - 3) == 1


def test_sample_sources_are_within_one_percent_of_targets(spark, sample_dir):
    result = (
        queries.source_mix(spark, sample_dir)
        .filter("taken = size * copies")
        .drop("taken")
        .collect()
    )
    relative_errors = check_mix(
        result, read_rows(sample_dir, "documents", "doc_id", "text", "source")
    )
    assert max(relative_errors.values()) < 0.01


def test_balances_skewed_source_across_blocks_regardless_of_partitioning(spark):
    rows = [
        (n, "w " * (1 + n * n % 97), "aa", "hot" if n % 5 else f"s{n % 3}")
        for n in range(3000)
    ]
    weights = mixing.cycling_weights(*WEIGHTS)
    plans = [
        mixing.plan_mix(documents(spark, rows, partitions), weights, block_docs=128)
        for partitions in (1, 7)
    ]
    result = get_copies_per_row(plans[0]).collect()
    assert (
        max(
            check_mix(
                result, [(n, text, source) for n, text, _, source in rows]
            ).values()
        )
        < 0.005
    )
    hot = [row for row in result if row.source == "hot"]
    assert sum(row.copies for row in hot) == pytest.approx(
        len(hot) * hot[0].target / hot[0].source_size, abs=2
    )
    assert_same_rows(get_copies_per_row(plans[1]), result)


def test_plans_and_applies_mix_for_edge_case_rows(odd_docs, odd_rows):
    plan = mixing.plan_mix(odd_docs, mixing.cycling_weights(*WEIGHTS))
    result = get_copies_per_row(plan).collect()
    check_mix(result, [(doc_id, text, source) for doc_id, text, _, source in odd_rows])
    mixed_df = mixing.apply_mix(odd_docs, plan)
    assert mixed_df.columns == odd_docs.columns
    copy_counts = Counter((row.doc_id, size(row.text)) for row in mixed_df.collect())
    assert copy_counts == Counter(
        (row.doc_id, row.size) for row in result for _ in range(row.copies)
    )


def test_downsamples_with_fixed_weights(spark):
    rows = [
        (n, "ten words " * 5, "aa", source)
        for n, source in enumerate(["a", None, "unlisted"] * 40)
    ]
    plan = mixing.plan_mix(
        documents(spark, rows), mixing.fixed_weights({"a": 3, None: 1}), share=0.5
    )
    assert_same_rows(
        plan.groupBy("source").sum("copies"), [("a", 45), (None, 15), ("unlisted", 0)]
    )


def test_repeat_rows_handles_zero_one_and_large_counts(spark):
    repeated = repeat_rows(
        spark.createDataFrame([(0,), (1,), (20_001,)], "n long"), "n", "number"
    ).collect()
    assert sorted(repeated) == [(1, 0), *((20_001, number) for number in range(20_001))]


def test_empty_table(no_docs):
    assert (
        mixing.apply_mix(
            no_docs, mixing.plan_mix(no_docs, mixing.cycling_weights(1))
        ).collect()
        == []
    )
