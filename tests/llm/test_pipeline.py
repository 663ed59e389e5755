"""Tests for the corpus pipeline stages, using injected test cases, edge-case rows and empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMA,
    documents,
    generate_near_duplicates,
    paragraphs,
    generate_text,
    table,
)

ITEM = generate_text(-1, 40)
FOOTER = "All rights reserved by the made-up publishers, {}."
CLEAN = [(n, f"{paragraphs(n, 8)}\n{FOOTER.format(2000 + n % 20)}") for n in range(120)]
JUNK = [(n, paragraphs(n, 8).replace(" ", " | ")) for n in range(200, 220)]
# Otherwise fluent texts with a synthetic insult inserted.
TOXIC = [(n, paragraphs(n, 8).replace(".", " blockhead.", 2)) for n in range(220, 250)]
INJECTED_ROWS = [
    (300, CLEAN[5][1]),
    (301, CLEAN[0][1].replace("\n", " ")),
    (302, f"{paragraphs(302, 8)}\n{ITEM}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("pipeline")
    labeled_ids = [*range(60), *range(200, 210), *range(220, 240)]
    pq.write_table(
        table(CLEAN + JUNK + TOXIC + INJECTED_ROWS), path / "documents.parquet"
    )
    labels = [
        {
            "doc_id": n,
            "quality": int(n not in dict(JUNK)),
            "toxic": int(n in dict(TOXIC)),
        }
        for n in labeled_ids
    ]
    pq.write_table(pa.Table.from_pylist(labels), path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_its_target_documents(spark, folder, tmp_path):
    docs, removed_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        removed_ids[name] = sorted(
            row.doc_id for row in input_docs.join(docs, "doc_id", "left_anti").collect()
        )
    assert list(removed_ids.values()) == [
        [n for n, _ in JUNK + TOXIC],
        [300],
        [301],
        [302],
    ]


def test_run_returns_clean_corpus(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*SCHEMA.names, "copy"]
    texts = [CLEAN[0][1], *(paragraphs(n, 8) for n in range(1, 120))]
    expected = [(n, text, len(text)) for n, text in enumerate(texts)]
    assert (
        result.select("doc_id", "text", "n_chars").orderBy("doc_id").collect()
        == expected
    )


def test_line_dedup_comparisons_are_linear_in_near_duplicate_count(
    spark, folder, join_rows
):
    notices = generate_near_duplicates(7, 80)
    docs = documents(
        spark,
        [(n, f"{paragraphs(n, 1)}\n{notice}") for n, notice in enumerate(notices)],
    )
    result = (
        corpus_pipeline.remove_repeated_lines(spark, docs, folder)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        paragraphs(n, 1) + f"\n{notices[0]}" * (n == 0) for n in range(80)
    ]
    assert join_rows["pairs"] + join_rows["tiled"] < 4 * len(notices)


def test_line_dedup_does_not_expand_large_cluster_per_segment(spark, folder, join_rows):
    notices = generate_near_duplicates(8, 600)
    result = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, enumerate(notices)), folder
    )
    assert result.select("doc_id", "text").collect() == [(0, notices[0])]
    assert 0 < join_rows["members"] < 15 * len(notices)


# `gone` holds the edge-case IDs each stage must remove. It is None for mixing, which may drop other rows too.
@pytest.mark.parametrize(
    "stage, gone",
    [
        *zip(
            dict(corpus_pipeline.STAGES).values(),
            [{100, 101, 102}, {108}, {101, 102, 108}, set(), None],
        )
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, odd_rows, no_docs, stage, gone
):
    result = stage(spark, odd_docs, folder)
    assert result.columns == odd_docs.columns
    output_rows = result.select("doc_id", "doc_key", "size").collect()
    assert {row[1:] for row in output_rows} == {("extra", "extra")}
    removed_ids = {row[0] for row in odd_rows} - {row.doc_id for row in output_rows}
    assert removed_ids >= {100, 101, 102} if gone is None else removed_ids == gone
    assert stage(spark, no_docs, folder).collect() == []
