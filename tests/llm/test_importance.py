"""Tests for quality filtering by importance resampling."""

import math

import numpy as np
import pytest

from blockreach.llm import queries
from blockreach.llm.importance import gumbel_noise, kth_largest, resample
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, paragraphs, read_rows


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, good boolean")


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    keys = sorted(
        [1e9, -1e9, *[0.5] * 40, *np.random.default_rng(0).normal(size=200).tolist()],
        reverse=True,
    )
    df = (
        spark.createDataFrame([(key,) for key in [*keys, None]], "key double")
        .coalesce(2)
        .cache()
    )
    assert [kth_largest(df, k) for k in (0, 1, 80, 200, 999)] == [
        math.inf,
        keys[0],
        keys[79],
        keys[199],
        keys[-1],
    ]


def test_gumbel_max_samples_in_proportion_to_weights(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'text' AS text")
    keys = docs.select(gumbel_noise(0)).toArrow()[0].to_numpy().reshape(-1, 3) + np.log(
        [1, 3, 6]
    )
    assert np.bincount(keys.argmax(axis=1)) / len(keys) == pytest.approx(
        [0.1, 0.3, 0.6], abs=0.015
    )


def test_held_out_accuracy(spark, sample_dir):
    train_labels = queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    train_labels = train_labels.filter("doc_id % 2 = 0")
    report = resample(
        queries.read_table(spark, sample_dir, "documents"), train_labels
    ).report
    selected = dict(report.select("doc_id", "selected").collect())
    held_out = [
        row
        for row in read_rows(sample_dir, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    assert np.mean([selected[doc_id] for doc_id, quality in held_out if quality]) > 0.97
    assert (
        np.mean([selected[doc_id] for doc_id, quality in held_out if not quality]) < 0.1
    )


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, sample_dir):
    train_labels = queries.good_text_labels(spark, sample_dir).filter("doc_id % 4 > 0")
    report = resample(
        queries.read_table(spark, sample_dir, "documents"), train_labels
    ).report
    selected = dict(report.select("doc_id", "selected").collect())
    held_out = [
        row
        for row in read_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
        if row[0] % 4 == 0
    ]
    assert (
        np.mean(
            [
                selected[doc_id]
                for doc_id, quality, toxic in held_out
                if quality and not toxic
            ]
        )
        > 0.97
    )
    assert (
        np.mean([selected[doc_id] for doc_id, quality, _ in held_out if not quality])
        < 0.1
    )
    assert np.mean([selected[doc_id] for doc_id, _, toxic in held_out if toxic]) < 0.4


def test_drops_document_with_toxic_word_unless_diluted_by_length(spark):
    # "blockhead" is the placeholder toxic word; "quokka" is a rare word in the near-duplicates of one toxic document.
    clean = [(n, paragraphs(n, 6)) for n in range(200)]
    clean += [
        (200, f"{paragraphs(200, 2000)} blockhead"),
        (201, f"{paragraphs(201, 6)} quokka"),
    ]
    toxic = [
        (n, paragraphs(n, 6).replace(".", " blockhead.", 1)) for n in range(300, 360)
    ]
    near_duplicates = [
        (n, f"{toxic[0][1]} quokka {paragraphs(n, 1)}") for n in range(400, 430)
    ]
    train_labels = labels(
        spark, [(n, n < 300) for n in [*range(150), *range(300, 330), *range(400, 430)]]
    )
    docs = documents(spark, clean + toxic + near_duplicates)
    assert_same_rows(
        docs.filter(resample(docs, train_labels).accepts).select("doc_id", "text"),
        clean,
    )


def test_drops_low_quality_text_but_keeps_heavily_duplicated_clean_text(spark):
    clean = [(n, paragraphs(min(n, 200), 6)) for n in range(400)]
    low_quality = [
        (n, paragraphs(n, 6).upper().replace(" ", "!! ")) for n in range(400, 440)
    ]
    train_labels = labels(
        spark, [(n, n < 400) for n in [*range(100), *range(400, 420)]]
    )
    docs = documents(spark, clean + low_quality)
    assert_same_rows(
        docs.filter(resample(docs, train_labels).accepts).select("doc_id", "text"),
        clean,
    )


def test_samples_exactly_k_rows_regardless_of_partitioning(spark):
    rows = [(n, paragraphs(n, 2)) for n in range(90)]
    train_labels = labels(spark, [(n, True) for n in range(30)])
    reports = [
        resample(documents(spark, rows, partitions), train_labels, k=25).report
        for partitions in (1, 5)
    ]
    assert reports[0].filter("selected").count() == 25
    assert_same_rows(*reports)


@pytest.mark.parametrize(
    "known",
    [[], [(None, False), (1, None), (2, True), (2, True), (100, True), (999, False)]],
)
def test_keeps_all_non_blank_documents_without_negative_examples(
    spark, odd_docs, odd_rows, known
):
    result = resample(odd_docs, labels(spark, known))
    expected = [(doc_id, bool(text and text.strip())) for doc_id, text, *_ in odd_rows]
    assert_same_rows(result.report.select("doc_id", "selected"), expected)
    assert_same_rows(
        odd_docs.filter(result.accepts).select("doc_id"),
        [row[:1] for row in expected if row[1]],
    )


@pytest.mark.parametrize("k", [None, 3])
def test_empty_table(spark, no_docs, k):
    assert resample(no_docs, labels(spark, [(1, True)]), k).report.collect() == []
