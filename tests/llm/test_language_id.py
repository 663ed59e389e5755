"""Tests for language identification with a conditional random field (CRF)."""

import math
import re
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from blockreach.llm import queries
from blockreach.llm.language_id import fit_tagger, forward_backward, tag_languages
from tests.llm.corpus import documents, generate_text, read_rows


@pytest.fixture(scope="module")
def tagger(odd_docs):
    return fit_tagger(odd_docs)


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    emissions = rng.random((10, 3))
    transitions = rng.random((3, 3))
    offsets = np.array([0, 4, 5, 10])
    expected = np.zeros_like(emissions)
    for start, end in pairwise(offsets):
        for labels in product(range(3), repeat=end - start):
            indices = range(start, end), labels
            expected[indices] += emissions[indices].prod() * math.prod(
                transitions[pair] for pair in pairwise(labels)
            )
    posterior = np.multiply(*forward_backward(emissions, transitions, offsets))
    assert np.allclose(
        posterior / posterior.sum(1, keepdims=True),
        expected / expected.sum(1, keepdims=True),
    )


def test_self_transitions_have_highest_weight(tagger):
    assert tagger.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_splits_code_switched_text_into_language_spans(spark, tagger):
    parts = [
        ("cc", generate_text(1, 8, "cc")),
        ("aa", generate_text(2, 300, "aa")),
        ("bb", generate_text(3, 5, "bb").title()),
    ]
    text = "1. " + " - ".join(part for _, part in parts)
    (row,) = tag_languages(documents(spark, [(1, text)]), tagger).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(300 / 313, abs=0.02))


def test_prediction_uses_full_text(spark, tagger):
    text = f"{generate_text(1, 4000, 'aa')} {generate_text(2, 5000, 'bb')}"
    assert (
        tag_languages(documents(spark, [(1, text)]), tagger).first().lang_pred == "bb"
    )


def test_handles_edge_case_rows(odd_docs, odd_rows, tagger):
    tagged = tag_languages(odd_docs, tagger).collect()
    assert len(tagged) == len(odd_rows)
    for row in tagged:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
        elif len(row.text) > 50:
            assert row.lang_pred == row.lang and 0 < row.score <= 1


def test_fit_does_not_depend_on_partitioning(odd_docs, tagger):
    assert np.array_equal(fit_tagger(odd_docs.repartition(5)).weights, tagger.weights)


def test_empty_tables(odd_docs, no_docs, tagger):
    assert tag_languages(no_docs, tagger).collect() == []
    untrained_predictions = tag_languages(odd_docs, fit_tagger(no_docs))
    assert untrained_predictions.select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]


def test_held_out_accuracy(spark, sample_dir):
    true_langs = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        n for n in true_langs if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) > 0.98


def test_word_accuracy_on_held_out_code_switched_text(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    held_out = docs.filter("doc_id % 2 = 1").select("lang", "text").collect()
    words = [
        (lang, word)
        for lang, text in held_out
        for word in re.findall(r"[^\W\d_]+", text)[-6:]
    ]
    code_switched_df = documents(spark, [(1, " ".join(word for _, word in words))])
    row = tag_languages(
        code_switched_df, fit_tagger(docs.filter("doc_id % 2 = 0"))
    ).first()
    labels = [
        span.lang for span in row.spans for _ in row.text[span.start : span.end].split()
    ]
    assert (
        np.mean([label == lang for label, (lang, _) in zip(labels, words, strict=True)])
        > 0.85
    )
