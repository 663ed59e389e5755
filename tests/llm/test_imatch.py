"""Tests for I-Match fingerprints."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from blockreach.llm.imatch import (
    MIN_TERMS,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_text

ROWS = [(n, f"the {generate_text(n, 400)}") for n in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, ROWS))


def compare(spark, lexicon, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    pairs_df = with_fingerprint(
        with_fingerprint(pairs_df, lexicon, "one", "first"), lexicon, "other", "second"
    )
    return [
        row[0]
        for row in pairs_df.select(fingerprint_similarity("first", "second")).collect()
    ]


def test_fingerprint_ignores_order_case_and_terms_outside_idf_range(spark, lexicon):
    text = ROWS[0][1]
    variants = [
        " ".join(reversed(text.split())),
        f"{text.upper()}, {text}!",
        f"{text[4:]} ka serial0815",
    ]
    assert compare(spark, lexicon, [(text, variant) for variant in variants]) == [
        1,
        1,
        1,
    ]


def test_similarity_increases_with_term_overlap(spark, lexicon):
    def mean_similarity(overlap: int) -> float:
        pairs = [
            (
                text,
                " ".join(
                    [*text.split()[:overlap], generate_text(-1 - n, 400 - overlap)]
                ),
            )
            for n, text in ROWS[:60]
        ]
        return np.mean(compare(spark, lexicon, pairs))

    assert [mean_similarity(overlap) for overlap in (0, 200, 380)] == pytest.approx(
        [0, 0.3, 0.85], abs=0.08
    )


def test_fingerprints_match_iff_selected_terms_match(odd_docs, odd_rows):
    def extract_terms(text: str | None) -> frozenset:
        return frozenset(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    doc_freqs = Counter(term for row in odd_rows for term in extract_terms(row[1]))
    vocab = {
        term
        for term, count in doc_freqs.items()
        if count > 1 and math.log(len(odd_rows) / count) >= 2
    }
    lexicon = build_lexicon(odd_docs)
    assert sorted(row.n_rows for row in lexicon.terms.collect()) == sorted(
        doc_freqs[term] for term in vocab
    )

    result = [
        (extract_terms(row.text), row.fingerprint)
        for row in with_fingerprint(odd_docs, lexicon).collect()
    ]
    pairs = {
        (terms & vocab if len(terms & vocab) >= MIN_TERMS else terms, fingerprint)
        for terms, fingerprint in result
    }
    assert len(result) == len(odd_rows) and (frozenset(), "0" * 16) in pairs
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_non_broadcast_lexicon_matches_broadcast_lexicon(odd_docs):
    non_broadcast_lexicon = build_lexicon(odd_docs, broadcast_terms=5)
    assert non_broadcast_lexicon.copy is None
    assert_same_rows(
        with_fingerprint(odd_docs, non_broadcast_lexicon),
        with_fingerprint(odd_docs, build_lexicon(odd_docs)),
    )


def test_empty_tables(spark, no_docs):
    lexicon = build_lexicon(no_docs)
    assert with_fingerprint(no_docs, lexicon).collect() == []
    assert compare(
        spark, lexicon, [(None, ""), ("a b", "b a"), ("a", None), ("a", "b")]
    ) == [1, 1, 0, 0]
