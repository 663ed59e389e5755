"""Tests for language model scoring with a log-frequency Bloom filter."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from blockreach.llm import bloom, language_model, mapped_files, queries
from blockreach.llm.language_model import train_model
from blockreach.llm.perplexity import score_documents
from tests.compare import assert_same_rows
from tests.llm.corpus import SYLLABLES, documents, generate_text, read_rows


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(train_texts: list[str], rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, n_tokens, n_known, base_score) for each row, using exact unigram counts."""
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    per_doc = [(row[0], [counts[token] for token in tokens(row[1])]) for row in rows]
    return [
        (
            n,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 0.1) / total) for c in freqs),
        )
        for n, freqs in per_doc
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(1.8, 40_000)
    counts[20_000:] = 0
    blocks = bloom.build(keys[:20_000], counts[:20_000])
    estimates = bloom.read(
        blocks, np.array([0, len(blocks)]), np.zeros(len(keys), int), keys
    )
    assert (estimates >= counts).all()
    assert np.mean(estimates > np.ceil(1.5 * counts)) < 0.015


def test_packed_keys_build_same_filter_and_use_less_space():
    keys = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    counts = np.ones(200_000, int)
    packed = bloom.pack_singletons(keys, 512)
    unpacked = np.concatenate([*map(bloom.unpack_singles, packed)])
    assert np.array_equal(bloom.build(unpacked, counts), bloom.build(keys, counts))
    assert len(pa.compress(b"".join(packed), "snappy")) < 0.65 * keys.nbytes


def test_multi_pass_training_matches_single_pass(spark, monkeypatch):
    docs = documents(spark, [(n, generate_text(n % 250, 200)) for n in range(300)])
    single_pass_shards = sorted(train_model(docs).shards.collect())
    monkeypatch.setattr(language_model, "_ONE_WAVE_TOKENS", 0)
    assert sorted(train_model(docs).shards.collect()) == single_pass_shards


def test_copies_model_to_executors_only_if_directory_is_not_mounted(spark, monkeypatch):
    docs = documents(spark, [(1, "a b c"), (2, "a b d")])
    model = train_model(docs)
    initial_file_count = len(spark.sparkContext.listFiles)
    mounted_scores = sorted(score_documents(docs, model).collect())
    assert len(spark.sparkContext.listFiles) == initial_file_count
    monkeypatch.setattr(mapped_files, "is_mounted", lambda uri: False)
    assert sorted(score_documents(docs, model).collect()) == mounted_scores
    assert len(spark.sparkContext.listFiles) == initial_file_count + 1


def test_short_text_probabilities_sum_to_at_most_one(spark):
    rng = np.random.default_rng(0)
    words = SYLLABLES["aa"][:3]
    train_texts = [
        " ".join(rng.choice(words, rng.integers(0, 3), p=[0.7, 0.2, 0.1]))
        for _ in range(2000)
    ]
    all_texts = [""]
    for text in all_texts:
        if text.count(" ") < 6:
            all_texts += [f"{text} {word}" for word in words]
    model = train_model(documents(spark, enumerate(train_texts)))
    scores = score_documents(documents(spark, enumerate(all_texts)), model).collect()
    assert 0.6 < sum(10**row.score for row in scores) <= 1


def test_word_order_affects_model_score_but_not_unigram_baseline(spark):
    model = train_model(
        documents(spark, [(n, "the cat sat on the mat") for n in range(20)])
    )
    docs = documents(
        spark, [(1, "The cat sat on the mat"), (2, "mat the on sat cat the")]
    )
    fluent, shuffled = score_documents(docs, model).orderBy("doc_id").collect()
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score < fluent.score < 0


def test_score_includes_discounted_singleton_ngrams(spark):
    model = train_model(documents(spark, [(1, "a b c"), (2, "a b d")]))
    row = score_documents(documents(spark, [(3, "a b c")]), model).first()
    p_seen_once, p_seen_twice = 1.1 / 8.6, 2.1 / 8.6
    p_a = (1.25 + 0.75 * p_seen_twice) / 2
    p_b = (1.25 + 0.75 * p_a) / 2
    p_c = (0.25 + 1.5 * (0.25 + 1.5 * p_seen_once) / 2) / 2
    p_end = 0.25 + 0.75 * (0.25 + 0.75 * p_seen_twice)
    assert row.score == pytest.approx(math.log10(p_a * p_b * p_c * p_end))


def test_scores_edge_case_rows_with_and_without_broadcast(odd_docs, odd_rows):
    model = train_model(odd_docs.filter("source = 's2' OR source IS NULL"))
    train_texts = [text for _, text, _, source in odd_rows if source in ("s2", None)]
    scored = score_documents(odd_docs, model)
    assert_same_rows(
        scored.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_unigram_scores(train_texts, odd_rows),
    )
    assert all(-math.inf < row.score < 0 for row in scored.select("score").collect())
    assert_same_rows(score_documents(odd_docs, model, broadcast_bytes=0), scored)


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_empty_tables(spark, no_docs, broadcast_bytes):
    model = train_model(no_docs)
    assert score_documents(no_docs, model, broadcast_bytes).collect() == []
    row = score_documents(
        documents(spark, [(1, "two words")]), model, broadcast_bytes
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_query_returns_exact_counts_and_beats_baseline_on_held_out_text(
    spark, sample_dir
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    result = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in result],
        reference_unigram_scores(train_texts, rows),
    )
    assert {row.train_tokens for row in result} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert np.mean([row.score > row.base_score for row in result if row.held_out]) > 0.7
