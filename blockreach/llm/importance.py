"""Quality filtering by importance resampling.

Two generative models of hashed n-grams are fitted, one on text labelled good and one on the raw
corpus. A document's importance weight is the ratio of its probabilities under them. Adding Gumbel
noise to the log weights and keeping the top k samples without replacement in proportion to the
weights (Xie, Santurkar, Ma and Liang, "Data selection for language models via importance
resampling", 2023).

Texts are assigned to folds by hash and scored with out-of-fold counts, so neither a text's own
label nor any number of exact duplicates can affect its n-gram ratios.

Smoothing would mask a few insults in otherwise fluent prose, so the target model assigns near-zero
probability to penalized tokens: those that occur in many bad examples but almost never in good ones.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import named
from blockreach.llm import arrays
from blockreach.llm.words import (
    build_byte_classes,
    batch_chunks,
    split_words,
    make_text_udf,
)
from blockreach.scratch import drop_materialized, materialize

NUM_BUCKETS = 1 << 16
NUM_FOLDS = 4

# Weights are normalized to a passage of this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 1024

_WORDS_AND_PUNCTUATION = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]", rb"\S")

# Pseudo-counts that smooth rare buckets towards a neutral ratio, and short texts towards typical good text.
_BUCKET_PRIOR, _TEXT_PRIOR = 8, 32

# Log ratios are summed as fixed-point integers, so that every pass gives exactly the same weight.
_FIXED_POINT_UNIT = 2.0**-20
_HISTOGRAM_BINS = 4096

# Thresholds for penalizing a token: the minimum ratio of its frequency in bad text to good, and the maximum p-value.
_SHUNNED_RARITY, _SHUNNED_CHANCE = 100, 1e-6
_PENALTY_LOG_RATIO = -256
_MAX_PENALIZED_TOKENS = 1 << 16


class ResamplingResult(NamedTuple):
    """A per-row ``report``, and an ``accepts`` predicate that selects the same sample from the corpus."""

    report: DataFrame
    accepts: Column


class _Tokens(NamedTuple):
    """Hashes of each token, its preceding token and its containing text, plus each text's token bounds."""

    hashes: np.ndarray
    previous: np.ndarray
    in_text: np.ndarray
    bounds: np.ndarray


def _tokenize(texts: pa.Array) -> _Tokens:
    """Split texts into words and runs of punctuation, preserving case."""
    words = split_words(texts, _WORDS_AND_PUNCTUATION, lower=False)
    hashes = words.hashes()
    token_counts = np.diff(words.bounds)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][token_counts > 0]] = 0
    text_hashes = np.repeat(
        arrays.mix64(arrays.sum_groups(hashes, words.bounds)), token_counts
    )
    return _Tokens(hashes, prev_hashes, text_hashes, words.bounds)


def _ngram_buckets(tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram buckets, offset by fold, and the bounds of each text's buckets.

    All bigrams that repeat a token share one bucket, since repetition is a feature regardless of the word.
    """
    bigram_hashes = np.where(
        tokens.hashes == tokens.previous,
        0,
        arrays.hash_pair(tokens.previous, tokens.hashes),
    )
    buckets = (tokens.in_text % NUM_FOLDS * NUM_BUCKETS)[:, None] + np.column_stack(
        [tokens.hashes, bigram_hashes]
    ) % NUM_BUCKETS
    return buckets.ravel().view(np.int64), 2 * tokens.bounds


def _count_ngrams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each fold's out-of-fold bucket counts, for all texts and for the ``good`` texts only."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_FOLDS * NUM_BUCKETS, np.int64)
        for chunk in batch_chunks(batches, "text"):
            buckets, bounds = _ngram_buckets(_tokenize(chunk["text"]))
            is_good = np.repeat(
                chunk["good"].fill_null(False).to_numpy(False), np.diff(bounds)
            )
            np.add.at(counts, 2 * buckets + is_good, 1)
        raw = counts[::2] + counts[1::2]
        target = counts[1::2]
        nonzero_idx = np.flatnonzero(raw)
        yield pa.record_batch(
            {
                "bucket": nonzero_idx,
                "raw": raw[nonzero_idx],
                "target": target[nonzero_idx],
            }
        )

    partial_counts = docs.select("text", "good").mapInArrow(
        count_buckets, "bucket bigint, raw bigint, target bigint"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(*named(raw="sum(raw)", target="sum(target)"))
        .toArrow()
    )
    in_fold_counts = (
        np.bincount(totals["bucket"], totals[model], NUM_FOLDS * NUM_BUCKETS)
        for model in ("raw", "target")
    )
    raw, target = (counts.reshape(NUM_FOLDS, NUM_BUCKETS) for counts in in_fold_counts)
    return raw.sum(axis=0) - raw, target.sum(axis=0) - target


def _compute_token_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's total and bad occurrence counts, with bitmaps of the bad ones' hashed texts and contexts."""
    for chunk in batch_chunks(batches, "text", 2 << 20):
        tokens = _tokenize(chunk["text"])
        token_idx, vocab = pd.factorize(tokens.hashes.view(np.int64))
        is_bad = np.repeat(~chunk["good"].to_numpy(False), np.diff(tokens.bounds))
        stats = {
            "token": vocab,
            "uses": np.bincount(token_idx),
            "bad": np.bincount(token_idx[is_bad], minlength=len(vocab)),
        }
        for name, hashes in {
            "texts": tokens.in_text,
            "contexts": tokens.previous,
        }.items():
            stats[name] = np.zeros(len(vocab), np.int64)
            np.bitwise_or.at(
                stats[name],
                token_idx[is_bad],
                1 << (hashes[is_bad] % 64).view(np.int64),
            )
        yield pa.record_batch(stats)


def _find_penalized_tokens(labelled_docs: DataFrame) -> np.ndarray:
    """Return the hashes of tokens that occur almost only in bad examples, capped at the most frequent.

    The evidence against a token is the smaller of its distinct text and context counts in bad examples.
    A single bad text therefore cannot get its words penalized, however often it is duplicated or edited.
    """
    schema = "token bigint, uses bigint, bad bigint, texts bigint, contexts bigint"
    evidence = "least(bit_count(bit_or(texts)), bit_count(bit_or(contexts)))"
    partial_stats = labelled_docs.select("text", "good").mapInArrow(
        _compute_token_stats, schema
    )
    totals = partial_stats.groupBy("token").agg(
        *named(uses="sum(uses)", bad="sum(bad)", evidence=evidence)
    )
    totals = materialize(totals, "tokens")
    bad_fraction = totals.selectExpr("nvl(try_divide(sum(bad), sum(uses)), 0)").first()[
        0
    ]
    is_rare_in_good = f"{_SHUNNED_RARITY} * (uses - bad) * {bad_fraction}D < bad * {1 - bad_fraction}D"
    penalized_tokens = totals.where(
        f"{is_rare_in_good} AND pow({bad_fraction}D, evidence) <= {_SHUNNED_CHANCE}D"
    )
    hashes = (
        penalized_tokens.orderBy(F.desc("bad"), "token")
        .limit(_MAX_PENALIZED_TOKENS)
        .toArrow()["token"]
        .to_numpy()
    )
    drop_materialized(totals)
    return hashes.view(np.uint64)


def _log_weight(
    raw_counts: np.ndarray, target_counts: np.ndarray, penalized_tokens: np.ndarray
) -> Column:
    """Return the log importance weight of ``text`` relative to typical good text, or null if it has no tokens."""
    target_total = target_counts.sum(axis=1, keepdims=True)
    raw_total = raw_counts.sum(axis=1, keepdims=True)
    log_ratios = np.log(
        (target_counts + _BUCKET_PRIOR)
        / (raw_counts * target_total / np.maximum(raw_total, 1) + _BUCKET_PRIOR)
    )
    baseline = (log_ratios * target_counts).sum(axis=1, keepdims=True) / np.maximum(
        target_total, 1
    )
    bucket_weights = (
        np.rint((log_ratios - baseline) / _FIXED_POINT_UNIT).astype(np.int32).ravel()
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        buckets, bounds = _ngram_buckets(tokens)
        sums = (
            arrays.sum_groups(bucket_weights[buckets].astype(np.int64), bounds)
            * _FIXED_POINT_UNIT
        )
        ngram_counts = np.diff(bounds)
        sums += arrays.sum_groups(
            _PENALTY_LOG_RATIO
            * pd.Series(tokens.hashes).isin(penalized_tokens).to_numpy(),
            tokens.bounds,
        )
        return pa.array(
            PASSAGE_NGRAMS * sums / (ngram_counts + _TEXT_PRIOR), mask=ngram_counts == 0
        )

    return make_text_udf(score_texts, "double")("text")


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise that is deterministic per document, so task retries give the same values."""
    return F.expr(
        f"-ln(-ln((shiftrightunsigned(xxhash64(doc_id, text, {seed}), 12) + 0.5D) / pow(2, 52)))"
    )


def _histogram(df: DataFrame, low: float, high: float, **aggregations: str) -> list:
    """Collect the non-empty bins of ``key`` in ``[low, high]``, highest first, with their min, max and aggregates."""
    key = F.col("key")
    bins = df.where(key.between(low, high)).groupBy(
        F.floor((key - low) / (high - low or 1) * _HISTOGRAM_BINS)
    )
    return sorted(
        bins.agg(*named(low="min(key)", high="max(key)", **aggregations)).collect(),
        key=lambda bin: -bin.low,
    )


def kth_largest(df: DataFrame, k: int) -> float:
    """Find the exact ``k``-th largest ``key`` by histogram refinement, or the minimum if there are fewer keys."""
    low, high = df.selectExpr("min(key)", "max(key)").first()
    if k <= 0 or low is None:
        return math.inf
    while low < high:
        for bin in _histogram(df, low, high, size="count(*)"):
            low, high = bin.low, bin.high
            if k <= bin.size:
                break
            k -= bin.size
        else:
            break
    return low


def _find_best_threshold(labelled_scores: DataFrame) -> float:
    """Return the ``key`` threshold that best separates good from bad examples, choosing the lowest on ties."""
    low, high = labelled_scores.selectExpr("min(key)", "max(key)").first()
    bins = (
        []
        if low is None
        else _histogram(labelled_scores, low, high, gain="sum(IF(good, 1, -1))")[::-1]
    )
    split_idx = int(np.argmin(np.cumsum([0] + [bin.gain for bin in bins[:-1]])))
    return (
        (bins[split_idx - 1].high + bins[split_idx].low) / 2 if split_idx else -math.inf
    )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = 200_000,
    seed: int = 0,
) -> ResamplingResult:
    """Sample the ``k`` rows of ``docs`` that most resemble those marked ``good`` in ``labels``.

    ``labels`` has a ``doc_id`` and a boolean ``good``. Null labels are ignored, and a bad label
    overrides a good one. The target model is fitted on at most ``max_labels`` labelled documents,
    sampled by hash; the raw model is fitted on the whole corpus. Without a good example all weights
    are 1. ``k`` defaults to the sample size that best agrees with the labels, which selects
    everything if no label is bad.

    The report has each row's ``doc_id``, ``log_weight``, ``key`` (log weight plus noise) and
    ``selected`` flag. A text without tokens has a null weight and is never selected. Rows tied
    with the ``k``-th, such as duplicates, are all selected. No text is shuffled.
    """
    resolved_labels = (
        labels.dropna(subset=["doc_id", "good"])
        .groupBy("doc_id")
        .agg(*named(good="every(good)"))
    )
    sampled_labels = F.broadcast(
        materialize(
            resolved_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels), "labels"
        )
    )
    docs_with_labels = docs.select("doc_id", "text").join(
        sampled_labels, "doc_id", "left"
    )
    log_weight = _log_weight(
        *_count_ngrams(docs_with_labels),
        _find_penalized_tokens(docs_with_labels.where("good IS NOT NULL")),
    )
    key = log_weight + gumbel_noise(seed)
    scores = materialize(
        docs.select("doc_id", log_weight.alias("log_weight"), key.alias("key")),
        "weights",
    )
    threshold = (
        _find_best_threshold(scores.join(sampled_labels, "doc_id"))
        if k is None
        else kth_largest(scores, k)
    )
    return ResamplingResult(
        scores.withColumn("selected", F.nvl(F.col("key") >= threshold, F.lit(False))),
        key >= threshold,
    )
