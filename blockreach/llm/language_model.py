"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Unigram counts are exact. Each higher-order n-gram is stored with its count, rounded down, and each
context with the total discounted count of the n-grams that extend it. The probability mass removed
by the discount of 3/4 and by quantization is assigned to the next shorter context:

    P(word | context) = (discounted count + (context count - context total) * P(word | shorter)) / context count

All n-grams of a training document are in the model, so its score is not comparable to a held-out one's.

The model is a table of shards, each with the unigrams and the filter for a range of keys. Keys are
hashes; the lowest bit distinguishes filter keys (1) from unigram keys (0).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.llm import arrays, bloom
from blockreach.llm.exchange import bucket_count, shuffle_records, make_records
from blockreach.llm.frames import total_bytes
from blockreach.llm.words import NON_SPACE, batch_chunks, split_words
from blockreach.scratch import drop_materialized, materialize

SHARD_PARTS = ("words", "counts", "blocks")

# Context totals are stored as integer multiples of a singleton's discounted count.
DISCOUNT = 0.75
TOTAL_UNIT = 1 - DISCOUNT

# The hash of the end token, and an arbitrary low-bit mask that derives a context total's key from the context's key.
_END_TOKEN = 1
_TOTAL_MARKER = 0x5BD1E994
_RECORD_DTYPE = np.dtype([("context", "<u8"), ("word", "<u4"), ("count", "<u4")])
_BYTES_PER_TOKEN = 6
_RECORDS_PER_BUCKET = 1_000_000
_KEYS_PER_ROW = 512

# Above this many tokens, shards are counted and built in sequential waves. Each wave frees its shuffle files.
_ONE_WAVE_TOKENS = 4_000_000
_COUNTING_WAVES, _BUILDING_WAVES = 2, 4


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` has a row of packed ``words``, ``counts`` and filter ``blocks`` per ``shard``."""

    shards: DataFrame
    shard_count: int
    order: int
    tokens: int
    vocabulary: int
    size_bytes: int


def _ngram_keys(context: np.ndarray, word: np.ndarray | int) -> np.ndarray:
    """Compute keys from (word hash, 0) for unigrams, or from (context key, next word's code) for higher orders."""
    return (arrays.hash_pair(context, word) & ~np.uint64(1)) | (word != 0)


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Return the (context, word) ending at each token for every order, the token positions and the text bounds.

    The previous text's end token serves as the start symbol, so position ``p`` has orders up to ``p + 2``.
    """
    words = split_words(texts, NON_SPACE)
    tokens = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
    bounds = words.bounds + np.arange(len(words.bounds))
    ngrams = [(tokens, np.zeros(len(tokens), np.uint32))]
    word_codes = (tokens >> 32).astype(np.uint32) | 1
    for _ in range(1, order):
        ngrams.append((np.roll(_ngram_keys(*ngrams[-1]), 1), word_codes))
    return ngrams, arrays.enumerate_groups(np.diff(bounds))[1], bounds


class NgramLookups(NamedTuple):
    """The distinct n-gram ``keys`` of a batch of texts, with the token ``positions`` and text ``bounds``.

    ``slots`` holds indices into ``keys``. It has a row per order and a column per token that ends an n-gram.
    """

    keys: np.ndarray
    slots: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray


def plan_lookups(texts: pa.Array, order: int) -> NgramLookups:
    """Return the n-gram lookups needed to score ``texts``."""
    ngrams, positions, bounds = _extract_ngrams(texts, order)
    slots, keys = zip(*(pd.factorize(_ngram_keys(*ngram)) for ngram in ngrams))
    return NgramLookups(
        np.concatenate(keys),
        slots + arrays.sizes_to_bounds([*map(len, keys)])[:-1, None],
        positions,
        bounds,
    )


def context_total_keys(keys: np.ndarray) -> np.ndarray:
    """Return the keys of the context totals, which map to the same shards as the contexts themselves."""
    return (keys ^ _TOTAL_MARKER) | 1


def _sum_ngram_counts(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by n-gram and return the aggregated records and their keys."""
    ngram_ids, keys = pd.factorize(_ngram_keys(records["context"], records["word"]))
    representative_indices = np.empty(len(keys), np.int64)
    representative_indices[ngram_ids] = np.arange(len(ngram_ids))
    totals = records.take(representative_indices)
    totals["count"] = np.bincount(ngram_ids, records["count"])
    return totals, keys


def _stored_counts(
    texts: DataFrame, size: int, expected: float, wave: int, waves: int
) -> DataFrame:
    """Count and materialize the n-grams of order ``size`` that belong to the shards of one ``wave``.

    Each row has a ``key``, its exact ``count``, the count to be ``stored`` and the n-gram's ``context`` key. Most
    n-grams are singletons, so their keys are ``packed`` into a few representative rows of the same shard.
    """
    shard_count = bucket_count(texts.sparkSession, expected, _RECORDS_PER_BUCKET)

    def partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in batch_chunks(batches, "text", 2 << 20):
            (*_, (context, word)), positions, _ = _extract_ngrams(chunk["text"], size)
            in_wave = (
                arrays.hash_to_range(_ngram_keys(context, word), shard_count) % waves
                == wave
            )
            if len(indices := np.flatnonzero(in_wave & (positions >= size - 2))):
                records, keys = _sum_ngram_counts(
                    make_records(
                        _RECORD_DTYPE,
                        context=context[indices],
                        word=word[indices],
                        count=1,
                    )
                )
                yield records, arrays.hash_to_range(keys, shard_count)

    def merge_counts(record_batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        wide_dtype = np.dtype([*_RECORD_DTYPE.descr[:-1], ("count", "<i8")])
        totals = np.empty(0, wide_dtype)
        for records in record_batches:
            totals, keys = _sum_ngram_counts(
                np.concatenate([totals, records.astype(wide_dtype)])
            )
        is_unigram = totals["word"] == 0
        is_singleton = ~is_unigram & (totals["count"] == 1)
        unpacked_indices = np.flatnonzero(~is_singleton)
        row_indices = np.append(
            unpacked_indices, np.flatnonzero(is_singleton)[::_KEYS_PER_ROW]
        )
        packed_keys = pa.array(
            bloom.pack_singletons(keys[is_singleton], _KEYS_PER_ROW), pa.binary()
        )
        totals = totals.take(row_indices)
        is_unigram = is_unigram[row_indices]
        columns = {
            "key": keys[row_indices].view(np.int64),
            "count": totals["count"].copy(),
            "stored": np.where(
                is_unigram, totals["count"], bloom.quantize_counts(totals["count"])
            ),
            "context": pa.array(totals["context"].astype(np.int64), mask=is_unigram),
            "packed": pa.concat_arrays(
                [pa.nulls(len(unpacked_indices), pa.binary()), packed_keys]
            ),
        }
        yield pa.record_batch(columns)

    shuffle_options = {
        "dtype": _RECORD_DTYPE,
        "expected": expected,
        "per_bucket": _RECORDS_PER_BUCKET,
    }
    schema = "key bigint, count bigint, stored bigint, context bigint, packed binary"
    return materialize(
        shuffle_records(
            texts, partition_ngrams, merge_counts, schema, **shuffle_options
        ),
        "n-grams",
    )


def _context_totals(counts_by_order: list[DataFrame]) -> DataFrame:
    """Return each context total's ``key`` and, as ``stored``, the units by which it exceeds the context's count.

    Each occurrence of a context counts as one unit, which is exact for singletons. Other n-grams add a correction.
    """
    correction_expr = f"bigint((stored - {DISCOUNT}D) / {TOTAL_UNIT}D) - count AS units"
    corrections = (
        reduce(DataFrame.union, counts_by_order)
        .where("context IS NOT NULL")
        .selectExpr("context", correction_expr)
    )
    residuals = (
        df.where("count > stored").selectExpr("key", "count - stored")
        for df in counts_by_order[:-1]
    )
    totals = (
        reduce(DataFrame.union, residuals, corrections)
        .groupBy("context")
        .agg(*named(stored="sum(units)"))
    )
    return totals.selectExpr(f"(context ^ {_TOTAL_MARKER}) | 1 AS key", "stored")


def train_model(docs: DataFrame, order: int = 3) -> LanguageModel:
    """Count all n-grams up to ``order`` in every row of ``docs`` and build the model's shards on the executors.

    Each text is split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
    Orders are counted sequentially, and each chunk of text is pre-aggregated before the shuffle.
    """
    texts = docs.select("text")
    estimated_tokens = total_bytes(texts, "text") / _BYTES_PER_TOKEN
    shard_count = bucket_count(docs.sparkSession, estimated_tokens, _RECORDS_PER_BUCKET)
    count_waves, build_waves = (
        (_COUNTING_WAVES, _BUILDING_WAVES)
        if estimated_tokens > _ONE_WAVE_TOKENS
        else (1, 1)
    )
    unigrams = _stored_counts(texts, 1, estimated_tokens, 0, 1)
    sizes = range(2, order + 1)
    counts_by_wave = [
        [
            _stored_counts(texts, size, estimated_tokens, wave, count_waves)
            for size in sizes
        ]
        for wave in range(count_waves)
    ]
    counts_by_order = [
        unigrams,
        *(reduce(DataFrame.union, count_dfs) for count_dfs in zip(*counts_by_wave)),
    ]
    totals = materialize(_context_totals(counts_by_order), "context-totals")
    vocabulary_size, token_count = unigrams.selectExpr(
        "count(*)", "nvl(sum(count), 0)"
    ).first()

    def build_shard(entries: pa.Table) -> pa.Table:
        keys = entries["key"].to_numpy().view(np.uint64)
        values = entries["stored"].to_numpy()
        is_unigram = (keys & 1) == 0
        sort_order = np.argsort(keys[is_unigram])
        filter_keys = np.concatenate(
            [
                keys[~is_unigram],
                *map(bloom.unpack_singles, entries["packed"].drop_null().to_pylist()),
            ]
        )
        counts = np.append(
            values[~is_unigram],
            np.ones(len(filter_keys) - np.count_nonzero(~is_unigram), np.int64),
        )
        parts = (
            keys[is_unigram][sort_order],
            values[is_unigram][sort_order],
            bloom.build(filter_keys, counts),
        )
        return pa.table(
            [entries["shard"][:1], *([part.tobytes()] for part in parts)],
            ["shard", *SHARD_PARTS],
        )

    def build_wave(wave: int, count_dfs: list[DataFrame]) -> DataFrame:
        entries = reduce(DataFrame.union, count_dfs, unigrams).select(
            "key", "stored", "packed"
        )
        entries = entries.unionByName(totals, allowMissingColumns=True)
        sharded = entries.withColumns(
            exprs_to_columns(
                shard=f"shiftright(shiftrightunsigned(key, 32) * {shard_count}, 32)"
            )
        )
        # A zero-count filter entry takes no space, but ensures that even an empty shard produces a row.
        sharded = sharded.union(
            docs.sparkSession.range(shard_count).selectExpr("1L", "0L", "NULL", "id")
        )
        schema = "shard bigint, words binary, counts binary, blocks binary"
        wave_shards = (
            sharded.where(f"shard % {build_waves} = {wave}")
            .groupBy("shard")
            .applyInArrow(build_shard, schema)
        )
        return materialize(wave_shards, "language-model")

    shard_dfs = []
    for first_wave, count_dfs in enumerate(counts_by_wave):
        shard_dfs += [
            build_wave(wave, count_dfs)
            for wave in range(first_wave, build_waves, count_waves)
        ]
        drop_materialized(*count_dfs)
    drop_materialized(unigrams, totals)
    shards = reduce(DataFrame.union, shard_dfs)
    size_bytes = 16 * vocabulary_size + total_bytes(shards, "blocks")
    return LanguageModel(
        shards, shard_count, order, token_count, vocabulary_size, size_bytes
    )
