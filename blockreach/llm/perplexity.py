"""Scoring documents with a Bloom-filter language model."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from blockreach.functions.sql import named
from blockreach.llm import arrays, bloom
from blockreach.llm.frames import unpack_documents
from blockreach.llm.language_model import (
    DISCOUNT,
    SHARD_PARTS,
    TOTAL_UNIT,
    LanguageModel,
    NgramLookups,
    plan_lookups,
    context_total_keys,
)
from blockreach.llm.mapped_files import map_file, share_file
from blockreach.llm.words import chunk_slices
from blockreach.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
    new_folder,
)
from blockreach.session import setting

BROADCAST_BYTES = 2 << 30

_WAVES = 4

# Additive smoothing constant, applied to every word and to one extra entry for out-of-vocabulary words.
_WORD_PRIOR = 0.1

# Minimum probability mass reserved for backoff to the shorter context, regardless of rounding in stored totals.
_MIN_BACKOFF = 0.1

# Target lookup volume per task, measured in document bundles.
_BUNDLES_PER_TASK = 5

_SCORES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_SCORE_TYPE = "struct<" + ", ".join(map(": ".join, _SCORES.items())) + ">"

# Arrays for consecutive shards: sorted word keys, word counts, Bloom filter blocks, and per-shard block offsets.
_ShardArrays = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _lookup_counts(
    shards: _ShardArrays, shard: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's count (row 0) and context total (row 1). ``shard`` indexes into the loaded shards."""
    word_keys, word_counts, blocks, bounds = shards
    results = np.zeros((2, len(keys)), np.int64)
    in_filter = (keys & 1) == 1
    results[0, in_filter] = bloom.read(
        blocks, bounds, shard[in_filter], keys[in_filter]
    )
    unigram_idx = np.flatnonzero(~in_filter)
    unigram_idx = unigram_idx[np.argsort(keys[unigram_idx])]
    in_vocab, vocab_idx = arrays.find_sorted(word_keys, keys[unigram_idx])
    results[0, unigram_idx[in_vocab]] = word_counts[vocab_idx]
    # Totals are stored only for contexts that occurred at least twice.
    repeated_idx = np.flatnonzero(results[0] > 1)
    results[1, repeated_idx] = bloom.read(
        blocks, bounds, shard[repeated_idx], context_total_keys(keys[repeated_idx])
    )
    return results


def _compute_scores(
    lookups: NgramLookups, answers: np.ndarray, word_total: float
) -> pa.Array:
    """Compute each text's scores from its n-gram lookup results.

    An n-gram's count is capped at the counts of its prefix and suffix, which removes most false positives.
    """
    counts = answers[0][lookups.slots]
    totals = answers[1][lookups.slots[:-1]]
    ngram_count = counts[0]
    prob = unigram_prob = (ngram_count + _WORD_PRIOR) / word_total
    for history, (stored_count, total) in enumerate(zip(counts[1:], totals)):
        context_count = np.roll(ngram_count, 1) * (lookups.positions >= history)
        total = (context_count + np.roll(total, 1) * (context_count > 1)) * TOTAL_UNIT
        ngram_count = np.minimum(stored_count, np.minimum(ngram_count, context_count))
        context_count = np.maximum(
            np.maximum(context_count, 1), total / (1 - _MIN_BACKOFF)
        )
        prob = (
            np.clip(ngram_count - DISCOUNT, 0, total) + (context_count - total) * prob
        ) / context_count
    return arrays.make_struct_array(
        n_tokens=np.diff(lookups.bounds),
        n_known=arrays.sum_groups((counts[0] > 0).astype(np.int64), lookups.bounds),
        base_score=arrays.sum_groups(np.log10(unigram_prob), lookups.bounds),
        score=arrays.sum_groups(np.log10(prob), lookups.bounds),
    )


def _with_scores(df: DataFrame, scores: Column) -> DataFrame:
    return unpack_documents(df, **{name: scores[name] for name in _SCORES})


def _broadcast_model_file(model: LanguageModel) -> str:
    """Distribute the model to executors as one file (all words, then counts, then blocks) and return its URI."""
    parts = model.shards.selectExpr(
        "shard", f"posexplode(array({', '.join(SHARD_PARTS)})) AS (part, data)"
    )
    parts = parts.selectExpr(f"part * {model.shard_count} + shard AS position", "data")
    return share_file(parts, new_folder(parts.sparkSession, "language-model"))


def _score_by_broadcast(
    docs: DataFrame, model: LanguageModel, word_total: float
) -> DataFrame:
    order = model.order
    shard_count = model.shard_count
    vocab_size = model.vocabulary
    uri = _broadcast_model_file(model)
    shard_sizes = sorted(
        model.shards.selectExpr("shard", "length(blocks) DIV 8").collect()
    )
    bounds = arrays.sizes_to_bounds([size for _, size in shard_sizes])

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = *np.split(map_file(uri), [vocab_size, 2 * vocab_size]), bounds
        for texts in (
            batch[rows] for batch in batches for rows in chunk_slices(batch, 1 << 19)
        ):
            lookups = plan_lookups(texts, order)
            results = _lookup_counts(
                shards, arrays.hash_to_range(lookups.keys, shard_count), lookups.keys
            )
            yield _compute_scores(lookups, results, word_total)

    return _with_scores(docs, F.arrow_udf(score_batches, _SCORE_TYPE)("document.text"))


def _lookup_bundle_counts(
    bundles: DataFrame, bundle_count: int, model: LanguageModel
) -> DataFrame:
    """Look up the sorted distinct keys of each ``bundle`` and return the results as ``answers``, in shard order."""
    order = model.order
    shard_count = model.shard_count

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle_id, texts in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            keys = arrays.sorted_distinct(plan_lookups(texts.values, order).keys)
            shard_ids = arrays.hash_to_range(keys, shard_count)
            bounds = arrays.run_bounds(shard_ids)
            columns = [
                pa.repeat(bundle_id, len(bounds) - 1),
                shard_ids[bounds[:-1]],
                arrays.packed(keys, bounds),
            ]
            yield pa.record_batch(columns, ["bundle", "shard", "keys"])

    def query_shard(group: pa.Table) -> pa.Table:
        requests, shard_data = (
            group.filter(group[column].is_valid()) for column in ("keys", "blocks")
        )
        key_buffers = requests["keys"].to_pylist()
        keys = np.frombuffer(b"".join(key_buffers), np.uint64)
        words, counts, blocks = (
            np.frombuffer(shard_data[part][0].as_py(), np.uint64)
            for part in SHARD_PARTS
        )
        results = _lookup_counts(
            (words, counts, blocks, np.array([0, len(blocks)])),
            np.zeros(len(keys), np.int8),
            keys,
        )
        packed = arrays.packed(
            results.T, arrays.sizes_to_bounds([*map(len, key_buffers)]) // keys.itemsize
        )
        return requests.select(["bundle", "shard"]).append_column("answers", packed)

    salt_count = max(math.ceil(bundle_count / _BUNDLES_PER_TASK / shard_count), 1)
    requests = bundles.select("bundle", "documents.text").mapInArrow(
        build_requests, "bundle bigint, shard bigint, keys binary"
    )
    salted_shards = model.shards.selectExpr(
        "*", f"explode(sequence(0, {salt_count - 1})) AS salt"
    )
    return (
        requests.selectExpr("*", f"pmod(hash(bundle), {salt_count}) AS salt")
        .unionByName(salted_shards, allowMissingColumns=True)
        .groupBy("shard", "salt")
        .applyInArrow(query_shard, "bundle bigint, shard bigint, answers binary")
        .groupBy("bundle")
        .agg(*named(answers="sort_array(collect_list(struct(shard, answers))).answers"))
    )


def _score_by_shuffle(
    docs: DataFrame, model: LanguageModel, word_total: float
) -> DataFrame:
    """Score documents in evenly sized bundles, shuffling their lookup keys to the model shards one wave at a time."""
    order = model.order

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in (batch["document"] for batch in batches):
            bounds = [0, *(rows.stop for rows in chunk_slices(documents.field("text")))]
            yield pa.record_batch(
                {"documents": pa.ListArray.from_arrays(bounds, documents)}
            )

    def score_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents, responses in (
            row
            for batch in batches
            for row in zip(batch["documents"], batch["answers"])
        ):
            lookups = plan_lookups(documents.values.field("text"), order)
            results_by_key = np.frombuffer(
                b"".join(responses.as_py()), np.int64
            ).reshape(-1, 2)
            results = results_by_key.take(
                np.unique(lookups.keys, return_inverse=True)[1], 0
            ).T
            yield pa.record_batch(
                {
                    "document": documents.values,
                    "scores": _compute_scores(lookups, results, word_total),
                }
            )

    def score_wave(wave: int) -> DataFrame:
        wave_df = bundles.filter(f"pmod(xxhash64(bundle), {_WAVES}) = {wave}")
        with_counts = wave_df.join(
            _lookup_bundle_counts(wave_df, math.ceil(bundle_count / _WAVES), model),
            "bundle",
        )
        schema = (
            StructType([*docs.schema])
            .add("scores", StructType.fromDDL(_SCORE_TYPE))
            .toNullable()
        )
        return materialize(with_counts.mapInArrow(score_bundles, schema), "scores")

    bundles = docs.mapInArrow(
        build_bundles,
        StructType().add("documents", ArrayType(docs.schema["document"].dataType)),
    )
    bundles_with_id = bundles.withColumn("bundle", F.monotonically_increasing_id())
    # Cap the batch size to limit memory use: full texts pass to and from Python, and each batch is copied several times.
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"):
        bundles, bundle_count = materialize_with_count(bundles_with_id, "bundles")
        scored_docs = reduce(DataFrame.union, map(score_wave, range(_WAVES)))
    drop_materialized(bundles)
    return _with_scores(scored_docs, F.col("scores"))


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add each text's log10 probability under the model as ``score``; its perplexity is ``10 ** (-score / n_tokens)``.

    Also adds ``n_tokens`` (including the end token, so 1 for a null or empty text), ``n_known``,
    the number of those tokens seen in training, and ``base_score``, the unigram log10 probability.
    A model trained on an empty corpus scores every text as 0.

    Models of up to ``broadcast_bytes`` are broadcast to avoid a shuffle. Larger models stay sharded,
    and the lookup keys are shuffled to the shards. Both strategies give the same results.
    """
    word_total = model.tokens + _WORD_PRIOR * (model.vocabulary + 1)
    scorer = (
        _score_by_broadcast
        if model.size_bytes <= broadcast_bytes
        else _score_by_shuffle
    )
    return scorer(docs.selectExpr("struct(*) AS document"), model, word_total)
