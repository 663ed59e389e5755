"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every benchmark suffix. Words are compared exactly, never by hash, and
the corpus is not shuffled.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.llm import arrays, suffix_array
from blockreach.llm.frames import pack_documents, unpack_documents, total_bytes
from blockreach.llm.suffix_array import BARRIER
from blockreach.llm.words import ALPHANUMERIC, Words, split_words, make_text_udf
from blockreach.scratch import materialize, materialize_lookup

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20

_SHARD_BYTES = 4 << 20
_SEARCH_RESULT_SCHEMA = (
    "n_words bigint, item_ids array<string>, "
    "matches array<struct<start: int, length: int, item_id: string, item_start: int>>"
)
_COVERED_WORDS_EXPR = """aggregate(matches, named_struct('words', 0L, 'reach', 0),
    (seen, match) -> named_struct(
        'words', seen.words + greatest(match.start + match.length - greatest(match.start, seen.reach), 0),
        'reach', greatest(seen.reach, match.start + match.length))).words"""


class _BenchmarkBlock(NamedTuple):
    """Benchmark items encoded as one sequence of vocabulary indices, with a ``BARRIER`` after each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray


def _encode_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded texts and their bounds. Out-of-vocabulary words cannot match, so they map to ``BARRIER``."""
    symbols = pc.index_in(words.strings(), vocabulary).fill_null(BARRIER).to_numpy()
    return np.insert(symbols, words.bounds[1:], BARRIER), words.bounds + np.arange(
        len(words.bounds)
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_BenchmarkBlock]:
    """Collect the benchmark to the driver one block at a time, always yielding at least one block."""
    items = benchmark.selectExpr("CAST(item_id AS string) AS item_id", "text")
    num_blocks = max(math.ceil(total_bytes(items, "text") / block_bytes), 1)
    for block_id in range(num_blocks):
        block = (
            items.where(f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}")
            .distinct()
            .toArrow()
        )
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = split_words(block["text"].combine_chunks(), ALPHANUMERIC)
        vocabulary = words.strings().unique()
        yield _BenchmarkBlock(
            block["item_id"].combine_chunks(),
            vocabulary,
            *_encode_words(words, vocabulary),
        )


def _search_shard(texts: pa.Array, block: _BenchmarkBlock, window: int) -> pa.Array:
    symbols, bounds = _encode_words(split_words(texts, ALPHANUMERIC), block.vocabulary)
    suffix_order = suffix_array.build(symbols)
    text_indices = arrays.group_indices(bounds)
    item_indices, item_offsets = arrays.enumerate_groups(np.diff(block.bounds))
    item_lengths = np.diff(block.bounds)[item_indices] - 1
    min_lengths = np.clip(item_lengths, 1, window)

    # For each shard position, track the length of the longest match and its start offset in the benchmark.
    match_lengths, benchmark_starts = np.zeros((2, len(symbols)), np.int64)
    pairs = [pd.DataFrame({"text": [], "item": []}, dtype=np.int64)]
    suffixes = np.flatnonzero(item_offsets + min_lengths <= item_lengths)
    for length, starts, low, high in suffix_array.search(
        symbols, suffix_order, block.symbols, suffixes, window
    ):
        meets_min_length = min_lengths[starts] <= length
        if not meets_min_length.any():
            continue
        starts = starts[meets_min_length]
        low = low[meets_min_length]
        high = high[meets_min_length]
        _, first_indices, item_phrase_ids = np.unique(
            low, return_index=True, return_inverse=True
        )
        text_phrase_ids, range_offsets = arrays.enumerate_groups(
            (high - low)[first_indices]
        )
        positions = suffix_order[low[first_indices][text_phrase_ids] + range_offsets]
        match_lengths[positions], benchmark_starts[positions] = (
            length,
            starts[first_indices][text_phrase_ids],
        )
        if length <= window:
            text_phrases = pd.DataFrame(
                {"phrase": text_phrase_ids, "text": text_indices[positions]}
            ).drop_duplicates()
            item_phrases = pd.DataFrame(
                {"phrase": item_phrase_ids, "item": item_indices[starts]}
            ).drop_duplicates()
            pairs.append(text_phrases.merge(item_phrases).drop(columns="phrase"))

    positions = np.flatnonzero(match_lengths)
    positions = positions[
        np.diff(np.maximum.accumulate(positions + match_lengths[positions]), prepend=0)
        > 0
    ]
    matches = arrays.make_struct_array(
        start=positions - bounds[text_indices[positions]],
        length=match_lengths[positions],
        item_id=block.item_ids.take(item_indices[benchmark_starts[positions]]),
        item_start=item_offsets[benchmark_starts[positions]],
    )
    matched_texts, matched_items = (
        pd.concat(pairs).drop_duplicates().sort_values("text").to_numpy().T
    )
    return arrays.make_struct_array(
        n_words=np.diff(bounds) - 1,
        item_ids=arrays.lists(
            block.item_ids.take(matched_items), matched_texts, len(texts)
        ),
        matches=arrays.lists(matches, text_indices[positions], len(texts)),
    )


def _search_block(block: _BenchmarkBlock, window: int) -> Column:
    return make_text_udf(
        lambda texts: _search_shard(texts, block, window),
        _SEARCH_RESULT_SCHEMA,
        _SHARD_BYTES,
    )("text")


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    block_bytes: int,
) -> DataFrame:
    packed_docs = pack_documents(docs)
    blocks = _blocks(benchmark, block_bytes)
    results = packed_docs.withColumn(
        "found", F.array(_search_block(next(blocks), window))
    )
    hits = None
    for block in blocks:
        block_hits = (
            packed_docs.select("doc_key", _search_block(block, window).alias("hit"))
            .where("size(hit.matches) > 0")
            .distinct()
        )
        hits = materialize(
            block_hits if hits is None else block_hits.union(hits), "benchmark-hits"
        )
    if hits is not None:
        hits_by_doc = materialize_lookup(
            hits.groupBy("doc_key").agg(*named(others="collect_list(hit)")),
            "benchmark-hits",
        )
        results = results.join(hits_by_doc, "doc_key", "left").withColumns(
            exprs_to_columns(found="found || nvl(others, array())")
        )
    return (
        results.selectExpr(
            "doc_id",
            "document",
            "found[0].n_words AS n_words",
            "sort_array(flatten(found.matches)) AS matches",
            "sort_array(array_distinct(array_compact(flatten(found.item_ids)))) AS item_ids",
        )
        .withColumns(exprs_to_columns(n_hit=_COVERED_WORDS_EXPR))
        .withColumns(
            exprs_to_columns(
                contaminated=f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
            )
        )
    )


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the overlap between each row of ``docs`` and the benchmark items (``item_id``, ``text``).

    Words are runs of letters and digits, with ASCII letters lowercased. A match requires ``window``
    consecutive words from one item, or the entire item if it is shorter. Items with no words never
    match. The output columns are:

    - ``doc_id`` and ``n_words``;
    - ``matches``: the longest verbatim matches, with their word offsets in the document and item;
    - ``item_ids``: the distinct non-null ids of all matching items, sorted lexicographically;
    - ``n_hit``: the number of words covered by a match;
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus scan per block.
    """
    return _compute_overlap(docs, benchmark, window, min_percent, block_bytes).drop(
        "document"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter out the rows of ``docs`` that ``find_overlap`` flags as contaminated."""
    return unpack_documents(
        _compute_overlap(docs, benchmark, window, min_percent, block_bytes).where(
            "NOT contaminated"
        )
    )
