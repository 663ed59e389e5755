"""I-Match document fingerprints with randomized lexicons.

Only terms with mid-range inverse document frequency (IDF) characterize a document: common terms appear
in all documents, and rare terms are typos and serial numbers. A signature is the hash of a document's
sorted distinct terms within that IDF band. Additional signatures over random subsets of the lexicon are
robust to edits that change the primary signature (Kołcz, Chowdhury and Alspector, "Improved robustness
of signature-based near-replica detection via lexicon randomization", 2004).

Subset sizes decrease geometrically, so a document of any length has only one or two terms in some of
them. The fraction of those subsets on which two documents match estimates their term overlap.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import apply_lambda, quote_identifier, named
from blockreach.llm import arrays
from blockreach.llm.frames import join_skewed, unpack_documents
from blockreach.llm.words import ALPHANUMERIC, batch_chunks, split_words, make_text_udf
from blockreach.scratch import materialize, materialize_with_count

# Documents with fewer in-band terms fall back to all of their terms, so unrelated documents do not collide.
MIN_TERMS = 8

_COMPARED_SUBSETS = 16

# Lexicon subset n contains the term hashes from limit n - 1 (inclusive) to limit n (exclusive).
_SUBSET_LIMITS = np.array(
    [2**64 * 15**exponent // 16**exponent for exponent in range(255, 0, -1)], np.uint64
)


class Lexicon(NamedTuple):
    """In-band terms with their document frequency (``n_rows``), plus a broadcast copy if small enough."""

    terms: DataFrame
    copy: Broadcast | None


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes and the sorted distinct (text index, term index) pairs."""
    words = split_words(texts, ALPHANUMERIC)
    term_idx, hashes = pd.factorize(words.hashes(), sort=True)
    return hashes, *arrays.unpack_pairs(
        arrays.sorted_distinct(
            arrays.pack_pairs(arrays.group_indices(words.bounds), term_idx)
        )
    )


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 2.0,
    max_idf: float = 11.0,
    broadcast_terms: int = 4_000_000,
) -> Lexicon:
    """Build a lexicon of terms that occur in at least two rows and have an IDF in ``[min_idf, max_idf]``.

    IDF is ``ln(rows / rows with the term)``, computed over all rows. Terms are runs of letters and
    digits, with A to Z lowercased. ``max_idf`` keeps the lexicon from growing with the corpus.
    A lexicon of up to ``broadcast_terms`` terms (8 bytes each) is broadcast; a larger one is joined
    instead, with the same results.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batch_chunks(batches, "text", 4 << 20):
            hashes, _, term_idx = _distinct_terms(chunk["text"])
            yield pa.record_batch(
                {"term": hashes.view(np.int64), "n_rows": np.bincount(term_idx)}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_terms, "term bigint, n_rows bigint"
    )
    in_band = (
        f"n_rows > 1 AND ln({docs.count()} / n_rows) BETWEEN {min_idf} AND {max_idf}"
    )
    doc_frequencies = partial_counts.groupBy("term").agg(*named(n_rows="sum(n_rows)"))
    terms, term_count = materialize_with_count(
        doc_frequencies.where(in_band), "lexicon"
    )
    if term_count > broadcast_terms:
        return Lexicon(terms, None)
    hashes = np.sort(terms.select("term").toArrow()["term"].to_numpy().view(np.uint64))
    return Lexicon(terms, docs.sparkSession.sparkContext.broadcast(hashes))


def _compute_fingerprints(
    terms: np.ndarray, text: np.ndarray, in_band: np.ndarray, text_count: int
) -> pa.Array:
    """Compute each text's fingerprint from its sorted distinct terms."""
    use_term = (
        in_band | (np.bincount(text[in_band], minlength=text_count) < MIN_TERMS)[text]
    )
    terms = terms[use_term]
    text = text[use_term]
    text_range = np.arange(text_count + 1)
    primary_signatures = arrays.hash_sequences(terms, np.searchsorted(text, text_range))
    subset_idx = np.searchsorted(_SUBSET_LIMITS, terms, "right")
    runs = arrays.run_bounds(arrays.pack_pairs(text, subset_idx))
    subset_signatures = (subset_idx[runs[:-1]] << 24) | (
        arrays.hash_sequences(terms, runs) >> 40
    ).astype(np.int64)
    bounds = np.searchsorted(text[runs[:-1]], text_range)
    hex_digits = (
        np.insert(
            subset_signatures,
            np.repeat(bounds[:-1], 2),
            primary_signatures.view(np.uint32),
        )
        .astype(">u4")
        .tobytes()
        .hex()
    )
    offsets = (8 * (bounds + 2 * text_range)).astype(np.int32)
    return pa.StringArray.from_buffers(
        text_count, pa.py_buffer(offsets), pa.py_buffer(hex_digits.encode())
    )


def _fingerprints_by_join(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the ``fingerprint`` of each ``text_id`` by joining a lexicon that is too large to broadcast."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        hashes, text_idx, term_idx = _distinct_terms(texts)
        return arrays.lists(hashes[term_idx].view(np.int64), text_idx, len(texts))

    def fingerprint_terms(terms: pa.Array, matched_terms: pa.Array) -> pa.Array:
        hashes = terms.flatten().to_numpy()
        text_idx = terms.value_parent_indices().to_numpy()
        return _compute_fingerprints(
            hashes.view(np.uint64),
            text_idx,
            np.isin(hashes, matched_terms.flatten().to_numpy()),
            len(terms),
        )

    terms = texts.select(
        "text_id", make_text_udf(extract_terms, "array<bigint>")("text").alias("terms")
    )
    terms = materialize(terms.dropDuplicates(["text_id"]), "terms")
    matched_terms = join_skewed(
        terms.selectExpr("text_id", "explode(terms) AS term"), lexicon, "term"
    )
    joined = terms.join(
        matched_terms.groupBy("text_id").agg(*named(listed="collect_list(term)")),
        "text_id",
        "left",
    )
    return joined.select(
        "text_id",
        F.arrow_udf(fingerprint_terms, "string")("terms", "listed").alias(
            "fingerprint"
        ),
    )


def with_fingerprint(
    df: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of the ``text`` column as column ``name``. Equal term sets give equal fingerprints.

    The first 16 hex digits are the signature over the full lexicon. They are followed by 8 digits for
    each subset that contains a term of the text, smallest subset first: 2 for the subset index and 6
    for its signature. A text without terms gets 16 zeros.
    """
    broadcast_lexicon = lexicon.copy

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        hashes, text_idx, term_idx = _distinct_terms(texts)
        in_band, _ = arrays.find_sorted(broadcast_lexicon.value, hashes)
        return _compute_fingerprints(
            hashes[term_idx], text_idx, in_band[term_idx], len(texts)
        )

    if broadcast_lexicon is not None:
        return df.withColumn(name, make_text_udf(fingerprint_texts, "string")(text))
    keyed_docs = df.select(*named(text=quote_identifier(text), document="struct(*)"))
    keyed_docs = keyed_docs.selectExpr("*", "md5(nvl(text, '')) AS text_id")
    counts = keyed_docs.groupBy("text_id").agg(*named(n_rows="count(*)"))
    fingerprints = _fingerprints_by_join(keyed_docs, lexicon.terms).join(
        counts, "text_id"
    )
    return unpack_documents(
        join_skewed(keyed_docs, fingerprints, "text_id", broadcast_rows=10_000),
        **{name: F.col("fingerprint")},
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints: 1 if equal, otherwise the fraction of matching signatures.

    Compares the signatures of the full lexicon and of the 16 smallest subsets in which either text has a term.
    """
    signatures = f"transform(pair, one -> regexp_extract_all(substring(one, 17, {8 * _COMPARED_SUBSETS}), '.{{8}}', 0))"
    subset_ids_sql = "transform({}, part -> left(part, 2))".format
    compared_ids = f"slice(sort_array(array_distinct({subset_ids_sql('flatten(parts)')})), 1, {_COMPARED_SUBSETS})"
    matching_ids = f"array_intersect({subset_ids_sql('array_intersect(parts[0], parts[1])')}, {compared_ids})"
    match_ratio = f"transform(array({signatures}), parts -> size({matching_ids}) / (size({compared_ids}) + 1))[0]"
    return apply_lambda(
        f"pair -> IF(pair[0] = pair[1], 1D, {match_ratio})", F.array(left, right)
    )
