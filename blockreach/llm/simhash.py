"""Near-duplicate detection with SimHash, using a Hamming-distance search with no false negatives.

Fingerprints are bucketed under a family of bit masks built so that any ``radius`` bits all lie outside
at least one mask. Two fingerprints within the radius therefore share a bucket in some table (Pagh,
"Locality-sensitive hashing without false negatives", 2016).
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.llm import arrays
from blockreach.llm.frames import DOC_KEY, pack_documents, join_skewed, unpack_documents
from blockreach.llm.words import NON_SPACE, split_words, make_text_udf
from blockreach.operators.graph import connected_components, merge_roots
from blockreach.scratch import materialize, materialize_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_LIMIT = 4096

_SEED = 42
_ALL_BITS = (1 << 64) - 1


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts, NON_SPACE)
    all_words = pa.LargeListArray.from_arrays([0, len(words.starts)], words.strings())
    joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    offsets = arrays.sizes_to_bounds(words.ends - words.starts + 1)
    word_counts = np.diff(words.bounds)

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx, shingle_idx = arrays.enumerate_groups(shingle_counts)
    first_word = words.bounds[text_idx] + shingle_idx
    ends = offsets[first_word + np.minimum(word_counts, shingle_words)[text_idx]] - 1
    hash_fn = xxhash.xxh64_intdigest
    hashes = [
        hash_fn(joined[start:end], _SEED)
        for start, end in zip(offsets[first_word].tolist(), ends.tolist())
    ]

    hashes = np.array(hashes, np.uint64)
    bounds = arrays.sizes_to_bounds(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        majority = 2 * arrays.sum_groups((hashes >> bit) & 1, bounds) > shingle_counts
        fingerprints |= majority.astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has the fingerprint 0.
    """
    return make_text_udf(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)), "bigint"
    )(text)


def as_hex(fingerprint: str) -> str:
    """Return a SQL expression that formats a fingerprint as 16 hex digits."""
    return f"lpad(lower(hex({fingerprint})), 16, '0')"


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``radius`` other bits all lie outside at least one mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. A vector's mask selects the bits
    whose vectors have an odd dot product with it. For any ``radius`` vectors, some vector is orthogonal
    to all of them. Unit vectors are assigned first, so every mask gains a bit if enough are free.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    assignments = list(
        zip((bit for bit in range(64) if not base_mask & (1 << bit)), cycle(vectors))
    )
    masks = [
        sum(
            1 << bit
            for bit, bit_vec in assignments
            if (bit_vec & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return (
        np.array([mask | (base_mask & _ALL_BITS) for mask in masks], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return the ``members`` of each LSH bucket, dropping singletons and splitting buckets over ``bucket_limit``.

    The members of an oversized bucket differ only outside its mask, so applying a new covering
    family to those bits splits the bucket without losing any pair within the radius.
    """
    entries, pending_masks, buckets = (
        fingerprints.withColumns(exprs_to_columns(mask="0L")),
        [0],
        [],
    )
    while pending_masks:
        families = (
            f"{mask}L, array({'L, '.join(map(str, covering_masks(radius, mask)))}L)"
            for mask in pending_masks
        )
        entries = entries.selectExpr(
            "fingerprint", f"explode(map({', '.join(families)})[mask]) AS mask"
        )
        entries = entries.withColumns(
            exprs_to_columns(bucket="struct(mask, fingerprint & mask AS bits)")
        )
        bucket_sizes = (
            entries.groupBy("bucket")
            .agg(*named(n_rows="count(*)"))
            .filter("n_rows > 1")
        )
        entries = materialize(join_skewed(entries, bucket_sizes, "bucket"), "buckets")
        within_limit = entries.filter(f"n_rows <= {bucket_limit}")
        buckets.append(
            within_limit.groupBy("bucket")
            .agg(*named(members="collect_list(fingerprint)"))
            .select("members")
        )
        entries = entries.filter(f"n_rows > {bucket_limit}")
        pending_masks = entries.agg(F.collect_set("mask")).first()[0]
    return reduce(DataFrame.union, buckets)


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (``src``, ``dst``) between distinct fingerprints within Hamming distance ``radius``.

    Each bucket emits only a spanning forest of its matching pairs, so it has fewer edges than members.
    The connected components are the same as if all pairs were emitted.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            sizes = batch["members"].value_lengths().to_numpy()
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            roots = np.arange(len(members))
            left = roots.copy()
            for offset in count(1):
                if not len(left := left[left + offset < bucket_ends[left]]):
                    break
                matches = left[
                    np.bitwise_count(
                        (members[left] ^ members[left + offset]).view(np.uint64)
                    )
                    <= radius
                ]
                roots = merge_roots(roots, matches, matches + offset)
            has_parent = roots != np.arange(len(members))
            yield pa.record_batch(
                {"src": members[has_parent], "dst": members[roots[has_parent]]}
            )

    return _build_candidate_buckets(
        fingerprints, radius, max(bucket_limit, 1 << radius)
    ).mapInArrow(build_forests, "src bigint, dst bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns each row's ``doc_key``, its ``fingerprint`` and the key of its group's ``leader``:
    the document with the smallest id, with null ids sorted last and ties broken by a hash of the text.
    Texts with no words are grouped like any others. Fingerprints are deduplicated before the
    search, and ``bucket_limit`` affects only performance.
    """
    hashed_docs = docs.select(
        *named(doc_key=DOC_KEY), simhash("text", shingle_words).alias("fingerprint")
    )
    hashed_docs = materialize(hashed_docs, "simhashes")
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        *named(
            first="min(struct(doc_key.doc_id IS NULL AS unnumbered, doc_key))",
            n_rows="count(*)",
        )
    )
    fingerprints = materialize(fingerprints, "simhashes")

    edges = link_fingerprints(
        fingerprints.select("fingerprint"), max_distance, bucket_limit
    )
    edges = materialize(
        edges.select(*named(src=as_hex("src"), dst=as_hex("dst"))), "links"
    )
    components = connected_components(
        edges.selectExpr("explode(array(src, dst)) AS node").distinct(), edges
    )

    nodes = fingerprints.withColumns(exprs_to_columns(node=as_hex("fingerprint"))).join(
        components, "node", "left"
    )
    matched = materialize(
        nodes.filter("n_rows > 1 OR component IS NOT NULL"), "simhashes"
    )
    matched = matched.withColumns(
        exprs_to_columns(component="nvl(component, node)")
    ).withColumnRenamed("n_rows", "n_docs")
    leaders = matched.groupBy("component").agg(
        *named(leader="min(first).doc_key", n_rows="count(*)")
    )
    leader_lookup = join_skewed(matched, leaders, "component").selectExpr(
        "fingerprint", "leader", "n_docs AS n_rows"
    )
    with_leaders = join_skewed(hashed_docs, leader_lookup, "fingerprint", "left")
    return with_leaders.selectExpr(
        "doc_key", "fingerprint", "nvl(leader, doc_key) AS leader"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row, the leader, from each of the ``near_duplicate_groups``."""
    duplicates = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("doc_key <> leader")
        .select("doc_key")
    )
    unique_docs = (
        pack_documents(docs)
        .groupBy("doc_key")
        .agg(*named(document="any_value(document)"))
    )
    return unpack_documents(
        unique_docs.join(
            materialize_lookup(duplicates.distinct(), "followers"),
            "doc_key",
            "left_anti",
        )
    )
