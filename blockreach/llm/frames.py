"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.scratch import materialize, materialize_with_count

# Identifies a document even if its ID is null or duplicated. Joins treat null struct fields as equal.
# The cast matches the exact type of a materialized key; otherwise joins could not reuse the partitioning.
DOC_KEY = (
    "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, digest: bigint>)"
)

BROADCAST_ROWS = 200_000

_REPEATS_PER_CHUNK = 10_000


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_key``, ``doc_id`` and ``text``, and pack all original columns into a ``document`` struct."""
    return docs.selectExpr(
        f"{DOC_KEY} AS doc_key", "doc_id", "text", "struct(*) AS document"
    )


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the packed documents (see ``pack_documents``) to ``results`` on ``doc_key``.

    Result rows may be wide, so this uses a shuffle join. They are materialized because a plain table,
    unlike an aggregate, lets adaptive query execution split the skew from a heavily duplicated document.
    """
    return (
        pack_documents(docs)
        .select("doc_key", "document")
        .join(materialize(results, "findings"), "doc_key", "left")
    )


def unpack_documents(rows: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``document`` struct into top-level columns, adding or replacing the given ``columns``."""
    document = F.col("document")
    for name, column in columns.items():
        document = document.withField(name, column)
    return rows.select(document.alias("document")).select("document.*")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Inner or left join to a lookup table with one narrow row per key and the key's frequency in ``n_rows``.

    A lookup with at most ``broadcast_rows`` rows is broadcast. A larger one uses a shuffle join, except
    for hot keys with at least 1 / ``broadcast_rows`` of all rows, which are few enough to broadcast.
    """
    lookup, count = materialize_with_count(lookup, "lookup")
    if count <= broadcast_rows:
        return rows.join(F.broadcast(lookup), key, how)
    hot_keys = F.broadcast(
        lookup.filter(
            F.col("n_rows") >= lookup.agg(F.sum("n_rows")).first()[0] / broadcast_rows
        )
    )
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "left_anti").join(lookup, key, how)
    )


def join_key_stats(
    rows: DataFrame, stats: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Join per-key stats to at most ``row_count`` rows via ``join_skewed``, or broadcast unmaterialized if small."""
    return (
        rows.join(F.broadcast(stats), key)
        if row_count <= BROADCAST_ROWS
        else join_skewed(rows, stats, key)
    )


def repeat_rows(rows: DataFrame, count_col: str, number: str) -> DataFrame:
    """Repeat each row ``count_col`` times, with a zero-based index in ``number``. Array sizes stay bounded."""
    chunk_size = _REPEATS_PER_CHUNK
    return (
        rows.filter(f"{count_col} > 0")
        .withColumn(
            number, F.expr(f"explode(sequence(0L, {count_col} - 1, {chunk_size}L))")
        )
        .withColumn(
            number,
            F.expr(
                f"explode(sequence({number}, least({number} + {chunk_size}, {count_col}) - 1))"
            ),
        )
    )


def total_bytes(rows: DataFrame, column: str) -> int:
    """Return the total size of a text column in bytes."""
    return rows.selectExpr(f"coalesce(sum(octet_length({column})), 0)").first()[0]
