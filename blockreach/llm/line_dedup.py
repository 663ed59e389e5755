"""Corpus-wide line deduplication, by exact match or within an edit distance threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.llm.edit_join import (
    LINES_PER_TASK,
    TILE_LINES,
    EditThreshold,
    find_earliest_matches,
    materialize_lines,
)
from blockreach.llm.frames import DOC_KEY, unpack_documents, join_doc_results
from blockreach.llm.line_repeats import find_duplicate_occurrences
from blockreach.scratch import drop_materialized
from blockreach.sizing import coalesce_scan

_CHECKSUM = "xxhash64(octet_length(line), line) AS checksum"
_LINES = r"split(text, '\n')"
_NOT_BLANK = r"{} RLIKE '\\S'".format


def _with_duplicate_lines(
    docs: DataFrame, threshold: EditThreshold, tile_lines: int
) -> DataFrame:
    """Return every ``document`` with the line numbers of its duplicate lines, if any, in ``removed``."""
    lines = (
        docs.selectExpr(f"{DOC_KEY} AS doc_key", "make_valid_utf8(text) AS text")
        .selectExpr("doc_key", f"posexplode({_LINES}) AS (line_no, line)")
        # The first-character check short-circuits for nearly all lines, which avoids decoding them for the regex.
        .filter(f"ascii(line) > 32 OR {_NOT_BLANK('line')}")
        .selectExpr(
            "line",
            "struct(doc_key.doc_id IS NULL AS unnumbered, doc_key, line_no) AS place",
        )
    )
    lines, line_count = materialize_lines(lines.selectExpr("*", _CHECKSUM))
    matches = find_earliest_matches(
        lines, line_count, threshold, tile_lines, stored=True
    )
    # Treat a line as also occurring at its earlier match's position, so all its own occurrences become duplicates.
    matches = matches.selectExpr(
        "xxhash64(line) AS number", _CHECKSUM, "neighbour AS place"
    )
    exact_df, fuzzy_df = (
        coalesce_scan(df.select(*matches.columns), line_count / LINES_PER_TASK)
        for df in (lines, matches)
    )
    annotated_docs = join_doc_results(
        docs, find_duplicate_occurrences(exact_df.union(fuzzy_df), line_count)
    )
    drop_materialized(lines)
    return annotated_docs


def _remove_duplicate_lines(
    docs: DataFrame, threshold: EditThreshold, tile_lines: int
) -> DataFrame:
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    return (
        _with_duplicate_lines(docs, threshold, tile_lines)
        .select("document", "document.text", "removed")
        .selectExpr("*", f"{_LINES} AS lines")
        .selectExpr(
            "document",
            rf"IF(removed IS NULL, text, array_join({remaining_lines}, '\n')) AS text",
            "bigint(IF(text <> '', size(lines), 0)) AS n_lines",
            "nvl(removed, array()) AS removed",
        )
    )


def deduplicate_lines(
    docs: DataFrame,
    threshold: EditThreshold = EditThreshold(),
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove every line that matches an earlier line of the corpus within the edit distance threshold.

    Lines are ordered by ``doc_id`` (nulls last, ties broken by a hash of the text) and then by position,
    and are compared against the original input. Blank lines and null texts are preserved. Returns, for
    every row, ``doc_id``, the remaining ``text``, the original ``n_lines``, and the zero-based numbers
    of the ``removed`` lines.
    """
    return _remove_duplicate_lines(docs, threshold, tile_lines).select(
        "document.doc_id", "text", "n_lines", "removed"
    )


def drop_duplicate_lines(
    docs: DataFrame, threshold: EditThreshold = EditThreshold()
) -> DataFrame:
    """Return ``docs`` with the texts from ``deduplicate_lines``, dropping documents that deduplication left blank."""
    deduplicated = _remove_duplicate_lines(docs, threshold, TILE_LINES).filter(
        f"size(removed) = 0 OR {_NOT_BLANK('text')}"
    )
    return unpack_documents(deduplicated, text=F.col("text"))
