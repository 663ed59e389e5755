"""Predefined corpus queries over a directory of Parquet tables.

Input tables: ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, plus quality and toxic as 0/1 flags).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.filesystem import escape_glob
from blockreach.llm import mixing
from blockreach.llm.decontamination import find_overlap
from blockreach.llm.html_extraction import extract_main_text
from blockreach.llm.importance import resample
from blockreach.llm.language_id import fit_tagger, tag_languages
from blockreach.llm.language_model import train_model
from blockreach.llm.line_dedup import deduplicate_lines
from blockreach.llm.perplexity import score_documents
from blockreach.llm.repeats import remove_repeats
from blockreach.llm.simhash import as_hex, near_duplicate_groups

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(escape_glob(f"{sf_dir}/{name}.parquet"))


def good_text_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each labelled document as ``good`` if it is high quality and not labelled toxic."""
    return read_table(spark, sf_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AND NOT toxic <=> 1 AS good"
    )


def _is_held_out(fold: int, fold_count: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return F.expr(f"crc32(CAST(doc_id AS string)) % {fold_count} <=> {fold}")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents when training the tagger."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _is_held_out(2, 4)
    )
    tagged = tag_languages(docs, fit_tagger(docs.filter("NOT held_out")))
    return tagged.selectExpr(
        "doc_id", "held_out", "lang_pred", "score", "bigint(size(spans)) AS n_spans"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    plan = mixing.plan_mix(
        read_table(spark, sf_dir, "documents"), mixing.cycling_weights(*SOURCE_WEIGHTS)
    )
    return mixing.copies_per_row(plan).selectExpr(
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    overlap = find_overlap(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id in its group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.selectExpr(
        "doc_key.doc_id",
        f"{as_hex('fingerprint')} fingerprint",
        "leader.doc_id AS component_id",
    )


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting ``good`` text, and whether resampling selects it."""
    report = resample(
        read_table(spark, sf_dir, "documents"), good_text_labels(spark, sf_dir)
    ).report
    return report.select(
        "doc_id",
        "log_weight",
        F.col("key").alias("gumbel_key"),
        F.col("selected").alias("keep"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and return per-document deduplication statistics."""
    return remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "bigint(nvl(octet_length(text), 0) - length(kept)) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated = deduplicate_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "text", "n_lines", "bigint(size(removed)) AS n_removed"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model, holding out a tenth of the documents from training."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", _is_held_out(0, 10).alias("held_out")
    )
    model = train_model(docs.filter("NOT held_out"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
    )
