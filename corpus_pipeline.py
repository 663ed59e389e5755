"""Five-stage pipeline that builds a training mix from raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels``
and ``benchmark`` tables, and returns its input columns; the last stage adds ``copy``. Extra columns
pass through unchanged, and empty input produces empty output. ``run`` materializes each stage's result
in the cluster's shared checkpoint directory, so completed stages are not recomputed after executor loss.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.llm import mixing
from blockreach.llm.decontamination import decontaminate
from blockreach.llm.importance import resample
from blockreach.llm.line_dedup import drop_duplicate_lines
from blockreach.llm.queries import SOURCE_WEIGHTS, good_text_labels, read_table
from blockreach.llm.simhash import drop_near_duplicates
from blockreach.scratch import drop_materialized, discarding_intermediates, materialize
from blockreach.session import create_session
from blockreach.sinks.tables import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, dropping junk, toxic, null and blank texts.

    Duplicate rows are either all kept or all dropped.
    """
    return docs.filter(resample(docs, good_text_labels(spark, sf_dir)).accepts)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and documents with only such lines, then recompute ``n_chars`` (0 for null text)."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.expr("bigint(nvl(length(text), 0))")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents with at least 5% benchmark overlap. Texts without words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Texts without words are dropped."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cycling_weights(*SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the folder for the mixed corpus")
    options = parser.parse_args()
    with discarding_intermediates():
        write_table(
            run(create_session("corpus-pipeline"), options.tables), options.output
        )
