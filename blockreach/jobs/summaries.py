"""Jobs that build, merge and clean block summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.jobs.offers import write_with_quarantine
from blockreach.model import DEFAULT_RULES, ServiceRules
from blockreach.operators import summaries
from blockreach.operators.offers import prepare_offers
from blockreach.sinks.tables import write_report, write_table
from blockreach.sizing import run_concurrently


def write_summaries(
    availability: DataFrame,
    companies: DataFrame,
    output_path: str,
    rules: ServiceRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Write typed block summaries to ``<output_path>/summaries`` and invalid rows to ``quarantine``."""
    block_summaries = summaries.summarize_blocks(
        prepare_offers(availability, rules), companies, rules
    )
    written_table, _ = write_with_quarantine(
        availability, block_summaries, output_path, "summaries", rules, strict
    )
    return written_table


def write_merged_summaries(
    chunks: DataFrame, output_path: str, rules: ServiceRules = DEFAULT_RULES
) -> list[DataFrame]:
    """Merge JSON summary chunks in ``summary_id`` order; write and return ``summaries`` and ``malformed``."""
    return run_concurrently(
        chunks.sparkSession,
        lambda: write_table(
            summaries.merge(chunks, "summary_id", rules), f"{output_path}/summaries"
        ),
        lambda: write_report(
            summaries.malformed_values(chunks, rules),
            f"{output_path}/malformed",
            "malformed values",
        ),
    )


def write_typed_values(
    chunks: DataFrame, output_path: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Write each JSON technology value in the summary chunks as a normalized, typed ``value`` with a ``status``.

    The status is ``malformed``, ``empty`` (no brand has a location) or ``ok``. Only ``ok`` rows have a value.
    """
    join_keys = ["summary_id", "tech_name"]
    parsed = summaries.unpivot_technologies(chunks, rules.technologies)
    malformed_flags = parsed.select(
        *join_keys, "block_geoid", F.isnull("value").alias("malformed")
    )
    normalized = malformed_flags.join(
        summaries.merge_values(parsed, ["summary_id"], "summary_id"), join_keys, "left"
    )
    status = (
        F.when(F.col("malformed"), "malformed")
        .when(F.isnull("value"), "empty")
        .otherwise("ok")
    )
    return write_table(
        normalized.select(*join_keys, "block_geoid", status.alias("status"), "value"),
        output_path,
    )
