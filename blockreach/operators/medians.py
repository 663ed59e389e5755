"""Exact medians computed from histograms, without sorting the underlying rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blockreach.functions.sql import exprs_to_columns, named


def median_download(
    histogram: DataFrame,
    group_keys: Sequence[str],
    weight_column: str,
    **extra_aggs: str,
) -> DataFrame:
    """Compute each group's ``median_download`` (the lower median) and any extra aggregates.

    The histogram has one row per group and ``download``, with its count in ``weight_column``. Each window
    partition therefore holds only the group's few distinct advertised speeds, regardless of group size.
    """
    partition_by = f"PARTITION BY {', '.join(group_keys)}"
    reaches_median = f"2 * sum({weight_column}) OVER ({partition_by} ORDER BY download) >= sum({weight_column}) OVER ({partition_by})"
    return (
        histogram.withColumns(exprs_to_columns(past_middle=reaches_median))
        .groupBy(*group_keys)
        .agg(
            *named(
                median_download="min(download) FILTER (WHERE past_middle)", **extra_aggs
            )
        )
    )
