"""Resolve provider ownership from the published provider lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockreach.functions.dates import parse_suffix_date
from blockreach.model import UNKNOWN_COMPANY

LIST_ORDERINGS = ("text", "date")


def list_recency(ordering: str) -> Column:
    """Return the recency sort key for provider lists: ``list_suffix`` as ``text`` or parsed as a ``date``.

    The orderings differ: as text, ``30nov2024`` sorts after ``04feb2025``. With date ordering, an
    unparseable suffix yields null.
    """
    if ordering not in LIST_ORDERINGS:
        raise ValueError(
            f"Provider lists are ordered by one of {LIST_ORDERINGS}, not {ordering!r}"
        )
    return F.expr(
        "list_suffix" if ordering == "text" else parse_suffix_date("list_suffix")
    )


def latest_list(provider_lists: DataFrame, ordering: str = "text") -> DataFrame:
    """Return the rows of the most recent provider list."""
    sort_key = list_recency(ordering)
    return provider_lists.filter(
        sort_key == provider_lists.select(F.max(sort_key)).scalar()
    )


def holding_companies(
    provider_rows: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one ``holding_company`` per group and provider, using the row with the highest ``row_id``."""
    company = F.coalesce(F.max_by("holding_company", "row_id"), F.lit(UNKNOWN_COMPANY))
    valid_rows = provider_rows.filter(F.isnotnull("provider_id"))
    return valid_rows.groupBy(*group_keys, "provider_id").agg(
        company.alias("holding_company")
    )


def with_holding_company(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add each row's ``holding_company``, defaulting to ``Unknown`` for unlisted providers.

    The join keys are the provider and any group keys passed to ``holding_companies``. Offers can be
    heavily skewed by provider, so ``companies`` should come from ``materialize_lookup``.
    """
    joined = df.join(companies, companies.drop("holding_company").columns, "left")
    return joined.fillna({"holding_company": UNKNOWN_COMPANY})


def ownership_periods(provider_lists: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per provider and continuous period under one holding company.

    Lists are deduplicated first, so the window functions process one row per provider and list date.
    """
    dated_lists = provider_lists.withColumn("valid_from", list_recency("date")).dropna(
        subset="valid_from"
    )
    provider_window = Window.partitionBy("provider_id").orderBy("valid_from")
    return (
        holding_companies(dated_lists, ["valid_from"])
        .withColumn("previous_company", F.lag("holding_company").over(provider_window))
        .filter(~F.col("holding_company").eqNullSafe(F.col("previous_company")))
        .withColumn("valid_to", F.lead("valid_from").over(provider_window))
        .select(
            "provider_id",
            "valid_from",
            "valid_to",
            "holding_company",
            "previous_company",
        )
    )
