"""Change data capture (CDC) for corrections that providers file against a release.

A change is an ``upsert`` or a ``withdraw`` of all offers with its ``OFFER_KEY``. Changes to a key
are ordered by ``CHANGE_ORDER``, regardless of arrival order or duplicate delivery.
"""

from pyspark.sql import DataFrame

from blockreach.functions.service import IS_SERVED
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.model import DEFAULT_RULES, LOCATION_KEY, OFFER_KEY, ServiceRules
from blockreach.operators.offers import prepare_offers
from blockreach.scratch import materialize_sliced

CHANGE_ORDER = ("filed_at", "change_id")
OFFER_TERMS = ("block_geoid", "brand_name", "download", "upload", "low_latency")

IS_UPSERT = "(change_type = 'upsert')"
IS_WITHDRAWAL = "(change_type = 'withdraw')"


def prepare_changes(
    change_feed: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Filter a batch or stream to valid upserts and withdrawals, normalized and scored like offers."""
    return prepare_offers(change_feed.filter(f"{IS_UPSERT} OR {IS_WITHDRAWAL}"), rules)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each offer key, including withdrawals. Supports batch and streaming."""
    latest_expr = (
        f"max(struct({', '.join([*CHANGE_ORDER, 'change_type', *OFFER_TERMS])}))"
    )
    net_changes = (
        changes.groupBy(*OFFER_KEY)
        .agg(*named(latest=latest_expr))
        .select(*OFFER_KEY, "latest.*")
    )
    return net_changes.select(
        *OFFER_KEY, "change_id", "change_type", "filed_at", *OFFER_TERMS
    )


def apply_changes(offers: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Merge the output of ``latest_changes`` into normalized offers; unchanged rows get a null ``change_id``."""
    unchanged = offers.join(net_changes, list(OFFER_KEY), "left_anti").select(
        *OFFER_KEY, *OFFER_TERMS
    )
    upserted = net_changes.filter(IS_UPSERT).select(
        *OFFER_KEY, *OFFER_TERMS, "change_id"
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def touched_blocks(offers: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Return the blocks affected by the changes, including both the old and new block of a moved offer."""
    matched = offers.join(net_changes, list(OFFER_KEY), "left_semi")
    return (
        matched.select("block_geoid")
        .union(net_changes.filter(IS_UPSERT).select("block_geoid"))
        .distinct()
    )


def sole_served_offers(offers: DataFrame) -> DataFrame:
    """Return the block and ``OFFER_KEY`` of each offer that is the only one serving its location."""
    offer_struct = "struct(provider_id, technology, category)"
    return (
        offers.filter(f"eligible AND {IS_SERVED}")
        .groupBy(*LOCATION_KEY)
        .agg(*named(lowest=f"min({offer_struct})", highest=f"max({offer_struct})"))
        .filter("lowest = highest")
        .select(*LOCATION_KEY, "lowest.*")
    )


def validity_periods(
    changes: DataFrame, changes_per_task: int = 1_000_000
) -> DataFrame:
    """Build SCD Type 2 history: one row per upsert with its ``version_no``, valid until the key's next change.

    A window partitioned by key alone would send all changes for a skewed key to one task. Instead,
    changes are range-partitioned into evenly sized slices and windowed within each slice. Keys that
    span several slices are reconciled using one summary row per key and slice.
    """
    value_cols = ("block_geoid", "download", "upload", "low_latency")
    deduplicated = changes.select(
        *OFFER_KEY, *CHANGE_ORDER, "change_type", *value_cols
    ).distinct()
    sliced, _ = materialize_sliced(
        deduplicated, "changes", [*OFFER_KEY, *CHANGE_ORDER], changes_per_task
    )
    key_sql = ", ".join(OFFER_KEY)
    order_sql = ", ".join(CHANGE_ORDER)
    change_struct = f"struct({order_sql}, change_type)"

    key_window = f"OVER (PARTITION BY {key_sql} ORDER BY slice)"
    slice_boundaries = (
        sliced.groupBy(*OFFER_KEY, "slice")
        .agg(*named(upserts=f"count_if({IS_UPSERT})", opening=f"min({change_struct})"))
        .withColumns(
            exprs_to_columns(
                earlier=f"sum(upserts) {key_window} - upserts",
                beyond=f"lead(opening) {key_window}",
            )
        )
        .filter("earlier > 0 OR beyond IS NOT NULL")
    )
    slice_window = f"OVER (PARTITION BY {key_sql}, slice ORDER BY {order_sql})"
    version_cols = exprs_to_columns(
        version_no=f"int(coalesce(earlier, 0) + count_if({IS_UPSERT}) {slice_window})",
        successor=f"coalesce(lead({change_struct}) {slice_window}, beyond)",
    )
    validity_cols = named(
        valid_from="filed_at",
        valid_to="successor.filed_at",
        ended_by="successor.change_type",
    )
    return (
        sliced.join(slice_boundaries, [*OFFER_KEY, "slice"], "left")
        .withColumns(version_cols)
        .filter(IS_UPSERT)
        .select("change_id", *OFFER_KEY, *value_cols, "version_no", *validity_cols)
    )
