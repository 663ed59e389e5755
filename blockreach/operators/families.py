"""Corporate families: providers linked by FCC registration numbers (FRNs) or holding companies."""

from pyspark.sql import DataFrame

from blockreach.functions.sql import named
from blockreach.operators.graph import connected_components
from blockreach.operators.providers import latest_list
from blockreach.scratch import materialize, materialize_lookup

_PROVIDER_PREFIX = "provider "


def find_families(availability: DataFrame, provider_lists: DataFrame) -> DataFrame:
    """Assign each provider a ``family_id``: the minimum provider id in its connected component.

    Providers are linked by a shared ``frn`` in any row, valid or not, or a shared holding company in
    the latest list. Each shared value is modeled as a node to avoid generating all provider pairs.
    """
    frn_exprs = ("provider_id", "'frn ' || frn AS shared")
    links = (
        availability.selectExpr(*frn_exprs)
        .union(provider_lists.selectExpr(*frn_exprs))
        .union(
            latest_list(provider_lists).selectExpr(
                "provider_id", "'company ' || holding_company"
            )
        )
        .filter("provider_id IS NOT NULL")
        .distinct()
    )
    edges = materialize(
        links.select(*named(src=f"'{_PROVIDER_PREFIX}' || provider_id", dst="shared")),
        "ties",
    )
    components = connected_components(
        edges.select("src").distinct().toDF("node"), edges.dropna()
    )
    id_start = len(_PROVIDER_PREFIX) + 1
    return components.select(
        *named(
            provider_id=f"substring(node, {id_start})",
            family_id=f"substring(component, {id_start})",
        )
    )


def with_family_sizes(families: DataFrame, availability: DataFrame) -> DataFrame:
    """Add each family's provider count and distinct count of filed location ids."""
    families = materialize_lookup(families, "families")
    location_counts = (
        availability.join(families, "provider_id")
        .groupBy("family_id")
        .agg(*named(family_locations="count(DISTINCT location_id)"))
    )
    provider_counts = families.groupBy("family_id").agg(
        *named(family_providers="count(*)")
    )
    sizes = materialize_lookup(
        provider_counts.join(location_counts, "family_id", "left").fillna(0),
        "family-sizes",
    )
    return families.join(sizes, "family_id").select("provider_id", *sizes.columns)
