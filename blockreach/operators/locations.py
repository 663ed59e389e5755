"""Location-level outputs for funding and field verification."""

from pyspark.sql import DataFrame

from blockreach.functions.geoid import STATE
from blockreach.functions.service import IS_RESIDENTIAL, IS_SERVED, status_name
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.model import LOCATION_KEY, SERVED
from blockreach.operators.statistics import location_levels


def lacking_service(offers: DataFrame) -> DataFrame:
    """Return unserved and underserved locations with their maximum eligible speeds.

    ``has_alternative`` flags locations where an ineligible technology offers served speeds. Providers are
    counted with ``collect_set`` (bounded by the provider registry) because a distinct count would shuffle twice.
    """
    agg_exprs = {
        "eligible_providers": "bigint(size(collect_set(provider_id) FILTER (WHERE eligible)))",
        "max_download": "max(download) FILTER (WHERE eligible)",
        "max_upload": "max(upload) FILTER (WHERE eligible)",
        "residential": f"bool_or({IS_RESIDENTIAL})",
        "has_alternative": f"bool_or(NOT eligible AND score = {SERVED})",
    }
    not_served = location_levels(offers, **agg_exprs).filter(f"NOT {IS_SERVED}")
    return not_served.select(*LOCATION_KEY, *named(status=status_name()), *agg_exprs)


def stratified_sample(offers: DataFrame, per_stratum: int = 50) -> DataFrame:
    """Sample locations stratified by state and service status, with a sampling ``weight`` for each.

    Locations are ranked by a hash of their key, so the sample is deterministic and stays largely
    stable across releases.
    """
    stratum_keys = ["state_fips", "status"]
    locations = location_levels(offers).select(
        *LOCATION_KEY, *named(state_fips=STATE, status=status_name())
    )
    row_number_sql = """row_number() OVER (
        PARTITION BY state_fips, status
        ORDER BY sha2(block_geoid || ':' || location_id, 256), block_geoid, location_id)"""
    sampled = locations.withColumns(exprs_to_columns(draw_no=row_number_sql)).filter(
        f"draw_no <= {per_stratum}"
    )
    stratum_sizes = locations.groupBy(*stratum_keys).agg(
        *named(stratum_locations="count(*)")
    )
    weight = named(
        weight=f"stratum_locations / least(stratum_locations, {per_stratum})"
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *sampled.columns, "stratum_locations", *weight
    )
