"""Select the providers whose upgrades would cover the most locations that are not yet served.

A *target* is a location with an eligible offer but none at the served level. Targets with the same
set of providers are interchangeable, so the greedy selection runs on one row per state and provider set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.geoid import STATE
from blockreach.functions.service import IS_SERVED
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.operators.statistics import location_levels
from blockreach.scratch import checkpoint, materialize

_PICKS_TYPE = "array<struct<provider_id: string, new_targets: bigint>>"


def _greedy_max_coverage(provider_sets: DataFrame, max_per_state: int) -> DataFrame:
    """Greedily select each state's ``picks``, running one aggregation across all states per iteration."""
    empty_picks = f"CAST(array() AS {_PICKS_TYPE})"
    states = provider_sets.groupBy("state_fips").agg(
        *named(state_targets="sum(targets)", picks=empty_picks)
    )
    for _ in range(max_per_state):
        # Safe to broadcast: there is only one small row per two-character state code.
        states = checkpoint(
            provider_sets.join(F.broadcast(states), "state_fips")
            .withColumns(
                exprs_to_columns(
                    unreached="if(arrays_overlap(providers, picks.provider_id), 0, targets)"
                )
            )
            .selectExpr(
                *states.columns, "unreached", "explode(providers) AS provider_id"
            )
            .groupBy(*states.columns, "provider_id")
            .agg(*named(new_targets="sum(unreached)"))
            .groupBy(*states.columns)
            .agg(
                *named(
                    best="min_by(struct(provider_id, new_targets), struct(-new_targets, provider_id))"
                )
            )
            .withColumns(
                exprs_to_columns(
                    picks="if(best.new_targets > 0, array_append(picks, best), picks)"
                )
            )
            .drop("best")
        )
    return states


def pick_partners(offers: DataFrame, max_per_state: int = 10) -> DataFrame:
    """In each state, iteratively select the provider that covers the most remaining targets.

    Ties are broken by smallest provider id, and a state stops early once no provider adds a target.
    """
    provider_sets = materialize(
        location_levels(
            offers.filter("eligible"), providers="sort_array(collect_set(provider_id))"
        )
        .filter(f"NOT {IS_SERVED}")
        .groupBy(*named(state_fips=STATE), "providers")
        .agg(*named(targets="count(*)")),
        "provider-sets",
    )
    picks = _greedy_max_coverage(provider_sets, max_per_state).selectExpr(
        "*", "posexplode(picks) AS (pos, pick)"
    )
    running_total = "sum(pick.new_targets) OVER (PARTITION BY state_fips ORDER BY pos) AS reached_targets"
    return picks.selectExpr(
        "state_fips", "pos + 1 AS pick_no", "pick.*", running_total, "state_targets"
    )
