"""Availability and speed queries for map users, evaluated per row on the technology columns."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockreach.functions import tiers
from blockreach.model import Speed


@dataclass(frozen=True)
class LocationQuery:
    """A query for locations with a tier matching the predicate for its technology column.

    The result is a distinct id count or, if ``listed``, the sorted, comma-separated ids including duplicates.
    """

    tests: Mapping[str, str]
    listed: bool = False

    def answer(self) -> Column:
        """Return an expression that evaluates the query on a row's typed technology columns."""
        matching_ids = [
            tiers.locations(column, predicate)
            for column, predicate in self.tests.items()
        ]
        return (
            F.array_join(F.sort_array(F.concat(*matching_ids)), ",")
            if self.listed
            else tiers.count_distinct(*matching_ids)
        )


_FAST = tiers.meets_threshold(Speed(400, 100))
_SLOW = tiers.below_threshold(Speed(400, 100))
_FAST_HIGH_LATENCY = tiers.meets_threshold(Speed(400, 100), low_latency=False)

MAP_QUERIES = {
    "cable_locations": LocationQuery({"cable": "true"}),
    "licfwa_locations": LocationQuery({"licfwa": "true"}),
    "licfwa_served": LocationQuery({"licfwa": tiers.meets_threshold(Speed(100, 20))}),
    "cable_slow": LocationQuery({"cable": _SLOW}),
    "slow_ids": LocationQuery({"cable": _SLOW, "copper": _SLOW}, listed=True),
    "wired_fast": LocationQuery({"cable": _FAST, "copper": _FAST, "fiber": _FAST}),
    "wired_fast_mixed": LocationQuery(
        {"cable": _FAST, "copper": _FAST_HIGH_LATENCY, "fiber": _FAST_HIGH_LATENCY}
    ),
}
