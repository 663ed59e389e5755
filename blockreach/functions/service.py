"""SQL expressions that classify offers and locations by service level."""

from blockreach.functions.sql import lookup, is_in
from blockreach.model import (
    FIBER,
    RESIDENTIAL_CATEGORIES,
    SERVED,
    UNDERSERVED,
    UNSERVED,
    ServiceRules,
    Speed,
)

STATUS_NAMES = {SERVED: "served", UNDERSERVED: "underserved", UNSERVED: "unserved"}

# True for a served location, and for an offer that makes its location served.
IS_SERVED = f"(level = {SERVED})"
IS_UNDERSERVED = f"(level = {UNDERSERVED})"
IS_UNSERVED = f"(level = {UNSERVED})"
IS_RESIDENTIAL = is_in("category", RESIDENTIAL_CATEGORIES)
IS_FIBER = f"(technology = {FIBER})"


def meets_service_threshold(speed: Speed, prefix: str = "") -> str:
    """Build a predicate for low latency and at least the given speeds. ``prefix`` qualifies nested offer fields."""
    return f"({prefix}low_latency AND {prefix}download >= {speed.download} AND {prefix}upload >= {speed.upload})"


def service_score(rules: ServiceRules, prefix: str = "") -> str:
    """Score an offer as 2 (served), 1 (underserved) or 0 (unserved), regardless of technology."""
    return f"""CASE WHEN {meets_service_threshold(rules.served, prefix)} THEN {SERVED}
                    WHEN {meets_service_threshold(rules.underserved, prefix)} THEN {UNDERSERVED}
                    ELSE {UNSERVED} END"""


def status_name(level: str = "level") -> str:
    """Map a service level to its status name, defaulting to ``absent``."""
    return f"coalesce({lookup(level, STATUS_NAMES)}, 'absent')"


def unserved_count(total: str) -> str:
    """Subtract ``total_served`` and ``total_underserved`` from a total, floored at 0; null if the total is null."""
    return f"CASE WHEN {total} IS NOT NULL THEN greatest({total} - total_served - total_underserved, 0) END"
