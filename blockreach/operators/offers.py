"""Validate, normalize and score raw availability rows to produce offers.

Prepared offers have ``block_geoid``, ``location_id``, ``provider_id``, ``brand_name``,
``technology``, ``category``, ``download``, ``upload`` and ``low_latency``, plus the rule-derived
``tech_name``, ``tech_order``, ``eligible``, ``score`` and ``level``. The level equals the score for
eligible offers and is 0 otherwise, so a location's level is the maximum over its offers.
"""

from pyspark.sql import DataFrame

from blockreach.functions.geoid import pad_block_id
from blockreach.functions.service import service_score
from blockreach.functions.sql import exprs_to_columns, lookup, is_in
from blockreach.model import CATEGORIES, DEFAULT_RULES, UNSERVED, ServiceRules

# Maps each check name to the raw column it validates, in reporting order.
CHECKED_COLUMNS = {
    "provider": "provider_id",
    "brand": "brand_name",
    "location": "location_id",
    "technology": "technology",
    "download": "max_advertised_download_speed",
    "upload": "max_advertised_upload_speed",
    "latency": "low_latency",
    "category": "business_residential_code",
    "block": "block_geoid",
}


class InvalidOfferError(ValueError):
    """Raised in strict mode when an availability row fails validation."""


def _validation_conditions(rules: ServiceRules) -> dict[str, str]:
    conditions = {
        check: f"{column} IS NOT NULL" for check, column in CHECKED_COLUMNS.items()
    }
    for check, allowed in {"technology": rules.codes, "category": CATEGORIES}.items():
        conditions[check] += f" AND {is_in(CHECKED_COLUMNS[check], allowed)}"
    return conditions


def is_valid(rules: ServiceRules = DEFAULT_RULES) -> str:
    """Return SQL for whether a raw row passes every check, in a form that supports predicate pushdown."""
    return f"({' AND '.join(_validation_conditions(rules).values())})"


def rejection_reasons(rules: ServiceRules = DEFAULT_RULES) -> str:
    """Return SQL for the comma-separated names of a raw row's failed checks; empty for a valid row."""
    reason_exprs = [
        f"CASE WHEN NOT ({condition}) THEN '{check}' END"
        for check, condition in _validation_conditions(rules).items()
    ]
    return f"concat_ws(',', {', '.join(reason_exprs)})"


def invalid_rows(
    availability: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with their rejection ``reasons``."""
    return availability.filter(f"NOT {is_valid(rules)}").withColumns(
        exprs_to_columns(reasons=rejection_reasons(rules))
    )


def require_valid(availability: DataFrame, rules: ServiceRules = DEFAULT_RULES) -> None:
    """Raise ``InvalidOfferError`` with an example of the invalid values if any raw row fails validation."""
    invalid_row = invalid_rows(availability, rules).first()
    if invalid_row:
        columns = [CHECKED_COLUMNS[check] for check in invalid_row.reasons.split(",")]
        values = ", ".join(f"{column}={invalid_row[column]!r}" for column in columns)
        raise InvalidOfferError(f"Invalid {values} in {invalid_row.asDict()}")


def normalize_offers(valid_rows: DataFrame) -> DataFrame:
    """Shorten column names, pad block ids and convert latency to a boolean. Other columns pass through."""
    short_names = {
        CHECKED_COLUMNS[name]: name for name in ("download", "upload", "category")
    }
    normalized_columns = exprs_to_columns(
        block_geoid=pad_block_id("block_geoid"), low_latency="low_latency <> 0"
    )
    return valid_rows.withColumnsRenamed(short_names).withColumns(normalized_columns)


def score(offers: DataFrame, rules: ServiceRules = DEFAULT_RULES) -> DataFrame:
    """Add the rule-derived technology, eligibility, score and level columns to normalized offers."""
    is_eligible = is_in(
        "technology", [technology.code for technology in rules.eligible]
    )
    return offers.withColumns(
        exprs_to_columns(
            tech_name=lookup(
                "technology",
                {technology.code: technology.name for technology in rules.technologies},
            ),
            tech_order=lookup(
                "technology",
                {code: position for position, code in enumerate(rules.codes, 1)},
            ),
            eligible=is_eligible,
            score=service_score(rules),
            level=f"if({is_eligible}, {service_score(rules)}, {UNSERVED})",
        )
    )


def prepare_offers(
    availability: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to valid raw rows, then normalize and score them. Supports batch and streaming input."""
    return score(normalize_offers(availability.filter(is_valid(rules))), rules)
