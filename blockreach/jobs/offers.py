"""Jobs that validate, partition and write offers."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.geoid import STATE, raw_geoid_in_states
from blockreach.functions.sql import exprs_to_columns, lookup, named
from blockreach.model import DEFAULT_RULES, ServiceRules
from blockreach.operators.offers import (
    CHECKED_COLUMNS,
    invalid_rows,
    is_valid,
    normalize_offers,
    require_valid,
)
from blockreach.scratch import materialize, temporary_folder
from blockreach.sinks.tables import write_folders, write_report, write_table
from blockreach.sizing import run_concurrently
from blockreach.sources.availability_files import (
    IS_ACCEPTED,
    count_data_rows,
    read_availability,
)
from blockreach.sources.csv_files import IS_READABLE, inspect_files
from blockreach.sources.deliveries import AVAILABILITY, STATE_FOLDER, classify, is_kind
from blockreach.states import US_STATES, State, StateSelection, select_states


def write_with_quarantine(
    availability: DataFrame,
    result: DataFrame,
    output_path: str,
    table_name: str,
    rules: ServiceRules = DEFAULT_RULES,
    strict: bool = False,
    partition_by: Sequence[str] = (),
) -> list[DataFrame]:
    """Write ``result`` to ``<output_path>/<table_name>`` and invalid input rows to ``quarantine``; return both.

    In ``strict`` mode, an invalid row fails the run before anything is written. The result is not
    rebalanced, so it should already be clustered by ``partition_by``.
    """
    if strict:
        require_valid(availability, rules)
    return run_concurrently(
        availability.sparkSession,
        lambda: write_table(
            result, f"{output_path}/{table_name}", partition_by, rebalance=False
        ),
        lambda: write_report(
            invalid_rows(availability, rules),
            f"{output_path}/quarantine",
            "invalid rows",
        ),
    )


def validate_offers(
    availability: DataFrame,
    output_path: str,
    rules: ServiceRules = DEFAULT_RULES,
    strict: bool = False,
) -> list[DataFrame]:
    """Split raw rows, unchanged, into the ``accepted`` and ``quarantine`` tables and return both."""
    return write_with_quarantine(
        availability,
        availability.filter(is_valid(rules)),
        output_path,
        "accepted",
        rules,
        strict,
    )


def extract_states(
    availability: DataFrame,
    output_path: str,
    states: Iterable[str] | None = None,
    known_states: Sequence[State] = US_STATES,
    rules: ServiceRules = DEFAULT_RULES,
) -> tuple[DataFrame, StateSelection]:
    """Write normalized offers for the selected states to ``<output_path>/<state folder>``.

    The state is derived from the block GEOID because the provider-reported state is often wrong.
    Returns the table and the state selection, which includes any skipped abbreviations.
    """
    selection = select_states(states, known_states)
    folder_expr = lookup(
        STATE, {state.fips: state.folder for state in selection.states}
    )
    selected_rows = availability.filter(
        f"{is_valid(rules)} AND {raw_geoid_in_states(selection.fips_codes)}"
    )
    offers = normalize_offers(selected_rows).withColumns(
        exprs_to_columns(state_folder=folder_expr)
    )
    return write_folders(offers, output_path, "state_folder"), selection


class IngestResult(NamedTuple):
    """The tables produced by ingesting availability files."""

    offers: DataFrame
    quarantine: DataFrame
    bad_archives: DataFrame


def parse_availability_files(
    inspected_files: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> IngestResult:
    """Parse inspected availability files once and split their rows into offers and quarantine.

    Offers are normalized and include their source file and state folder. The quarantine has one row
    per distinct invalid line in each file, with its ``raw_text``, ``reasons`` and number of ``copies``.
    """
    source_columns = ["file_path", *STATE_FOLDER]
    offer_columns = [*source_columns, *CHECKED_COLUMNS.values()]
    raw_text_expr = f"CASE WHEN NOT {IS_ACCEPTED} THEN line END AS raw_text"
    parsed = read_availability(inspected_files, rules).selectExpr(
        *offer_columns, "reasons", "like_header", raw_text_expr
    )
    lines = materialize(parsed, "lines")
    rejected_groups = lines.filter(f"NOT {IS_ACCEPTED}").groupBy(
        *source_columns, "raw_text", "reasons"
    )
    return IngestResult(
        normalize_offers(lines.filter(IS_ACCEPTED).select(*offer_columns)),
        rejected_groups.agg(*named(copies=count_data_rows())).filter("copies > 0"),
        inspected_files.filter(f"NOT {IS_READABLE}").select(*source_columns, "status"),
    )


def ingest_files(
    listing: DataFrame,
    output_path: str,
    known_states: Sequence[State] = US_STATES,
    rules: ServiceRules = DEFAULT_RULES,
) -> IngestResult:
    """Load the availability files in a listing into ``offers``, ``quarantine`` and ``bad_archives``.

    The offers table is partitioned by state and deduplicated within each state folder. ``copies``
    counts the occurrences of each offer across that folder's files.
    """
    files = classify(listing, known_states, rules).filter(is_kind(AVAILABILITY))
    with temporary_folder(listing.sparkSession, "inflated") as temp_dir:
        parsed = parse_availability_files(inspect_files(files, temp_dir), rules)
    offers = parsed.offers.drop("file_path")
    distinct_offers = offers.groupBy(*offers.columns).agg(F.count("*").alias("copies"))
    written_tables = run_concurrently(
        listing.sparkSession,
        lambda: write_table(distinct_offers, f"{output_path}/offers", ["state_abbr"]),
        lambda: write_report(
            parsed.quarantine, f"{output_path}/quarantine", "invalid rows"
        ),
        lambda: write_report(
            parsed.bad_archives, f"{output_path}/bad_archives", "bad archives"
        ),
    )
    return IngestResult(*written_tables)
