"""Jobs that build block summaries and map layers from delivery folders, for all states in one query plan."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.functions.sql import exprs_to_columns, literal, lookup, named, is_in
from blockreach.jobs.layers import WRITERS
from blockreach.jobs.offers import IngestResult, parse_availability_files
from blockreach.model import DEFAULT_RULES, ServiceRules
from blockreach.operators.coverage import coverage_records
from blockreach.operators.layers import as_features
from blockreach.operators.offers import InvalidOfferError, score
from blockreach.operators.summaries import summarize_blocks
from blockreach.scratch import (
    drop_materialized,
    materialize,
    materialize_lookup,
    new_folder,
    temporary_folder,
)
from blockreach.sinks.files import add_file_uris
from blockreach.sinks.tables import write_report, write_table
from blockreach.sizing import run_concurrently
from blockreach.sources.availability_files import read_holding_companies
from blockreach.sources.csv_files import IS_READABLE, inspect_files
from blockreach.sources.deliveries import (
    ALL_STATES,
    AVAILABILITY,
    AVAILABILITY_FOLDER,
    BLOCKS,
    PROVIDER_LIST,
    STATE_FOLDER,
    find_missing,
    is_kind,
    manifest,
    selected,
)
from blockreach.sources.files import list_files, resolve_roots
from blockreach.sources.shapefiles import RING_COUNTS, read_blocks
from blockreach.states import US_STATES, State, select_states


class IncompleteInputError(ValueError):
    """Raised in strict mode when a selected state has missing or corrupt inputs."""


class BuildResult(NamedTuple):
    """A build's output (``result``), skipped state folders (``skipped``) and invalid rows (``quarantine``)."""

    result: DataFrame
    skipped: DataFrame
    quarantine: DataFrame


def _to_skip_records(
    files: DataFrame, reason: str, file_path: str = "file_path"
) -> DataFrame:
    return files.select(*STATE_FOLDER, *named(reason=reason, file_path=file_path))


def _check_inputs(
    files: DataFrame, inspected: DataFrame, states: Sequence[State], *kinds: str
) -> DataFrame:
    """Return one row per ``reason`` to skip a state folder. The state ``ALL`` denotes a whole base folder."""
    missing = find_missing(files, states).filter(is_in("missing_kind", kinds))
    bad_archives = inspected.filter(f"{is_kind(AVAILABILITY)} AND NOT {IS_READABLE}")
    return _to_skip_records(bad_archives, "'bad_archive_' || status").union(
        _to_skip_records(missing, "'missing_' || missing_kind", file_path="NULL")
    )


def _exclude_skipped(df: DataFrame, skipped: DataFrame) -> DataFrame:
    folders = skipped.select(*STATE_FOLDER).toDF("skipped_base", "skipped_state")
    is_skipped = f"skipped_base = base_folder AND skipped_state IN (state_abbr, {literal(ALL_STATES)})"
    return df.join(folders, F.expr(is_skipped), "left_anti")


def _load_inputs(
    files: DataFrame, reports: str, rules: ServiceRules
) -> tuple[DataFrame, IngestResult, DataFrame]:
    """Return the inspected CSV files, parsed availability rows and holding companies for a manifest."""
    with temporary_folder(files.sparkSession, "inflated") as folder:
        inspected = inspect_files(selected(files, AVAILABILITY, PROVIDER_LIST), folder)
        provider_lists = inspected.filter(is_kind(PROVIDER_LIST))
        unreadable = provider_lists.filter(f"NOT {IS_READABLE}").select(
            "base_folder", "file_path", "status"
        )
        ingested, companies, _ = run_concurrently(
            files.sparkSession,
            lambda: parse_availability_files(
                inspected.filter(is_kind(AVAILABILITY)), rules
            ),
            lambda: materialize_lookup(
                read_holding_companies(provider_lists), "companies"
            ),
            lambda: write_report(
                unreadable, f"{reports}/bad_provider_lists", "unreadable provider lists"
            ),
        )
    return inspected, ingested, companies


def _write_quarantine(
    ingested: IngestResult, skipped: DataFrame, reports: str
) -> DataFrame:
    return write_report(
        _exclude_skipped(ingested.quarantine, skipped),
        f"{reports}/quarantine",
        "invalid rows",
    )


def summarize_files(
    listing: DataFrame,
    output: str,
    known_states: Sequence[State] = US_STATES,
    rules: ServiceRules = DEFAULT_RULES,
) -> BuildResult:
    """Write one typed summary per base folder, state folder and block to ``<output>/summaries``.

    Base folders without a provider list and state folders with a bad archive are skipped, since
    their summaries would be silently incomplete.
    """
    files = materialize(manifest(listing, known_states, rules), "manifest")
    inspected, ingested, companies = _load_inputs(files, output, rules)
    skip_reasons = _check_inputs(files, inspected, known_states, PROVIDER_LIST)
    skipped = write_report(
        skip_reasons, f"{output}/skipped", "reasons to skip a folder"
    )
    summaries = summarize_blocks(
        score(_exclude_skipped(ingested.offers, skipped), rules),
        companies,
        rules,
        STATE_FOLDER,
    )
    return BuildResult(
        write_table(summaries, f"{output}/summaries"),
        skipped,
        _write_quarantine(ingested, skipped, output),
    )


def _write_layers(
    features: DataFrame,
    block_files: DataFrame,
    states: Sequence[State],
    output: str | None,
    flat: bool,
    extension: str,
) -> DataFrame:
    """Write one layer for the state folder of each block file."""
    layer = lookup(
        "state_abbr", {state.abbr: f"{state.layer}.{extension}" for state in states}
    )
    file_path = exprs_to_columns(
        file_path=layer if flat else f"concat_ws('/', base_folder, {layer})"
    )
    base_uri = r"regexp_replace(uri, r'(/[^/]+){3}\z', '')"
    default_uri = exprs_to_columns(
        uri=f"concat_ws('/', {base_uri}, '{AVAILABILITY_FOLDER}', {layer})"
    )
    files = block_files.withColumns(file_path | default_uri)
    return WRITERS[extension](
        features.withColumns(file_path),
        files if output is None else add_file_uris(output, files),
    )


def _report_folder(spark: SparkSession, output: str | None) -> str:
    if output is None:
        return new_folder(spark, "reports")
    return f"{output}/_reports/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"


def build_layers(
    spark: SparkSession,
    base_folders: Sequence[str],
    states: Iterable[str] | None = None,
    output: str | None = None,
    *,
    flat: bool = False,
    reports: str | None = None,
    known_states: Sequence[State] = US_STATES,
    rules: ServiceRules = DEFAULT_RULES,
    list_ordering: str = "text",
    joined_ids: bool = False,
    strict: bool = False,
) -> BuildResult:
    """Build one GeoJSON and one GeoPackage coverage layer per state folder in the base folders.

    All inputs are validated first. A state is skipped if its availability or block files are missing
    or corrupt, or if its base folder has no provider list; its existing layers are left unchanged.
    Offers are joined to blocks only within the same state folder. A rerun overwrites a state's files.

    Args:
        states: abbreviations and ranges such as ``AL..AZ``; defaults to all but the test state.
        output: layers are written to ``<output>/<base folder>/<state folder>``, or next to the
            availability files by default.
        flat: for a single base folder, write the layers directly to ``<output>/<state folder>``.
        reports: the folder for the ``skipped``, ``quarantine`` and ``bad_provider_lists`` tables.
            Defaults to a subfolder of ``<output>/_reports``, or else of the shared checkpoint folder.
        list_ordering: whether the latest provider list is chosen by ``text`` or by ``date``.
        joined_ids: write the location ids in ``stats`` as comma-separated strings instead of arrays.
        strict: raise before writing any layer if a state would be skipped or a row is invalid.

    Returns:
        A ``BuildResult`` whose result has each layer's state folder, ``file_path``, ``uri`` and ``features``.
    """
    selected_states = select_states(states, known_states).states
    if not selected_states:
        raise ValueError("No known state is selected")
    if flat and len(base_folders) > 1:
        raise ValueError("The flat layout has room for only one base folder")
    reports = reports or _report_folder(spark, output)
    files = materialize(
        manifest(
            list_files(spark, base_folders), selected_states, rules, list_ordering
        ),
        "manifest",
    )
    block_files = selected(files, BLOCKS).select(*STATE_FOLDER, "file_path", "uri")
    (inspected, ingested, companies), (blocks, corrupt_files) = run_concurrently(
        spark,
        lambda: _load_inputs(files, reports, rules),
        lambda: read_blocks(block_files),
    )

    # Empty base folders have no manifest rows, so add them to get their missing inputs reported.
    roots = resolve_roots(spark, base_folders).selectExpr("root_path AS base_folder")
    files_with_roots = files.unionByName(roots, allowMissingColumns=True)
    skip_reasons = _check_inputs(
        files_with_roots,
        inspected,
        selected_states,
        AVAILABILITY,
        BLOCKS,
        PROVIDER_LIST,
    )
    skip_reasons = skip_reasons.union(
        _to_skip_records(corrupt_files, "'damaged_blocks'")
    )
    skipped = write_report(
        skip_reasons, f"{reports}/skipped", "reasons to skip a state"
    )
    if strict and (first_skipped := skipped.first()):
        raise IncompleteInputError(
            f"Cannot build every selected state: {first_skipped.asDict()}"
        )

    def build_features() -> DataFrame:
        census_blocks = _exclude_skipped(blocks, skipped).drop(
            "file_path", "uri", *RING_COUNTS
        )
        coverage = coverage_records(
            census_blocks, score(ingested.offers, rules), companies, rules, STATE_FOLDER
        )
        return materialize(
            as_features(coverage, STATE_FOLDER, rules, joined_ids), "features"
        )

    quarantine, features = run_concurrently(
        spark, lambda: _write_quarantine(ingested, skipped, reports), build_features
    )
    if strict and (row := quarantine.first()):
        raise InvalidOfferError(
            f"Invalid {row.reasons} in {row.file_path}: {row.raw_text}"
        )
    write = partial(
        _write_layers,
        features,
        _exclude_skipped(block_files, skipped),
        selected_states,
        output,
        flat,
    )
    written = run_concurrently(
        spark, *[partial(write, extension) for extension in WRITERS]
    )
    drop_materialized(features)
    return BuildResult(reduce(DataFrame.unionByName, written), skipped, quarantine)
