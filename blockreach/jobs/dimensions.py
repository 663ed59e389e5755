"""Standalone jobs that load provider lists and census blocks from deliveries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.operators.providers import LIST_ORDERINGS
from blockreach.scratch import materialize
from blockreach.sinks.tables import write_report, write_table
from blockreach.sources.availability_files import read_holding_companies
from blockreach.sources.csv_files import IS_READABLE, inspect_files
from blockreach.sources.deliveries import (
    BLOCKS,
    PROVIDER_LIST,
    STATE_FOLDER,
    manifest,
    selected,
)
from blockreach.sources.shapefiles import read_blocks
from blockreach.states import US_STATES, State


def load_holding_companies(
    listing: DataFrame, reports: str, orderings: Sequence[str] = LIST_ORDERINGS
) -> DataFrame:
    """Load each provider's ``holding_company`` from the latest provider list per base folder and ``ordering``.

    Base folders whose list is missing or unreadable are reported in ``<reports>/no_provider_list``.
    """
    listing = materialize(listing, "listing")
    manifests = (
        manifest(listing, list_ordering=order).withColumn("ordering", F.lit(order))
        for order in orderings
    )
    files = reduce(DataFrame.unionByName, manifests)
    provider_lists = inspect_files(selected(files, PROVIDER_LIST))
    join_keys = ["base_folder", "ordering"]
    missing_lists = (
        files.select(*join_keys)
        .distinct()
        .join(provider_lists.filter(IS_READABLE), join_keys, "left_anti")
    )
    write_report(
        missing_lists,
        f"{reports}/no_provider_list",
        "base folders without a usable provider list",
    )
    return read_holding_companies(provider_lists, [*join_keys, "list_suffix"])


def load_blocks(
    listing: DataFrame, output: str, known_states: Sequence[State] = US_STATES
) -> DataFrame:
    """Load each state folder's shapefile into ``<output>/blocks``, and report unreadable ones in ``damaged``."""
    files = selected(manifest(listing, known_states), BLOCKS)
    blocks, corrupt_files = read_blocks(files.select(*STATE_FOLDER, "uri"))
    write_report(corrupt_files, f"{output}/damaged", "damaged block files")
    return write_table(blocks.drop("uri"), f"{output}/blocks")
