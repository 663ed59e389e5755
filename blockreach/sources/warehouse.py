"""A folder of Parquet tables, each named ``<table>.parquet`` and stored as one file or a folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blockreach.filesystem import escape_glob
from blockreach.model import (
    AVAILABILITY_COLUMNS,
    DEFAULT_RULES,
    ServiceRules,
    Technology,
)
from blockreach.operators.coverage import prepare_blocks
from blockreach.operators.offers import prepare_offers
from blockreach.operators.providers import holding_companies, latest_list
from blockreach.scratch import intermediate_folder, materialize_lookup
from blockreach.sinks.files import write_files
from blockreach.sizing import collect_at_most, repartition_small_scan
from blockreach.sources.files import list_folder_entries, list_files
from blockreach.states import State

_MAX_CODES = 1_000

_AVAILABILITY_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in AVAILABILITY_COLUMNS.items()
)
_TECHNOLOGY_JSON_SCHEMA = ", ".join(
    f"{column} string" for column in DEFAULT_RULES.columns
)

# census_blocks has no fixed schema, because all of its attributes pass through to the output.
SCHEMAS = {
    "availability": _AVAILABILITY_SCHEMA,
    "availability_prior": _AVAILABILITY_SCHEMA,
    "availability_changes": (
        f"change_id bigint, change_type string, filed_at timestamp, received_at timestamp, {_AVAILABILITY_SCHEMA}"
    ),
    "provider_lists": (
        "row_id bigint, list_vintage string, list_suffix string, frn string, provider_id string,"
        " provider_name string, holding_company string"
    ),
    "state_codes": "state_fips string, state_abbr string, state_name string",
    "technology_codes": (
        "technology bigint, tech_name string, eligible boolean, tech_order bigint, file_token string"
    ),
    "stored_summaries": f"summary_id bigint, block_geoid string, source_file string, {_TECHNOLOGY_JSON_SCHEMA}",
    "layer_files": "file_path string, file_text string",
    "lake_files": "file_path string, modified_at timestamp, file_bytes binary",
}

# The content column of each table that archives whole files by ``file_path``.
_CONTENT_COLUMNS = {"layer_files": "file_text", "lake_files": "file_bytes"}


class Warehouse:
    """Access to the tables in one folder and to the prepared views that most queries build on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = escape_glob(str(folder).rstrip("/"))

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self._folder}/{name}.parquet")

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read a table as a stream that processes each file once, including files added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # A streaming source needs a folder or a glob; this glob also matches a single file.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")

    def restore(self, name: str) -> str:
        """Extract a table of archived files into the shared folder and return the output path."""
        folder = intermediate_folder(self.spark, name)
        write_files(
            repartition_small_scan(self.table(name), "file_path"),
            _CONTENT_COLUMNS[name],
            folder,
        )
        return folder

    def listing(self, name: str) -> DataFrame:
        """Extract a table of archived files into the shared folder and return their listing."""
        return list_files(
            self.spark, list_folder_entries(self.spark, self.restore(name))
        )

    @cached_property
    def rules(self) -> ServiceRules:
        """Service rules with the default thresholds and the technologies in ``technology_codes``."""
        rows = collect_at_most(
            self.table("technology_codes"), _MAX_CODES, "technologies"
        )
        rows.sort(key=lambda row: row.tech_order)
        return ServiceRules(
            tuple(
                Technology(row.technology, row.tech_name, row.eligible, row.file_token)
                for row in rows
            )
        )

    @cached_property
    def states(self) -> list[State]:
        """The states in ``state_codes``, sorted by FIPS code."""
        return sorted(
            State(*row)
            for row in collect_at_most(self.table("state_codes"), _MAX_CODES, "states")
        )

    def offers(self, release: str = "availability") -> DataFrame:
        """Return the valid, scored offers from a release table."""
        return prepare_offers(self.table(release), self.rules)

    def blocks(self) -> DataFrame:
        """Return the census blocks, keyed by ``block_geoid``."""
        return prepare_blocks(self.table("census_blocks"))

    def companies(self) -> DataFrame:
        """Return each provider's holding company from the list with the lexicographically greatest suffix."""
        return materialize_lookup(
            holding_companies(latest_list(self.table("provider_lists"))), "companies"
        )
