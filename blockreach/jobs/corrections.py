"""Jobs that apply provider corrections to stored offers and block statistics."""

from pyspark.sql import DataFrame, SparkSession

from blockreach.filesystem import escape_glob
from blockreach.functions.dates import to_utc_date
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.model import DEFAULT_RULES, OFFER_KEY, ServiceRules
from blockreach.operators.changes import (
    CHANGE_ORDER,
    OFFER_TERMS,
    apply_changes,
    latest_changes,
    prepare_changes,
    touched_blocks,
)
from blockreach.operators.offers import invalid_rows, score
from blockreach.operators.statistics import block_totals
from blockreach.scratch import drop_materialized, materialize
from blockreach.sinks.tables import KeyedTable, write_report, write_table
from blockreach.sizing import collect_at_most

_MAX_MONTHS = 1_200
_BASELINE_COLUMNS = {
    "locations_before": "locations",
    "served_before": "total_served",
    "underserved_before": "total_underserved",
}


class OfferTable:
    """A merge-on-read table of a base release plus the latest change for each corrected offer.

    Merging a batch writes only that batch, so its cost does not depend on the size of the release.
    Withdrawals are kept as tombstones and changes are ordered by filing time, so neither
    late-arriving data nor a replayed batch can overwrite a newer change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._release = f"{path}/release"
        self._decisions = KeyedTable(spark, f"{path}/changes", OFFER_KEY, CHANGE_ORDER)

    @classmethod
    def create(cls, offers: DataFrame, path: str) -> "OfferTable":
        """Create or overwrite the table with a release's deduplicated offers, clearing any stored changes."""
        table = cls(offers.sparkSession, path)
        write_table(offers.select(*OFFER_KEY, *OFFER_TERMS).distinct(), table._release)
        if table._decisions.exists():
            table._decisions.replace(table._decisions.read().limit(0))
        return table

    def merge(self, changes: DataFrame) -> None:
        """Atomically merge a batch of prepared changes."""
        self._decisions.upsert(latest_changes(changes))

    def read(self) -> DataFrame:
        """Return the current offers, each with the ``change_id`` of its latest upsert, or null if unchanged."""
        release = self._spark.read.parquet(escape_glob(self._release))
        if not self._decisions.exists():
            return release.withColumns(exprs_to_columns(change_id="bigint(NULL)"))
        return apply_changes(release, self._decisions.read())


def merge_by_month(
    table: OfferTable,
    feed: DataFrame,
    quarantine_path: str,
    rules: ServiceRules = DEFAULT_RULES,
) -> None:
    """Merge a change feed in one batch per UTC month of ``received_at``, quarantining invalid rows."""
    write_report(invalid_rows(feed, rules), quarantine_path, "invalid changes")
    month = f"trunc({to_utc_date('received_at')}, 'month')"
    months = feed.select(
        *named(start=f"string({month})", end=f"string(add_months({month}, 1))")
    ).distinct()
    changes = prepare_changes(feed, rules)
    for start, end in sorted(collect_at_most(months, _MAX_MONTHS, "months of changes")):
        in_month = f"received_at >= TIMESTAMP '{start} 00:00:00Z' AND received_at < TIMESTAMP '{end} 00:00:00Z'"
        table.merge(changes.filter(in_month))


def block_statistics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of baseline (``*_before``) and current location counts per block."""
    return KeyedTable(spark, path, ["block_geoid"])


def read_block_statistics(table: KeyedTable) -> DataFrame:
    """Read blocks with baseline or current offers, excluding those that only had offers in between."""
    return (
        table.read()
        .filter("locations_before > 0 OR locations > 0")
        .drop("locations_before", "locations")
    )


def write_block_statistics(offers: DataFrame, path: str) -> KeyedTable:
    """Write the served and underserved counts for each block in a release, overwriting existing statistics."""
    table = block_statistics_table(offers.sparkSession, path)
    table.replace(
        block_totals(offers).select(
            "block_geoid", *named(**_BASELINE_COLUMNS), *_BASELINE_COLUMNS.values()
        )
    )
    return table


def refresh_block_statistics(
    table: KeyedTable,
    offers: DataFrame,
    changes: DataFrame,
    rules: ServiceRules = DEFAULT_RULES,
) -> None:
    """Recompute and upsert only the affected blocks, producing the same result as a full rebuild.

    ``offers`` is the base release, and ``changes`` are all the prepared changes filed against it so far.
    """
    latest = materialize(latest_changes(changes), "decisions")
    # An earlier refresh may have counted an upsert that has since been superseded.
    refreshed = table.read().filter(
        " OR ".join(
            f"{before} <> {after}" for before, after in _BASELINE_COLUMNS.items()
        )
    )
    blocks = (
        touched_blocks(offers, latest).union(refreshed.select("block_geoid")).distinct()
    )
    blocks = materialize(blocks, "touched-blocks")
    corrected = apply_changes(offers.join(blocks, "block_geoid", "left_semi"), latest)
    baseline = table.read(only=blocks).select("block_geoid", *_BASELINE_COLUMNS)
    current = block_totals(score(corrected, rules))
    table.upsert(
        blocks.join(baseline, "block_geoid", "left")
        .join(current, "block_geoid", "left")
        .fillna(0)
    )
    drop_materialized(latest, blocks)
