"""Jobs that write block coverage tables: full builds, per-state rebuilds and resumable builds."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.geoid import STATE, raw_geoid_in_states
from blockreach.jobs.offers import write_with_quarantine
from blockreach.model import DEFAULT_RULES, ServiceRules
from blockreach.operators.coverage import coverage_records, with_totals
from blockreach.operators.offers import prepare_offers
from blockreach.sinks.tables import StagedStates, StateTable
from blockreach.sizing import collect_at_most
from blockreach.states import US_STATES, State, select_states

log = logging.getLogger(__name__)

_MAX_STATE_PREFIXES = 10_000


def write_coverage(
    availability: DataFrame,
    blocks: DataFrame,
    companies: DataFrame,
    output: str,
    rules: ServiceRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Write full records to ``<output>/coverage``, partitioned by state, and invalid rows to ``quarantine``."""
    records = coverage_records(
        blocks, prepare_offers(availability, rules), companies, rules
    )
    with_state = records.withColumn("state_fips", F.col("statefp20"))
    written, _ = write_with_quarantine(
        availability, with_state, output, "coverage", rules, strict, ["state_fips"]
    )
    return written


class StatePublisher:
    """Computes block totals for whole states from one release and publishes them to a ``StateTable``.

    ``labels`` are added as literal columns, so that readers can tell which run wrote a state.
    """

    def __init__(
        self,
        availability: DataFrame,
        blocks: DataFrame,
        output: str,
        labels: Mapping[str, object],
        rules: ServiceRules = DEFAULT_RULES,
    ):
        self.table = StateTable(blocks.sparkSession, output)
        self._availability = availability
        self._rules = rules
        label_columns = {name: F.lit(value) for name, value in labels.items()}
        self._blocks = blocks.withColumns(
            {"state_fips": F.col("statefp20"), **label_columns}
        )
        # Offers reference only their block, so prune them by the GEOID prefixes of each state's blocks.
        self._prefixes = defaultdict(list)
        state_prefixes = blocks.selectExpr("statefp20", STATE).distinct()
        for state, prefix in collect_at_most(
            state_prefixes, _MAX_STATE_PREFIXES, "states"
        ):
            self._prefixes[state].append(prefix)

    @property
    def census_states(self) -> list[str]:
        """All states that have census blocks, in FIPS order."""
        return sorted(self._prefixes)

    def pending_states(self) -> list[str]:
        """Return the census states that have not been published yet."""
        return sorted(self._prefixes.keys() - self.table.published_states())

    def stage(self, states: Sequence[str]) -> StagedStates:
        """Compute and stage the given states without making them visible to readers."""
        prefixes = [
            prefix for state in states for prefix in self._prefixes.get(state, ())
        ]
        offers = prepare_offers(
            self._availability.filter(raw_geoid_in_states(prefixes)), self._rules
        )
        return self.table.stage(with_totals(self._blocks, offers), states)

    def publish(self, states: Sequence[str]) -> None:
        """Compute the given states and atomically replace them in the table."""
        self.table.publish(self.stage(states))
        log.info("Published states %s to %s", ", ".join(states), self.table.path)


def rebuild_states(
    availability: DataFrame,
    blocks: DataFrame,
    output: str,
    release: str,
    states: Iterable[str] | None = None,
    known_states: Sequence[State] = US_STATES,
    rules: ServiceRules = DEFAULT_RULES,
) -> StateTable:
    """Rebuild coverage from the given release for the selected states, or all census states by default.

    Other states are left unchanged. The release is recorded in the ``built_from`` column.
    """
    selection = None if states is None else select_states(states, known_states)
    publisher = StatePublisher(
        availability, blocks, output, {"built_from": release}, rules
    )
    publisher.publish(
        publisher.census_states if selection is None else selection.fips_codes
    )
    return publisher.table


def resume_build(
    availability: DataFrame,
    blocks: DataFrame,
    output: str,
    run_no: int,
    rules: ServiceRules = DEFAULT_RULES,
    states_per_step: int = 12,
) -> StateTable:
    """Publish the pending census states in batches, tagging their rows with ``run_no``.

    Published states are neither recomputed nor rewritten, and an interruption loses at most the current batch.
    """
    publisher = StatePublisher(availability, blocks, output, {"run_no": run_no}, rules)
    for states in batched(publisher.pending_states(), states_per_step):
        publisher.publish(states)
    return publisher.table
