"""Streaming jobs for a change feed with late, out-of-order and duplicate events.

All jobs take a stream of prepared changes. None uses a watermark, so changes are processed and
duplicates are detected no matter how late they arrive.
"""

from pyspark.sql import DataFrame

from blockreach.functions.dates import to_utc_date
from blockreach.functions.service import IS_SERVED
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.model import OFFER_KEY
from blockreach.operators.changes import (
    CHANGE_ORDER,
    IS_UPSERT,
    IS_WITHDRAWAL,
    latest_changes,
    sole_served_offers,
)
from blockreach.scratch import materialize
from blockreach.sinks.tables import AppendTable, KeyedTable
from blockreach.streaming.runner import RunningJob, deduplicate_stream, start


def track_latest_changes(
    changes: DataFrame, output: str, trigger_interval: str | None = None
) -> RunningJob:
    """Upsert the latest change for each offer into ``<output>/latest``, including withdrawals.

    The table orders changes by filing time, so the stream itself is stateless.
    """
    table = KeyedTable(
        changes.sparkSession, f"{output}/latest", OFFER_KEY, CHANGE_ORDER
    )
    return start(
        changes,
        lambda batch_df, batch_id: table.upsert(latest_changes(batch_df), batch_id),
        table,
        output,
        trigger_interval,
    )


def count_daily_changes(
    changes: DataFrame,
    output: str,
    late_after_hours: int = 168,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Count deduplicated changes by UTC filing date and technology in ``<output>/daily``.

    Changes received more than ``late_after_hours`` after filing are counted separately and appended
    to ``<output>/late``.
    """
    group_keys = ["filed_day", "tech_name"]
    daily_table = KeyedTable(changes.sparkSession, f"{output}/daily", group_keys)
    late_table = AppendTable(changes.sparkSession, f"{output}/late")
    delay_micros = "unix_micros(received_at) - unix_micros(filed_at)"
    timing_columns = exprs_to_columns(
        filed_day=to_utc_date("filed_at"),
        is_late=f"{delay_micros} > {late_after_hours * 3600 * 10**6}",
    )
    count_exprs = {
        "upserts": f"count_if({IS_UPSERT} AND NOT is_late)",
        "withdrawals": f"count_if({IS_WITHDRAWAL} AND NOT is_late)",
        "late_changes": "count_if(is_late)",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "new-changes")
        late_table.append(batch_df.filter("is_late").drop("is_late"), batch_id)
        totals = batch_df.groupBy(*group_keys).agg(*named(**count_exprs))
        if daily_table.exists():
            combined_df = totals.unionByName(daily_table.read(only=totals))
            totals = combined_df.groupBy(*group_keys).agg(
                *named(**{name: f"sum({name})" for name in count_exprs})
            )
        daily_table.upsert(totals, batch_id)

    return start(
        deduplicate_stream(changes, ["change_id"]).withColumns(timing_columns),
        process_batch,
        daily_table,
        output,
        trigger_interval,
    )


def alert_on_service_loss(
    changes: DataFrame,
    offers: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Append to ``<output>/alerts`` each change that withdraws or downgrades a location's only served-level offer.

    ``offers`` is the published release. Each change is compared with it independently of other changes.
    """
    alerts_table = AppendTable(changes.sparkSession, f"{output}/alerts")
    sole_offers = materialize(sole_served_offers(offers), "fragile-locations")
    reason = named(reason=f"if({IS_WITHDRAWAL}, 'withdrawn', 'downgraded')")
    service_losses = (
        changes.filter(f"{IS_WITHDRAWAL} OR NOT {IS_SERVED}")
        .join(sole_offers, sole_offers.columns, "left_semi")
        .select("change_id", "filed_at", "block_geoid", *OFFER_KEY, *reason)
    )
    return start(
        deduplicate_stream(service_losses, ["change_id"]),
        alerts_table.append,
        alerts_table,
        output,
        trigger_interval,
    )
