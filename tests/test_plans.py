"""Test that physical plans prune scans, limit shuffles, and avoid Python UDFs and Cartesian products."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest

from blockreach.functions import tiers
from blockreach.functions.geoid import (
    extract_area_id,
    raw_geoid_in_states,
    pad_block_id,
)
from blockreach.functions.sql import is_in
from blockreach.functions.summary_json import parse_technology
from blockreach.operators.coverage import coverage_records
from blockreach.operators.providers import holding_companies, with_holding_company
from blockreach.operators.summaries import summarize_blocks
from blockreach.plans import (
    blocks,
    changes,
    markets,
    offers,
    quality,
    reports,
    summaries,
)
from blockreach.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_lookup,
    get_checkpoint_folder,
)
from blockreach.sizing import collect_at_most
from blockreach.sources.warehouse import Warehouse
from tests.compare import assert_same_rows

MAX_SHUFFLES = {
    offers.best_offer: 1,
    offers.tier_locations: 1,
    blocks.block_coverage: 3,
    blocks.block_service_stats: 2,
    blocks.category_buckets: 2,
    reports.service_rule_scenarios: 2,
    reports.locations_lacking_service: 1,
    reports.technology_combinations: 2,
    markets.provider_exit_impact: 2,
    quality.census_reconciliation: 3,
    changes.release_offer_diff: 2,
    changes.fiber_buildout: 2,
    summaries.flatten_summaries: 1,
}


def _explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", _explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize("query", MAX_SHUFFLES, ids=lambda query: query.__name__)
def test_core_queries_run_in_jvm_within_shuffle_limit(
    spark, sample_dir, settings, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    operators = _get_plan_operators(query(spark, sample_dir))
    assert not [
        op
        for op in operators
        if re.search("Python|Pandas|Arrow|Cartesian|Broadcast", op)
    ]
    assert operators.count("Exchange") <= MAX_SHUFFLES[query]


def test_coverage_scans_offers_and_shuffles_geometry_once_without_fixed_partition_count(
    spark, sample_dir, settings
):
    warehouse = Warehouse(spark, sample_dir)
    companies_df = warehouse.companies()
    settings(
        {
            "spark.sql.shuffle.partitions": 2000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    plan = _explain_plan(
        coverage_records(warehouse.blocks(), warehouse.offers(), companies_df)
    )
    shuffles = re.findall(
        r"^\(\d+\) Exchange\n(Input.*)\n(Arguments.*)", plan, re.MULTILINE
    )
    assert [
        bool(re.search(r"\bblock#|geometry", columns)) for columns, _ in shuffles
    ] == [False, True]
    assert all(
        ", 2000), " in arguments and "REPARTITION_BY_NUM" not in arguments
        for _, arguments in shuffles
    )
    assert plan.count("availability.parquet") == 1
    assert "REPARTITION_BY_NUM" not in _explain_plan(
        summarize_blocks(warehouse.offers(), companies_df)
    )


def test_offers_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = _explain_plan(offers.best_offer(spark, sample_dir))
    assert "In(technology, [10,40,50,71,72])" in re.search("PushedFilters: .*", plan)[0]
    assert not re.search("ReadSchema: .*(frn|state_usps|h3_res8_id)", plan)


def test_state_filter_is_pushed_down_and_matches_unpadded_ids(spark, awkward_dir):
    release_df = Warehouse(spark, awkward_dir).table("availability")
    plan = _explain_plan(release_df.where(raw_geoid_in_states(["02"])))
    assert (
        "Or(StringStartsWith(block_geoid,02),StringStartsWith(block_geoid,2))" in plan
    )
    for states in (["02", "46"], ["00"], []):
        padded_filter = is_in(
            extract_area_id("state", pad_block_id("block_geoid")), states
        )
        assert_same_rows(
            release_df.where(raw_geoid_in_states(states)),
            release_df.where(padded_filter),
        )


@pytest.mark.parametrize(
    "query", [offers.best_offer, reports.top_unserved_blocks, reports.audit_sample]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, query):
    assert "WindowGroupLimit Exchange" in " ".join(
        _get_plan_operators(query(spark, sample_dir))
    )


def test_nested_json_is_parsed_once_and_queried_without_a_shuffle(spark, sample_dir):
    chunks_df = Warehouse(spark, sample_dir).table("stored_summaries")
    counts_df = chunks_df.select(
        tiers.count_distinct(tiers.locations(parse_technology("cable"))).alias(
            "locations"
        )
    )
    assert "Exchange" not in _get_plan_operators(counts_df)
    assert "ReadSchema: struct<cable:string>" in _explain_plan(counts_df)
    assert _explain_plan(counts_df).count("from_json") == 1
    assert (
        _explain_plan(summaries.flatten_summaries(spark, sample_dir)).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin(skew=true)")]
)
def test_lookup_uses_broadcast_join_within_limit_and_skew_join_above(
    spark, settings, limit, join
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
        }
    )
    owners_df = spark.range(10).selectExpr(
        "id AS row_id", "id AS provider_id", "'Owner' AS holding_company"
    )
    skewed_df = spark.range(50_000, numPartitions=4).selectExpr(
        "id", "if(id < 10, id, 0) AS provider_id"
    )
    joined_df = with_holding_company(
        skewed_df, materialize_lookup(holding_companies(owners_df), "companies", limit)
    )
    assert len(joined_df.collect()) == 50_000
    assert join in _explain_plan(joined_df)


def test_intermediate_tables_are_written_to_checkpoint_folder(spark):
    [file] = materialize(spark.range(1, numPartitions=1), "example").inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in file


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 states"):
        collect_at_most(spark.range(4), 3, "states")
