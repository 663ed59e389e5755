"""Test offer validation, normalization and scoring, holding company lookup, and state selection."""

import pytest

from blockreach.jobs.offers import extract_states, validate_offers
from blockreach.model import ServiceRules, Speed
from blockreach.operators.offers import InvalidOfferError, invalid_rows, prepare_offers
from blockreach.operators.providers import (
    holding_companies,
    latest_list,
    with_holding_company,
)
from blockreach.states import US_STATES, select_states
from tests.builders import make_offer, make_offers_df, make_table_df
from tests.compare import assert_same_rows


def test_thresholds_are_inclusive_and_require_low_latency(spark):
    speeds = [(100, 20), (100, 19), (99, 20), (25, 3), (25, 2), (24, 3)]
    rows = [make_offer(speed=speed) for speed in speeds] + [
        make_offer(speed=(1000, 1000), latency=flag) for flag in (0, 2, -1)
    ]
    assert [row.score for row in make_offers_df(spark, rows).collect()] == [
        2,
        1,
        1,
        1,
        0,
        0,
        0,
        2,
        2,
    ]


def test_thresholds_are_configurable(spark):
    raw_df = make_table_df(
        spark,
        "availability",
        [make_offer(speed=(100, 20)), make_offer(speed=(1000, 500))],
    )
    stricter_rules = ServiceRules(served=Speed(1000, 500), underserved=Speed(100, 20))
    assert [row.score for row in prepare_offers(raw_df, stricter_rules).collect()] == [
        1,
        2,
    ]


def test_ineligible_offer_is_scored_but_has_level_zero(spark):
    row = make_offers_df(spark, [make_offer(technology=61)]).first()
    assert (row.tech_name, row.eligible, row.score, row.level) == (
        "NGeoSt",
        False,
        2,
        0,
    )


def test_block_ids_are_zero_padded_without_truncation(spark):
    offers_df = make_offers_df(
        spark,
        [make_offer(block="1" * 14), make_offer(block="1" * 16), make_offer(block="")],
    )
    assert [row.block_geoid for row in offers_df.collect()] == [
        "0" + "1" * 14,
        "1" * 16,
        "0" * 15,
    ]


def test_reasons_list_all_failed_checks_in_order(spark):
    rows = [
        make_offer(technology=99, category="r", provider=None),
        make_offer(brand="", speed=(-1, 0)),
        make_offer(speed=(5, None)),
    ]
    reasons = [
        row.reasons
        for row in invalid_rows(make_table_df(spark, "availability", rows)).collect()
    ]
    assert reasons == ["provider,technology,category", "upload"]


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, tmp_path
):
    raw_df = spark.read.parquet(f"{awkward_dir}/availability.parquet")
    accepted_df, quarantine_df = validate_offers(raw_df, str(tmp_path))
    assert_same_rows(accepted_df.union(quarantine_df.drop("reasons")), raw_df)


def test_strict_mode_reports_invalid_value_and_writes_nothing(spark, tmp_path):
    with pytest.raises(InvalidOfferError, match="technology=99"):
        validate_offers(
            make_table_df(
                spark, "availability", [make_offer(), make_offer(technology=99)]
            ),
            str(tmp_path),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("ordering", "owner"), [("text", "Last in November"), ("date", "February")]
)
def test_holding_company_uses_last_row_of_latest_provider_list(spark, ordering, owner):
    entries = [
        ("30nov2024", "1", "First"),
        ("04feb2025", "1", "February"),
        ("30nov2024", "1", "Last in November"),
    ]
    entries += [("30nov2024", "2", "Sold"), ("30nov2024", "2", None)]
    columns = ("row_id", "list_suffix", "provider_id", "holding_company")
    lists_df = make_table_df(
        spark,
        "provider_lists",
        [dict(zip(columns, (n, *entry))) for n, entry in enumerate(entries)],
    )
    offers_df = make_offers_df(
        spark, [make_offer(provider=provider) for provider in "123"]
    )
    joined_df = with_holding_company(
        offers_df, holding_companies(latest_list(lists_df, ordering))
    )
    assert_same_rows(
        joined_df.select("provider_id", "holding_company"),
        [("1", owner), ("2", "Unknown"), ("3", "Unknown")],
    )


def test_state_ranges_expand_in_fips_order_and_unknown_states_are_skipped():
    selection = select_states(["RI", "AL..AZ", "XX", "AK", "ri"])
    assert [state.abbr for state in selection.states] == ["AL", "AK", "AZ", "RI"]
    assert selection.skipped == ("XX", "ri")


def test_dummy_state_must_be_selected_explicitly():
    assert select_states().states == US_STATES[:-1]
    assert select_states(["ZZ"]).fips_codes == ["99"]


@pytest.mark.parametrize("term", ["AK..AL", "AL..XX", "..AL", "AL..AK..AZ"])
def test_invalid_state_range_raises_before_writing(spark, tmp_path, term):
    with pytest.raises(ValueError, match="not a range"):
        extract_states(
            make_table_df(spark, "availability", [make_offer()]),
            str(tmp_path / "out"),
            ["RI", term],
        )
    assert not list(tmp_path.iterdir())


def test_state_folder_is_derived_from_block_geoid(spark, tmp_path):
    rows = [
        make_offer(),
        make_offer(block="10010001001000"),
        make_offer(block="060010001001000"),
    ]
    extract_df, _ = extract_states(
        make_table_df(spark, "availability", rows), str(tmp_path / "out"), ["AL", "RI"]
    )
    folders = sorted(
        path.name for path in (tmp_path / "out").iterdir() if path.is_dir()
    )
    assert folders == ["01_AL_Alabama", "44_RI_Rhode_Island"]
    assert extract_df.count() == 2
