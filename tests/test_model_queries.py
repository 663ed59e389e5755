"""Test model labels, prediction validity, and holdout error against a constant baseline."""

import math
from statistics import fmean, median

import numpy as np

from blockreach.plans import models
from tests.compare import assert_same_rows
from tests.plain import group_by, view


def _is_held_out(block: str) -> bool:
    return block[-1] in "38"


def _squared_error_ratio(rows: list, label_col: str, prediction_col: str) -> float:
    baseline = fmean(row[label_col] for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    mse = fmean((row[prediction_col] - row[label_col]) ** 2 for row in held_out)
    return mse / fmean((baseline - row[label_col]) ** 2 for row in held_out)


def test_fiber_model_scores_every_block(spark, data_dir):
    fiber_blocks = {
        offer.block_geoid
        for offer in view(data_dir, "offers")
        if offer.technology == 50
    }
    blocks = [row.block_geoid for row in view(data_dir, "coverage")]
    rows = models.fiber_presence_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(block, block in fiber_blocks, _is_held_out(block)) for block in blocks],
    )
    assert all(0 <= row.probability <= 1 for row in rows)


def test_fiber_model_outperforms_mean_baseline(spark, sample_dir):
    rows = models.fiber_presence_model(spark, sample_dir).collect()
    assert _squared_error_ratio(rows, "has_fiber", "probability") < 0.8


def test_share_model_scores_every_block_with_offers(spark, data_dir):
    blocks = [row for row in view(data_dir, "coverage") if row.locations]
    rows = models.served_share_model(spark, data_dir).collect()
    expected = [
        (
            row.block_geoid,
            row.total_served / row.locations,
            _is_held_out(row.block_geoid),
        )
        for row in blocks
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        0 <= r.expected_share <= 1 and r.shortfall == r.expected_share - r.served_share
        for r in rows
    )


def test_share_model_outperforms_mean_baseline(spark, sample_dir):
    rows = models.served_share_model(spark, sample_dir).collect()
    assert _squared_error_ratio(rows, "served_share", "expected_share") < 0.8


def test_housing_is_imputed_only_when_null(spark, data_dir):
    rows = models.housing_estimates(spark, data_dir).collect()
    blocks = view(data_dir, "coverage")
    expected = [
        (row.block_geoid, row.housing20, row.locations, _is_held_out(row.block_geoid))
        for row in blocks
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert row.estimate >= 0
        assert row.housing_filled == (
            math.floor(row.estimate + 0.5) if row.housing20 is None else row.housing20
        )


def test_housing_model_outperforms_median_baseline(spark, sample_dir):
    labeled_rows = models.housing_estimates(spark, sample_dir).dropna().collect()
    baseline = median(row.housing20 for row in labeled_rows if not row.held_out)
    held_out = [row for row in labeled_rows if row.held_out]
    mae = fmean(abs(row.estimate - row.housing20) for row in held_out)
    assert mae < 0.3 * fmean(abs(baseline - row.housing20) for row in held_out)


def test_tract_shares_are_exact_and_equal_shares_get_same_segment(spark, data_dir):
    def compute_shares(offers: list) -> list[float]:
        def count_locations(*codes: int) -> int:
            return len(
                {
                    (o.block_geoid, o.location_id)
                    for o in offers
                    if o.technology in codes or not codes
                }
            )

        return [
            n / count_locations()
            for n in (
                count_locations(10),
                count_locations(40),
                count_locations(50),
                count_locations(70, 71, 72),
            )
        ]

    tracts = group_by(view(data_dir, "offers"), lambda offer: offer.block_geoid[:11])
    rows = models.tract_segments(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [(tract, *compute_shares(offers)) for tract, offers in tracts.items()],
    )
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})


def test_segments_are_compact_clusters(spark, sample_dir):
    rows = np.array(
        [row[1:] for row in models.tract_segments(spark, sample_dir).collect()]
    )
    points = rows[:, :4]
    segments = rows[:, 4].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
