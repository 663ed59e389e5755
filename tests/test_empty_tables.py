"""Tests that iterative, model-fitting, streaming and file-writing jobs succeed on empty input."""

import pytest

from blockreach.plans import (
    blocks,
    changes,
    geography,
    layers,
    markets,
    models,
    streams,
)
from tests.awkward import write_warehouse

QUERIES = [
    blocks.resume_coverage_build,
    changes.apply_offer_changes,
    geography.fiber_hop_distance,
    layers.build_coverage_layers,
    markets.provider_families,
    models.housing_estimates,
    models.tract_segments,
    streams.stream_file_ingest,
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
