"""Tests that queries on raw delivery files match the pure-Python reference readers."""

import pytest

from blockreach.plans import layers, streams
from tests.compare import assert_same_rows
from tests.plain import Lake, group_by


@pytest.fixture
def lake(data_dir) -> Lake:
    return Lake(data_dir)


def test_streaming_ingest_processes_each_file_exactly_once(spark, data_dir, lake):
    expected = []
    for folder, paths in lake.availability.items():
        offer_rows = [
            (o.technology.name, path, o.block, o.location)
            for path in paths
            for o in lake.offers(path)
        ]
        for technology, rows in group_by(offer_rows, lambda row: row[0]).items():
            files, blocks, locations = (
                {row[index] for row in rows} for index in (1, 2, slice(2, 4))
            )
            expected.append(
                (
                    *folder,
                    technology,
                    len(files),
                    len(rows),
                    len(blocks),
                    len(locations),
                )
            )
    assert_same_rows(streams.stream_file_ingest(spark, data_dir), expected)


def test_full_build_scores_each_folder_independently(spark, data_dir, lake):
    expected = []
    for folder in (folder for folder in lake.usable_folders() if folder[1] != "ZZ"):
        offers_by_block = group_by(
            lake.offers(*lake.availability[folder]), lambda offer: offer.block
        )
        for block in lake.blocks(folder):
            offers = offers_by_block[block.geoid]
            served, covered = (
                len({o.location for o in offers if o.level >= level})
                for level in (2, 1)
            )
            unserved = (
                None if block.housing20 is None else max(block.housing20 - covered, 0)
            )
            technologies = len({offer.technology for offer in offers})
            expected.append(
                (
                    *folder,
                    block.geoid,
                    block.housing20,
                    technologies,
                    served,
                    covered - served,
                    unserved,
                )
            )
    assert expected
    assert_same_rows(layers.build_coverage_layers(spark, data_dir), expected)
