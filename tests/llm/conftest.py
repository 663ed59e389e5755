"""Shared fixtures for the corpus operator tests."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrame

from blockreach.llm import edit_join
from tests.llm.corpus import generate_edge_case_rows, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return generate_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory) -> DataFrame:
    """Return the edge-case documents as a DataFrame backed by multiple Parquet files.

    Includes extra columns whose names collide with the operators' own columns.
    """
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    with_clashing_columns(documents(spark, odd_rows)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def join_rows(monkeypatch) -> Counter:
    """Count intermediate rows in edit-distance joins: candidate ``pairs``, hot-key ``members`` and ``tiled`` lines."""
    row_counts = Counter()

    def count_and_call(name, step, df, *args, **kwargs):
        row_counts[name] += df.count()
        return step(df, *args, **kwargs)

    for name, step_name in {
        "pairs": "_pair_tiles",
        "members": "_crowd_entries",
        "tiled": "search_tiles",
    }.items():
        monkeypatch.setattr(
            edit_join,
            step_name,
            partial(count_and_call, name, getattr(edit_join, step_name)),
        )
    return row_counts
