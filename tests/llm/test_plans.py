"""Query plan tests: text goes through at most one Python UDF and one shuffle, even without broadcast joins."""

import contextlib
import io
import re

import pytest

from blockreach.llm import mixing, queries, simhash
from blockreach.llm.decontamination import decontaminate
from blockreach.llm.importance import resample
from blockreach.scratch import materialize

# Filter name -> (function of docs and a (spark, data_dir) pair, expected text shuffles, expected Python UDF passes).
FILTERS = {
    "quality": (
        lambda docs, source: docs.filter(
            resample(docs, queries.good_text_labels(*source)).accepts
        ),
        0,
        1,
    ),
    "decontamination": (
        lambda docs, source: decontaminate(
            docs, queries.read_table(*source, "benchmark")
        ),
        0,
        1,
    ),
    "near duplicates": (lambda docs, source: simhash.drop_near_duplicates(docs), 1, 0),
    "mixing": (
        lambda docs, source: mixing.apply_mix(
            docs, mixing.plan_mix(docs, mixing.cycling_weights(1))
        ),
        1,
        0,
    ),
}


@pytest.mark.parametrize("name", FILTERS)
def test_final_plan_has_expected_shuffle_and_udf_counts(
    spark, sample_dir, settings, monkeypatch, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(simhash, "materialize_lookup", materialize)
    apply_filter, expected_shuffles, expected_udf_passes = FILTERS[name]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        apply_filter(
            queries.read_table(spark, sample_dir, "documents"), (spark, sample_dir)
        ).explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", plan.getvalue(), re.MULTILINE
    )
    assert (
        sum(
            bool(re.search("(text|document|first)#", columns))
            for columns in exchange_inputs
        )
        == expected_shuffles
    )
    assert (
        len(re.findall(r"^\(\d+\) ArrowEvalPython", plan.getvalue(), re.MULTILINE))
        == expected_udf_passes
    )
