"""Mix sources to target weights using balanced sampling.

A source that must supply 2.3 times its size contributes every document twice, plus a sample at rate
0.3. The cube method draws that sample so that both its word count and its document count are on
target, whereas independent draws would miss by the size of several long documents.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.llm import cube
from blockreach.llm.frames import (
    DOC_KEY,
    pack_documents,
    join_skewed,
    repeat_rows,
    unpack_documents,
)
from blockreach.llm.words import NON_SPACE, split_words, make_text_udf
from blockreach.scratch import materialize, materialize_with_count

# This many blocks merge into one at the next level. Each passes on 1 / _FAN_IN of its documents undecided.
_FAN_IN = 16


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return a column that looks up weights by source name. Unlisted sources get weight 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), weight)
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0))


def cycling_weights(*weights: float) -> Column:
    """Return a column that assigns the weights round-robin to the sources, sorted by name with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(weights)), source_index % len(weights))


def with_source_targets(
    sources: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` to each source's row, allocating a ``share`` of the total ``source_size`` by weight.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Sources saturate in order of capacity per weight, which gives the water-filling level in closed form.
    """
    window_prefix = (
        "ORDER BY try_divide(capacity, weight) NULLS LAST, source ROWS BETWEEN"
    )
    filled_capacity = f"coalesce(sum(capacity) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = f"sum(weight) OVER () - coalesce(sum(weight) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    level = f"try_divide({float(share)}D * sum(source_size) OVER () - {filled_capacity}, {remaining_weight})"
    return (
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumns(
            exprs_to_columns(capacity=f"IF(weight > 0, {max_epochs}D * source_size, 0)")
        )
        .withColumns(exprs_to_columns(level=f"IF(weight > 0, {level}, 0)"))
        .selectExpr(
            *sources.columns, "least(capacity, weight * max(level) OVER ()) AS target"
        )
    )


def _balanced_sample(units: DataFrame, block_docs: int) -> DataFrame:
    """Resolve each sampling unit's inclusion probability (``chance``) to 0 or 1.

    Each source is partitioned into ``blocks`` that are merged level by level.
    """

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "ascending"), ("lot", "ascending")])
        sizes = block["size"].to_numpy().astype(float)
        block_count = block["blocks"][0].as_py()
        rng = np.random.default_rng(
            [block_count, int(block["lot"].to_numpy().view(np.uint64).sum())]
        )
        probabilities = cube.run_fast_flight_phase(
            block["chance"].to_numpy(), sizes, block_docs // _FAN_IN, rng
        )
        if block_count == 1:
            probabilities = cube.run_landing_phase(
                cube.run_final_flight_phase(
                    probabilities, sizes, rng, cube.LANDING_UNITS
                ),
                sizes,
            )
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", pa.array(probabilities)
        )

    decided_dfs = []
    is_undecided = "chance NOT IN (0, 1)"
    while True:
        blocks = units.withColumns(exprs_to_columns(block="pmod(lot, blocks)"))
        sampled = blocks.groupBy("source", "block").applyInArrow(
            sample_block, blocks.schema
        )
        sampled, undecided_count = materialize_with_count(sampled, "mix", is_undecided)
        decided_dfs.append(sampled.filter(f"NOT ({is_undecided})"))
        if not undecided_count:
            return reduce(DataFrame.unionByName, decided_dfs)
        units = sampled.filter(is_undecided).withColumns(
            exprs_to_columns(blocks=f"ceil(blocks / {_FAN_IN})")
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    block_docs: int = 4096,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weight`` is evaluated on one row per ``source``; null is treated as its own source. The mix has
    ``share`` times the corpus word count and repeats no row more than ``max_epochs`` times. Each
    source misses its target by at most half a document, usually a short one. Documents without
    words are never sampled. No task handles much more than ``block_docs`` documents at a time.

    Returns one row per ``doc_key`` and ``source``, with its ``size`` in words, the number of duplicate
    input rows that share its copies (``n_rows``), and the ``source_size`` and ``target``.
    """
    count_words = make_text_udf(
        lambda texts: pa.array(np.diff(split_words(texts, NON_SPACE, False).bounds)),
        "bigint",
    )
    doc_sizes = docs.select(
        *named(doc_key=DOC_KEY), "source", count_words("text").alias("size")
    )
    units = materialize(
        doc_sizes.groupBy("doc_key", "source", "size").agg(*named(repeats="count(*)")),
        "sizes",
    )
    sources = units.groupBy("source").agg(
        *named(source_size="sum(size * repeats)", n_rows="count(*)")
    )
    expected_copies = (
        f"IF(size > 0, repeats * least(target / source_size, {max_epochs}), 0)"
    )
    units = join_skewed(
        units.withColumns(exprs_to_columns(source_key="struct(source)")),
        with_source_targets(sources, weight, share, max_epochs).selectExpr(
            "struct(source) source_key", "* EXCEPT (source)"
        ),
        "source_key",
    ).selectExpr(
        "* EXCEPT (source_key, n_rows)",
        f"floor({expected_copies}) AS certain",
        f"{expected_copies} % 1 AS chance",
        f"xxhash64(doc_key, source, {seed}) AS lot",
        f"ceil(n_rows / {block_docs}) AS blocks",
    )
    return _balanced_sample(units, block_docs).selectExpr(
        "doc_key",
        "source",
        "size",
        "repeats AS n_rows",
        "source_size",
        "target",
        "certain + bigint(chance) AS copies",
    )


def copies_per_row(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, splitting a document's copies evenly among its duplicate rows."""
    expanded = repeat_rows(plan, "n_rows", "row_no")
    return expanded.withColumns(
        exprs_to_columns(copies="(copies + row_no) DIV n_rows")
    ).drop("n_rows", "row_no")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, repeating each document according to the plan with a zero-based ``copy`` index."""
    join_key_expr = "struct(doc_key.doc_id, doc_key.digest, source) AS unit"
    keyed_docs = (
        pack_documents(docs)
        .select("*", "document.source")
        .selectExpr(join_key_expr, "document")
    )
    distinct_docs = keyed_docs.groupBy("unit").agg(
        *named(document="any_value(document)")
    )
    sampled_docs = distinct_docs.join(
        plan.filter("copies > 0").selectExpr(join_key_expr, "copies"), "unit"
    )
    return unpack_documents(
        repeat_rows(sampled_docs, "copies", "copy"), copy=F.col("copy")
    )
