"""Group lines that share a blocking key into tiles of bounded size.

Only a line's earliest match is needed. The lines of a hot key are therefore compared with its earliest
lines first, in rounds of increasing size, and each stops once no remaining candidate could be an earlier
match. A million lines that differ only in a number then need a few hundred comparisons each, not a million.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from blockreach.functions.sql import exprs_to_columns, named
from blockreach.llm.frames import join_skewed
from blockreach.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_lookup,
)
from blockreach.sizing import task_count

# Maps tiles to matches, each pairing a ``line`` with the position of an earlier ``neighbour``.
VerifyFn = Callable[[DataFrame], DataFrame]

_TILE_BYTES = 4 << 20
_ROUND_GROWTH = 8
_ENTRY_COLUMNS = ("key", "place", "line", "indexed")

# A key's queries are split across replicas, each doing the work of a tile with this fill ratio.
# Every replica receives all of the key's lines, so the replica count is capped.
_SHARE_FILL = 1 / 8
_MOST_SHARES = 16
_FEWEST_SEEKERS = 32


def _gather(entries: DataFrame, *tile: str) -> DataFrame:
    """Collect each tile's ``members``, sorted by position. ``seeks`` marks queries and ``sought`` marks candidates."""
    members = "sort_array(collect_list(struct(place, line, indexed, seeks, sought)))"
    return entries.groupBy(*tile).agg(*named(members=members)).select("members")


def _replicated_tiles(entries: DataFrame, tile_lines: int) -> DataFrame:
    """Build tiles with all lines of a key. Cost is quadratic in the key's size, so queries are split across replicas."""
    fill_ratio = f"greatest(n_rows / {tile_lines}, key_bytes / {_TILE_BYTES})"
    replica_count = f"ceil(least(pow({fill_ratio} / {_SHARE_FILL}, 2), {_MOST_SHARES}, n_rows / {_FEWEST_SEEKERS}))"
    replicated = entries.selectExpr(
        "*", f"explode(sequence(0, {replica_count} - 1)) AS share"
    )
    role_columns = exprs_to_columns(
        seeks=f"pmod(number, {replica_count}) = share", sought="true"
    )
    return _gather(replicated.withColumns(role_columns), "key", "share")


def _grid(seekers: DataFrame, candidates: DataFrame, tile_lines: int) -> DataFrame:
    """Slice each key's queries (``seekers``) and candidates, and build a tile for every pair of slices."""

    def slice_count_expr(role: str) -> str:
        row_count = f"count_if({role})"
        size_bytes = f"sum(IF({role}, octet_length(line), 0))"
        return f"least({row_count}, ceil(greatest({row_count} / {tile_lines}, {size_bytes} / {_TILE_BYTES})))"

    entries = seekers.selectExpr(*_ENTRY_COLUMNS, "true AS seeks").union(
        candidates.selectExpr(*_ENTRY_COLUMNS, "false")
    )
    entries = entries.withColumns(exprs_to_columns(sought="NOT seeks"))
    grid_shapes = entries.groupBy("key").agg(
        *named(
            height=slice_count_expr("seeks"),
            width=slice_count_expr("sought"),
            n_rows="count(*)",
        )
    )
    replicated = join_skewed(
        entries, grid_shapes.filter("height > 0 AND width > 0"), "key"
    ).selectExpr(
        "*",
        "pmod(xxhash64(line), IF(seeks, height, width)) AS own",
        "explode(sequence(0, IF(seeks, width, height) - 1)) AS other",
    )
    tiled = replicated.withColumns(
        exprs_to_columns(down="IF(seeks, own, other)", across="IF(seeks, other, own)")
    )
    # These tiles are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
    tile_columns = ("key", "down", "across")
    return _gather(
        tiled.repartition(task_count(seekers.sparkSession), *tile_columns),
        *tile_columns,
    )


def _search_in_rounds(
    entries: DataFrame, tile_lines: int, verify: VerifyFn
) -> Iterator[DataFrame]:
    """Search hot keys in rounds of increasing size, yielding the matches of each round.

    A round ends at a key's first remaining line whose hash is divisible by ``round_size``, which avoids ranking.
    """
    materialized, query_count = materialize_with_count(
        entries.select(*_ENTRY_COLUMNS), "crowded-lines"
    )
    remaining = materialized
    queries = materialized.withColumns(exprs_to_columns(best="place"))
    round_size = max(tile_lines // _ROUND_GROWTH, 1)
    while query_count:
        cutoff_expr = f"min(place) FILTER (WHERE pmod(xxhash64(line, {round_size}), {round_size}) = 0)"
        cutoffs = materialize_lookup(
            remaining.groupBy("key").agg(*named(last=cutoff_expr)), "round-ends"
        )
        candidates = remaining.join(cutoffs, "key").filter(
            "last IS NULL OR place <= last"
        )
        matches = materialize(
            verify(_grid(queries, candidates, tile_lines)), "line-links"
        )
        yield matches

        earliest_matches = matches.groupBy("line").agg(*named(found="min(neighbour)"))
        updated_queries = queries.join(earliest_matches, "line", "left").withColumns(
            exprs_to_columns(best="least(best, found)")
        )
        pending_queries = updated_queries.join(cutoffs, "key").filter("best > last")
        previous_queries = queries
        queries, query_count = materialize_with_count(
            pending_queries.select(*_ENTRY_COLUMNS, "best"), "seeking-lines"
        )
        drop_materialized(previous_queries)
        remaining = (
            materialized.join(cutoffs, "key")
            .filter("place > last")
            .select(*_ENTRY_COLUMNS)
        )
        round_size = round_size * _ROUND_GROWTH
    drop_materialized(materialized, queries)


def search_tiles(
    entries: DataFrame, lines: DataFrame, tile_lines: int, verify: VerifyFn
) -> Iterator[DataFrame]:
    """Yield DataFrames of matches that together include every line's earliest match under any of its keys.

    An entry has a ``key`` with its ``n_rows`` and ``key_bytes``, the ``number`` of one of the ``lines``,
    and whether that line is ``indexed`` under the key. Keys that fit in one tile are searched in a single pass.
    """
    fits_in_tile = f"n_rows <= {tile_lines} AND key_bytes <= {_TILE_BYTES}"
    small_key_entries = entries.filter(fits_in_tile)
    hot_key_entries = entries.filter(f"NOT ({fits_in_tile})")
    yield verify(_replicated_tiles(small_key_entries.join(lines, "number"), tile_lines))
    if not hot_key_entries.isEmpty():
        yield from _search_in_rounds(
            hot_key_entries.join(lines, "number"), tile_lines, verify
        )
