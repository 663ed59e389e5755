"""Census block adjacency.

Adjacent blocks share identical boundary vertices, so borders are found by grouping on segments,
without spatial predicates. Blocks that touch only at a point are not adjacent, and blocks with
unparseable geometry have no neighbors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.geometry import SEGMENT_COLUMNS, segment_length, wkb_segments
from blockreach.functions.sql import exprs_to_columns, named
from blockreach.operators.graph import symmetrize_edges
from blockreach.scratch import materialize
from blockreach.sizing import distribute_work


def ring_segments(blocks: DataFrame) -> DataFrame:
    """Explode each block's rings, including holes, into one row of ``SEGMENT_COLUMNS`` per segment."""
    return blocks.select("block_geoid", F.inline(wkb_segments("geometry_wkb")))


class Borders:
    """Boundary segments shared by two or more blocks.

    A segment normally has one block on each side, so min and max identify both. Where geometries
    overlap, a segment can occur more than twice. It is then flagged as ``crowded`` and stored as
    one row per block, regardless of how many blocks share it.
    """

    def __init__(self, blocks: DataFrame):
        segments = ring_segments(blocks)
        aggs = named(
            block_a="min(block_geoid)",
            block_b="max(block_geoid)",
            crowded="count(*) > 2",
        )
        shared = materialize(
            segments.groupBy(*SEGMENT_COLUMNS).agg(*aggs).filter("block_a < block_b"),
            "borders",
        )
        self._plain = shared.filter("NOT crowded").drop("crowded")
        self._crowd = None
        if not shared.filter("crowded").isEmpty():
            overlapping = shared.filter("crowded").select(
                *SEGMENT_COLUMNS, F.col("block_a").alias("first_block")
            )
            self._crowd = materialize(
                segments.join(overlapping, list(SEGMENT_COLUMNS)).distinct(),
                "crowded-borders",
            )

    def neighbors(self) -> DataFrame:
        """Return each pair of adjacent blocks with its ``shared_segments`` count and ``shared_length``."""
        shared = self._plain
        if self._crowd is not None:
            # The output needs every pair, so repartition one side to parallelize the self-join.
            overlapping = self._crowd.drop("first_block")
            left = distribute_work(
                overlapping.withColumnRenamed("block_geoid", "block_a"), "block_a"
            )
            pairs = left.join(
                overlapping.withColumnRenamed("block_geoid", "block_b"),
                list(SEGMENT_COLUMNS),
            )
            shared = shared.unionByName(pairs.filter("block_a < block_b"))
        return shared.groupBy("block_a", "block_b").agg(
            F.count("*").alias("shared_segments"),
            F.sum(segment_length()).alias("shared_length"),
        )

    def links(self) -> DataFrame:
        """Return a subset of the adjacency edges (``src``, ``dst``) that preserves connectivity."""
        edges = self._plain.select("block_a", "block_b")
        if self._crowd is not None:
            edges = edges.union(self._crowd.select("first_block", "block_geoid"))
        return edges.toDF("src", "dst").filter("src <> dst").distinct()

    def steps(self) -> DataFrame:
        """Return weighted directed edges with a total ``cost`` of 1 between adjacent blocks.

        Each ``crowded`` segment becomes a virtual node with incoming cost 1 and outgoing cost 0.
        """
        pairs = self._plain.select(*named(src="block_a", dst="block_b")).distinct()
        edges = symmetrize_edges(pairs).withColumn("cost", F.lit(1))
        if self._crowd is not None:
            overlapping = self._crowd.withColumns(
                exprs_to_columns(
                    border=f"concat_ws(' ', 'border', {', '.join(SEGMENT_COLUMNS)})"
                )
            )
            edges = edges.union(overlapping.selectExpr("block_geoid", "border", "1"))
            edges = edges.union(overlapping.selectExpr("border", "block_geoid", "0"))
        return edges
