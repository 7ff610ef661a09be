"""Connected components with built-in operations only.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). It never adds links, and needs about as many steps as the logarithm
of the longest chain. No node's neighbours are gathered: their minimum is aggregated map-side and
joined back, and adaptive execution splits the join partitions of very popular nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from candleworks.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """For links between the integers ``a`` and ``b``: each ``node`` with the least node it reaches, ``root``.

    Roots themselves get no row. Loops, repeated links and links with a null end change nothing.
    """
    stars = _canonicalize_edges(links)
    while True:
        neighbours = stars.select(
            F.inline(
                F.expr("array(struct(node, root), struct(root AS node, node AS root))")
            )
        )
        unsettled = Observation()
        # In a forest of stars, a node that has a smaller neighbour has no other.
        least = materialize(
            neighbours.groupBy("node")
            .agg(F.min("root").alias("least"), F.count("*").alias("degree"))
            .observe(
                unsettled,
                F.count_if(F.expr("least < node AND degree > 1")).alias("nodes"),
            )
            .select(
                F.col("node").alias("root"), F.least("least", "node").alias("least")
            )
        )
        if stars.isEmpty() or not unsettled.get["nodes"]:
            return stars
        stars = _small_star(
            stars.join(least, "root").select("node", F.col("least").alias("root"))
        )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all its smaller neighbours, to the least of them."""
    links = materialize(links)
    least = materialize(links.groupBy("node").agg(F.min("root").alias("b")))
    moved = F.when(F.col("root") == F.col("b"), F.col("node")).otherwise(F.col("root"))
    return _canonicalize_edges(links.join(least, "node").select(moved.alias("a"), "b"))


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Each link once, from its greater end to its smaller."""
    ends = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    return materialize(links.where(F.col("a") != F.col("b")).select(*ends).distinct())
