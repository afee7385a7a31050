"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    With ``larger_only`` the neighbours above the node move, else those below and the node.
    """
    if larger_only:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    lowest = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = sides.join(lowest, "a")
    if larger_only:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (
        moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(lowest.select("a", F.col("low").alias("b")))
        .filter("a > b")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it is connected with.

    ``links`` has the LONG columns ``a`` and ``b``; direction and repeats do not matter.  The
    result has ``node`` and ``root`` for every node that has a link to another one.

    Each round points the larger neighbours of every node at its smallest neighbour, then the
    smaller ones, until each component is a star.  The number of links never grows, and the
    rounds needed grow with the logarithm of the longest chain.  All state is in tables.
    """
    down = (
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state, before = stored(down, "components"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        state = stored(_towards_smallest(_towards_smallest(state, True), False), "components")
