"""Connected components of links between ids, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enquete.llm.common import join_groups, settled


def _to_smallest(links: DataFrame, keep_below: bool) -> DataFrame:
    """Link each node's neighbours to its smallest neighbour (or itself, if smaller).

    With ``keep_below`` only neighbours below the node move, else only those above it.
    """
    ends = links if keep_below else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    met = join_groups(ends, smallest, "a", ["b"])
    if keep_below:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select("a", F.col("least").alias("b")))
    else:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: (id, component).

    ``links`` has columns a and b, in either order; loops and repeats do no harm. Each
    round moves every link one star closer to its component's smallest id and is
    written to the shared folder. Ids without links are not in the result.
    """
    links = settled(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        links = settled(_to_smallest(_to_smallest(links, keep_below=False), keep_below=True))
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
