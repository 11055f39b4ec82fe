"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtab.llm.corpus import save_table


def _hooked(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node."""
    # Stored before it is joined: Spark then knows its size, and splits a node that very many links have.
    least = save_table(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least-neighbours")
    hooked = links.join(least, "a").where("b > a" if keep_larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not keep_larger:
        hooked = hooked.unionAll(least.select("a", F.col("least").alias("b")))
    return hooked.where("a <> b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each node of the distinct ``links`` either links to a single smaller one or is linked to."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(True).alias("larger")), F.struct(F.col("b").alias("node"), F.lit(False).alias("larger")))).alias("end"))
    larger = F.col("end.larger")
    ends = ends.groupBy("end.node").agg(F.count_if(larger).alias("up"), F.count_if(~larger).alias("down"))
    return ends.where("up > 1 OR up > 0 AND down > 0").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Return node and component, the smallest node reachable, for every node with a link.

    ``links`` has two columns a and b. Stars grow in two alternating steps:
    larger neighbours hook onto the smallest neighbour, then each node's smaller
    neighbours do. The depth of the graph shrinks by a factor each time, so a
    long chain needs a number of steps like its logarithm. Only links are
    shuffled; a node with very many links is a skewed join key, not a list.
    Components found before can stand for the links that they were found by.
    """
    links = links.select("a", "b").where("a <> b").distinct()
    done = False
    while not done:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = save_table(_hooked(both, keep_larger=True), "large-stars")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = save_table(_hooked(down, keep_larger=False), "small-stars")
        done = _are_stars(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
