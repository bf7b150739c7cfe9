"""Connected components of an edge table, by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.rows import stored


def _pull_to_min(edges: DataFrame) -> DataFrame:
    """Link every node and all its neighbours to the smallest of them; aggregates and joins only, no groups."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return near.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of the edge table (a, b); a component is its smallest node.

    Each round keeps components intact and links nodes to smaller ones, until only stars around the
    smallest nodes are left. Rounds grow with the logarithm of the longest path, and each is stored.
    """
    state = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    for _ in range(most_rounds):
        state = stored(_pull_to_min(state), "components")
        centres = state.select(F.col("b").alias("a")).distinct()
        # a star forest: every node has one link, and no centre has a link of its own
        if not state.groupBy("a").count().where("count > 1").limit(1).count() and not state.join(centres, "a", "left_semi").limit(1).count():
            break
    else:
        raise RuntimeError("components did not settle")
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
