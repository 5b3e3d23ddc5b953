"""Connected components of an undirected graph held as a DataFrame of edges.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped minimum plus a key lookup, the number of rounds grows with the
logarithm of the component diameter, and at the end every node points at the
smallest node of its component. Each round's edges are checkpointed to the
shared folder, so lineage stays short however long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starwright.operators.joins import lookup_join


def _canonical(df: DataFrame, x: str, y: str) -> DataFrame:
    """Edges as (a, b) with a > b, self-loops and repeats removed."""
    return (
        df.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame, rows: int) -> DataFrame:
    # Exploding reads the edges once, where a union of both directions reads them twice.
    directions = F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    both = edges.select(F.explode(directions).alias("e")).select("e.u", "e.v")
    mins = both.groupBy(F.col("u").alias("__u")).agg(F.min("v").alias("__mv"))
    larger = both.where(F.col("v") > F.col("u"))
    linked = lookup_join(larger, mins, F.col("u"), F.col("__u"), right_columns=["__mv"], most_rows=2 * rows)
    return _canonical(linked.select("v", F.least("u", "__mv").alias("m")), "v", "m")


def _small_star(edges: DataFrame, rows: int) -> DataFrame:
    mins = edges.groupBy(F.col("a").alias("__a")).agg(F.min("b").alias("__m"))
    linked = lookup_join(edges, mins, F.col("a"), F.col("__a"), right_columns=["__m"], most_rows=rows)
    return _canonical(linked.select(F.explode(F.array("a", "b")).alias("x"), F.col("__m").alias("y")), "x", "y")


def _state(edges: DataFrame) -> Row:
    """Number of edges and two sums over their hashes: equal for equal sets, and
    for different ones only by a chance of about 2^-100."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(20,0)")).alias(f"h{seed}") for seed in (1, 2)]
    return edges.agg(F.count("a").alias("edges"), *hashes).first()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node touching an edge; the component is the
    smallest node of its connected component. Nodes need a total order."""
    current = _canonical(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()), src, dst).checkpoint(eager=True)
    before, state = None, _state(current)
    while state != before:
        # Neither half makes more edges than it gets, so one count bounds every lookup of the round.
        # Both halves are stored: the second one reads the first one's edges twice.
        rows = state["edges"]
        current = _small_star(_large_star(current, rows).checkpoint(eager=True), rows).checkpoint(eager=True)
        before, state = state, _state(current)
    # Converged: every non-smallest node has exactly one edge, to its component's smallest node.
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return members.unionByName(roots).distinct()
