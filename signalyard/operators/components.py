"""Connected components of a graph given as pairs of linked nodes.

Alternates two steps that rewrite every link towards smaller nodes until the
graph is a set of stars, each around the smallest node of its component: the
large step links a node's larger neighbours to its smallest neighbour, the
small step does so with its smaller neighbours.  Both keep components intact,
so chains of any length finish after a number of rounds that grows with the
logarithm of the graph.

Each step is a partially aggregated minimum and one equi-join.  The minima
are checkpointed before the join, so both join inputs are plain scans and
adaptive execution can split a node with very many links over several tasks.
The driver only sees one row of totals per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` that is linked to a
    smaller one; ``component`` is the smallest node that it reaches.

    ``links`` may hold repeated, reversed and self links; links with a NULL
    end are ignored.  Smallest nodes and unlinked nodes have no row.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    links = (
        links.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .select(high.alias("node"), low.alias("component"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        links = _small_step(_large_step(links)).checkpoint()
        totals = links.agg(
            F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, component))"), F.expr("bit_xor(hash(component, node))")
        ).first()
        if totals == before:
            return links
        before = totals


def _with_minimum(links: DataFrame, minima: DataFrame) -> DataFrame:
    """``links`` with column ``low`` where their node has a row in ``minima``."""
    minima = minima.select(F.col("node").alias("_of"), "low").checkpoint()
    return links.join(minima, links["node"] == minima["_of"], "left").drop("_of")


def _large_step(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    minima = both.groupBy("node").agg(F.min("component").alias("low")).where("low < node")
    # Only larger neighbours move; (node, component) here is (larger neighbour, node).
    larger = links.select(F.col("component").alias("node"), F.col("node").alias("other"))
    return (
        _with_minimum(larger, minima)
        .select(F.col("other").alias("node"), F.coalesce("low", "node").alias("component"))
        .distinct()
    )


def _small_step(links: DataFrame) -> DataFrame:
    links = links.checkpoint()
    minima = (
        links.groupBy("node")
        .agg(F.min("component").alias("low"), F.max("component").alias("_high"))
        .where("low < _high")
    )
    moved = _with_minimum(links, minima)
    to_minimum = F.struct(F.col("component").alias("node"), F.col("low").alias("component"))
    kept = F.struct("node", F.coalesce("low", "component").alias("component"))
    return (
        moved.select(F.explode(F.array(kept, to_minimum)).alias("link"))
        .select("link.*")
        .where("component < node")
        .distinct()
    )
