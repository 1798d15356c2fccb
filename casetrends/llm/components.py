"""Connected components of a graph too large for one machine.

Alternates two steps until no edge changes: every node hands its larger
neighbours to its smallest neighbour, then every node hands itself and its
smaller neighbours to the smallest of them. Both keep components intact and
turn each into a star around its smallest node in a logarithmic number of rounds.
Only aggregates and joins are used, so a node with very many links is
pre-aggregated and its join split like any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.llm.scratch import discard, stored


def _rehang(pairs: DataFrame, keep_all: bool) -> DataFrame:
    """Hangs each ``v`` of ``u`` below the smallest node among ``u`` and its neighbours in ``pairs``."""
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    hung = pairs.join(least, "u")
    moved = hung.where("v > u" if not keep_all else "true").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if keep_all:
        moved = moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return moved.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``, its smallest node.

    ``edges`` has two columns of one orderable type. Repeated edges, self-loops and nulls have no effect.
    """
    a, b = edges.columns[:2]
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    now = stored(now, "components")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = mark
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        then = stored(_rehang(_rehang(both, keep_all=False), keep_all=True), "components")
        discard(now)
        now = then
