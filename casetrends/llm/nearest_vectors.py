"""Approximate nearest neighbours by inner product over any number of vectors.

The vectors are dealt into shards by a hash of their id. Each shard gets a
navigable small-world graph (:mod:`casetrends.llm.neighbour_graph`), stored as
one row of flat arrays. Queries are searched in every shard in blocks of fixed
size, and each query's best finds of all shards are merged.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.llm.neighbour_graph import NeighbourGraph
from casetrends.llm.scratch import stored
from casetrends.session import ship_package

SHARD_ROWS = 8192
QUERY_BLOCK = 4096


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, length: int | None = None) -> DataFrame:
    """``id`` and ``v`` of the rows that can be compared: one per id, of ``length`` or else the commonest one, finite and not zero."""
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    found = rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(F.coalesce(fine, F.lit(False)))
    found = found.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    if length is None:
        length = found.agg(F.mode(F.size("v"), True)).first()[0]
    return found.where(F.size("v") == (length or 0)).groupBy("id").agg(F.min("v").alias("v"))


def _build(group: pd.DataFrame) -> pd.DataFrame:
    """One shard's graph. Equal vectors are one node, so a vector with very many copies does not close the graph off."""
    group = group.sort_values("id")
    vectors = np.stack(group["v"].to_numpy())
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(node.ravel(), kind="stable")
    begin = np.searchsorted(node.ravel()[order], np.arange(len(distinct) + 1))
    # One more component gives all vectors the same length; queries have zero there, so their inner products stay.
    scale = np.sqrt((distinct.astype(np.float64) ** 2).sum(axis=1).max())
    unit = distinct / scale
    rest = np.sqrt(np.maximum(0, 1 - (unit.astype(np.float64) ** 2).sum(axis=1)))
    graph = NeighbourGraph.build(np.column_stack((unit, rest)).astype(np.float32))
    index = {"vectors": distinct, "ids": group["id"].to_numpy()[order], "begin": begin, "layers": [x.astype(np.int32) for x in graph.layers], "entry": graph.entry, "scale": scale, "rest": rest}
    return pd.DataFrame({"shard": [group["shard"].iloc[0]], "graph": [pickle.dumps(index, protocol=5)]})


def _search(k: int, width: int):
    def search(shards: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(shards) or not len(queries):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        x = pickle.loads(shards["graph"].iloc[0])
        distinct = x["vectors"]
        graph = NeighbourGraph(np.column_stack((distinct / x["scale"], x["rest"])).astype(np.float32), x["layers"], x["entry"])
        wanted = np.stack(queries["v"].to_numpy()).astype(np.float64)
        size = np.sqrt((wanted**2).sum(axis=1, keepdims=True))
        nodes = graph.search(np.column_stack((wanted / size, np.zeros(len(wanted)))).astype(np.float32), min(width, len(distinct)))
        out = []
        for query, vector, near in zip(queries["id"].to_numpy(), wanted, nodes):
            near = near[near >= 0]
            scores = (distinct[near].astype(np.float64) * vector).sum(axis=1)
            # Of equal vectors, the k + 1 smallest ids are enough: one of them may be the query.
            members = [x["ids"][x["begin"][m] : min(x["begin"][m + 1], x["begin"][m] + k + 1)] for m in near]
            ids, scores = np.concatenate(members), np.repeat(scores, [len(m) for m in members])
            keep = ids != query
            ids, scores = ids[keep], scores[keep]
            best = np.lexsort((ids, -scores))[:k]
            out.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": scores[best]}))
        return pd.concat(out)

    return search


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", width: int = 160) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query, without the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the inner product in double precision; ties go to
    the smaller id. ``width`` candidates are kept during a search: more find more of the true neighbours.
    Vectors that are null or zero, hold null or non-finite components, have no id or another length than most take no
    part, neither as rows nor as queries. Rows that share an id count once.
    """
    ship_package(rows.sparkSession)
    kind = rows.schema[id_col].dataType.simpleString()
    usable = stored(usable_vectors(rows, id_col, vector_col), "vectors")
    shards = max(1, -(-usable.count() // SHARD_ROWS))
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    index = stored(dealt.groupBy("shard").applyInPandas(_build, "shard int, graph binary"), "vector-graphs")

    # Queries are as long as the rows, whatever length most of them have.
    first = usable.select(F.size("v")).first()
    asked = stored(usable_vectors(queries, id_col, vector_col, first[0] if first else 0), "vector-queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(_search(k, width), f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
