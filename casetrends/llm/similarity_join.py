"""Near-duplicate documents by the Jaccard similarity of their word n-grams, without missing a link.

The join is exact. Every document is a set of n-grams in one global order, the
rarest first. Two sets that are similar enough must share n-grams among their
first few (the prefix): one at least, and about half of them if the sets are equally
large. Only documents that share enough there are compared, by a search in a tree of
ordered sets (:mod:`casetrends.llm.prefix_tree`).

To find who belongs together, not every pair of a large group of copies has to
be compared. Equal sets are one node. Then each document is compared with the one
that it most often meets as the first to hold an n-gram, which joins nearly all true
groups. What remains are pairs that share enough of their prefixes but no component
yet; all of these are compared as well, so the components are those of the complete
link graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.llm.components import connected_components
from casetrends.llm.prefix_tree import PrefixTree
from casetrends.llm.scratch import discard, stored
from casetrends.llm.textblocks import NOT_SPACE, mix, shingles, text_blocks, words
from casetrends.operators.sizing import broadcast_if_small
from casetrends.session import ship_package

# The order of n-grams comes from counts in a table of fixed size. Rare n-grams
# may share a cell, which only changes their order, not any result.
CELLS = 1 << 20
CELL_PARTS = 16

# About how many sets are compared at a time; a document with more candidates is compared in several tasks.
TREE_SETS = 256


def _distinct_sets(batch: pa.RecordBatch, ngram: int, cells: np.ndarray | None = None):
    """For each block of texts: its rows, then row and hash of its distinct n-grams, rarest first if counts are given."""
    for first, last, data, offsets in text_blocks(batch.column(1)):
        row, word, _, _ = words(data, offsets, NOT_SPACE)
        row, gram = shingles(row, word, ngram)
        order = np.lexsort((gram, row))
        row, gram = row[order], gram[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
        row, gram = row[new], gram[new]
        if cells is not None:
            order = np.lexsort((cells[(gram & np.uint64(CELLS - 1)).astype(np.int64)], row))
            row, gram = row[order], gram[order]
        yield first, last, row, gram


def _profile(batches: Iterator[pa.RecordBatch], ngram: int) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit signature of every document's set, and at the end the n-gram counts of the task."""
    cells = np.zeros(CELLS, dtype=np.int64)
    for batch in batches:
        for first, last, row, gram in _distinct_sets(batch, ngram):
            cells += np.bincount((gram & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS) if len(gram) > CELLS // 8 else 0
            if len(gram) <= CELLS // 8:
                np.add.at(cells, (gram & np.uint64(CELLS - 1)).astype(np.int64), 1)
            size = np.bincount(row, minlength=last - first)
            begin = np.concatenate(([0], np.cumsum(size)))
            sums = [np.concatenate(([0], np.cumsum(mix(gram + np.uint64(seed))))).astype(np.uint64) for seed in (1, 2)]
            marks = [(s[begin[1:]] - s[begin[:-1]]).view(np.int64) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(size), pa.array(marks[0]), pa.array(marks[1])]
                + [pa.nulls(last - first, pa.int32()), pa.nulls(last - first, pa.binary())],
                ["id", "n_shingles", "mark_a", "mark_b", "part", "counts"],
            )
    parts = [(k, c.tobytes()) for k, c in enumerate(np.split(cells.astype(np.int32), CELL_PARTS)) if c.any()]
    none = [pa.nulls(len(parts), t) for t in (batch.schema[0].type if parts else pa.int64(), pa.int64(), pa.int64(), pa.int64())]
    if parts:
        yield pa.RecordBatch.from_arrays(
            [*none, pa.array([k for k, _ in parts], pa.int32()), pa.array([c for _, c in parts], pa.binary())],
            ["id", "n_shingles", "mark_a", "mark_b", "part", "counts"],
        )


def _sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(counts.as_buffer(), dtype=np.int32).astype(np.int64)
            total[part] = total[part] + counts if part in total else counts
    yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()), "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())})


def _gram_counts(profile: DataFrame) -> np.ndarray:
    rows = profile.where("part is not null").select("part", "counts").repartition(CELL_PARTS, "part").mapInArrow(_sum_parts, "part int, counts binary").collect()
    counts = np.zeros((CELL_PARTS, CELLS // CELL_PARTS), dtype=np.int64)
    for part, c in rows:
        counts[part] = np.frombuffer(c, dtype=np.int64)
    return counts.ravel()


def _ordered_sets(docs: DataFrame, ngram: int, cells, percent: int | None) -> DataFrame:
    """``id``, set size ``n`` and the set in global order, or only its prefix for ``percent``."""

    def sets(batches):
        for batch in batches:
            for first, last, row, gram in _distinct_sets(batch, ngram, cells.value):
                size = np.bincount(row, minlength=last - first)
                begin = np.concatenate(([0], np.cumsum(size)))[:-1]
                if percent is not None:
                    prefix = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
                    gram = gram[np.arange(len(gram)) - begin[row] < prefix[row]]
                else:
                    prefix = size
                offsets = np.concatenate(([0], np.cumsum(prefix))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(size), pa.ListArray.from_arrays(pa.array(offsets), pa.array(gram.view(np.int64)))],
                    ["id", "n", "grams"],
                )

    return docs.mapInArrow(sets, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, grams array<bigint>")


def _tree_search(percent: int):
    def search(group: pd.DataFrame) -> pd.DataFrame:
        document, _ = pd.factorize(group["a"])
        probe, grams = group["probe"].to_numpy(), [np.asarray(g)[::-1] for g in group["grams"]]
        order = np.argsort(document, kind="stable")
        found = []
        for rows in np.split(order, np.flatnonzero(np.diff(document[order])) + 1):
            others = rows[~probe[rows]]
            tree = PrefixTree([grams[k] for k in others])
            # More than one probe only if rows share an id or a document has many candidates.
            for p in rows[probe[rows]]:
                found.extend(others[tree.similar(grams[p], percent)])
        return group.iloc[found][["a", "b"]]

    return search


def _verified(pairs: DataFrame, docs: DataFrame, ngram: int, cells, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) that are similar enough, by searching b's set in a tree per a."""
    kind = docs.schema["id"].dataType.simpleString()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = docs.join(broadcast_if_small(ids), "id", "left_semi")
    sets = stored(_ordered_sets(wanted, ngram, cells, None).where("n > 0").select("id", "grams"), "ngram-sets")
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / TREE_SETS).alias("blocks"))
    # Documents with few candidates are searched for together, which spares a group for each of them.
    searches = max(1, pairs.count() // TREE_SETS)
    pairs = pairs.join(blocks, "a").select("a", "b", F.expr(f"pmod(xxhash64(a, pmod(xxhash64(b), blocks)), {searches})").alias("block"))
    stores = pairs.join(sets, pairs.b == sets.id).select("a", "block", "b", F.lit(False).alias("probe"), "grams")
    probes = pairs.select("a", "block").distinct().join(sets, F.col("a") == sets.id)
    # Without a null in b, pandas keeps large ids as they are.
    probes = probes.select("a", "block", F.col("a").alias("b"), F.lit(True).alias("probe"), "grams")
    found = stored(stores.unionByName(probes).groupBy("block").applyInPandas(_tree_search(percent), f"a {kind}, b {kind}"), "ngram-links")
    discard(sets)
    return found


def _can_match(n_a: str, pos_a: str, n_b: str, pos_b: str, percent: int) -> str:
    """Whether sets of these sizes can still be similar enough when a shared n-gram, their first, stands at these places."""
    return f"least({n_a} - {pos_a}, {n_b} - {pos_b}) * {100 + percent} >= {percent} * ({n_a} + {n_b})"


def _promising(met: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ``met`` that share enough of their prefixes, with the number ``shared``.

    ``met`` has one row per pair and prefix n-gram that both hold. An n-gram that both sets hold stands in both
    prefixes, or behind the prefix that ends first; there is only room for as many as that set has there.
    """
    pairs = met.groupBy("a", "b").agg(
        F.count("*").alias("shared"), F.max(F.expr(_can_match("n_a", "pos_a", "n_b", "pos_b", percent))).alias("early"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b")
    )
    behind = f"({percent} * greatest(n_a, n_b) + 99) div 100 - 1"
    return pairs.where("early").where(f"(shared + {behind}) * {100 + percent} >= {percent} * (n_a + n_b)").select("a", "b", "shared")


def similarity_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that are linked, directly or through others, by similar word n-gram sets.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. Two documents are linked when the Jaccard similarity of their
    sets of ``ngram``-word runs is at least ``percent`` / 100. A text with fewer
    words is one run of all its words. Null and wordless texts have an empty set
    and are linked with nothing.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id of its group (its own if it is linked with
    none). Rows that share an id count as one document; a null id is returned
    with its group's smallest id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    profile = stored(
        docs.mapInArrow(lambda b: _profile(b, ngram), f"id {kind}, n_shingles bigint, mark_a bigint, mark_b bigint, part int, counts binary"),
        "ngram-profile",
    )
    cells = spark.sparkContext.broadcast(_gram_counts(profile))
    marks = ["n_shingles", "mark_a", "mark_b"]
    profile = profile.where("part is null").select("id", *marks)
    nodes = stored(profile.where("n_shingles > 0").groupBy(*marks).agg(F.min("id").alias("node")), "ngram-nodes")

    prefixes = _ordered_sets(docs, ngram, cells, percent).where("n > 0")
    prefixes = prefixes.join(nodes.select(F.col("node").alias("id")), "id", "left_semi")
    prefixes = stored(prefixes.select("id", "n", F.posexplode("grams").alias("pos", "gram")), "ngram-prefixes")
    # An n-gram's first document of about the same size stands for the others of that size.
    hubs = prefixes.groupBy("gram").agg(F.min("id").alias("least"), F.max("id").alias("last")).where("least <> last")
    shared = prefixes.join(hubs.select("gram"), "gram").withColumn("band", F.floor(F.log("n") / math.log(100 / min(percent, 99))))
    shared = stored(shared, "ngram-shared")
    discard(prefixes)

    hubs = shared.groupBy("gram", "band").agg(F.min(F.struct("id", "n", "pos")).alias("hub"))
    met = shared.join(hubs, ["gram", "band"]).where("id <> hub.id")
    met = met.selectExpr("hub.id as a", "hub.n as n_a", "hub.pos as pos_a", "id as b", "n as n_b", "pos as pos_b")
    first_pairs = _promising(met, percent).groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a"))
    first_pairs = stored(first_pairs.select("a", "b"), "ngram-pairs")
    links = _verified(first_pairs, docs, ngram, cells, percent)
    label = connected_components(links)

    # Pairs that share a prefix n-gram and could be similar by what follows it, but are not joined yet. Those of the
    # n-gram's main component are left out on one side, so a large joined group is not paired with itself.
    placed = stored(shared.join(label, shared.id == label.node, "left").select("gram", "id", "n", "pos", F.coalesce("component", "id").alias("comp")), "ngram-placed")
    discard(shared)
    main = placed.groupBy("gram", "comp").count().groupBy("gram").agg(F.max_by("comp", F.struct("count", "comp")).alias("main"), F.count("*").alias("comps"))
    apart = placed.join(main.where("comps > 1"), "gram").select("gram", "main", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "pos", "comp")]).where("comp_a <> main")
    # Each pair once per n-gram, and only sets of sizes that can match.
    rest = apart.join(placed, "gram").where("comp_a <> comp and (comp = main or id_a > id)").where(f"100 * least(n_a, n) >= {percent} * greatest(n_a, n)")
    sides = F.struct(F.col("id_a").alias("id"), F.col("n_a").alias("n"), F.col("pos_a").alias("pos")), F.struct("id", "n", "pos")
    rest = rest.select(F.greatest(*sides).alias("a"), F.least(*sides).alias("b"))
    rest = _promising(rest.selectExpr("a.id as a", "a.n as n_a", "a.pos as pos_a", "b.id as b", "b.n as n_b", "b.pos as pos_b"), percent).drop("shared")
    rest = stored(rest.join(first_pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti"), "ngram-pairs")
    discard(placed, first_pairs)
    more = _verified(rest, docs, ngram, cells, percent)
    label = connected_components(links.unionByName(more))
    discard(rest, links, more)

    groups = nodes.join(label, nodes.node == label.node, "left").select(*marks, F.coalesce("component", nodes.node).alias("component_id"))
    return (
        profile.join(groups, marks, "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each group of :func:`similarity_components` the smallest id stays.

    All columns are kept. Rows that share an id stay or go together; rows without an id stay.
    """
    groups = similarity_components(docs, id_col, text_col, **options)
    others = stored(groups.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct(), "near-duplicates")
    return docs.join(broadcast_if_small(others), id_col, "left_anti").select(docs.columns)
