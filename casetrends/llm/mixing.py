"""Mixing document sources to target weights by whole copies of documents.

Each source's target fixes how often, on average, its documents are taken: a
whole number of times plus a fractional copy. The fractional copies are rounded
by pivotal sampling: two documents at a time, one hands part of its copy to the
other, weighted by their sizes, until one of them is taken or left out; the
other goes on with the rest. So the words taken from a source differ from its
target by less than one document, and as the largest of a group begin, mostly by a small one. The pairing runs as a reduction tree: small
groups settle their documents and pass one unsettled document each to the next
level. All work is in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.llm.scratch import stored
from casetrends.operators.sizing import broadcast_if_small

# Documents that settle their copies in one group, on average; groups are dealt by hash.
GROUP = 24

# Documents of each source, on average, that are settled last: enough to even out one that is far longer than most.
WAITING = 256

# Chance that ``s`` gains: the odds are such that every document keeps its expected number of copies.
_PAIR_UP = """
aggregate(
  slice(members, 2, size(members)),
  struct(named_struct('w', members[0].w, 'unit', members[0].unit, 'p', members[0].p) as rest, cast(array() as array<struct<unit:bigint,taken:int>>) as done),
  (acc, x) -> transform(
    array(struct(
      acc.rest as s,
      least(1 - acc.rest.p, x.p * x.w / acc.rest.w) as up,
      least(acc.rest.p, (1 - x.p) * x.w / acc.rest.w) as down,
      (pmod(xxhash64(acc.rest.unit, x.unit, {seed}), 1000000007) + 0.5D) / 1000000007 as u
    )),
    z -> if({gains},
      if(z.up >= 1 - z.s.p,
        struct(named_struct('w', x.w, 'unit', x.unit, 'p', greatest(0D, x.p - z.up * z.s.w / x.w)) as rest, concat(acc.done, array(struct(z.s.unit as unit, 1 as taken))) as done),
        struct(named_struct('w', z.s.w, 'unit', z.s.unit, 'p', z.s.p + z.up) as rest, concat(acc.done, array(struct(x.unit as unit, 0 as taken))) as done)),
      if(z.down >= z.s.p,
        struct(named_struct('w', x.w, 'unit', x.unit, 'p', least(1D, x.p + z.down * z.s.w / x.w)) as rest, concat(acc.done, array(struct(z.s.unit as unit, 0 as taken))) as done),
        struct(named_struct('w', z.s.w, 'unit', z.s.unit, 'p', z.s.p - z.down) as rest, concat(acc.done, array(struct(x.unit as unit, 1 as taken))) as done)))
  )[0]
)
"""

_BY_ODDS = "z.u * (z.up + z.down) < z.down"

# By odds as long as the documents that follow can still bring ``s`` to its nearer side, which is at most half of it away.
_CLOSED_IN_TIME = f"if(x.room >= z.s.w / 2, {_BY_ODDS}, z.s.p >= 0.5)"


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words to take) of every source.

    Sources in code point order, null last, weigh ``weights``, repeating. They share the size of all documents in
    proportion, but none gets more than ``most_copies`` times its own; what it can't take is shared by the others.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(place) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # Filled in the order in which sources reach their limit, the level that the remaining sources share is known at each.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    limit = most_copies * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    shared = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < limit)
    final = F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"]
    return shared.select("source", "source_size", F.least(limit.cast("double"), F.coalesce(final * F.col("weight"), limit.cast("double"))).alias("target"))


def _settled(units: DataFrame, seed: int, gains: str = _BY_ODDS) -> DataFrame:
    """Each group's settled documents (``done``) and the one that is left over (``rest``). The largest come first."""
    member = F.struct("w", "unit", "p", *[c for c in units.columns if c == "room"])
    groups = units.groupBy("source", "groups", "part").agg(F.sort_array(F.collect_list(member), asc=False).alias("members"))
    return stored(groups.select("source", "groups", F.expr(_PAIR_UP.format(seed=seed, gains=gains)).alias("r")).select("source", "groups", "r.*"), "mixing-level")


def _rounded(units: DataFrame, seed: int) -> DataFrame:
    """Settles the fractional copy ``p`` of every unit of size ``w``: ``unit`` and ``taken``, 0 or 1.

    A few documents of each source wait for the end, so that a large document left over there can be settled against them.
    """
    counts = units.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("n"))
    units = units.join(broadcast_if_small(counts), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    waits = F.pmod(F.xxhash64("unit", F.lit(seed - 1)), "n") < WAITING
    groups, part = F.ceil(F.col("n") / GROUP), F.xxhash64("unit", F.lit(seed))
    done = _settled(units.where(~waits).select("source", "unit", "p", "w", groups.alias("groups"), F.pmod(part, groups).alias("part")), seed)
    settled = done.select(F.inline("done"))
    while not done.where("groups > 1").isEmpty():
        seed += 1
        groups = F.ceil(F.col("groups") / GROUP)
        done = _settled(done.select("source", "rest.*", groups.alias("groups"), F.pmod(F.xxhash64("unit", F.lit(seed)), groups).alias("part")), seed)
        settled = settled.unionByName(done.select(F.inline("done")))
    end = done.select("source", "rest.*").unionByName(units.where(waits).select("source", "w", "unit", "p"))
    # By chance a large document could stay open to the end, so it moves to its nearer side once the smaller ones run short.
    smaller = Window.partitionBy("source").orderBy("w", "unit").rowsBetween(Window.unboundedPreceding, -1)  # few wait
    room = F.coalesce(F.sum(F.col("w") * F.least(F.col("p"), 1 - F.col("p"))).over(smaller), F.lit(0.0))
    end = _settled(end.select("*", room.alias("room"), F.lit(1).alias("groups"), F.lit(0).alias("part")), seed + 1, gains=_CLOSED_IN_TIME)
    last = (F.col("rest.p") >= 0.5).cast("int")  # to the nearer side of the target
    return settled.unionByName(end.select(F.inline("done"))).unionByName(end.select("rest.unit", last.alias("taken")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col="doc_id", text_col="text", source_col="source", most_copies: int = 3, seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    A document's size is its number of words (runs of characters other than ASCII white space); null has none.
    Targets are those of :func:`source_targets`. Returns one row per input row: ``id_col``, ``source_col``, ``size``,
    ``source_size``, ``target`` and ``copies``, 0 to ``most_copies``. Rows of a source that share an id are taken
    together. Documents without words have as many copies as are whole for their source. Runs with one ``seed`` agree.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text_col, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint").alias("size"))
    sizes = stored(sizes.withColumn("unit", F.xxhash64("id", "source")), "mixing-sizes")
    targets = stored(source_targets(sizes, weights, most_copies), "mixing-targets").withColumnRenamed("source", "_source")
    targets = targets.withColumn("share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
    planned = sizes.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    units = planned.where("size > 0 and share > floor(share)").groupBy("source", "unit").agg(F.first(F.expr("share - floor(share)")).alias("p"), F.sum("size").cast("double").alias("w"))
    extra = _rounded(units, seed)
    copies = (F.floor("share") + F.coalesce("taken", F.lit(0))).cast("int")
    return planned.join(extra, "unit", "left").select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col="doc_id", source_col="source", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as :func:`mix_sources` says, with all its columns."""
    plan = mix_sources(docs, weights, id_col=id_col, source_col=source_col, **options).where("copies > 0")
    plan = plan.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), F.col("copies").alias("_copies")).distinct()
    taken = docs.join(plan, docs[id_col].eqNullSafe(plan["_id"]) & docs[source_col].eqNullSafe(plan["_source"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])
