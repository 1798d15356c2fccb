"""Removing every passage that an earlier document already holds.

Whether a string of ``length`` bytes occurs in two documents is decided by sorting
suffixes (:mod:`casetrends.llm.suffix_sort`), but only of text that can repeat.
Each string has an anchor, its short substring with the smallest hash, so equal
strings have equal anchors. A stretch is the text of all neighbouring strings with
one anchor. Stretches whose anchor occurs once in the corpus can't repeat and are
dropped by a count. Of equal stretches, all but those in the first document repeat
as a whole. What remains, the first ones of different stretches around one
anchor, is brought together by anchor and sorted.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.llm.scratch import discard, stored
from casetrends.llm.suffix_sort import sort_suffixes
from casetrends.llm.textblocks import mix, powers, running_hash, text_blocks
from casetrends.llm.url_filter import build_filter
from casetrends.operators.sizing import broadcast_if_small
from casetrends.session import ship_package

# Shorter anchors are fewer, but different passages share them by chance, the more often the larger the corpus is.
ANCHOR_BYTES = 24

# Repeated anchors whose filter is sent to the tasks at once, a byte each; more of them take several passes over the texts.
ANCHORS_AT_ONCE = 64_000_000

# Stretches are compared, and then cut out of the texts, in this many slices one after the other, so that only one
# slice is in shuffle files.
SLICES = 4

# Fewer stretches than this are not worth a slice.
LEAST_SLICE = 200_000

# Stretches that are sorted in one group, on average.
SORTED_AT_ONCE = 20_000

# An anchor with more different stretches is divided by longer parts of the strings around it.
CROWDED = 5_000


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """Row, first byte, number of strings, anchor hash and text hash of every stretch of a block."""
    n = len(data) - length + 1
    if n <= 0:
        return [np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    sums, inverse = running_hash(data), powers(len(data) + 1)[1]
    anchors = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * inverse[: len(data) - ANCHOR_BYTES + 1])
    place = np.arange(len(anchors), dtype=np.uint64)
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | place  # of equal hashes the first is the smallest
    width, step = length - ANCHOR_BYTES + 1, 1
    while 2 * step <= width:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if step < width:
        least = np.minimum(least[: step - width], least[width - step :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    whole = np.arange(n) + length <= offsets[row + 1]
    change = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1], [True]))
    first = np.flatnonzero(whole & change[:-1])
    last = np.flatnonzero(whole & (change[1:] | ~np.append(whole[1:], False)))
    text = mix((sums[last + length] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    return row[first], first - offsets[row[first]], last - first + 1, anchors[anchor[first]], text


def _anchor_counts(length: int):
    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                anchors, n = np.unique(_stretches(data, offsets, length)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(np.minimum(n, 2).astype(np.int32))], ["anchor", "n"])

    return count


def _likely_repeats(length: int, listed, part: int, parts: int):
    """Stretches whose anchor belongs to ``part`` and may occur more than once."""

    def find(batches):
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(2)):
                row, begin, strings, anchor, text = _stretches(data, offsets, length)
                keep = np.flatnonzero(anchor.view(np.int64) % parts == part)
                keep = keep[listed.value.might_contain(anchor[keep])]
                at = pa.array(row[keep] + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(begin[keep]), pa.array(strings[keep].astype(np.int32)), pa.array(anchor[keep].view(np.int64)), pa.array(text[keep].view(np.int64))],
                    ["id", "mark", "begin", "strings", "anchor", "stretch"],
                )

    return find


def _cut_stretches(length: int):
    """The text of the stretches that a document's ``at`` lists as [begin, strings, anchor]."""

    def cut(frames):
        for frame in frames:
            rows = []
            for id_, mark, text, at in zip(frame["id"], frame["mark"], frame["text"], frame["at"]):
                rows += [(id_, mark, r["begin"], r["anchor"], r["n"], bytes(text[r["begin"] : r["begin"] + r["strings"] + length - 1])) for r in at]
            yield pd.DataFrame(rows, columns=["id", "mark", "begin", "anchor", "n", "bytes"])

    return cut


def _sorted_repeats(length: int):
    """Runs of strings that a smaller id in the group holds as well."""

    def find(group: pd.DataFrame) -> pd.DataFrame:
        size = group["bytes"].str.len().to_numpy()
        data = np.frombuffer(b"".join(group["bytes"]), dtype=np.uint8)
        strings = size - length + 1
        owner = np.repeat(np.arange(len(group)), strings)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        order, equal = sort_suffixes(data, (np.cumsum(size) - size)[owner] + inside, length)
        rank = group["id"].rank(method="dense").to_numpy().astype(np.int64)[owner]
        least = np.full(int(equal[-1]) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, equal, rank[order])
        again = np.zeros(len(owner) + 2, dtype=bool)
        again[1:-1][order] = least[equal] < rank[order]
        border = np.append(np.concatenate(([True], owner[1:] != owner[:-1])), True)
        first = np.flatnonzero(again[1:-1] & (~again[:-2] | border[:-1]))
        last = np.flatnonzero(again[1:-1] & (~again[2:] | border[1:]))
        own = group.iloc[owner[first]]
        return pd.DataFrame({"id": own["id"], "mark": own["mark"], "begin": own["begin"].to_numpy() + inside[first], "end": own["begin"].to_numpy() + inside[last] + length})

    return find


def _divided(crowded: DataFrame, length: int) -> DataFrame:
    """Single strings of crowded anchors: of equal ones only the first document's is a source, and no group stays large."""
    strings = crowded.select("id", "mark", "begin", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - length)).alias("k"))
    strings = strings.select("id", "mark", (F.col("begin") + F.col("k")).alias("begin"), F.expr(f"substring(bytes, k + 1, {length})").alias("string"))
    firsts = strings.groupBy("string").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    return strings.join(firsts, "string").where("id > first").select("id", "mark", "begin", (F.col("begin") + length).alias("end"))


def _slices(df: DataFrame, col: str, slices: int) -> list[DataFrame]:
    """``df`` divided by the hash of ``col``."""
    return [df.where(F.pmod(F.xxhash64(col), F.lit(slices)) == k) for k in range(slices)]


def _placed(likely: DataFrame) -> DataFrame:
    """Copies of whole stretches, without an anchor, and the first ones of different stretches around one anchor."""
    first_ones = firsts = stored(likely.groupBy("anchor", "stretch").agg(F.min("id").alias("first"), F.max("id").alias("last")), "first-stretches")
    varied = firsts.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("first").alias("b")).where("a < b")
    firsts = firsts.join(varied.select("anchor", "n"), "anchor", "left").where("first < last or n is not null")
    placed = likely.join(firsts, ["anchor", "stretch"]).where("id > first or n is not null")
    placed = placed.select("id", "mark", "begin", "strings", F.when(F.col("id") == F.col("first"), F.col("anchor")).alias("anchor"), "n")
    placed = stored(placed, "placed-stretches")
    discard(first_ones)
    return placed


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``id``, ``mark`` (a checksum of the text) and ``spans``: the bytes of each document that repeat an earlier one.

    A byte repeats when a string of ``length`` bytes around it also starts in a document with a smaller id. Spans are
    maximal, in order, as [begin, end) pairs of byte places. Documents without any have no row, nor have null ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    texts = texts.where(F.length("text") >= length).select("id", F.crc32("text").alias("mark"), "text")

    counts = texts.select("text").mapInArrow(_anchor_counts(length), "anchor bigint, n int")
    repeated = stored(counts.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    n_repeated = repeated.count()
    parts = n_repeated // ANCHORS_AT_ONCE + 1
    found = []
    for part in range(parts):
        mine = repeated.where(F.pmod("anchor", F.lit(parts)) == part).select(F.col("anchor").alias("h"))
        listed = spark.sparkContext.broadcast(build_filter(mine, n_repeated // parts + 1, bits=8, max_bytes=ANCHORS_AT_ONCE))
        some = texts.mapInArrow(_likely_repeats(length, listed, part, parts), f"id {kind}, mark bigint, begin bigint, strings int, anchor bigint, stretch bigint")
        found.append(stored(some, "repeated-stretches"))
        listed.destroy()
    likely = reduce(DataFrame.unionByName, found)
    discard(repeated)

    slices = min(SLICES, likely.count() // LEAST_SLICE + 1)
    places = [_placed(some) for some in _slices(likely, "anchor", slices)]
    placed = reduce(DataFrame.unionByName, places)
    discard(*found)
    copied = placed.where("anchor is null").select("id", "mark", "begin", (F.col("begin") + F.col("strings") + length - 1).alias("end"))

    wanted = placed.where("anchor is not null").groupBy("id", "mark").agg(F.collect_list(F.struct("begin", "strings", "anchor", "n")).alias("at"))
    wanted = stored(wanted, "varied-stretches")
    cuts = []
    for some_texts, listed_there in zip(_slices(texts, "id", slices), _slices(wanted, "id", slices)):
        some = some_texts.join(listed_there, ["id", "mark"]).select("id", "mark", "text", "at")
        cuts.append(stored(some.mapInPandas(_cut_stretches(length), f"id {kind}, mark bigint, begin bigint, anchor bigint, n bigint, bytes binary"), "stretch-texts"))
    cut = reduce(DataFrame.unionByName, cuts)
    groups = cut.count() // SORTED_AT_ONCE + 1
    some = cut.where(F.col("n") <= CROWDED).withColumn("group", F.pmod("anchor", F.lit(groups)))
    varying = some.groupBy("group").applyInPandas(_sorted_repeats(length), f"id {kind}, mark bigint, begin bigint, end bigint")
    spans = copied.unionByName(varying).unionByName(_divided(cut.where(F.col("n") > CROWDED), length))
    # Overlapping and touching spans become one: a new one begins where no earlier one reaches.
    of_text = Window.partitionBy("id", "mark").orderBy("begin", "end")
    reached = F.max("end").over(of_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("begin")).cast("int")).withColumn("span", F.sum("new").over(of_text.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("id", "mark", "span").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    spans = stored(spans.groupBy("id", "mark").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans")), "repeated-spans")
    discard(*places, wanted, *cuts)
    return spans


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of each text outside its :func:`repeated_spans`, and these ``spans``.

    Null texts are kept as empty and, like rows without an id, have no spans. Columns with these names are replaced.
    """
    spans = repeated_spans(docs, id_col, text_col, length)
    spans = spans.select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), F.col("spans").alias("_spans"))
    others = [c for c in docs.columns if c not in ("kept", "spans")]
    rows = docs.withColumn("_data", F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b"")))
    rows = rows.join(broadcast_if_small(spans), (F.col(id_col) == F.col("_id")) & (F.crc32("_data") == F.col("_mark")), "left")
    kept = F.expr("""
        aggregate(_spans, struct(0L as at, cast('' as binary) as kept),
            (acc, x) -> struct(x.end as at, concat(acc.kept, substring(_data, int(acc.at) + 1, int(x.begin - acc.at))) as kept),
            acc -> concat(acc.kept, substring(_data, int(acc.at) + 1)))
    """)
    return rows.select(*others, F.coalesce(kept, "_data").alias("kept"), F.coalesce("_spans", F.expr("cast(array() as array<struct<begin:bigint,end:bigint>>)")).alias("spans"))
