"""Removing every passage of words that the corpus already holds at an earlier place.

A window is ``length`` consecutive words. Each has an anchor, its short phrase with
the smallest hash, so equal windows have equal anchors; a stretch is the text of
all neighbouring windows with one anchor. Anchors that occur once are dropped by a
count, and of equal stretches only the first is looked at further, so a passage
that half of the corpus repeats is a single stretch here.

The stretches that are left are dealt out by anchor. Each task confirms which
windows recur in its shard, compiles them into an Aho-Corasick automaton and
streams the shard's stretches through it to find every place where they occur.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.llm.scratch import discard, stored
from casetrends.llm.textblocks import NOT_SPACE, mix, powers, text_blocks, words
from casetrends.session import ship_package

ANCHOR_WORDS = 8

# Stretches compiled into one automaton, on average.
STRETCHES_AT_ONCE = 10_000

# An anchor with more occurrences is dealt to several shards, by the hashes of its windows.
OF_ONE_ANCHOR = 5_000

_AS_IT_IS = np.arange(256, dtype=np.uint8)


def _phrases(word: np.ndarray, size: int) -> np.ndarray:
    """The hash of ``size`` words from each word on."""
    runs = np.zeros(max(len(word) - size + 1, 0), dtype=np.uint64)
    for k in range(size if len(runs) else 0):
        runs += word[k : k + len(runs)] * powers(k + 2)[0][k + 1]
    return mix(runs)


def _stretches(row: np.ndarray, word: np.ndarray, length: int):
    """Row, first word in the block, number of windows, anchor hash and text hash of every stretch of a block."""
    n = len(word) - length + 1
    if n <= 0:
        return [np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    anchors = _phrases(word, ANCHOR_WORDS)
    place = np.arange(len(anchors), dtype=np.uint64)
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | place  # of equal hashes the first is the smallest
    width, step = length - ANCHOR_WORDS + 1, 1
    while 2 * step <= width:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if step < width:
        least = np.minimum(least[: step - width], least[width - step :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = row[:n] == row[length - 1 :]
    change = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:n] != row[: n - 1]) | ~whole[:-1], [True]))
    first = np.flatnonzero(whole & change[:-1])
    last = np.flatnonzero(whole & (change[1:] | ~np.append(whole[1:], False)))
    sums = np.concatenate(([0], np.cumsum(word * powers(len(word))[0], dtype=np.uint64))).astype(np.uint64)
    text = mix((sums[last + length] - sums[first]) * powers(len(word))[1][first] + (last - first).astype(np.uint64))
    return row[first], first, last - first + 1, anchors[anchor[first]], text


def _find_stretches(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(2)):
                row, word, _, _ = words(data, offsets, NOT_SPACE, _AS_IT_IS)
                of, begin, windows, anchor, text = _stretches(row, word, length)
                begin = begin - np.searchsorted(row, of)
                at = pa.array(of + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(begin.astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(text.view(np.int64))],
                    ["id", "mark", "begin", "windows", "anchor", "stretch"],
                )

    return find


def _cut_stretches(length: int):
    """The words of the stretches that a document's ``at`` lists, once for each shard that judges some of its windows."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for id_, mark, text, at in zip(frame["id"], frame["mark"], frame["text"], frame["at"]):
                split = bytes(text).split()
                for r in at:
                    some = split[r["begin"] : r["begin"] + r["windows"] + length - 1]
                    shards = {_shard(some[k : k + length], r["shards"]) for k in range(r["windows"])} if r["shards"] > 1 else (0,)
                    rows += [(id_, mark, r["begin"], r["anchor"], s, r["shards"], b" ".join(some)) for s in shards]
            yield pd.DataFrame(rows, columns=["id", "mark", "begin", "anchor", "shard", "shards", "words"])

    return cut


def _shard(window: list[bytes], shards: int) -> int:
    return zlib.crc32(b" ".join(window)) % shards


def _find_again(rows: list[tuple], length: int) -> Iterator[tuple]:
    """Runs of words covered by windows that an earlier row of ``rows`` holds as well, as (id, mark, begin, end)."""
    letters: dict[bytes, str] = {}
    coded, judged = [], []
    for *_, shard, shards, text in rows:
        split = text.split()
        # One character stands for each word, from the planes above the surrogates.
        coded.append("".join([letters.setdefault(w, chr(0xE000 + len(letters))) for w in split]))
        windows = range(len(split) - length + 1)
        judged.append(windows if shards == 1 else {k for k in windows if _shard(split[k : k + length], shards) == shard})
    seen = Counter(text[k : k + length] for text, at in zip(coded, judged) for k in at)
    automaton = ahocorasick.Automaton()
    for i, (text, at) in enumerate(zip(coded, judged)):
        for k in at:
            window = text[k : k + length]
            if seen[window] > 1 and window not in automaton:
                automaton.add_word(window, i)
    if not len(automaton):
        return
    automaton.make_automaton()
    for i, (text, (id_, mark, begin, *_)) in enumerate(zip(coded, rows)):
        start = end = None
        for last, first_row in automaton.iter(text):
            at = last - length + 1
            if first_row < i and at in judged[i]:
                if end is None or at > end:
                    if end is not None:
                        yield id_, mark, begin + start, begin + end
                    start = at
                end = last + 1
        if end is not None:
            yield id_, mark, begin + start, begin + end


def _match_shards(length: int):
    """Streams stretches, sorted by anchor, shard and place, through one automaton after the other."""

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        group = None
        found: list[tuple] = []
        for frame in frames:
            for r in frame.itertuples(index=False, name=None):
                if len(held) >= STRETCHES_AT_ONCE and r[3:5] != group:
                    found += _find_again(held, length)
                    held = []
                group = r[3:5]
                if not held or r != held[-1]:  # a row given twice is one document
                    held.append(r)
            yield pd.DataFrame(found, columns=["id", "mark", "begin", "end"])
            found = []
        yield pd.DataFrame(list(_find_again(held, length)), columns=["id", "mark", "begin", "end"])

    return match


def repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """``id``, ``mark`` (a checksum of the text) and ``runs``: words of each document that an earlier place holds too.

    Runs are [begin, end) pairs of word numbers that may overlap. A place is earlier in a document with a smaller id,
    or further ahead in the same one. Documents without runs have no row, nor have null ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    texts = texts.where(F.length("text") >= 2 * length - 1).select("id", F.crc32("text").alias("mark"), "text")

    found = texts.mapInArrow(_find_stretches(length), f"id {kind}, mark bigint, begin int, windows int, anchor bigint, stretch bigint")
    found = stored(found, "phrase-stretches")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("stretch") < F.max("stretch")).alias("varied")).where("n > 1")
    anchors = stored(anchors, "phrase-anchors")
    repeated = stored(found.join(anchors, "anchor"), "recurring-stretches")
    discard(found, anchors)

    place = F.struct("id", "mark", "begin")
    firsts = repeated.groupBy("anchor", "stretch").agg(F.min(place).alias("first"))
    placed = stored(repeated.join(firsts, ["anchor", "stretch"]).withColumn("copy", place > F.col("first")).drop("first", "stretch"), "placed-stretches")
    discard(repeated)
    copies = placed.where("copy").select("id", "mark", "begin", (F.col("begin") + F.col("windows") + length - 1).alias("end"))

    shards = F.expr(f"int(n div {OF_ONE_ANCHOR} + 1)").alias("shards")
    wanted = placed.where("varied and not copy").groupBy("id", "mark").agg(F.collect_set(F.struct("begin", "windows", "anchor", shards)).alias("at"))
    wanted = stored(wanted, "varied-stretches")
    cut = texts.join(wanted, ["id", "mark"]).select("id", "mark", "text", "at")
    cut = cut.mapInPandas(_cut_stretches(length), f"id {kind}, mark bigint, begin int, anchor bigint, shard int, shards int, words binary")
    cut = cut.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "id", "mark", "begin")
    varying = stored(cut.mapInPandas(_match_shards(length), f"id {kind}, mark bigint, begin int, end int"), "phrases-found")
    runs = copies.unionByName(varying).groupBy("id", "mark").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))
    runs = stored(runs, "repeated-phrases")
    discard(placed, wanted, varying)
    return runs


def _without_runs(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    rows = []
    for text, some in zip(texts, runs):
        split = np.array((text or "").encode().split(), dtype=object)
        keep = np.ones(len(split), dtype=bool)
        for r in () if some is None else some:
            keep[r["begin"] : r["end"]] = False
        rows.append((len(split), len(split) - int(keep.sum()), b" ".join(split[keep]).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def without_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the words outside its :func:`repeated_phrases` joined by single spaces.

    Words are divided by ASCII white space and compared as they are. Null and empty texts have no words. Rows without
    an id keep all words and are no earlier place of any. Rows equal in id and text are one document; rows that share
    only the id are different ones. Columns with the names of the new ones are replaced.
    """
    runs = repeated_phrases(docs, id_col, text_col, length).select(F.col("id").alias("_id"), F.col("mark").alias("_mark"), F.col("runs").alias("_runs"))
    others = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    same = (F.col(id_col) == F.col("_id")) & (F.crc32(F.encode(text_col, "UTF-8")) == F.col("_mark"))
    rows = docs.join(runs, same, "left")
    cut = F.pandas_udf(_without_runs, "n_words bigint, n_removed bigint, kept string")
    return rows.select(*others, cut(text_col, "_runs").alias("_cut")).select(*others, "_cut.*")
