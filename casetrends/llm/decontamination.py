"""Finding and removing evaluation items that leaked into training documents.

Benchmark texts and documents are reduced to the same words (lower-case letters,
digits and non-ASCII characters). Every run of ``window`` consecutive words of
an item is looked for in every document. The runs' hashes are broadcast; a
document is one vectorised scan, and each hit is checked against the words
themselves. The broadcast is bounded: a larger benchmark is cut into slices
that are searched one after the other. What is found so far is written between
them, so that no task and no machine holds more than one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.llm.scratch import discard, stored
from casetrends.llm.textblocks import ALPHANUMERIC, LOWER, mix, powers, text_blocks, words
from casetrends.operators.sizing import broadcast_if_small
from casetrends.session import ship_package

# Characters of benchmark text whose windows are broadcast at once.
SLICE_CHARS = 8_000_000

_FILTER_BITS = 22


def _window_hashes(row: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within a row."""
    n = len(word) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += word[k : k + n] * powers(k + 2)[0][k + 1]
    inside = np.flatnonzero(row[size - 1 :] == row[:n])
    return inside, mix(total[inside])


class _Windows:
    """The word runs of a slice of the benchmark: hash to (words, items), by run length."""

    def __init__(self, texts: list[str], window: int):
        self.by_size: dict[int, dict[int, list[tuple[bytes, list[int]]]]] = {}
        for first, last, data, offsets in text_blocks(pa.array(texts, pa.string())):
            row, word, start, end = words(data, offsets, ALPHANUMERIC)
            low = LOWER[data].tobytes()
            count = np.bincount(row, minlength=last - first)
            size_of = np.minimum(count, window)
            for size in np.unique(size_of[size_of > 0]).tolist():
                at, hashes = _window_hashes(row, word, size)
                mine = size_of[row[at]] == size
                for i, h in zip(at[mine].tolist(), hashes[mine].tolist()):
                    run = b" ".join(low[start[j] : end[j]] for j in range(i, i + size))
                    known = self.by_size.setdefault(size, {}).setdefault(h, [])
                    items = next((x for r, x in known if r == run), None)
                    if items is None:
                        known.append((run, items := []))
                    if not items or items[-1] != first + row[i]:
                        items.append(first + int(row[i]))
        self.likely = {}
        for size, runs in self.by_size.items():
            self.likely[size] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            self.likely[size][np.array(list(runs), dtype=np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, row, word, start, end, low: bytes) -> Iterator[tuple[int, int, list[int]]]:
        """First word, length and items of every run of the benchmark that occurs."""
        for size, runs in self.by_size.items():
            at, hashes = _window_hashes(row, word, size)
            maybe = self.likely[size][hashes >> np.uint64(64 - _FILTER_BITS)]
            for i, h in zip(at[maybe].tolist(), hashes[maybe].tolist()):
                for run, items in runs.get(h, ()):
                    if run == b" ".join([low[a:b] for a, b in zip(start[i : i + size].tolist(), end[i : i + size].tolist())]):
                        yield i, size, items


def _mark(windows, item_ids, cut: bool, keep_text: bool):
    """Adds one slice's hits to those found so far, as word runs [begin, end, begin, end, ...] per document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ids = windows.value, item_ids.value
        for batch in batches:
            texts = batch.column(1)
            runs_before, items_before = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for first, last, data, offsets in text_blocks(texts):
                row, word, start, end = words(data, offsets, ALPHANUMERIC)
                low = LOWER[data].tobytes()
                count = np.bincount(row, minlength=last - first)
                begin = np.concatenate(([0], np.cumsum(count)))
                edge = np.zeros(len(word) + 1, dtype=np.int64)
                items = [set(items_before[r] or ()) for r in range(first, last)]
                for r in range(first, last):
                    for a, b in zip((runs_before[r] or [])[::2], (runs_before[r] or [])[1::2]):
                        edge[begin[r - first] + a] += 1
                        edge[begin[r - first] + b] -= 1
                for i, size, found in table.hits(row, word, start, end, low):
                    edge[i] += 1
                    edge[i + size] -= 1
                    items[row[i]].update(ids[x] for x in found)
                hit = np.cumsum(edge)[:-1] > 0
                new = np.concatenate(([True], row[1:] != row[:-1])) if len(row) else hit
                opens = np.flatnonzero(hit & (new | ~np.concatenate(([False], hit[:-1]))))
                closes = np.flatnonzero(hit & ~np.concatenate((hit[1:] & ~new[1:], [False]))) + 1 if len(row) else opens
                runs: list[list[int]] = [[] for _ in range(first, last)]
                kept = np.ones(len(data), dtype=bool) if cut else None
                for a, b in zip(opens.tolist(), closes.tolist()):
                    runs[row[a]] += [a - int(begin[row[a]]), b - int(begin[row[a]])]
                    if cut:
                        kept[start[a] : end[b - 1]] = False
                if cut:
                    out = pa.array([data[a:b][kept[a:b]].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])], pa.string())
                else:
                    out = texts.slice(first, last - first) if keep_text else pa.nulls(last - first, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), out, pa.array(runs, pa.list_(pa.int64())), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(count, pa.int64())],
                    ["id", "text", "runs", "items", "n_words"],
                )

    return mark


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col="doc_id", text_col="text", item_col="item_id", item_text_col="text", window: int = 10, cut: bool = False) -> DataFrame:
    """Every document with the benchmark words found in it.

    A word is hit when it lies in an occurrence of ``window`` consecutive words of an item; an item of fewer words
    is looked for whole. Returns one row per input row: the id, ``n_words``, ``n_hit``, ``runs`` (hit word runs as
    [begin, end, ...]), ``items`` (sorted ids, as text, of the items found) and ``text``, which is null unless ``cut``
    asks for the document without its hit runs. Null and wordless texts have no words and no hits; items without
    words are never found; an item without an id marks words but is not listed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    slices = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_CHARS) + 1
    state = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.expr("cast(null as array<bigint>) runs"), F.expr("cast(null as array<string>) items"))
    written: list[DataFrame] = []
    for k in range(slices):
        if k:
            state = stored(state, "leaks")
            discard(*written)
            written = [state]
            table.unpersist()
            ids.unpersist()
        rows = items.where(F.expr(f"pmod(xxhash64(text), {slices}) = {k}")).collect()
        table = spark.sparkContext.broadcast(_Windows([r.text for r in rows], window))
        ids = spark.sparkContext.broadcast([r.item or "" for r in rows])
        last = k == slices - 1
        state = state.select("id", "text", "runs", "items").mapInArrow(
            _mark(table, ids, cut and last, keep_text=not last), f"id {kind}, text string, runs array<bigint>, items array<string>, n_words bigint"
        )
    n_hit = F.expr("aggregate(sequence(0, size(runs) div 2), 0L, (n, k) -> n + coalesce(get(runs, 2 * k + 1) - get(runs, 2 * k), 0L))")
    return state.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "runs", F.expr("array_remove(items, '')").alias("items"), "text")


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col="doc_id", text_col="text", remove: str = "documents", **options) -> DataFrame:
    """``docs`` without benchmark text: whole documents are removed, or with ``remove="spans"`` only the hit words.

    All columns are kept. ``options`` are those of :func:`find_leaks`.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove is 'documents' or 'spans'")
    found = find_leaks(docs, benchmark, id_col, text_col, cut=remove == "spans", **options).where("n_hit > 0")
    if remove == "documents":
        return docs.join(broadcast_if_small(found.select(id_col).distinct()), id_col, "left_anti").select(docs.columns)
    clean = found.select(F.col(id_col).alias("_id"), F.col("text").alias("_clean"), F.lit(True).alias("_hit")).dropDuplicates(["_id"])
    joined = docs.join(clean, docs[id_col] == clean["_id"], "left")
    text = F.when(F.col("_hit"), F.col("_clean")).otherwise(docs[text_col]).alias(text_col)
    return joined.select([text if c == text_col else docs[c] for c in docs.columns])
