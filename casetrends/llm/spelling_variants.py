"""Grouping the words of a corpus with their likelier spellings.

Two words are near when one code point, inserted, deleted or replaced, turns one
into the other. All such edits of every word are tried against blocked Bloom
filters of the vocabulary, one for each word length, which every task holds. Only
edits that may be words are shuffled, to a join with the vocabulary that removes
the filters' false positives.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.llm.scratch import discard, stored
from casetrends.llm.textblocks import mix, powers
from casetrends.llm.url_filter import BlockedBloomFilter
from casetrends.operators.sizing import broadcast_if_small
from casetrends.session import ship_package

# Words whose filters are sent to the tasks at once, two bytes each; a larger vocabulary takes several passes.
WORDS_AT_ONCE = 8_000_000

# Different words that a task counts before it hands them on.
_COUNTED_AT_ONCE = 500_000

# Letters A-Z and the Latin-1 range from U+00C0, as UTF-8 with A-Z in lower case.
_WORD = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF])+")

_CELLS = 1 << 19


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def counted():
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0).cast(pa.large_binary()):
            if text.is_valid:
                counts.update(map(re.Match.group, _WORD.finditer(text.as_py().lower())))
            if len(counts) > _COUNTED_AT_ONCE:
                yield counted()
                counts.clear()
    yield counted()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, for all runs of Latin letters in lower case (A-Z only)."""
    ship_package(docs.sparkSession)
    words = docs.select(text_col).mapInArrow(_count_words, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def _value(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))


def _by_length(words: list[str]) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Words of equal length with their code points, a bounded number at a time."""
    groups = defaultdict(list)
    for w in words:
        groups[len(w)].append(w)
    for length, group in groups.items():
        step = max(1, _CELLS // length)
        for k in range(0, len(group), step):
            some = group[k : k + step]
            yield length, some, np.array(some, dtype=f"<U{length}").view(np.uint32).reshape(len(some), length)


def _fill(sizes: dict[int, int], part: int, parts: int):
    """Filters of the words of a partition by length, for those hashes that belong to ``part``."""

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filters: dict[int, BlockedBloomFilter] = {}
        for frame in frames:
            for length, _, codes in _by_length(frame["word"].tolist()):
                hashes = (_value(codes) * powers(length)[0]).sum(axis=1, dtype=np.uint64)
                mine = hashes[mix(hashes) % np.uint64(parts) == part]
                filters.setdefault(length, BlockedBloomFilter(sizes[length] // parts + 1)).add(mine)
        yield pd.DataFrame({"length": list(filters), "bits": [f.table.tobytes() for f in filters.values()]})

    return fill


def _filters(words: DataFrame, sizes: dict[int, int], part: int, parts: int) -> dict[int, BlockedBloomFilter]:
    whole = {length: BlockedBloomFilter(n // parts + 1) for length, n in sizes.items()}
    for row in words.coalesce(8).mapInPandas(_fill(sizes, part, parts), "length int, bits binary").toLocalIterator():
        table = whole[row.length].table
        table |= np.frombuffer(row.bits, dtype=np.uint64).reshape(table.shape)
    return whole


def _likely_edits(filters, alphabet: list[int], part: int, parts: int):
    """Pairs of a word and an edit that may be a word: a letter less, or one replaced by a later letter."""

    def might_be_words(known: BlockedBloomFilter, hashes: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if parts > 1:
            asked = asked & (mix(hashes) % np.uint64(parts) == part)
        row, at = np.nonzero(asked)
        found = known.might_contain(hashes[row, at])
        return row[found], at[found]

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = filters.value
        for frame in frames:
            pairs = []
            for length, words, codes in _by_length(frame["word"].tolist()):
                value, power = _value(codes), powers(length)[0]
                terms = value * power
                total = terms.sum(axis=1, dtype=np.uint64)[:, None]
                if length in listed:
                    for c in alphabet:
                        replaced = total + (_value(np.array([c])) - value) * power
                        for r, i in zip(*might_be_words(listed[length], replaced, codes < c)):
                            pairs.append((words[r], words[r][:i] + chr(c) + words[r][i + 1 :]))
                if length - 1 in listed:
                    through = np.cumsum(terms, axis=1, dtype=np.uint64)
                    shorter = through - terms + (total - through) * powers(2)[1][1]
                    once = np.ones(codes.shape, dtype=bool)
                    once[:, 1:] = codes[:, 1:] != codes[:, :-1]  # dropping any of several equal letters gives one edit
                    for r, i in zip(*might_be_words(listed[length - 1], shorter, once)):
                        pairs.append((words[r], words[r][:i] + words[r][i + 1 :]))
            yield pd.DataFrame(pairs, columns=["word", "edit"], dtype=object)

    return probe


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every two words of ``words`` (``word, n``) one edit apart, both ways."""
    spark = words.sparkSession
    ship_package(spark)
    sizes = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    letters = words.select(F.explode(F.split("word", "")).alias("c")).where("c <> ''").distinct()
    alphabet = sorted(ord(r.c) for r in letters.collect())  # no more than there are letters
    parts = sum(sizes.values()) // WORDS_AT_ONCE + 1
    likely = []
    for part in range(parts):
        filters = spark.sparkContext.broadcast(_filters(words, sizes, part, parts))
        edits = words.select("word").repartition(spark.sparkContext.defaultParallelism * 2).mapInPandas(_likely_edits(filters, alphabet, part, parts), "word string, edit string")
        likely.append(stored(edits, "likely-edits"))
        filters.destroy()
    pairs = likely[0]
    for more in likely[1:]:
        pairs = pairs.unionByName(more)
    exact = pairs.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit").join(words, "word")
    exact = stored(exact.select("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")), "near-words")
    discard(*likely)
    return exact.unionByName(exact.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each word of ``forms`` ends. Every step at least doubles the count, so it ends."""
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        then = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = now.join(broadcast_if_small(then), "root", "left")
        further = stored(further.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        discard(now)
        now = further
        if now.where("moved").isEmpty():
            return now.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of ``docs`` and the likelier spelling of each.

    Words are runs of Latin letters, A-Z in lower case, with at least ``min_length`` letters and ``min_count``
    occurrences ``n``. Returns one row per word: its ``form``, the near word with the largest count (of equal ones the
    first in code-point order), if that is at least ``ratio`` (2 or more) times ``n``; the ``root`` that following forms
    leads to, the word itself without a form; ``n``; ``n_near``, the number of near words; and ``form_n``. Null and
    empty texts have no words; without words there are no rows.
    """
    if ratio < 2:
        raise ValueError("ratio is at least 2")
    words = stored(count_words(docs, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "vocabulary")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    rows = words.join(near, "word", "left").withColumn("likelier", -F.col("best.less") >= ratio * F.col("n"))
    rows = rows.select(
        "word",
        F.when(F.col("likelier"), F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("likelier"), -F.col("best.less")).alias("form_n"),
    )
    rows = stored(rows, "spelling-forms")
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
