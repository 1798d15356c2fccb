"""Judging URLs by a list of hosts and path beginnings.

Every rule that could fit a URL is one of its host suffixes with one of its path
beginnings. A blocked Bloom filter of the listed rules drops nearly all of these
candidates inside the scan; the few that pass are joined with the list, which
removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.llm.textblocks import mix
from casetrends.operators.sizing import broadcast_if_small
from casetrends.session import ship_package

# Bits of the filter per rule, and its largest size. A longer list only lets more candidates through to the join.
BITS_PER_RULE = 16
MAX_FILTER_BYTES = 16 << 20

_WORDS = 8  # A block is 512 bits; a key sets one bit in each of its eight words.
_ODD = np.random.default_rng(11).integers(1, 1 << 63, _WORDS, dtype=np.uint64) | np.uint64(1)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix(hashes.view(np.uint64))
    bits = np.uint64(1) << ((mixed[:, None] * _ODD) >> np.uint64(58))
    return (mixed % np.uint64(blocks)).astype(np.int64), bits


class BlockedBloomFilter:
    """A set of 64-bit hashes that never misses a member and touches one cache line per question."""

    def __init__(self, expected: int, bits: int = BITS_PER_RULE, max_bytes: int = MAX_FILTER_BYTES):
        blocks = min(max(1, expected * bits // 512 + 1), max_bytes // 64)
        self.table = np.zeros((blocks, _WORDS), dtype=np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        at, bits = _places(hashes, len(self.table))
        np.bitwise_or.at(self.table, at, bits)

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        at, bits = _places(hashes, len(self.table))
        return ((self.table[at] & bits) == bits).all(axis=1)


def build_filter(hashes: DataFrame, expected: int, **size: int) -> BlockedBloomFilter:
    """A filter of all ``hashes``: each task fills one of its own, and the driver joins them one by one."""

    def fill(frames):
        part = BlockedBloomFilter(expected, **size)
        for frame in frames:
            part.add(frame["h"].to_numpy())
        yield pd.DataFrame({"bits": [part.table.tobytes()]})

    whole = BlockedBloomFilter(expected, **size)
    for row in hashes.coalesce(16).mapInPandas(fill, "bits binary").toLocalIterator():
        whole.table |= np.frombuffer(row.bits, dtype=np.uint64).reshape(whole.table.shape)
    return whole


def split_url(url: str = "url"):
    """Host (ASCII lower case) and path of a URL column; both empty when it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all hosts below it when the URL's path
    begins with the rule's; the longest fitting rule decides, and of equally long ones the first in text order.
    Without one, ``rule`` is null and ``verdict`` is ``otherwise``. Columns of ``pages`` with these names are replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    rules = rules.select(F.concat("host", "path").alias("rule"), "host", "path", "verdict")
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())  # no more than a URL has characters
    table = build_filter(rules.select(F.xxhash64("host", "path").alias("h")), rules.count())
    listed = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def might_be_listed(h: pd.Series) -> pd.Series:
        return pd.Series(listed.value.might_contain(h.to_numpy()))

    pages = pages.drop("host", "path", "rule", "verdict").withColumns(dict(zip(("host", "path"), split_url(url_col))))
    sites = pages.select("host", "path").where("host <> ''").distinct()
    labels = F.split("host", r"\.", -1)
    suffix = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    begins = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    tried = sites.withColumn("rule_host", F.explode(suffix)).withColumn("n", F.explode(begins))
    tried = tried.select("host", "path", "rule_host", F.expr("substring(path, 1, n)").alias("rule_path"))
    tried = tried.where(might_be_listed(F.xxhash64("rule_host", "rule_path")))
    named = rules.select("rule", "verdict", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
    fits = tried.join(broadcast_if_small(named), ["rule_host", "rule_path"])
    best = fits.groupBy("host", "path").agg(F.min(F.struct((-F.length("rule")).alias("n"), "rule", "verdict")).alias("best"))
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select(*pages.columns, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
