"""From raw documents to a sharded training corpus.

Each stage takes the documents that the one before kept, and its result is
written to the shared work folder before the next begins, so a lost executor
costs no finished stage. ``run`` applies all of them to the ``documents`` table of
a folder; the stages also read ``labels`` and ``benchmark`` there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrends.llm.decontamination import decontaminate
from casetrends.llm.mixing import mixed_documents
from casetrends.llm.quality import fit_quality, good_documents
from casetrends.llm.scratch import stored
from casetrends.llm.sharding import sharded_documents
from casetrends.llm.similarity_join import one_of_each_group
from casetrends.plans.tables import table

SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that rank among the good ones of ``labels``."""
    return good_documents(docs, fit_quality(docs, table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word runs agree by four fifths or more."""
    return one_of_each_group(docs, ngram=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a ``benchmark`` item."""
    return decontaminate(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix takes them in which sources weigh 5, 2, 1 in turn."""
    return mixed_documents(docs, weights=(5, 2, 1))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard, of nearly equal bytes."""
    return sharded_documents(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus that all stages make of the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
