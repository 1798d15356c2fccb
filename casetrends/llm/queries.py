"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.decontamination import find_leaks
from casetrends.llm.line_templates import drop_recurring_lines
from casetrends.llm.main_text import extract_main_text
from casetrends.llm.mixing import mix_sources
from casetrends.llm.nearest_vectors import nearest_vectors
from casetrends.llm.repeated_phrases import without_repeated_phrases
from casetrends.llm.repeated_spans import without_repeats
from casetrends.llm.sharding import shard_documents
from casetrends.llm.similarity_join import similarity_components
from casetrends.llm.token_alignment import align_documents
from casetrends.llm.url_filter import judge_urls
from casetrends.plans.tables import table


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs agree by nine tenths or more."""
    return similarity_components(table(spark, tables_dir, "documents"), ngram=3, percent=90)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stem from benchmark items, and a digest of those items."""
    found = find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


# Rules of the page query: host, path beginning, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the host and path rules above; pages that no rule fits may."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    mixed = mix_sources(table(spark, tables_dir, "documents"), weights=(5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document in 24 shards of nearly equal bytes."""
    placed = shard_documents(table(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every one whose id is divisible by 20."""
    rows = table(spark, tables_dir, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=20)


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat, but for variable fields, a line of an earlier document."""
    return drop_recurring_lines(table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one holds, as a digest."""
    cut = without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_without_repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words that an earlier place holds, as a digest."""
    cut = without_repeated_phrases(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, from the folder that TOKENIZER_DIR names by default."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(table(spark, tables_dir, "documents"), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
