"""Loading the named Parquet tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` as a stream of its files, those that are added later included."""
    r = spark.readStream.schema(table(spark, tables_dir, name).schema).option("maxFileAge", "36500d")
    # A stream takes a single file only by a pattern; a folder of files fits it as well.
    return r.parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")
