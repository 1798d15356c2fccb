"""Intermediate tables in the shared work folder, so that a lost executor loses no finished step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casetrends.session import fresh_work_dir, sql_conf

# Once a table is written, the shuffles that led to it are not read again.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder and read back from there."""
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    with sql_conf(spark, _FREE_SHUFFLES):
        df.write.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    back._stored_in = path
    return back


def discard(*tables: DataFrame) -> None:
    """Deletes the folders of tables that :func:`stored` returned, once nothing reads them any more."""
    for df in tables:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(df._stored_in)
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
