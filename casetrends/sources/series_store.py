"""Cohort series kept beside the case store, brought up to date load by load.

Layout: ``<root>/series/load=l<id>/`` has the counts of one load's rows. An update
counts only loads that have none yet, so its work follows what has landed and not
what is stored. Each load's folder also has a row without a cohort that says how
many rows the ledger gave the load when it was counted: a load whose refused file
was stored later is thereby counted again. Writing a load's folder twice gives the
same folder, so an update that stopped, or a replayed micro-batch, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.operators.series import cohort_series
from casetrends.schema import DATE_COL, SNAPSHOT_COL, STATE_COL
from casetrends.sources.files import list_dirs
from casetrends.sources.store import LOAD_COL, committed_files, read_new_loads

_COLUMNS = [SNAPSHOT_COL, STATE_COL, "cohort", DATE_COL, "n_cases", LOAD_COL]
_SCHEMA = f"{SNAPSHOT_COL} date, {STATE_COL} bigint, cohort string, {DATE_COL} date, n_cases bigint, {LOAD_COL} string"


def _counted(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/series"
    return spark.read.schema(_SCHEMA).parquet(path) if list_dirs(path) else spark.createDataFrame([], _SCHEMA)


def update_series(spark: SparkSession, root: str) -> int:
    """Counts the rows of committed loads that are not in the series yet; returns the number of these loads."""
    root = root.rstrip("/")
    ledger = committed_files(spark, root).groupBy(SNAPSHOT_COL, LOAD_COL).agg(F.sum("n_rows").alias("n_rows"))
    marks = _counted(spark, root).where("cohort is null").select(LOAD_COL, F.col("n_cases").alias("n_then"))
    new = ledger.join(marks, LOAD_COL, "left").where("n_then is null or n_then <> n_rows").select(SNAPSHOT_COL, LOAD_COL, "n_rows").collect()
    if not new:
        return 0
    counts = spark.createDataFrame([(None, None, None, None, r["n_rows"], r[LOAD_COL]) for r in new], _SCHEMA)
    filled = [(r[SNAPSHOT_COL], r[LOAD_COL]) for r in new if r["n_rows"]]
    if filled:
        rows = read_new_loads(spark, root, filled)
        counts = cohort_series(rows, state=None, by=(SNAPSHOT_COL, LOAD_COL)).select(*_COLUMNS).unionByName(counts)
    (
        counts.repartition(LOAD_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_COL)
        .parquet(f"{root}/series")
    )
    return len(new)


def read_series(spark: SparkSession, root: str) -> DataFrame:
    """``snapshot_date, ENTIDAD_UM, cohort, FECHA_INGRESO, n_cases``: the loads' counts added up."""
    counts = _counted(spark, root).where("cohort is not null")
    return counts.groupBy(SNAPSHOT_COL, STATE_COL, "cohort", DATE_COL).agg(F.sum("n_cases").alias("n_cases"))
