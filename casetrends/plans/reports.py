"""The daily report: ingest what has landed, then publish the newest snapshot's trends.

A report run stores every new landed case file (see
:mod:`casetrends.sources.store`), takes the newest snapshot among the valid
files, and for one state publishes

* the trend table ``<report_root>/trends/snapshot_date=<D>/``: one row per
  cohort and admission day with ``n_cases`` and the 7-row ``rolling_mean``;
* the three series exports ``<report_root>/exports/<S>/<label>_<name>_<S>.csv``;
* a marker ``<report_root>/published/`` naming the snapshot and the loads the
  report was built from, so a streaming run republishes only when they change.

The state's partition of the newest snapshot is the only case data read; it is
aggregated once into a few hundred rows per cohort, checkpointed, and both the
trend table and the exports are built from that small result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends.operators.exports import cohort_files, export_lines
from casetrends.operators.series import cohort_series, rolling_mean
from casetrends.plans.tables import table
from casetrends.schema import COHORTS, DATE_COL, DEFAULT_STATE, SNAPSHOT_COL, STATE_COL, STATE_EXPORT_NAMES
from casetrends.session import checkpoint_root, fresh_work_dir
from casetrends.sources.files import path_exists, run_writes, write_line_files
from casetrends.sources.store import committed_files, committed_loads, ingest_lines, read_store

TREND_COLUMNS = (SNAPSHOT_COL, STATE_COL, "cohort", DATE_COL, "n_cases", "rolling_mean")
TREND_SCHEMA = T.StructType(
    [
        T.StructField(STATE_COL, T.LongType()),
        T.StructField("cohort", T.StringType()),
        T.StructField(DATE_COL, T.DateType()),
        T.StructField("n_cases", T.LongType()),
        T.StructField("rolling_mean", T.DoubleType()),
        T.StructField(SNAPSHOT_COL, T.DateType()),
    ]
)


_MARKER_SCHEMA = f"{SNAPSHOT_COL} date, loads array<string>"


class NothingLandedError(RuntimeError):
    """No valid case file has been stored, so there is no snapshot to report on."""


def newest_valid_snapshot(spark: SparkSession, store_root: str) -> dt.date | None:
    """The greatest snapshot date with at least one accepted file in the ledger."""
    ledger = committed_files(spark, store_root)
    return ledger.where(~F.col("refused")).agg(F.max(SNAPSHOT_COL)).first()[0]


def _loads_of(store_root: str, day: dt.date) -> list[str]:
    return sorted(ld for d, ld in committed_loads(store_root) if d == day)


def published_loads(spark: SparkSession, report_root: str) -> tuple[dt.date | None, list[str]]:
    """The snapshot and loads of the last published report; ``(None, [])`` before the first."""
    base = f"{report_root.rstrip('/')}/published"
    if not path_exists(f"{base}/_SUCCESS"):
        return None, []
    row = spark.read.schema(_MARKER_SCHEMA).parquet(base).first()
    return (row[SNAPSHOT_COL], sorted(row["loads"])) if row is not None else (None, [])


def publish_report(spark: SparkSession, store_root: str, report_root: str, state: int = DEFAULT_STATE, newest: dt.date | None = None) -> dt.date:
    """Writes the trend table and the exports of the newest valid snapshot, looked up unless the caller has it; returns its date."""
    newest = newest or newest_valid_snapshot(spark, store_root)
    if newest is None:
        raise NothingLandedError(f"no valid case file has been stored under {store_root}; nothing to report")
    report_root = report_root.rstrip("/")
    checkpoint_root(spark)
    rows = read_store(spark, store_root, snapshots=[newest], state=state)
    series = cohort_series(rows, state=state).checkpoint(eager=True)

    trends = rolling_mean(series, by=(STATE_COL, "cohort")).withColumn(SNAPSHOT_COL, F.lit(newest))
    (
        trends.select(*[f.name for f in TREND_SCHEMA.fields])
        .repartition(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COL)
        .parquet(f"{report_root}/trends")
    )

    sid = newest.strftime("%y%m%d")
    name = STATE_EXPORT_NAMES.get(state, str(state))
    present = spark.createDataFrame([(state, name)], f"{STATE_COL} bigint, state_name string")
    run_writes(write_line_files(export_lines(series, cohort_files(present, sid, COHORTS)), f"{report_root}/exports"))

    marker = spark.createDataFrame([(newest, _loads_of(store_root, newest))], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("overwrite").parquet(f"{report_root}/published")
    return newest


def read_trends(spark: SparkSession, report_root: str, snapshot: dt.date) -> DataFrame:
    """The published trend table of one snapshot, in report column order."""
    df = spark.read.schema(TREND_SCHEMA).parquet(f"{report_root.rstrip('/')}/trends")
    return df.where(F.col(SNAPSHOT_COL) == F.lit(snapshot)).select(*TREND_COLUMNS)


def run_daily_report(lines: DataFrame, store_root: str, report_root: str, state: int = DEFAULT_STATE) -> DataFrame:
    """Stores the landed files among ``lines``, publishes the report and returns its trend table."""
    spark = lines.sparkSession
    ingest_lines(lines, store_root)
    newest = publish_report(spark, store_root, report_root, state)
    return read_trends(spark, report_root, newest)


def refresh_report(spark: SparkSession, store_root: str, report_root: str, state: int = DEFAULT_STATE) -> dt.date | None:
    """Republishes the report when the newest valid snapshot or its loads changed since the last one.

    Returns the snapshot published, or None when the report was current (or
    nothing valid has landed yet).
    """
    newest = newest_valid_snapshot(spark, store_root)
    if newest is None:
        return None
    if published_loads(spark, report_root) == (newest, _loads_of(store_root, newest)):
        return None
    return publish_report(spark, store_root, report_root, state, newest)


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the daily report over every landed file into a new store and report folder."""
    root = fresh_work_dir(spark, "daily_report")
    return run_daily_report(table(spark, tables_dir, "landed_lines"), f"{root}/store", f"{root}/reports")



def daily_report_from_files(spark: SparkSession, landing_root: str, root: str, state: int = DEFAULT_STATE) -> DataFrame:
    """The daily run over a landing folder: stores new case files under ``root/store``
    and publishes the report under ``root/reports``; returns the trend table."""
    from casetrends.sources.files import read_landed_files

    base = root.rstrip("/")
    return run_daily_report(read_landed_files(spark, landing_root), f"{base}/store", f"{base}/reports", state)
