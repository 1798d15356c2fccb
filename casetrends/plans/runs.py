"""Report runs and file arrivals: which snapshot a run needs and whether it was there.

``report_runs`` holds one row per report request with its local start time;
``file_arrivals`` logs each delivery of a landed file. Both times are local and
carry no zone, so the 21:00 cut-off never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.functions.names import publication_day
from casetrends.operators.snapshots import expected_names, latest_by_arrival, missing_snapshots, snapshot_availability, tag_snapshots
from casetrends.plans.tables import table, table_stream
from casetrends.session import fresh_work_dir
from casetrends.streaming import overdue


def run_publication_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run with the publication day it should use."""
    runs = table(spark, tables_dir, "report_runs")
    return runs.select("run_id", "started_at", publication_day("started_at").alias("publication_day"))


def run_expected_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run with the case file and report folder names of its publication day."""
    return expected_names(table(spark, tables_dir, "report_runs"))


def run_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run with its due snapshot and whether that file had arrived by the run's start."""
    return snapshot_availability(table(spark, tables_dir, "report_runs"), table(spark, tables_dir, "file_arrivals"))


def runs_missing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due snapshots that runs found missing, with the number of such runs and the first."""
    return missing_snapshots(run_availability(spark, tables_dir))


def delivery_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery tagged with the snapshot id and date in its file name."""
    arrivals = table(spark, tables_dir, "file_arrivals")
    return tag_snapshots(arrivals).select("delivery_id", "path", "snapshot_id", "snapshot_date")


def last_arrived_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case file deliveries that arrived last."""
    latest = latest_by_arrival(table(spark, tables_dir, "file_arrivals"))
    return latest.select("delivery_id", "path", F.col("arrived_at"), "snapshot_id", "snapshot_date")


def overdue_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The releases that had not arrived by their cut-off, from runs and deliveries read as streams."""
    root = fresh_work_dir(spark, "overdue_releases")
    runs, arrivals = (table_stream(spark, tables_dir, name) for name in ("report_runs", "file_arrivals"))
    overdue.start_overdue_stream(runs, arrivals, f"{root}/alerts", f"{root}/checkpoint").awaitTermination()
    return overdue.overdue_releases(spark, f"{root}/alerts")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_DUE = "CASE WHEN hour(started_at) < 21 THEN CAST(started_at AS DATE) - 1 ELSE CAST(started_at AS DATE) END"

RUN_PUBLICATION_DAYS_SQL = f"SELECT run_id, started_at, {_DUE} AS publication_day FROM report_runs"

RUN_EXPECTED_NAMES_SQL = f"""SELECT run_id, strftime({_DUE}, '%y%m%d') || 'COVID19MEXICO.csv' AS case_file,
       strftime({_DUE}, '%y%m%d') AS report_dir FROM report_runs"""

RUN_AVAILABILITY_SQL = f"""WITH r AS (SELECT run_id, started_at, {_DUE} AS due_date FROM report_runs),
a AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, arrived_at FROM file_arrivals)
SELECT run_id, started_at, due_date, strftime(due_date, '%y%m%d') AS due_snapshot,
       EXISTS (SELECT 1 FROM a WHERE a.file_name = strftime(r.due_date, '%y%m%d') || 'COVID19MEXICO.csv'
                                 AND a.arrived_at <= r.started_at) AS available
FROM r"""

RUNS_MISSING_SNAPSHOTS_SQL = f"""WITH v AS ({RUN_AVAILABILITY_SQL})
SELECT due_date, due_snapshot, count(*) AS n_runs, min(started_at) AS first_run_at
FROM v WHERE NOT available GROUP BY due_date, due_snapshot"""

_TAGGED = """SELECT delivery_id, path, arrived_at,
       CASE WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[0-9]{6}COVID19MEXICO\\.csv$')
            THEN substr(regexp_extract(path, '([^/]*)$', 1), 1, 6) END AS snapshot_id
FROM file_arrivals"""

DELIVERY_SNAPSHOTS_SQL = f"""SELECT delivery_id, path, snapshot_id,
       CAST(try_strptime(snapshot_id, '%y%m%d') AS DATE) AS snapshot_date FROM ({_TAGGED})"""

LAST_ARRIVED_SNAPSHOT_SQL = f"""WITH t AS ({_TAGGED}), c AS (SELECT * FROM t WHERE snapshot_id IS NOT NULL)
SELECT delivery_id, path, arrived_at, snapshot_id, CAST(try_strptime(snapshot_id, '%y%m%d') AS DATE) AS snapshot_date
FROM c WHERE arrived_at = (SELECT max(arrived_at) FROM c)"""

OVERDUE_RELEASES_SQL = f"""WITH due AS (SELECT DISTINCT {_DUE} AS due_date FROM report_runs WHERE started_at IS NOT NULL),
came AS (SELECT snapshot_id, min(arrived_at) AS arrived_at FROM ({_TAGGED}) GROUP BY snapshot_id)
SELECT due_date, strftime(due_date, '%y%m%d') AS due_snapshot, due_date + INTERVAL 21 HOUR AS cutoff_at, arrived_at
FROM due LEFT JOIN came ON snapshot_id = strftime(due_date, '%y%m%d')
WHERE arrived_at IS NULL OR arrived_at > due_date + INTERVAL 21 HOUR"""
