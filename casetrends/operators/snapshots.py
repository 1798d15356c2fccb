"""Snapshot selection and the availability of due snapshots.

A table may hold several snapshots; each is a complete release, so a query takes
one snapshot's rows and never sums across snapshots. The newest snapshot is found
with one small aggregate; its value then filters the table as a literal, which
Catalyst pushes into the scan (a partition filter on a store partitioned by
snapshot date, a ``StringStartsWith`` on the raw case table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.functions.names import is_case_file, publication_day, snapshot_date, snapshot_date_from_source, snapshot_id
from casetrends.schema import CASE_FILE_SUFFIX, SNAPSHOT_COL


def with_snapshot_date(cases: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Adds ``snapshot_date`` from the yyMMdd digits leading each row's source file name."""
    return cases.withColumn(SNAPSHOT_COL, snapshot_date_from_source(source_col))


def newest_value(df: DataFrame, col: str):
    """The greatest non-null value of ``col``, computed by one aggregate job."""
    return df.agg(F.max(col)).first()[0]


def latest_snapshot(df: DataFrame, order_col: str = SNAPSHOT_COL) -> DataFrame:
    """Rows whose ``order_col`` is the greatest in the table; an empty table stays empty."""
    # As text, the value does not pass through the time zone of this machine.
    newest = df.agg(F.max(order_col).cast("string")).first()[0]
    if newest is None:
        return df.where(F.lit(False))
    return df.where(F.col(order_col) == F.lit(newest).cast(df.schema[order_col].dataType))


def newest_case_snapshot(cases: DataFrame, source_col: str = "source_file"):
    """The greatest snapshot date among the source file names of a case table, or None."""
    return newest_value(cases.select(snapshot_date_from_source(source_col).alias("d")), "d")


def latest_case_snapshot(cases: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Rows of the newest snapshot of a case table keyed by its source file names.

    The newest date is found on the one source-file column; the rows are then
    selected by their file name prefix, a predicate the Parquet reader can use.
    """
    newest = newest_case_snapshot(cases, source_col)
    if newest is None:
        return cases.where(F.lit(False))
    prefix = newest.strftime("%y%m%d")
    return cases.where(F.col(source_col).startswith(prefix) & F.col(source_col).rlike(r"^[0-9]{6}"))


def tag_snapshots(arrivals: DataFrame, path_col: str = "path") -> DataFrame:
    """Adds ``snapshot_id`` and ``snapshot_date`` from each path's file name."""
    sid = snapshot_id(path_col)
    return arrivals.withColumn("snapshot_id", sid).withColumn("snapshot_date", snapshot_date(sid))


def latest_by_arrival(arrivals: DataFrame, time_col: str = "arrived_at", path_col: str = "path") -> DataFrame:
    """The case file deliveries that arrived last; ties keep every tied row.

    A later redelivery of an old file makes that file the newest.
    """
    files = tag_snapshots(arrivals.where(is_case_file(path_col)), path_col)
    return latest_snapshot(files, time_col)


def first_arrivals(arrivals: DataFrame, time_col: str = "arrived_at", path_col: str = "path") -> DataFrame:
    """One row per valid snapshot id with the time its case file first arrived.

    Its size is bounded by the number of calendar days with a release, never by
    the data volume, so it is safe to broadcast.
    """
    tagged = tag_snapshots(arrivals.where(is_case_file(path_col)), path_col)
    return (
        tagged.where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_id")
        .agg(F.min(time_col).alias("first_arrival"))
    )


def snapshot_availability(
    runs: DataFrame,
    arrivals: DataFrame,
    ts_col: str = "started_at",
    cutoff_hour: int = 21,
    keep: tuple[str, ...] = ("run_id",),
) -> DataFrame:
    """For each run: the snapshot due at its start and whether its file had arrived by then.

    Returns ``*keep, ts_col, due_date, due_snapshot, available``. Redeliveries
    change nothing, since only the first arrival of a file counts.
    """
    due = runs.select(
        *keep,
        ts_col,
        publication_day(ts_col, cutoff_hour).alias("due_date"),
    ).withColumn("due_snapshot", F.date_format("due_date", "yyMMdd"))
    firsts = F.broadcast(first_arrivals(arrivals))
    joined = due.join(firsts, due["due_snapshot"] == firsts["snapshot_id"], "left")
    available = F.coalesce(F.col("first_arrival") <= F.col(ts_col), F.lit(False))
    return joined.select(*keep, ts_col, "due_date", "due_snapshot", available.alias("available"))


def missing_snapshots(availability: DataFrame, ts_col: str = "started_at") -> DataFrame:
    """Due snapshots that runs found missing, with the number of such runs and the first one."""
    return (
        availability.where(~F.col("available"))
        .groupBy("due_date", "due_snapshot")
        .agg(F.count(F.lit(1)).alias("n_runs"), F.min(ts_col).alias("first_run_at"))
    )


def expected_names(runs: DataFrame, ts_col: str = "started_at", cutoff_hour: int = 21, keep: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """The case file and report folder names a run expects for its publication day."""
    day = publication_day(ts_col, cutoff_hour)
    return runs.select(
        *keep,
        F.concat(F.date_format(day, "yyMMdd"), F.lit(CASE_FILE_SUFFIX)).alias("case_file"),
        F.date_format(day, "yyMMdd").alias("report_dir"),
    )
