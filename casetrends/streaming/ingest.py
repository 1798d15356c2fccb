"""Structured Streaming ingest of case files as they land.

The source is Spark's file stream over a landing folder, read with the
``binaryFile`` format: each micro-batch holds the files that appeared since the
last one, and the stream's checkpoint records which files were offered. Each
micro-batch is stored by :func:`casetrends.sources.store.ingest_lines` through
``foreachBatch``. That write is idempotent on its own: a replayed micro-batch
(the stream stopped after storing but before committing its offset) hashes the
same file names to the same load and overwrites it, and a file that lands again
is already in the ledger and is skipped. Refused files are recorded in the
store and the stream goes on.

Files of one snapshot may land in different micro-batches; each becomes a load
of that snapshot, so a snapshot's rows are never merged into another's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casetrends.session import persisted
from casetrends.sources.archives import archive_lines
from casetrends.sources.files import listed_file_lines
from casetrends.sources.store import IngestResult, ingest_lines

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landed_file_stream(spark: SparkSession, landing_root: str, glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files matching ``glob`` anywhere under ``landing_root``."""
    r = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        # Copied or unpacked files keep old modification times and must still be taken up.
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.load(landing_root)


def batch_lines(batch: DataFrame, landing_root: str, archives: bool) -> DataFrame:
    """``path, line_no, line`` of the files of one micro-batch, paths relative to the landing root."""
    if archives:
        return archive_lines(batch.select("path", "length"), landing_root, marks=True)
    return listed_file_lines(batch.select("path", "length"), landing_root)


def start_ingest_stream(
    spark: SparkSession,
    landing_root: str,
    store_root: str,
    checkpoint_dir: str,
    archives: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    on_batch: Callable[[IngestResult, int], None] | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Starts the ingest of case files (or ZIP archives of them) landing under ``landing_root``.

    With ``available_now`` the query processes what has landed, in micro-batches
    of at most ``max_files_per_trigger`` files, and stops; otherwise it keeps
    running and looks for new files every ``interval``. ``on_batch`` is called after
    each stored micro-batch with its result and id.
    """
    glob = "*.zip" if archives else "*.csv"

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch_lines(batch, landing_root, archives)) as lines:
            damaged = lines.where("line_no = 0").select("path") if archives else None
            result = ingest_lines(lines, store_root, damaged)
        if on_batch is not None:
            on_batch(result, batch_id)

    w = (
        landed_file_stream(spark, landing_root, glob, max_files_per_trigger)
        .writeStream.foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def run_ingest_stream(spark: SparkSession, landing_root: str, store_root: str, checkpoint_dir: str, **kwargs) -> None:
    """Processes every file landed so far and returns when they are stored."""
    q = start_ingest_stream(spark, landing_root, store_root, checkpoint_dir, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def start_report_stream(
    spark: SparkSession,
    landing_root: str,
    store_root: str,
    report_root: str,
    checkpoint_dir: str,
    state: int | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keeps the daily report current: each micro-batch is stored, then the report
    is republished if the newest valid snapshot or its loads changed.

    The check runs after every micro-batch, replays included, so a stream that
    stopped between storing and publishing catches up on restart.
    """
    from casetrends.plans.reports import refresh_report
    from casetrends.schema import DEFAULT_STATE

    st = DEFAULT_STATE if state is None else state

    def store_and_publish(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch_lines(batch, landing_root, False)) as lines:
            ingest_lines(lines, store_root)
        refresh_report(spark, store_root, report_root, st)

    w = (
        landed_file_stream(spark, landing_root, "*.csv", max_files_per_trigger)
        .writeStream.foreachBatch(store_and_publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def ingest_new_snapshots(spark: SparkSession, landing_root: str, store_root: str, checkpoint_dir: str, archives: bool = False, **kwargs) -> None:
    """Stores each case file (or ZIP archive of them, with ``archives``) that has
    landed since the last run, once, and returns when they are stored."""
    run_ingest_stream(spark, landing_root, store_root, checkpoint_dir, archives=archives, **kwargs)
