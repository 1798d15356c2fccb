"""The stored case table: Parquet partitioned by snapshot date, state and load.

Layout under a store root::

    <root>/cases/snapshot_date=2021-02-07/ENTIDAD_UM=9/load=l<id>/part-*.parquet
    <root>/cases/_common_metadata                      schema sidecar (data columns)
    <root>/files/snapshot_date=2021-02-07/load=l<id>/  ledger: one row per landed file
    <root>/refused/snapshot_date=2021-02-07/load=l<id>/ problems of each refused file
    <root>/merged.json                                 loads that a compaction has merged into others

A snapshot is one dated release; it may land as several batch files, each a
valid extract of its own, and they may arrive in different runs or micro-batches.
Each ingest run stores the files not yet in the ledger as one *load* per
snapshot. The load id is a hash of the snapshot's new file names, so a run that
is repeated on the same files (a retried job, a replayed micro-batch) writes the
same partitions again, with dynamic partition overwrite, instead of adding rows.

The ledger is the commit record and is written last: readers take only the loads
it lists. A load whose data write did not complete is never read and is written
again in full by the next run; files already stored are left untouched. A refused
file that is sent again under its path is stored once it is valid. A file whose
six digits are no date belongs to the snapshot with a null date.

Before writing, rows are rebalanced on their partition keys; adaptive execution
then splits a state that holds a third of the rows into several tasks and packs
small states together, so each directory gets a few large files.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends.functions.names import snapshot_date, snapshot_id
from casetrends.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small
from casetrends.session import WIDE_PLAN_SETTINGS, checkpoint_root, persisted, sql_conf
from casetrends.schema import CASE_COLUMNS, CASE_SCHEMA, SNAPSHOT_COL, STATE_COL
from casetrends.sources.files import list_dirs, path_exists, read_small_file, replace_small_file, write_small_file
from casetrends.sources.landed import BoundLines, missing_columns, problem_rows

_SIDECAR = "parquet.summary.metadata.level"


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = (STATE_COL,), sidecar: bool = True, mode: str = "overwrite") -> None:
    """Writes every row and column of ``df`` as Parquet, one directory per value of ``by``.

    With ``sidecar`` the schema of the data files is published as
    ``_common_metadata`` beside them (without the partition columns).
    """
    by = list(by)
    w = df.hint("rebalance", *by).write.mode(mode).partitionBy(*by)
    if sidecar:
        w = w.option(_SIDECAR, "COMMON_ONLY")
    w.parquet(path)


def table_order(columns: Sequence[str], declared: Sequence[str] = CASE_COLUMNS) -> list[str]:
    """Declared columns first in declared order, then the others as they come."""
    present = set(columns)
    head = [c for c in declared if c in present]
    return head + [c for c in columns if c not in set(head)]


def read_partitioned(
    spark: SparkSession,
    path: str,
    state: int | None = None,
    by: str = STATE_COL,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Reads a store written by :func:`write_partitioned`, optionally one state only.

    Partition discovery types the state as ``int`` and moves it last; it is
    restored to ``bigint`` in its declared position. A state filter prunes the
    other directories before any file is opened.
    """
    df = spark.read.parquet(path)
    df = df.withColumn(by, F.col(by).cast("bigint"))
    if state is not None:
        df = df.where(F.col(by) == F.lit(state))
    return df.select(*(columns or table_order(df.columns)))


def read_schema_sidecar(path: str) -> list[tuple[int, str, str]]:
    """``(position, column_name, data_type)`` of each column the sidecar lists, from 1."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pq.read_schema(pa.BufferReader(read_small_file(f"{path.rstrip('/')}/_common_metadata")))

    def name(t) -> str:
        if pa.types.is_integer(t):
            return "bigint" if t.bit_width == 64 else "int"
        if pa.types.is_string(t) or pa.types.is_large_string(t):
            return "string"
        if pa.types.is_date(t):
            return "date"
        if pa.types.is_timestamp(t):
            return "timestamp"
        if pa.types.is_floating(t):
            return "double"
        if pa.types.is_boolean(t):
            return "boolean"
        return str(t)

    return [(i + 1, f.name, name(f.type)) for i, f in enumerate(schema)]


@dataclass
class IngestResult:
    """What one ingest run did: the loads it wrote, the snapshots it left as they
    were, and the number of refused files among the new ones."""

    written: list[tuple[dt.date | None, str]]
    skipped: list[dt.date | None]
    refused_files: int


LOAD_COL = "load"

# A load's rows go to a folder per snapshot and state. What takes long is the number of these files, so even few rows are
# written by several tasks. A folder's rows stay in one task, and the number of files doesn't change.
_SMALL_WRITES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}

# Where each file is a load, one task writes the files of all states for about so many loads.
_LOADS_PER_TASK = 10
_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("refused", T.BooleanType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField(SNAPSHOT_COL, T.DateType()),
        T.StructField(LOAD_COL, T.StringType()),
    ]
)
STORED_SCHEMA = T.StructType(
    [f for f in CASE_SCHEMA.fields if f.name != STATE_COL]
    + [
        T.StructField(SNAPSHOT_COL, T.DateType()),
        T.StructField(STATE_COL, T.LongType()),
        T.StructField(LOAD_COL, T.StringType()),
    ]
)


_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _day_order(day: dt.date | None) -> dt.date:
    return day or dt.date.min


def committed_loads(root: str) -> list[tuple[dt.date | None, str]]:
    """``(snapshot_date, load)`` of every load whose ingest completed, oldest first.

    A ledger folder appears only when its write job commits, so listing the
    folders is enough; no data is read.
    """
    out = []
    base = f"{root.rstrip('/')}/files"
    for d in list_dirs(base):
        if not d.startswith(f"{SNAPSHOT_COL}="):
            continue
        day = d.split("=", 1)[1]
        for ld in list_dirs(f"{base}/{d}"):
            if ld.startswith(f"{LOAD_COL}="):
                out.append((None if day == _NO_DATE else dt.date.fromisoformat(day), ld.split("=", 1)[1]))
    return sorted(out, key=lambda load: (_day_order(load[0]), load[1]))


def committed_files(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of committed loads: ``path, refused, n_rows, loaded_at, snapshot_date, load``."""
    base = f"{root.rstrip('/')}/files"
    if not list_dirs(base):
        return spark.createDataFrame([], _LEDGER_SCHEMA)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(base)


def stored_loads(spark: SparkSession, root: str) -> DataFrame:
    """Every case file the store has handled, with the load that did it last, when, and how many rows it stored."""
    entry = F.struct("loaded_at", SNAPSHOT_COL, F.col(LOAD_COL).alias("load_id"), (~F.col("refused")).alias("accepted"), "n_rows")
    files = committed_files(spark, root).groupBy("path").agg(F.max(entry).alias("e"))
    return files.select(f"e.{SNAPSHOT_COL}", "e.load_id", "e.loaded_at", "path", "e.accepted", "e.n_rows")


def publish_schema(schema: T.StructType, path: str, exclude: Sequence[str] = ()) -> None:
    """Writes ``schema`` without the ``exclude`` columns as ``path/_common_metadata``."""
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    import pyarrow as pa

    kept = T.StructType([f for f in schema.fields if f.name not in set(exclude)])
    sink = pa.BufferOutputStream()
    pq.write_metadata(to_arrow_schema(kept), sink)
    write_small_file(f"{path.rstrip('/')}/_common_metadata", sink.getvalue().to_pybytes())


def _write_by(df: DataFrame, path: str, by: Sequence[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


_MERGED = "merged.json"


def merged_loads(root: str) -> dict[str, str]:
    """The loads whose rows a compaction has copied, each with the load that holds them now."""
    path = f"{root.rstrip('/')}/{_MERGED}"
    return json.loads(read_small_file(path)) if path_exists(path) else {}


def commit_merged_loads(root: str, merged: dict[str, str]) -> None:
    """Lets readers take the merged loads' rows from their new place: one file, replaced at once, decides for all."""
    replace_small_file(f"{root.rstrip('/')}/{_MERGED}", json.dumps(merged).encode())


def read_loads(spark: SparkSession, root: str) -> DataFrame:
    """``load`` of every folder that holds committed rows: the ledger's loads, merged ones by their new name."""
    merged = merged_loads(root)
    loads = committed_files(spark, root).select(SNAPSHOT_COL, LOAD_COL).distinct()
    if merged:
        # One entry per load, as in the ledger.
        now = spark.createDataFrame(list(merged.items()), f"{LOAD_COL} string, now string")
        loads = loads.join(now, LOAD_COL, "left").select(SNAPSHOT_COL, F.coalesce("now", LOAD_COL).alias(LOAD_COL)).distinct()
    return loads


def _load_id(names) -> Column:
    return F.concat(F.lit("l"), F.substring(F.sha2(names, 256), 1, 24))


def _load_of_day(loads: dict[dt.date | None, str]) -> Column:
    """The load of a row's snapshot, looked up in one literal: it has an entry per publication day."""
    entries = json.dumps({str(day or ""): load for day, load in loads.items()})
    day = F.coalesce(F.col(SNAPSHOT_COL).cast("string"), F.lit(""))
    return F.element_at(F.from_json(F.lit(entries), "map<string,string>"), day)


def ingest_lines(lines: DataFrame, root: str, damaged: DataFrame | None = None, load_per_file: bool = False) -> IngestResult:
    """Stores the case files among ``lines`` (``path, line_no, line``) under ``root``.

    Files are found, bound by header name, checked and typed as in
    :mod:`casetrends.sources.landed`. Files already stored are skipped, and so are
    refused ones that are still invalid; the others are stored as one load per
    snapshot. Each refused file is recorded with the column at fault and none of
    its rows is stored. ``damaged`` lists the ``path`` of files that could not be
    read; they are recorded as refused. With ``load_per_file`` each file is a load of its own.

    Each line is parsed, typed and checked once. These rows are kept on the executors
    while one row per file is drawn from them, the new, accepted files are written and
    the problems of the refused ones recorded.
    """
    with sql_conf(lines.sparkSession, WIDE_PLAN_SETTINGS):
        bound = BoundLines(lines, spread=True)
        with persisted(bound.checked_rows()) as parsed:
            return _ingest_rows(bound, parsed, root.rstrip("/"), damaged, load_per_file)


def _ingest_rows(bound: BoundLines, parsed: DataFrame, root: str, damaged: DataFrame | None, load_per_file: bool) -> IngestResult:
    spark = parsed.sparkSession
    checkpoint_root(spark)
    files = bound.checked_files(parsed)
    if damaged is not None:
        unread = damaged.select("path").distinct().join(files.select("path"), "path", "left_anti")
        unread = unread.select("path", snapshot_date(snapshot_id("path")).alias(SNAPSHOT_COL), F.lit(True).alias("refused"), F.lit(0).cast("bigint").alias("n_rows"))
        files = files.unionByName(unread, allowMissingColumns=True)
    known = committed_files(spark, root).groupBy("path").agg(F.min("refused").alias("was_refused"))
    fresh = F.col("was_refused").isNull() | (F.col("was_refused") & ~F.col("refused"))
    files = files.join(known, "path", "left").withColumn("fresh", fresh).checkpoint(eager=True)

    # One small job: per snapshot, its new load and how many new files it accepts and refuses. A load's
    # id is a hash of its sorted file names, so this is bounded by the number of files, never by their lines.
    ids = _load_id("path") if load_per_file else _load_id(F.concat_ws("\n", F.array_sort(F.collect_list(F.when(F.col("fresh"), F.col("path"))))))
    summary = (
        files.groupBy(SNAPSHOT_COL, *(["path"] if load_per_file else []))
        .agg(ids.alias(LOAD_COL), F.count_if(F.col("fresh") & ~F.col("refused")).alias("ok"), F.count_if(F.col("fresh") & F.col("refused")).alias("bad"))
        .collect()
    )
    loads = sorted(((r[SNAPSHOT_COL], r[LOAD_COL]) for r in summary if r["ok"] + r["bad"]), key=lambda load: (_day_order(load[0]), load[1]))
    n_accepted = sum(int(r["ok"]) for r in summary)
    n_refused = sum(int(r["bad"]) for r in summary)
    skipped = sorted({r[SNAPSHOT_COL] for r in summary} - {d for d, _ in loads}, key=_day_order)
    if not loads:
        return IngestResult([], skipped, 0)
    new = files.where("fresh").withColumn(LOAD_COL, _load_id("path") if load_per_file else _load_of_day(dict(loads)))

    if n_accepted:
        accepted = new.where(~F.col("refused")).select("path", SNAPSHOT_COL, LOAD_COL)
        accepted = F.broadcast(accepted) if n_accepted <= BROADCAST_MAX_ROWS else accepted
        rows = parsed.join(accepted, "path").select(*CASE_COLUMNS, SNAPSHOT_COL, LOAD_COL)
        if load_per_file:
            # Writing so many small files takes long whatever their size, so they are dealt out by number.
            tasks = max(4 * spark.sparkContext.defaultParallelism, n_accepted // _LOADS_PER_TASK)
            rows = rows.repartition(tasks, STATE_COL, LOAD_COL)
        else:
            rows = rows.hint("rebalance", SNAPSHOT_COL, STATE_COL)
        with sql_conf(spark, _SMALL_WRITES):
            _write_by(rows, f"{root}/cases", (SNAPSHOT_COL, STATE_COL, LOAD_COL))
        publish_schema(rows.schema, f"{root}/cases", exclude=(SNAPSHOT_COL, STATE_COL, LOAD_COL))

    if n_refused:
        refused = new.where("refused")
        bad_paths = refused.select("path", SNAPSHOT_COL, LOAD_COL)
        bad_paths = F.broadcast(bad_paths) if n_refused <= BROADCAST_MAX_ROWS else bad_paths
        bad = problem_rows(parsed).join(bad_paths, "path").unionByName(missing_columns(refused, SNAPSHOT_COL, LOAD_COL))
        if damaged is not None:
            unread = "path", "0L AS line_no", "CAST(NULL AS STRING) AS column_name", "CAST(NULL AS STRING) AS value", "'damaged' AS problem"
            bad = bad.unionByName(damaged.distinct().selectExpr(*unread).join(bad_paths, "path"))
        _write_by(bad, f"{root}/refused", (SNAPSHOT_COL, LOAD_COL))
    # The ledger is written last: its folders commit the loads above.
    ledger = new.withColumn("loaded_at", F.current_timestamp()).select(*_LEDGER_SCHEMA.names)
    _write_by(ledger.repartition(SNAPSHOT_COL), f"{root}/files", (SNAPSHOT_COL, LOAD_COL))
    return IngestResult(loads, skipped, n_refused)


def _read_folders(spark: SparkSession, root: str, folders: Sequence[tuple]) -> DataFrame:
    """The rows in the given folders of the case table, each named by its first partition values. No other folder is listed,
    so the time to open some snapshots doesn't grow with the store."""
    base = f"{root}/cases"
    names = ["/".join([base, *(f"{c}={_NO_DATE if v is None else v}" for c, v in zip((SNAPSHOT_COL, STATE_COL), f))]) for f in folders]
    found = [name for name in names if path_exists(name)]
    if not found:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).option("basePath", base).parquet(*found)


def read_new_loads(spark: SparkSession, root: str, loads: Sequence[tuple[dt.date | None, str]]) -> DataFrame:
    """The stored rows of loads that have some, given as ``(snapshot_date, load)``; the folders of others are not listed."""
    base = f"{root.rstrip('/')}/cases"
    folders = [f"{base}/{SNAPSHOT_COL}={_NO_DATE if day is None else day}/{STATE_COL}=*/{LOAD_COL}={load}" for day, load in loads]
    return spark.read.schema(STORED_SCHEMA).option("basePath", base).parquet(*folders)


def read_store(spark: SparkSession, root: str, snapshots: Sequence[dt.date] | None = None, state: int | None = None) -> DataFrame:
    """The committed case rows: the 40 declared columns and ``snapshot_date``.

    Only loads recorded in the ledger are read, so a write that did not complete
    is never seen. ``snapshots`` and ``state`` prune directories before any file
    is opened; the schema is given, so nothing is inferred from the files.
    """
    root = root.rstrip("/")
    if not list_dirs(f"{root}/cases"):
        return spark.createDataFrame([], T.StructType(CASE_SCHEMA.fields + [T.StructField(SNAPSHOT_COL, T.DateType())]))
    df = _read_folders(spark, root, [()] if snapshots is None else [(d,) if state is None else (d, state) for d in snapshots])
    loads = read_loads(spark, root)
    if snapshots is not None:
        df, loads = (x.where(F.col(SNAPSHOT_COL).isin(list(snapshots))) for x in (df, loads))
    if state is not None:
        df = df.where(F.col(STATE_COL) == F.lit(state))
    return df.join(broadcast_if_small(loads.select(LOAD_COL)), LOAD_COL, "left_semi").select(*CASE_COLUMNS, SNAPSHOT_COL)


def read_refusals(spark: SparkSession, root: str) -> DataFrame:
    """Problems of every refused file of the committed loads that has not been stored since:
    ``path, line_no, column_name, value, problem, snapshot_date``."""
    schema = "path string, line_no bigint, column_name string, value string, problem string, snapshot_date date, load string"
    base = f"{root.rstrip('/')}/refused"
    if not list_dirs(base):
        return spark.createDataFrame([], schema).drop(LOAD_COL)
    files = committed_files(spark, root)
    problems = spark.read.schema(schema).parquet(base).join(files.where("refused").select("path", LOAD_COL), ["path", LOAD_COL], "left_semi")
    return problems.join(files.where("not refused").select("path"), "path", "left_anti").drop(LOAD_COL)
