"""The stored case table: loads, the ledger, reruns, refusals and the schema sidecar."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import case_row, csv_lines, lines_frame
from casetrends.schema import CASE_COLUMNS
from casetrends.sources.landed import read_case_lines
from casetrends.sources.store import (
    committed_loads,
    ingest_lines,
    read_new_loads,
    read_partitioned,
    read_refusals,
    read_schema_sidecar,
    read_store,
    stored_loads,
    write_partitioned,
)
from builders import bag


def _files():
    return {
        "l1/210301COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=9), case_row(ENTIDAD_UM=9), case_row(ENTIDAD_UM=15)]),
        "l2/210301COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=9, EDAD=7)]),
        "l1/210302COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=15, SEXO="x")]),
        "l1/readme.csv": ["a,b"],
    }


def _expected(spark, files):
    typed = read_case_lines(lines_frame(spark, files))
    day = F.try_to_date(F.substring(F.regexp_extract("path", r"([^/]*)$", 1), 1, 6), "yyMMdd")
    return typed.select(*CASE_COLUMNS, day.alias("snapshot_date")).collect()


def test_ingest_stores_valid_files_once_and_reruns_change_nothing(spark, tmp_path):
    root = str(tmp_path / "store")
    files = _files()
    first = ingest_lines(lines_frame(spark, files), root)
    assert [d for d, _ in first.written] == [dt.date(2021, 3, 1), dt.date(2021, 3, 2)]
    assert first.refused_files == 1
    stored = read_store(spark, root).collect()
    assert bag(stored) == bag(_expected(spark, files))
    assert len(stored) == 4  # repeated rows are kept

    again = ingest_lines(lines_frame(spark, files), root)
    assert again.written == [] and again.refused_files == 0
    assert bag(read_store(spark, root).collect()) == bag(stored)

    refusals = read_refusals(spark, root).collect()
    assert {(r["path"], r["column_name"]) for r in refusals} == {("l1/210302COVID19MEXICO.csv", "SEXO")}
    sidecar = [name for _, name, _ in read_schema_sidecar(f"{root}/cases")]
    assert sidecar == [c for c in CASE_COLUMNS if c != "ENTIDAD_UM"]


def test_files_of_a_snapshot_arriving_later_become_a_new_load(spark, tmp_path):
    root = str(tmp_path / "store")
    files = _files()
    part = {k: v for k, v in files.items() if k.startswith("l1/")}
    ingest_lines(lines_frame(spark, part), root)
    ingest_lines(lines_frame(spark, files), root)
    loads = committed_loads(root)
    assert sum(1 for d, _ in loads if d == dt.date(2021, 3, 1)) == 2
    assert bag(read_store(spark, root).collect()) == bag(_expected(spark, files))


def test_a_load_without_ledger_entry_is_not_read_and_is_rewritten(spark, tmp_path):
    root = str(tmp_path / "store")
    files = _files()
    ingest_lines(lines_frame(spark, files), root)
    # Forge an interrupted run: data written for a load the ledger never committed.
    extra = lines_frame(spark, {"l3/210301COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=9)])})
    rows = read_case_lines(extra).select(*CASE_COLUMNS, F.lit(dt.date(2021, 3, 1)).alias("snapshot_date"), F.lit("lhalf").alias("load"))
    rows.write.mode("append").partitionBy("snapshot_date", "ENTIDAD_UM", "load").parquet(f"{root}/cases")
    assert len(read_store(spark, root).collect()) == 4
    ingest_lines(lines_frame(spark, {**files, "l3/210301COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=9)])}), root)
    assert len(read_store(spark, root).collect()) == 5


def test_store_reads_prune_to_the_asked_state_and_snapshot(spark, tmp_path):
    root = str(tmp_path / "store")
    ingest_lines(lines_frame(spark, _files()), root)
    df = read_store(spark, root, snapshots=[dt.date(2021, 3, 1)], state=9)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ENTIDAD_UM" in plan
    assert len(df.collect()) == 3


@pytest.mark.parametrize("state", [9, None])
def test_state_partitioned_round_trip(spark, tmp_path, small_dir, state):
    cases = spark.read.parquet(f"{small_dir}/case_records.parquet")
    path = str(tmp_path / "by_state")
    write_partitioned(cases, path)
    back = read_partitioned(spark, path, state=state)
    assert back.columns == cases.columns
    want = cases if state is None else cases.where(F.col("ENTIDAD_UM") == state)
    assert bag(back.collect()) == bag(want.collect())


def test_a_corrected_file_is_stored_and_an_impossible_date_refuses_nothing(spark, tmp_path):
    root = str(tmp_path / "store")
    files = {**_files(), "l1/219999COVID19MEXICO.csv": csv_lines([case_row(EDAD=70)])}
    ingest_lines(lines_frame(spark, files), root)
    assert [r["EDAD"] for r in read_store(spark, root).where("snapshot_date is null").collect()] == [70]
    ledger = {r["path"]: r for r in stored_loads(spark, root).collect()}
    assert {p: (r["accepted"], r["n_rows"]) for p, r in ledger.items()} == {
        "l1/210301COVID19MEXICO.csv": (True, 3),
        "l2/210301COVID19MEXICO.csv": (True, 1),
        "l1/210302COVID19MEXICO.csv": (False, 0),
        "l1/219999COVID19MEXICO.csv": (True, 1),
    }
    assert ingest_lines(lines_frame(spark, files), root).written == []

    files["l1/210302COVID19MEXICO.csv"] = csv_lines([case_row(ENTIDAD_UM=15), case_row(ENTIDAD_UM=15)])
    assert [d for d, _ in ingest_lines(lines_frame(spark, files), root).written] == [dt.date(2021, 3, 2)]
    assert bag(read_store(spark, root).collect()) == bag(_expected(spark, files))
    assert read_refusals(spark, root).count() == 0
    again = {r["path"]: r for r in stored_loads(spark, root).collect()}
    assert (again["l1/210302COVID19MEXICO.csv"]["accepted"], again["l1/210302COVID19MEXICO.csv"]["n_rows"]) == (True, 2)
    assert all(again[p] == r for p, r in ledger.items() if r["accepted"])


def test_files_that_cannot_be_read_are_recorded_as_refused(spark, tmp_path):
    root = str(tmp_path / "store")
    damaged = spark.createDataFrame([("l9/210303COVID19MEXICO.csv",), ("l9/pack.zip",)], "path string")
    assert ingest_lines(lines_frame(spark, _files()), root, damaged).refused_files == 3
    unread = read_refusals(spark, root).where("problem = 'damaged'").collect()
    assert {(r["path"], r["snapshot_date"]) for r in unread} == {("l9/210303COVID19MEXICO.csv", dt.date(2021, 3, 3)), ("l9/pack.zip", None)}
    assert len(read_store(spark, root).collect()) == 4


def test_a_load_takes_few_jobs(spark, tmp_path):
    # Each job has a fixed cost, which micro-batches of small files pay again and again.
    root = str(tmp_path / "store")
    ingest_lines(lines_frame(spark, _files()), root)
    later = {f"l9/{name.split('/')[1]}": lines for name, lines in _files().items()}
    spark.sparkContext.setJobGroup("one-load", "one load")
    try:
        ingest_lines(lines_frame(spark, later), root)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one-load")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext.setLocalProperty("spark.job.description", None)
    assert 0 < len(jobs) <= 27


def test_only_the_folders_asked_for_are_listed(spark, tmp_path):
    root = str(tmp_path / "store")
    files = {f"l{k}/21030{k}COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=9, EDAD=k), case_row(ENTIDAD_UM=15)]) for k in (1, 2)}
    loads = ingest_lines(lines_frame(spark, files), root).written
    day = dt.date(2021, 3, 2)
    one = read_store(spark, root, snapshots=[day], state=9)
    cases = [name for name in one.inputFiles() if "/cases/" in name]
    assert cases and all("snapshot_date=2021-03-02/ENTIDAD_UM=9/" in name for name in cases)
    assert [r["EDAD"] for r in one.collect()] == [2]
    assert read_store(spark, root, snapshots=[dt.date(2021, 3, 3)], state=9).count() == 0
    new = read_new_loads(spark, root, loads[:1])
    assert all(f"load={loads[0][1]}/" in name for name in new.inputFiles()) and new.count() == 2
