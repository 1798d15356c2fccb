"""Streaming ingest: the stored result equals a batch ingest, across restarts and replays."""

from __future__ import annotations

import shutil
import zipfile

from builders import case_row, csv_lines, lines_frame
from casetrends.sources.store import ingest_lines, read_store
from casetrends.streaming.ingest import run_ingest_stream
from builders import bag

FILES = {
    "l1/210301COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=9), case_row(ENTIDAD_UM=9)]),
    "l2/210301COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=15)]),
    "l1/210302COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=9, EDAD=40)]),
    "l2/210302COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=9, EDAD="bad")]),
    "l1/notas.csv": ["nota"],
}


def _land(root, names, archives=False):
    for rel in names:
        data = ("\n".join(FILES[rel]) + "\n").encode("latin-1")
        target = root / (rel + ".zip" if archives else rel)
        target.parent.mkdir(parents=True, exist_ok=True)
        if archives:
            with zipfile.ZipFile(target, "w") as zf:
                zf.writestr(rel.rsplit("/", 1)[-1], data)
        else:
            target.write_bytes(data)


def _batch_result(spark, tmp_path):
    root = str(tmp_path / "batch_store")
    ingest_lines(lines_frame(spark, FILES), root)
    return bag(read_store(spark, root).collect())


def test_stream_restarts_store_each_file_once(spark, tmp_path):
    landing, store, ck = tmp_path / "landing", str(tmp_path / "store"), str(tmp_path / "ck")
    names = sorted(FILES)
    _land(landing, names[:2])
    run_ingest_stream(spark, str(landing), store, ck, max_files_per_trigger=1)
    _land(landing, names[2:])
    run_ingest_stream(spark, str(landing), store, ck, max_files_per_trigger=1)
    run_ingest_stream(spark, str(landing), store, ck, max_files_per_trigger=1)
    assert bag(read_store(spark, store).collect()) == _batch_result(spark, tmp_path)


def test_a_lost_checkpoint_replays_without_duplicates(spark, tmp_path):
    landing, store, ck = tmp_path / "landing", str(tmp_path / "store"), tmp_path / "ck"
    _land(landing, sorted(FILES))
    run_ingest_stream(spark, str(landing), store, str(ck), max_files_per_trigger=2)
    shutil.rmtree(ck)  # the stream forgets its progress and offers every file again
    run_ingest_stream(spark, str(landing), store, str(ck), max_files_per_trigger=3)
    assert bag(read_store(spark, store).collect()) == _batch_result(spark, tmp_path)


def test_zip_stream_matches_batch_ingest(spark, tmp_path):
    landing, store, ck = tmp_path / "landing", str(tmp_path / "store"), str(tmp_path / "ck")
    _land(landing, sorted(FILES), archives=True)
    run_ingest_stream(spark, str(landing), store, ck, archives=True, max_files_per_trigger=2)
    run_ingest_stream(spark, str(landing), store, ck, archives=True, max_files_per_trigger=2)
    assert bag(read_store(spark, store).collect()) == _batch_result(spark, tmp_path)
