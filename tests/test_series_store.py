"""Series that follow the case store load by load equal a count of all stored rows."""

from __future__ import annotations

from builders import bag, case_row, csv_lines, lines_frame
from casetrends.operators.series import cohort_series
from casetrends.sources.series_store import read_series, update_series
from casetrends.sources.store import ingest_lines, read_store


def test_series_follow_loads_replays_and_corrected_files(spark, tmp_path):
    root = str(tmp_path / "store")
    day = "210301COVID19MEXICO.csv"
    refused = {f"c/{day}": csv_lines([case_row(EDAD="x", CLASIFICACION_FINAL=7)])}
    steps = [
        {f"a/{day}": csv_lines([case_row(CLASIFICACION_FINAL=k) for k in (1, 3, 6, 6, 5)] + [case_row(FECHA_INGRESO="")])},
        refused,
        {f"b/{day}": csv_lines([case_row(CLASIFICACION_FINAL=3)]), "b/219999COVID19MEXICO.csv": csv_lines([case_row(ENTIDAD_UM=4)] * 2)},
        {f"c/{day}": csv_lines([case_row(CLASIFICACION_FINAL=7)])},  # the refused file, corrected
    ]
    new = []
    for files in steps:
        for _ in range(2):  # the second time as after a restart
            ingest_lines(lines_frame(spark, files), root)
            new.append(update_series(spark, root))
        stored = cohort_series(read_store(spark, root), state=None, by=("snapshot_date",))
        assert bag(read_series(spark, root).collect()) == bag(stored.collect())
    assert new == [1, 0, 1, 0, 2, 0, 1, 0]
    assert sum(r.n_cases for r in read_series(spark, root).collect()) == 8
