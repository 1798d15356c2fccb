"""The daily report against a brute-force computation, and its failure when nothing landed."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from builders import case_row, csv_lines, lines_frame
from casetrends.plans.reports import NothingLandedError, run_daily_report
from casetrends.sources.files import read_line_files
from casetrends.sources.landed import read_case_lines
from casetrends.streaming.ingest import start_report_stream

COHORT_OF = {1: "confirmed", 2: "confirmed", 3: "confirmed", 6: "suspected", 7: "negative"}


def brute_force(typed: pd.DataFrame, state: int = 9) -> dict:
    """Trend rows computed row by row in pandas, keyed by (cohort, day)."""
    typed = typed[typed["ENTIDAD_UM"] == state].copy()
    typed["snap"] = typed["path"].str.extract(r"([0-9]{6})COVID19MEXICO\.csv$")[0]
    newest = typed["snap"].max()
    rows = typed[(typed["snap"] == newest) & typed["FECHA_INGRESO"].notna()].copy()
    rows["cohort"] = rows["CLASIFICACION_FINAL"].map(COHORT_OF)
    rows = rows[rows["cohort"].notna() & rows["ORIGEN"].notna()]
    out = {}
    for cohort, g in rows.groupby("cohort"):
        counts = g.groupby("FECHA_INGRESO").size().sort_index()
        values = list(counts.values)
        for k, (day, n) in enumerate(counts.items()):
            mean = sum(values[k - 6 : k + 1]) / 7 if k >= 6 else None
            out[(cohort, day)] = (int(n), mean)
    return out


def _files():
    rows_old = [case_row(CLASIFICACION_FINAL=1, FECHA_INGRESO="2021-01-01")]
    rows = []
    for d in range(1, 12):
        day = f"2021-01-{d:02d}"
        rows += [case_row(CLASIFICACION_FINAL=c, FECHA_INGRESO=day) for c in (1, 3, 6, 7, 7, 5)[: 1 + d % 6]]
    rows += [case_row(CLASIFICACION_FINAL=1, FECHA_INGRESO="")]  # no admission day: not counted
    rows += [case_row(CLASIFICACION_FINAL=1, ENTIDAD_UM=15, FECHA_INGRESO="2021-01-02")]  # other state
    half = len(rows) // 2
    return {
        "a/210110COVID19MEXICO.csv": csv_lines(rows_old),
        "a/210111COVID19MEXICO.csv": csv_lines(rows[:half]),
        "b/210111COVID19MEXICO.csv": csv_lines(rows[half:] + rows[:3]),
        "b/210112COVID19MEXICO.csv": csv_lines([case_row(EDAD="?")]),  # refused, so not the newest
    }


def _as_dict(rows):
    return {(r["cohort"], r["FECHA_INGRESO"]): (r["n_cases"], r["rolling_mean"]) for r in rows}


def _close(a: dict, b: dict) -> bool:
    if a.keys() != b.keys():
        return False
    return all(a[k][0] == b[k][0] and (a[k][1] is None) == (b[k][1] is None) and (a[k][1] is None or abs(a[k][1] - b[k][1]) < 1e-9) for k in a)


def test_daily_report_matches_brute_force_and_exports(spark, tmp_path):
    files = _files()
    lines = lines_frame(spark, files)
    reports = str(tmp_path / "reports")
    got = run_daily_report(lines, str(tmp_path / "store"), reports).collect()
    assert {r["snapshot_date"] for r in got} == {dt.date(2021, 1, 11)}
    assert {r["ENTIDAD_UM"] for r in got} == {9}
    want = brute_force(read_case_lines(lines).toPandas())
    assert _close(_as_dict(got), want)

    exported = read_line_files(spark, f"{reports}/exports").collect()
    names = {r["file"] for r in exported}
    assert names == {f"210111/{p}_cdmx_210111.csv" for p in ("confirmados", "sospechosos", "negativos")}
    confirmed = sorted((r["line_no"], r["line"]) for r in exported if r["file"].startswith("210111/confirmados"))
    assert confirmed[0] == (1, "FECHA_INGRESO,ORIGEN")
    assert len(confirmed) == 1 + sum(1 for c, _ in want if c == "confirmed")


def test_report_fails_clearly_when_nothing_valid_landed(spark, tmp_path):
    lines = lines_frame(spark, {"a/210112COVID19MEXICO.csv": csv_lines([case_row(EDAD="?")]), "a/otro.csv": ["x"]})
    with pytest.raises(NothingLandedError):
        run_daily_report(lines, str(tmp_path / "store"), str(tmp_path / "reports"))


def test_report_stream_ends_where_the_batch_report_does(spark, tmp_path):
    files = _files()
    landing = tmp_path / "landing"
    for rel, lines in files.items():
        (landing / rel).parent.mkdir(parents=True, exist_ok=True)
        (landing / rel).write_bytes(("\n".join(lines) + "\n").encode("latin-1"))
    reports = str(tmp_path / "reports")
    q = start_report_stream(spark, str(landing), str(tmp_path / "store"), reports, str(tmp_path / "ck"), max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None
    from casetrends.plans.reports import published_loads, read_trends

    newest, _ = published_loads(spark, reports)
    got = read_trends(spark, reports, newest).collect()
    want = brute_force(read_case_lines(lines_frame(spark, files)).toPandas())
    assert newest == dt.date(2021, 1, 11) and _close(_as_dict(got), want)


def test_report_from_a_landing_folder(spark, tmp_path):
    from casetrends.plans.reports import daily_report_from_files

    files = _files()
    landing = tmp_path / "landing"
    for rel, lines in files.items():
        (landing / rel).parent.mkdir(parents=True, exist_ok=True)
        (landing / rel).write_bytes(("\n".join(lines) + "\n").encode("latin-1"))
    got = daily_report_from_files(spark, str(landing), str(tmp_path / "run")).collect()
    want = brute_force(read_case_lines(lines_frame(spark, files)).toPandas())
    assert _close(_as_dict(got), want)
