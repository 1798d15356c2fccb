"""Reading landed case files: binding by header name, checking and typing."""

from __future__ import annotations

import datetime as dt

from builders import case_row, csv_lines, lines_frame
from casetrends.schema import CASE_COLUMNS
from casetrends.sources.landed import BoundLines, describe_headers, parse_dates, read_case_lines, validate_case_files


def test_fields_bind_by_name_and_quotes_are_undone(spark):
    cols = list(reversed(CASE_COLUMNS)) + ["EXTRA"]
    row = case_row(ID_REGISTRO='"a,""b"""', EDAD=" 42 ", PAIS_ORIGEN="")
    row["EXTRA"] = "zzz"
    lines = csv_lines([row], cols)
    df = lines_frame(spark, {"in/210301COVID19MEXICO.csv": [lines[0] + "\r", lines[1] + "\r", ""]})
    out = read_case_lines(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r["ID_REGISTRO"] == 'a,"b"'
    assert r["EDAD"] == 42
    assert r["PAIS_ORIGEN"] is None
    assert r["FECHA_INGRESO"] == dt.date(2021, 2, 1)
    assert "EXTRA" not in r.asDict()


def test_bad_dates_become_null_and_rows_stay(spark):
    rows = [case_row(FECHA_DEF="9999-99-99"), case_row(FECHA_DEF="01/02/2021"), case_row(FECHA_DEF="2021-02-30")]
    df = lines_frame(spark, {"210301COVID19MEXICO.csv": csv_lines(rows)})
    out = parse_dates(df).collect()
    assert [r["FECHA_DEF"] for r in out] == [None, None, None]
    assert len(read_case_lines(df).collect()) == 3


def test_invalid_files_are_refused_whole_with_the_column_at_fault(spark):
    good = csv_lines([case_row(), case_row()])
    bad_int = csv_lines([case_row(), case_row(EDAD="4x")])
    missing = csv_lines([case_row()], [c for c in CASE_COLUMNS if c != "UCI"])
    df = lines_frame(
        spark,
        {
            "a/210301COVID19MEXICO.csv": good,
            "b/210301COVID19MEXICO.csv": bad_int,
            "c/210302COVID19MEXICO.csv": missing,
            "c/notas.csv": ["not,a,case,file"],
        },
    )
    rows = read_case_lines(df).collect()
    assert {r["path"] for r in rows} == {"a/210301COVID19MEXICO.csv"}
    assert len(rows) == 2
    problems = {(r["path"], r["column_name"], r["problem"]) for r in validate_case_files(df).collect()}
    assert problems == {
        ("b/210301COVID19MEXICO.csv", "EDAD", "not_integer"),
        ("c/210302COVID19MEXICO.csv", "UCI", "missing_column"),
    }


def test_headers_report_missing_and_extra_columns(spark):
    cols = [c for c in CASE_COLUMNS if c != "SEXO"] + ["NUEVA"]
    df = lines_frame(spark, {"210305COVID19MEXICO.csv": csv_lines([], cols)})
    (h,) = describe_headers(df).collect()
    assert h["snapshot_date"] == dt.date(2021, 3, 5)
    assert h["missing"] == ["SEXO"] and h["extra"] == ["NUEVA"]
    assert h["declared_order"] is False  # a missing column breaks the declared list


def test_declared_order_ignores_extras_only(spark):
    in_order = ["NUEVA"] + list(CASE_COLUMNS)
    swapped = list(CASE_COLUMNS)
    swapped[0], swapped[1] = swapped[1], swapped[0]
    df = lines_frame(spark, {"a/210305COVID19MEXICO.csv": csv_lines([], in_order), "b/210305COVID19MEXICO.csv": csv_lines([], swapped)})
    got = {r["path"]: r["declared_order"] for r in describe_headers(df).collect()}
    assert got == {"a/210305COVID19MEXICO.csv": True, "b/210305COVID19MEXICO.csv": False}


def test_refused_files_are_reported_and_quarantined(spark, tmp_path):
    from casetrends.plans.landing import check_landed
    from casetrends.sources.landed import read_case_lines

    files = {
        "a/210301COVID19MEXICO.csv": csv_lines([case_row(EDAD=5)]),
        "b/210301COVID19MEXICO.csv": csv_lines([case_row(), case_row(EDAD="N/D")]),
        "c/210301COVID19MEXICO.csv": csv_lines([case_row(SEXO="9" * 30)]),
        "d/210301COVID19MEXICO.csv": csv_lines([case_row()], [c for c in CASE_COLUMNS if c != "UCI"]),
    }
    lines = lines_frame(spark, files)
    rows = read_case_lines(lines, report=str(tmp_path / "report")).collect()
    assert [r.path for r in rows] == ["a/210301COVID19MEXICO.csv"]
    faults = {(r.path[0], r.line_no, r.column_name, r.problem) for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert faults == {("b", 3, "EDAD", "not_integer"), ("c", 2, "SEXO", "out_of_range"), ("d", 1, "UCI", "missing_column")}

    problems = check_landed(lines, str(tmp_path / "checked")).collect()
    assert {r.path[0] for r in problems} == {"b", "d"}
    apart = tmp_path / "checked" / "files"
    assert {str(p.relative_to(apart)): p.read_text("latin-1").splitlines() for p in apart.rglob("*.csv")} == {p: ln for p, ln in files.items() if p[0] in "bd"}


def test_lines_stored_in_one_piece_are_parsed_by_several_tasks(spark):
    """What a load costs must not depend on how few partitions its lines came in."""
    lines = lines_frame(spark, {"a/210301COVID19MEXICO.csv": csv_lines([case_row()] * 5000)}).coalesce(1)
    bound = BoundLines(lines, spread=True)
    assert bound.rows.rdd.getNumPartitions() > 1
    assert bound.rows.count() == 5000
