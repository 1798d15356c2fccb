"""Case files inside ZIP archives read as the same lines as the unpacked files."""

from __future__ import annotations

import zipfile

from builders import case_row, csv_lines
from casetrends.sources.archives import read_zip_lines
from casetrends.sources.files import read_landed_files
from casetrends.sources.landed import read_case_lines
from builders import bag


def _write_zip(path, members: dict[str, bytes]):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)


def _payload(lines):
    return ("\n".join(lines) + "\n").encode("latin-1")


def test_archive_members_read_as_the_plain_files(spark, tmp_path):
    a = csv_lines([case_row(ID_REGISTRO="ñandú"), case_row(EDAD=3)])
    b = csv_lines([case_row(ENTIDAD_UM=15)])
    zips, plain = tmp_path / "zips", tmp_path / "plain"
    _write_zip(zips / "lote1" / "210301COVID19MEXICO.csv.zip", {"210301COVID19MEXICO.csv": _payload(a)})
    _write_zip(zips / "lote2" / "pack.zip", {"210302COVID19MEXICO.csv": _payload(b), "notas.txt": b"x\n"})
    for rel, lines in {"lote1/210301COVID19MEXICO.csv": a, "lote2/210302COVID19MEXICO.csv": b}.items():
        (plain / rel).parent.mkdir(parents=True, exist_ok=True)
        (plain / rel).write_bytes(_payload(lines))
    from_zip = read_case_lines(read_zip_lines(spark, str(zips))).collect()
    from_csv = read_case_lines(read_landed_files(spark, str(plain))).collect()
    assert bag(from_zip) == bag(from_csv)
    assert {r["path"] for r in from_zip} == {"lote1/210301COVID19MEXICO.csv", "lote2/210302COVID19MEXICO.csv"}
    assert "ñandú" in {r["ID_REGISTRO"] for r in from_zip}


def test_a_damaged_member_or_archive_yields_no_rows(spark, tmp_path):
    good = csv_lines([case_row()])
    root = tmp_path / "zips"
    _write_zip(root / "ok" / "a.zip", {"210301COVID19MEXICO.csv": _payload(good)})
    bad = root / "bad" / "b.zip"
    # Made-up damage for the test: flip bytes inside the compressed member data.
    _write_zip(bad, {"210302COVID19MEXICO.csv": _payload(good * 50)})
    data = bytearray(bad.read_bytes())
    for k in range(60, 90):
        data[k] ^= 0xFF
    bad.write_bytes(bytes(data))
    (root / "junk").mkdir()
    (root / "junk" / "c.zip").write_bytes(b"this is not a zip archive")
    lines = read_zip_lines(spark, str(root)).collect()
    assert {r["path"] for r in lines} == {"ok/210301COVID19MEXICO.csv"}
    assert [r["line_no"] for r in sorted(lines, key=lambda r: r["line_no"])] == [1, 2]


def test_readers_from_storage(spark, tmp_path):
    from casetrends.operators.exports import write_series_csv
    from casetrends.sources.readers import read_cases_csv, read_cases_zip, read_series_csv

    a = csv_lines([case_row(), case_row(EDAD=9)])
    (tmp_path / "plain" / "x").mkdir(parents=True)
    (tmp_path / "plain" / "x" / "210301COVID19MEXICO.csv").write_bytes(_payload(a))
    _write_zip(tmp_path / "zips" / "x" / "210301COVID19MEXICO.csv.zip", {"210301COVID19MEXICO.csv": _payload(a)})
    assert bag(read_cases_csv(spark, str(tmp_path / "plain")).collect()) == bag(read_cases_zip(spark, str(tmp_path / "zips")).collect())

    import datetime as dt

    series = spark.createDataFrame([(dt.date(2021, 1, 2), 5), (dt.date(2021, 1, 1), 3)], "FECHA_INGRESO date, n_cases bigint")
    assert write_series_csv(series, str(tmp_path / "out"), "210301/confirmados_cdmx_210301.csv") == (1, 3)
    back = sorted((r["line_no"], r["FECHA_INGRESO"], r["n_cases"]) for r in read_series_csv(spark, str(tmp_path / "out")).collect())
    assert back == [(2, dt.date(2021, 1, 1), 3), (3, dt.date(2021, 1, 2), 5)]


def test_archives_are_unpacked_once(spark, tmp_path):
    root = tmp_path / "zips"
    _write_zip(root / "a.zip", {"210301COVID19MEXICO.csv": _payload(csv_lines([case_row(), case_row(EDAD=3)]))})
    lines = read_zip_lines(spark, str(root))
    (root / "a.zip").write_bytes(b"")  # whatever binds the lines later needs no archive
    assert len(read_case_lines(lines).collect()) == 2
