"""Releases, arrivals and report folders on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from casetrends.functions.names import publication_day
from casetrends.operators.snapshots import latest_by_arrival
from casetrends.plans import report_files, trends
from casetrends.schema import CASE_COLUMNS
from casetrends.session import sql_conf
from casetrends.sources.landed import describe_headers, read_case_lines
from casetrends.streaming.ingest import landed_file_stream

COLUMNS = "ENTIDAD_UM bigint, ORIGEN bigint, CLASIFICACION_FINAL bigint, FECHA_INGRESO date, source_file string"


@pytest.fixture
def three_releases(spark, tmp_path) -> str:
    """Confirmed cases of state 9: one day never changes, one grows late, one disappears."""
    steady, late, gone = dt.date(2020, 8, 1), dt.date(2020, 8, 20), dt.date(2020, 8, 25)
    counts = {"200831": {steady: 2, late: 1, gone: 1}, "200930": {steady: 2, late: 3}, "201031": {steady: 2, late: 3}}
    rows = [(9, 1, 3, day, f"{release}COVID19MEXICO.csv") for release, days in counts.items() for day, n in days.items() for _ in range(n)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/case_records.parquet")
    return str(tmp_path)


def test_revisions_show_vanished_days_and_none_for_the_first_release(spark, three_releases):
    found = trends.snapshot_revisions(spark, three_releases).where("cohort = 'confirmed'").collect()
    revised = {(r.snapshot_date.month, r.FECHA_INGRESO.day): (r.n_cases, r.previous_n_cases, r.revision) for r in found}
    assert revised == {
        (8, 1): (2, None, None), (8, 20): (1, None, None), (8, 25): (1, None, None),
        (9, 1): (2, 2, 0), (9, 20): (3, 1, 2), (9, 25): (None, 1, -1),
        (10, 1): (2, 2, 0), (10, 20): (3, 3, 0),
    }


def test_days_settled_before_the_first_release_have_no_lag(spark, three_releases):
    row = trends.revision_lag(spark, three_releases).where("cohort = 'confirmed'").first()
    assert (row.n_days, row.n_open_days, row.n_settled_before, row.max_settle_days) == (3, 0, 1, 41)
    assert row.median_settle_days == (36 + 41) / 2


@pytest.mark.parametrize("zone", ["UTC", "America/Mexico_City"])
def test_last_arrival_does_not_depend_on_the_time_zone(spark, zone):
    rows = [(1, "a/210205COVID19MEXICO.csv", "2021-02-06 01:00:00"), (2, "b/210204COVID19MEXICO.csv", "2021-02-07 23:30:00.5"), (3, "b/210206COVID19MEXICO.csv", "2021-02-07 23:30:00.5"), (4, "notas.csv", "2021-02-09 00:00:00")]
    with sql_conf(spark, {"spark.sql.session.timeZone": zone}):
        arrivals = spark.createDataFrame(rows, "delivery_id int, path string, t string").selectExpr("delivery_id", "path", "cast(t as timestamp_ntz) arrived_at")
        assert {r.delivery_id for r in latest_by_arrival(arrivals).collect()} == {2, 3}


def test_a_newest_report_folder_of_headers_alone_has_no_series(spark, tmp_path):
    rows = [("r/1/210205/confirmados_9_210205.csv", 1, "FECHA_INGRESO,ORIGEN"), ("r/1/210205/confirmados_9_210205.csv", 2, "2021-01-01,4")]
    spark.createDataFrame(rows, "path string, line_no bigint, line string").write.parquet(f"{tmp_path}/report_lines.parquet")
    assert report_files.newest_report_series(spark, str(tmp_path)).count() == 1
    spark.createDataFrame([("r/2/210206/confirmados_9_210206.csv", 1, "FECHA_INGRESO,ORIGEN")], "path string, line_no bigint, line string").write.mode("append").parquet(f"{tmp_path}/report_lines.parquet")
    assert report_files.newest_report_series(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("place", [0, 7, len(CASE_COLUMNS)])
def test_a_quoted_comma_in_an_extra_column_name_shifts_nothing(spark, place):
    names, values = list(CASE_COLUMNS), ["2021-02-05" if c.startswith("FECHA") else str(k) for k, c in enumerate(CASE_COLUMNS)]
    names.insert(place, '"NOTA, ""LIBRE"""')
    values.insert(place, '"a, b"')
    lines = spark.createDataFrame([("x/210205COVID19MEXICO.csv", k + 1, ",".join(v)) for k, v in enumerate((names, values))], "path string, line_no bigint, line string")
    assert describe_headers(lines).first().extra == ['NOTA, "LIBRE"']
    row = read_case_lines(lines).first()
    assert row.EDAD == CASE_COLUMNS.index("EDAD") and row.FECHA_INGRESO == dt.date(2021, 2, 5)


def test_files_with_old_modification_times_are_taken_up_later(spark, tmp_path):
    landing, taken = tmp_path / "landing", []
    landing.mkdir()

    def run():
        stream = landed_file_stream(spark, str(landing), "*.csv").select("path").writeStream.option("checkpointLocation", f"{tmp_path}/state")
        stream.foreachBatch(lambda df, _: taken.extend(r.path.rsplit("/", 1)[1] for r in df.collect())).trigger(availableNow=True).start().awaitTermination(60)

    (landing / "new.csv").write_text("x")
    run()
    (landing / "old.csv").write_text("x")
    os.utime(landing / "old.csv", (1.5e9, 1.5e9))
    run()
    assert taken == ["new.csv", "old.csv"]


def test_publication_day_changes_at_nine_in_the_evening(spark):
    rows = spark.createDataFrame([("2021-02-05 20:59:59",), ("2021-02-05 21:00:00",)], "t string").selectExpr("cast(t as timestamp_ntz) t")
    assert [r[0] for r in rows.select(publication_day("t")).collect()] == [dt.date(2021, 2, 4), dt.date(2021, 2, 5)]
