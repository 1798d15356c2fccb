"""Alerts for overdue releases on made-up runs and deliveries that are read in several orders, with restarts."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from casetrends.streaming.overdue import alert_log, overdue_releases, start_overdue_stream

RUNS, ARRIVALS = "run_id bigint, started_at timestamp_ntz", "path string, arrived_at timestamp_ntz"


@pytest.fixture
def read(spark, tmp_path):
    """Lands runs and deliveries as new files, reads them in a stream that restarts, and returns the alerts that stand."""

    def land(name, schema, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def step(runs=(), arrivals=()):
        land("runs", RUNS, [(k, t) for k, t in enumerate(runs)])
        land("arrivals", ARRIVALS, [(f"landing/{t and t.minute}/{name}", t) for name, t in arrivals])
        streams = [spark.readStream.schema(s).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{n}") for n, s in (("runs", RUNS), ("arrivals", ARRIVALS))]
        start_overdue_stream(*streams, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint").awaitTermination()
        return {r.due_date.day: r.arrived_at for r in overdue_releases(spark, f"{tmp_path}/alerts").collect()}

    step.log = lambda: [(r.due_date.day, r.overdue) for r in alert_log(spark, f"{tmp_path}/alerts").orderBy("batch", "due_date").collect()]
    return step


def _file(day):
    return f"2103{day:02}COVID19MEXICO.csv"


def test_alerts_are_raised_once_and_follow_late_deliveries(read):
    at_cutoff, after = datetime(2021, 3, 2, 21), datetime(2021, 3, 3, 9, 5)
    assert read() == {}
    # The run before nine in the evening asks for the release of the day before, the one at nine for the same day's.
    assert read([datetime(2021, 3, 2, 20, 59, 59), at_cutoff, None]) == {1: None, 2: None}
    assert read([at_cutoff], [("notas.csv", after), (_file(9), after)]) == {1: None, 2: None}
    assert read([], [(_file(1), after)]) == {1: after, 2: None}
    assert read([after], [(_file(1), datetime(2021, 3, 5))]) == {1: after, 2: None}
    # Read late, but it had arrived exactly at the cut-off.
    assert read([], [(_file(2), at_cutoff)]) == {1: after}
    assert read([after], [(_file(2), after), (_file(2), None)]) == {1: after}
    assert read.log() == [(1, True), (2, True), (1, True), (2, False)]


def test_a_release_in_time_raises_nothing(read):
    assert read([], [(_file(1), datetime(2021, 3, 1, 20))]) == {}
    assert read([datetime(2021, 3, 1, 22)], [(_file(1), datetime(2021, 3, 4))]) == {}
    assert read.log() == []


def test_the_result_names_the_release_and_its_cutoff(spark, read, tmp_path):
    read([datetime(2021, 3, 1, 22)])
    assert [tuple(r) for r in overdue_releases(spark, f"{tmp_path}/alerts").collect()] == [(date(2021, 3, 1), "210301", datetime(2021, 3, 1, 21), None)]
