"""Comparing releases, correcting and dating their trends, and auditing exports, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetrends.operators.audit import audit_exports
from casetrends.operators.releases import expected_series, release_changes
from casetrends.operators.waves import epidemic_waves, find_waves
from casetrends.plans.releases import publish_changes
from casetrends.schema import SNAPSHOT_COL

DAYS = [dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 31), dt.date(2021, 4, 30)]
SCHEMA = "snapshot_date date, ID_REGISTRO string, EDAD bigint, SEXO bigint, PAIS_ORIGEN string, source_file string"


def _releases() -> list[tuple]:
    """Records that come, go, come back, repeat and change, some with several different rows in one release."""
    rng = random.Random(4)
    rows = []
    for k in range(60):
        values = [rng.choice([None, 1, 2]), rng.choice([None, 1, 2]), rng.choice([None, "MX", "MX ", "mx"])]
        for day in DAYS:
            if rng.random() < 0.25:
                continue
            if rng.random() < 0.4:
                values[rng.randrange(2)] = rng.choice([None, 1, 2])
            rows += [(day, f"r{k}", *values, f"{day}.csv")] * rng.choice([1, 1, 2])
            if k % 5 == 0:
                rows.append((day, f"r{k}", values[1], values[0], values[2], "other.csv"))
    rng.shuffle(rows)
    return [*rows, (DAYS[0], None, 1, 1, "MX", "x"), (None, "r1", 1, 1, "MX", "x")]


def _plain_changes(rows) -> set:
    columns = ("EDAD", "SEXO", "PAIS_ORIGEN")
    held = {day: {} for day in DAYS}
    for day, key, *values, _ in rows:
        if day and key:
            for seen, v in zip(held[day].setdefault(key, [set(), set(), set()]), values):
                seen.add(v)
    want, before = set(), {}
    for day in DAYS:
        now = held[day]
        want |= {(day, k, "added", ()) for k in now.keys() - before.keys()} | {(day, k, "withdrawn", ()) for k in before.keys() - now.keys()}
        for k in now.keys() & before.keys():
            differ = tuple(c for c, a, b in zip(columns, before[k], now[k]) if a != b)
            want |= {(day, k, "changed", differ)} if differ else set()
        before = now
    return want


def test_changes_between_releases_match_sets_of_values(spark, tmp_path):
    rows = _releases()
    cases = spark.createDataFrame(rows, SCHEMA)
    feed = publish_changes(cases, str(tmp_path)).collect()
    want = _plain_changes(rows)
    assert {(r[0], r[1], r[2], tuple(r[3])) for r in feed} == want and len(feed) == len(want)
    assert {c for *_, c in want} >= {(), ("EDAD",), ("SEXO",), ("EDAD", "SEXO")}

    # The written rows are those of added and changed records, repeats included.
    new = {(day, key) for day, key, change, _ in want if change != "withdrawn"}
    written = spark.read.parquet(f"{tmp_path}/rows").select(*cases.columns).collect()
    assert sorted(map(str, map(tuple, written))) == sorted(str(r) for r in rows if r[:2] in new)


def test_no_releases_give_no_changes(spark):
    assert release_changes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_recent_days_are_filled_up_as_earlier_releases_were(spark):
    def series(release: dt.date, counts: dict[int, int], state: int = 9):
        return [(release, state, "confirmed", release - dt.timedelta(days=age), n) for age, n in counts.items()]

    a, b, newest = dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 10)
    rows = series(a, {0: 2, 1: 8}) + series(b, {0: 3, 1: 7, 2: 10})
    rows += series(newest, {0: 5, 1: 6, 2: 8, 8: 8, 9: 10, 10: 10, 20: 1}) + series(newest, {9: 2}, state=1)
    found = {(r.ENTIDAD_UM, (newest - r.FECHA_INGRESO).days): r for r in expected_series(spark.createDataFrame(rows, "snapshot_date date, ENTIDAD_UM bigint, cohort string, FECHA_INGRESO date, n_cases bigint")).collect()}
    # Of age 0 were 1 March in the first release and 2 March in the second: 2 + 3 cases then, 10 + 2 + 8 now.
    assert found[9, 0].completeness == pytest.approx(5 / 20) and found[9, 0].expected_cases == pytest.approx(20)
    # Of age 1 were 28 February and 1 March: 8 + 7 then, 10 + 12 now.
    assert found[9, 1].completeness == pytest.approx(15 / 22)
    # 27 February was left out by the first release, which counts as none: 0 + 10 of 0 + 10 now.
    assert found[9, 2].completeness == pytest.approx(1.0)
    assert found[9, 20].completeness is None and found[9, 20].expected_cases is None
    assert len(found) == 8 and all(r.rolling_mean is None for r in found.values())


def test_waves_are_all_runs_above_half_their_peak(spark):
    rng = np.random.default_rng(2)
    for _ in range(300):
        means = rng.integers(1, 12, rng.integers(1, 14)).astype(float)
        n = len(means)
        want = []
        for a in range(n):
            for b in range(a, n):
                top = means[a : b + 1].max()
                if (means[a : b + 1] > top / 2).all() and (a == 0 or means[a - 1] <= top / 2) and (b == n - 1 or means[b + 1] <= top / 2):
                    want.append((a, a + int(means[a : b + 1].argmax()), b))
        assert find_waves(means) == want

    day = dt.date(2021, 1, 1)
    means = [None, 1.0, 8.0, 10.0, 10.0, 6.0, 5.0, 2.0, 6.0, 3.0]
    rows = [(9, "confirmed", day + dt.timedelta(days=2 * k), k, m) for k, m in enumerate(means)] + [(1, "confirmed", day, 1, None)]
    found = epidemic_waves(spark.createDataFrame(rows, "ENTIDAD_UM bigint, cohort string, FECHA_INGRESO date, n_cases bigint, rolling_mean double"))
    places = [((r.wave_start - day).days // 2, (r.peak_date - day).days // 2, (r.wave_end - day).days // 2, r.peak_mean, r.n_cases) for r in found.orderBy("wave_start").collect()]
    assert places == [(2, 3, 5, 10.0, 14), (8, 8, 8, 6.0, 8)]


def test_exports_are_checked_day_by_day(spark):
    day = [dt.date(2021, 2, d) for d in range(1, 6)]
    release = dt.date(2021, 2, 5)
    stored = [(release, 9, "confirmed", d, 10) for d in day[:4]] + [(release, 5, "negative", day[0], 3), (release, 6, "negative", day[0], 4)]
    files = {
        "a/210205/confirmados_cdmx_210205.csv": ["2021-02-01,10", "2021-02-02,4\r", "2021-02-02,6", "2021-02-03,9", "2021-02-05,1", ""],
        "b/210205/confirmados_cdmx_210205.csv": [],
        "a/210205/negativos_co_210205.csv": ["2021-02-01,7"],
        "a/210205/confirmados_xx_210205.csv": ["2021-02-01,7"],
    }
    lines = [(p, k + 1, text) for p, body in files.items() for k, text in enumerate(["FECHA_INGRESO,ORIGEN", *body])]
    found = audit_exports(
        spark.createDataFrame(lines, "path string, line_no bigint, line string"),
        spark.createDataFrame(stored, "snapshot_date date, ENTIDAD_UM bigint, cohort string, FECHA_INGRESO date, n_cases bigint"),
        spark.createDataFrame([(9, "DF"), (5, "CO"), (6, "CO")], "state_code bigint, abbreviation string"),
    )
    changed, missing, surplus = (day[2], 9, 10), (day[3], None, 10), (day[4], 1, None)
    want = {("a/210205/confirmados_cdmx_210205.csv", *d) for d in (changed, missing, surplus)}
    want |= {("b/210205/confirmados_cdmx_210205.csv", d, None, 10) for d in day[:4]} | {("a/210205/confirmados_xx_210205.csv", day[0], 7, None)}
    assert {tuple(r) for r in found.collect()} == want


def test_release_dates_come_from_the_table(spark):
    cases = spark.createDataFrame(_releases(), SCHEMA)
    assert {r[0] for r in release_changes(cases.where(F.col(SNAPSHOT_COL) != DAYS[1])).select(SNAPSHOT_COL).collect()} == {DAYS[0], *DAYS[2:]}
