"""The history of releases gives back what was added, on small made-up releases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from casetrends.schema import CASE_SCHEMA
from casetrends.session import wide_row_settings
from casetrends.sources import history
from casetrends.sources.history import CONTENT_COLUMNS, add_release, history_days, read_history, read_release

DAYS = [dt.date(2021, 1, 31), dt.date(2021, 2, 28), dt.date(2021, 3, 31), dt.date(2021, 4, 30)]


def _release(spark, day: dt.date, rng: random.Random):
    """Made-up rows of which some come, go, return, change or stand there several times."""
    rows = []
    for k in range(40):
        if rng.random() < 0.7:
            values = {"ID_REGISTRO": f"r{k}", "EDAD": rng.choice([None, k]), "SEXO": rng.choice([None, k]), "PAIS_ORIGEN": rng.choice([None, "", "MX"]), "FECHA_ACTUALIZACION": day}
            rows += [tuple(values.get(c) for c in CASE_SCHEMA.names)] * rng.choice([1, 1, 2])
    return spark.createDataFrame(rows, CASE_SCHEMA)


def _bag(df) -> Counter:
    return Counter(map(tuple, df.select(*CONTENT_COLUMNS).collect()))


def test_every_release_comes_back_from_the_history(spark, tmp_path, monkeypatch):
    root, rng = str(tmp_path / "history"), random.Random(3)
    releases = [_release(spark, day, rng) for day in DAYS]
    assert read_history(spark, root).count() == 0
    for day, rows in zip(DAYS[:3], releases):
        assert add_release(rows, root, day)

    # An addition that stops before its commit leaves the history as it was; the next attempt succeeds.
    before = Counter(map(tuple, read_history(spark, root).collect()))
    with monkeypatch.context() as m:
        m.setattr(history, "replace_small_file", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            add_release(releases[3], root, DAYS[3])
    assert Counter(map(tuple, read_history(spark, root).collect())) == before
    assert add_release(releases[3], root, DAYS[3])
    assert not add_release(releases[3], root, DAYS[3])
    assert history_days(root) == DAYS

    held = [_bag(r) for r in releases]
    for day, rows in zip(DAYS, held):
        assert _bag(read_release(spark, root, day)) == rows
    want = Counter()
    for k, day in enumerate(DAYS):
        for row, n in held[k].items():
            if k and held[k - 1][row] == n:
                continue
            end = next((j for j in range(k, len(DAYS)) if held[j][row] != n), None)
            want[(*row, n, day, DAYS[end - 1] if end else None)] += 1
    assert Counter(map(tuple, read_history(spark, root).collect())) == want

    with pytest.raises(ValueError, match="already goes up to"):
        add_release(releases[0], root, dt.date(2021, 1, 1))
    with pytest.raises(ValueError, match="no release"):
        read_release(spark, root, dt.date(2021, 2, 1))


def test_rows_per_task_do_not_grow_with_the_release(spark):
    few, many = (int(wide_row_settings(spark, n)["spark.sql.shuffle.partitions"]) for n in (1000, 100_000_000))
    assert few == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert many == 400
