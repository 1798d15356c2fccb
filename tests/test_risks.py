"""Risk factors and local outbreaks against direct computations on made-up cases."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from casetrends.operators.outbreaks import deal, local_outbreaks
from casetrends.operators.survival import hazard_ratios


def _log_likelihood(cases, b) -> float:
    """Case by case, with Breslow's treatment of ties."""
    value = -(b @ b) / 2
    for days, died, *x in cases:
        if died:
            value += b @ np.array(x) - math.log(sum(math.exp(b @ np.array(y)) for d, _, *y in cases if d >= days))
    return value


def test_ratios_maximise_the_likelihood(spark):
    rng = np.random.default_rng(5)
    cases = []
    for _ in range(150):
        age, ill = float(rng.integers(0, 10)), float(rng.integers(0, 2))
        death = int(rng.exponential(60 / math.exp(0.3 * age + 0.7 * ill - 1)))
        seen = int(rng.integers(0, 30))
        cases.append((min(death, seen), death <= seen, age, ill, 0.0))
    cases += cases[:20]
    odd = [(-1, True, 1.0, 1.0, 0.0), (5, True, None, 1.0, 0.0), (None, True, 1.0, 1.0, 0.0)]
    schema = "days int, died boolean, age double, ill double, never double"
    found = {r.factor: r for r in hazard_ratios(spark.createDataFrame(cases + odd, schema), ["age", "ill", "never"]).collect()}

    b = np.log([found[c].hazard_ratio for c in ("age", "ill", "never")])
    h, unit = 1e-3, np.eye(3)
    slope = [(_log_likelihood(cases, b + h * u) - _log_likelihood(cases, b - h * u)) / (2 * h) for u in unit]
    assert slope == pytest.approx([0, 0, 0], abs=1e-3) and b[2] == pytest.approx(0)
    bend = [[(_log_likelihood(cases, b + h * (u + v)) - _log_likelihood(cases, b + h * (u - v)) - _log_likelihood(cases, b - h * (u - v)) + _log_likelihood(cases, b - h * (u + v))) / (4 * h * h) for u in unit] for v in unit]
    error = np.sqrt(np.diag(np.linalg.inv(-np.array(bend))))
    assert np.log([found[c].high for c in found]) == pytest.approx(b + 1.96 * error, abs=1e-4)
    assert np.log([found[c].low for c in found]) == pytest.approx(b - 1.96 * error, abs=1e-4)


@pytest.mark.parametrize("rows", [[], [(3, False, 1.0), (9, False, 0.0)]])
def test_without_deaths_no_factor_counts(spark, rows):
    assert [r.hazard_ratio for r in hazard_ratios(spark.createDataFrame(rows, "days int, died boolean, age double"), ["age"]).collect()] == [1.0]


def test_every_choice_of_cases_is_as_likely():
    rng = np.random.default_rng(1)
    drawn = Counter(map(tuple, deal(rng, np.tile([3, 2, 1], (60_000, 1)), 3)))
    ways = {(a, b, c): math.comb(3, a) * math.comb(2, b) * math.comb(1, c) / math.comb(6, 3) for a in range(4) for b in range(3) for c in range(2) if a + b + c == 3}
    assert drawn.keys() == ways.keys()
    assert all(drawn[k] / 60_000 == pytest.approx(p, abs=0.01) for k, p in ways.items())
    many = deal(rng, np.array([[4 * 10**12, 10**12, 0, 7]]), 10**12)
    assert many.sum() == 10**12 and many[0, 0] == pytest.approx(8e11, rel=1e-4)


def test_outbreaks_match_a_direct_scan(spark):
    rng, last = np.random.default_rng(2), dt.date(2021, 1, 31)
    # Town 1 has a made-up outbreak in the last five days; the others' cases come evenly.
    cases = [(int(t), int(a)) for t, a in zip(rng.integers(1, 6, 150), rng.integers(0, 40, 150))] + [(1, 0), *[(1, a % 5) for a in range(9)]]
    frame = spark.createDataFrame([(t, last - dt.timedelta(days=a)) for t, a in cases] + [(1, None), (None, last)], "town bigint, FECHA_INGRESO date")
    found = {r.town: r for r in local_outbreaks(frame, ["town"], max_days=10).collect()}

    def best(days) -> dict:
        total, top = len(cases), {}
        towns = [t for t, _ in cases]
        for t, size in Counter(towns).items():
            for w in range(1, 11):
                n = sum(x == t and a < w for x, a in zip(towns, days))
                e = size * sum(a < w for a in days) / total
                if n > e:
                    score = n * math.log(n / e) + (total - n) * math.log((total - n) / (total - e))
                    if score > top.get(t, (0,))[0] + 1e-12:
                        top[t] = (score, w, n, e)
        return top

    want = best([a for _, a in cases])
    assert found.keys() == want.keys()
    dealt = [max(s[0] for s in best(rng.permutation([a for _, a in cases])).values()) for _ in range(800)]
    for town, (score, w, n, e) in want.items():
        r = found[town]
        assert (r.window_days, r.n_cases) == (w, n) and (r.score, r.expected_cases) == pytest.approx((score, e))
        assert r.p_value == pytest.approx(np.mean([d >= score - 1e-9 for d in dealt]), abs=0.07)
    assert found[1].p_value < 0.05


def test_no_cases_are_no_outbreak(spark):
    none = spark.createDataFrame([], "town bigint, FECHA_INGRESO date")
    assert local_outbreaks(none, ["town"]).count() == 0
    one_day = spark.createDataFrame([(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 1))], "town bigint, FECHA_INGRESO date")
    assert local_outbreaks(one_day, ["town"]).count() == 0
