"""Dating the waves of a daily series from its rolling means."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.schema import DATE_COL, STATE_COL
from casetrends.session import ship_package


def find_waves(means: np.ndarray) -> list[tuple[int, int, int]]:
    """First place, peak and last place of every wave among ``means``, in order.

    A wave is a run of values above half of its highest one, between values of at most that half or the ends. Higher
    values are looked at first: whatever lies in the run around one can't be the peak of another wave.
    """
    done = np.zeros(len(means), dtype=bool)
    waves = []
    for peak in np.lexsort((np.arange(len(means)), -means)):
        if done[peak]:
            continue
        low = np.flatnonzero(means <= means[peak] / 2)
        k = int(np.searchsorted(low, peak))
        first = int(low[k - 1]) + 1 if k else 0
        last = int(low[k]) - 1 if k < len(low) else len(means) - 1
        if first > last:  # a mean of zero is no wave
            continue
        if means[first : last + 1].max() == means[peak]:
            waves.append((first, int(peak), last))
        done[first : last + 1] = True
    return sorted(waves)


def epidemic_waves(trends: DataFrame, by: Sequence[str] = (STATE_COL, "cohort")) -> DataFrame:
    """The waves of each series: ``*by, wave_start, peak_date, wave_end, peak_mean, n_cases``.

    ``trends`` has ``*by, FECHA_INGRESO, n_cases, rolling_mean``; rows without a mean take no part. A wave starts and
    ends with the rows that :func:`find_waves` gives; ``peak_mean`` is its highest mean and ``peak_date`` the first
    day with it; ``n_cases`` adds up its rows. One task handles one series, which has at most one row per day.
    """
    ship_package(trends.sparkSession)
    by = list(by)
    kinds = {f.name: f.dataType.simpleString() for f in trends.schema}

    def waves(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(DATE_COL, ignore_index=True)
        found = find_waves(series["rolling_mean"].to_numpy())
        day, count = series[DATE_COL], series["n_cases"].cumsum()
        rows = [
            (*series.loc[0, by], day[a], day[p], day[b], series["rolling_mean"][p], count[b] - count[a] + series["n_cases"][a]) for a, p, b in found
        ]
        return pd.DataFrame(rows, columns=[*by, "wave_start", "peak_date", "wave_end", "peak_mean", "n_cases"])

    schema = ", ".join(f"`{c}` {kinds[c]}" for c in by) + ", wave_start date, peak_date date, wave_end date, peak_mean double, n_cases bigint"
    used = trends.where(F.col("rolling_mean").isNotNull()).select(*by, DATE_COL, "n_cases", "rolling_mean")
    return used.groupBy(*by).applyInPandas(waves, schema)
