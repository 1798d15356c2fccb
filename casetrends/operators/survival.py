"""How much single factors raise the risk of an event, the others being equal.

:func:`hazard_ratios` fits a Cox model. Cases enter it only through sums over those
followed for the same number of days, so each step of the fit is one aggregate over
the cases, and what reaches the driver is one row per number of days.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.session import ship_package


def _sums_by_day(weights: np.ndarray, n_factors: int):
    """Per day and task: events, their factors' sums, and the risks of all cases with their first and second moments."""
    i, j = np.triu_indices(n_factors)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["factors"].tolist(), dtype=float).reshape(-1, n_factors)
            risk = batch["n_cases"].to_numpy() * np.exp(x @ weights)
            events = batch["n_events"].to_numpy()[:, None]
            values = np.hstack([events, events * x, risk[:, None], risk[:, None] * x, risk[:, None] * x[:, i] * x[:, j]])
            day, at = np.unique(batch["days"].to_numpy(), return_inverse=True)
            total = np.zeros((len(day), values.shape[1]))
            np.add.at(total, at, values)
            yield pd.DataFrame({"days": day, "sums": list(total)})

    return sums


def _likelihood(cases: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised partial log-likelihood at ``weights``, its gradient and its negative Hessian."""
    k = len(weights)
    parts = cases.mapInPandas(_sums_by_day(weights, k), "days int, sums array<double>")
    by_day = parts.groupBy("days").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    rows = sorted(by_day.collect(), reverse=True)  # one per number of days
    sums = np.array([r["sums"] for r in rows]).reshape(len(rows), 2 + 2 * k + k * (k + 1) // 2)
    events, of_events = sums[:, 0], sums[:, 1 : k + 1]
    # At risk on a day is who was followed for that long or longer.
    at_risk = np.cumsum(sums[:, k + 1 :], axis=0)[events > 0]
    events, of_events = events[events > 0], of_events[events > 0]
    risk, mean = at_risk[:, 0], at_risk[:, 1 : k + 1] / at_risk[:, :1]
    second = np.zeros((len(risk), k, k))
    i, j = np.triu_indices(k)
    second[:, i, j] = second[:, j, i] = at_risk[:, k + 1 :] / risk[:, None]
    value = of_events.sum(axis=0) @ weights - events @ np.log(risk) - weights @ weights / 2
    gradient = of_events.sum(axis=0) - events @ mean - weights
    curvature = np.einsum("t,tij->ij", events, second - mean[:, :, None] * mean[:, None, :]) + np.eye(k)
    return value, gradient, curvature


def hazard_ratios(cases: DataFrame, factors: Sequence[str], days_col: str = "days", event_col: str = "died") -> DataFrame:
    """``factor, hazard_ratio, low, high``: how many times higher the risk is per unit of each factor, with its 95 % interval.

    ``cases`` has for each case how many whole days it was followed, whether that ended with the event (boolean), and
    its factors as numbers. The weights maximise the Cox partial log-likelihood with Breslow's treatment of ties, less
    half the sum of their squares, which keeps them finite where a factor parts all events from the rest. Cases with a
    null among these columns or negative days take no part. Without events every ratio is 1.
    """
    spark = cases.sparkSession
    ship_package(spark)
    values = F.array(*[F.col(c).cast("double") for c in factors]).alias("factors")
    followed = cases.dropna(subset=[days_col, event_col, *factors]).where(F.col(days_col) >= 0)
    # Cases that agree in everything are one row, so that most steps read little.
    followed = followed.groupBy(F.col(days_col).cast("int").alias("days"), values).agg(F.count("*").alias("n_cases"), F.count_if(event_col).alias("n_events"))
    followed = followed.checkpoint(eager=True)

    weights = np.zeros(len(factors))
    value, gradient, curvature = _likelihood(followed, weights)
    while True:
        step = np.linalg.solve(curvature, gradient)
        if gradient @ step < 1e-10:  # what a last step still gains, in standard errors squared
            weights = weights + step
            break
        there = _likelihood(followed, weights + step)
        while there[0] < value - 1e-9 * abs(value):
            step /= 2
            there = _likelihood(followed, weights + step)
        weights, (value, gradient, curvature) = weights + step, there
    error = 1.96 * np.sqrt(np.diag(np.linalg.inv(curvature)))
    found = [(c, *map(float, np.exp([w, w - e, w + e]))) for c, w, e in zip(factors, weights, error)]
    return spark.createDataFrame(found, "factor string, hazard_ratio double, low double, high double")
