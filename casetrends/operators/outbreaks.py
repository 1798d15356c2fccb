"""Places where cases have lately piled up, and how likely chance alone explains it.

Every place is tried with windows of several lengths that end on the last day. What is
expected there is the place's share of all cases, applied to the window. As many places
and windows are tried at once, a high score may be luck; so the cases' days are dealt
out anew many times, and the highest score of each deal shows what luck can do. Counts
per place and day are all that leaves the cases, so the deals cost the same for any
number of cases.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.schema import DATE_COL
from casetrends.session import ship_package

# Deals that share a random stream and are made together; a task's tables of places, days and deals stay small.
_AT_ONCE = 8


def window_scores(recent: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected cases and score of every place and window; the score is 0 where no more came than expected.

    ``recent`` has a place's cases in windows of growing length along its last axis, ``totals`` its cases on all days.
    """
    n, everywhere = recent.astype(float), float(totals.sum())
    expected = totals[:, None] * n.sum(axis=-2, keepdims=True) / everywhere
    more = n > expected
    inside, e = n[more], np.broadcast_to(expected, n.shape)[more]
    outside = everywhere - inside
    scores = np.zeros(n.shape)
    scores[more] = inside * np.log(inside / e) + outside * np.log(np.maximum(outside, 1) / np.maximum(everywhere - e, 1e-300))
    return np.broadcast_to(expected, n.shape), scores


def deal(rng: np.random.Generator, cases: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` cases, drawn at random from all, fall to each place (last axis); every choice is as likely.

    Each case is first drawn by itself. What is then missing or too many is drawn the same way from the rest or from
    those drawn, so that no case is preferred; few such steps are needed for any number of cases.
    """
    drawn = np.zeros_like(cases)
    while True:
        missing = n - drawn.sum(axis=-1, keepdims=True)
        if not missing.any():
            return drawn
        pool = np.where(missing > 0, cases - drawn, drawn)
        share = np.abs(missing) / np.maximum(pool.sum(axis=-1, keepdims=True), 1)
        drawn = drawn + np.sign(missing) * rng.binomial(pool, share)


def _highest_scores(totals: np.ndarray, by_day: np.ndarray, deals: int, seed: int):
    """The highest score of each deal. ``by_day`` has how many cases came on the last day, the one before, and so on."""

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["id"]:
                rng = np.random.default_rng([seed, int(block)])
                n_deals = min(_AT_ONCE, deals - int(block) * _AT_ONCE)
                # All recent cases get their places first, then the oldest day takes its cases from them, and so on.
                left = deal(rng, np.tile(totals, (n_deals, 1)), int(by_day.sum()))
                windows = [left]
                for n in by_day[:0:-1]:
                    left = left - deal(rng, left, int(n))
                    windows.append(left)
                highest = window_scores(np.stack(windows[::-1], axis=-1), totals)[1].max(axis=(1, 2))
                yield pd.DataFrame({"score": highest})

    return scores


def local_outbreaks(cases: DataFrame, place: Sequence[str], date_col: str = DATE_COL, max_days: int = 28, deals: int = 1999, seed: int = 1) -> DataFrame:
    """The window of highest score of every place that had more cases in one than expected.

    Returns ``*place, window_days, n_cases, expected_cases, score, p_value``. Windows are the last 1 to ``max_days``
    calendar days up to the latest date of all cases; of equal scores the shortest window counts. The score is the log
    likelihood ratio of the window's cases against the expected ones. ``p_value`` is the share of ``deals`` random deals
    of the days in which some place scores at least as high; its standard error is at most ``0.5 / sqrt(deals)``.
    Cases without a date or place take no part. There must be few enough places for one machine, as there are towns.
    """
    spark, place = cases.sparkSession, list(place)
    ship_package(spark)
    kinds = [f"`{c}` {cases.schema[c].dataType.simpleString()}" for c in place]
    result = ", ".join([*kinds, "window_days bigint, n_cases bigint, expected_cases double, score double, p_value double"])
    daily = cases.dropna(subset=[date_col, *place]).groupBy(*place, date_col).agg(F.count("*").alias("n")).checkpoint(eager=True)
    last = F.broadcast(daily.agg(F.max(date_col).alias("last")))
    windows = [F.sum(F.when(F.col("age") < k, F.col("n")).otherwise(0)).alias(f"last_{k}") for k in range(1, max_days + 1)]
    aged = daily.crossJoin(last).withColumn("age", F.datediff("last", date_col))  # last is one row
    counts = aged.groupBy(*place).agg(F.sum("n").alias("total"), *windows).orderBy(*place).collect()  # one row per place
    if not counts:
        return spark.createDataFrame([], result)

    totals = np.array([r["total"] for r in counts], dtype=np.int64)
    recent = np.array([r[len(place) + 1 :] for r in counts], dtype=np.int64)
    expected, scores = window_scores(recent, totals)
    by_day = np.diff(recent.sum(axis=0), prepend=0)
    blocks = spark.range(-(-deals // _AT_ONCE))
    dealt = blocks.mapInPandas(_highest_scores(totals, by_day, deals, seed), "score double")
    highest = np.sort([r[0] for r in dealt.collect()])
    best = scores.argmax(axis=1)
    rows = []
    for k in np.flatnonzero(scores.max(axis=1) > 0):
        w, score = best[k], scores[k, best[k]]
        as_high = deals - np.searchsorted(highest, score * (1 - 1e-12))
        rows.append((*counts[k][: len(place)], int(w) + 1, int(recent[k, w]), float(expected[k, w]), float(score), float((as_high + 1) / (deals + 1))))
    return spark.createDataFrame(rows, result)
