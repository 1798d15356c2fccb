"""Daily series and trends of the stored case table.

Each job takes the folder of tables and reads ``case_records``: one row per case
record per snapshot that holds it, with ``source_file`` naming the release.
Snapshots are complete releases, so a job either takes the newest snapshot or
keeps ``snapshot_date`` as a key; it never sums across snapshots.

Plans: the newest snapshot is one aggregate over the ``source_file`` column; the
rows are then selected by a ``StartsWith`` on ``source_file`` that reaches the
Parquet scan, filtered by state and classification (also pushed down), and
counted with a partial hash aggregate before the only shuffle. Windows run on
the aggregated series, partitioned by their series keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrends.operators.filters import (
    filter_cohort,
    filter_confirmed,
    filter_negative,
    filter_state,
    filter_suspected,
    project_series_input,
)
from casetrends.operators.series import cohort_series, daily_count, positivity, rolling_mean, sort_series
from casetrends.operators.snapshots import latest_case_snapshot, with_snapshot_date
from casetrends.plans.tables import table
from casetrends.schema import COHORT_CODES, DATE_COL, DEFAULT_STATE, SNAPSHOT_COL, STATE_COL


def newest_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_case_snapshot(table(spark, tables_dir, "case_records"))


def _counts(spark: SparkSession, tables_dir: str, cohort: str, state: int = DEFAULT_STATE) -> DataFrame:
    return daily_count(filter_cohort(newest_cases(spark, tables_dir), COHORT_CODES[cohort], state))


def _series(spark: SparkSession, tables_dir: str, cohort: str, state: int = DEFAULT_STATE) -> DataFrame:
    return sort_series(_counts(spark, tables_dir, cohort, state))


def _trend(spark: SparkSession, tables_dir: str, cohort: str, state: int = DEFAULT_STATE) -> DataFrame:
    # The window orders the unsorted counts itself; only its result is sorted.
    return sort_series(rolling_mean(_counts(spark, tables_dir, cohort, state)))


def suspected_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspected cases (classification 6) per admission day, state 9, newest snapshot."""
    return _series(spark, tables_dir, "suspected")


def confirmed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed cases (classification 1, 2 or 3) per admission day, state 9, newest snapshot."""
    return _series(spark, tables_dir, "confirmed")


def negative_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative cases (classification 7) per admission day, state 9, newest snapshot."""
    return _series(spark, tables_dir, "negative")


def suspected_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suspected series with its 7-row rolling mean."""
    return _trend(spark, tables_dir, "suspected")


def confirmed_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confirmed series with its 7-row rolling mean."""
    return _trend(spark, tables_dir, "confirmed")


def negative_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The negative series with its 7-row rolling mean."""
    return _trend(spark, tables_dir, "negative")


def all_cohort_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state's three cohort series of the newest snapshot, in long form, from one scan."""
    s = cohort_series(newest_cases(spark, tables_dir), state=None)
    return s.select(STATE_COL, "cohort", DATE_COL, "n_cases")


def all_cohort_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state's three cohort series of the newest snapshot with their rolling means."""
    return rolling_mean(all_cohort_series(spark, tables_dir), by=(STATE_COL, "cohort"))


def cohort_series_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort series of every state for every snapshot, each snapshot on its own rows."""
    cases = with_snapshot_date(table(spark, tables_dir, "case_records"))
    s = cohort_series(cases, state=None, by=(SNAPSHOT_COL,))
    return s.select(SNAPSHOT_COL, STATE_COL, "cohort", DATE_COL, "n_cases")


def cohort_trends_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort series of every snapshot and state with their rolling means, to rebuild trend history."""
    return rolling_mean(cohort_series_by_snapshot(spark, tables_dir), by=(SNAPSHOT_COL, STATE_COL, "cohort"))


def positivity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily positivity of every state in the newest snapshot, with its 7-row rolling ratio."""
    return positivity(newest_cases(spark, tables_dir))


def snapshot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each release revised the counts of the one before it.

    For every state, cohort and admission day that a snapshot or the one before
    it shows: the counts of both (null where one has no row for the day) and the
    change. The first release revises nothing, so its ``revision`` is null. Both
    counts meet in one aggregate over the daily series.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    s = cohort_series_by_snapshot(spark, tables_dir).where(F.col(SNAPSHOT_COL).isNotNull())
    # One row per release: bounded by the number of publication days, so the
    # unpartitioned window and the broadcast stay small however large the data.
    by_date = Window.orderBy(SNAPSHOT_COL)
    snaps = s.select(SNAPSHOT_COL).distinct()
    snaps = snaps.select(
        SNAPSHOT_COL,
        F.lag(SNAPSHOT_COL).over(by_date).alias("previous_snapshot"),
        F.lead(SNAPSHOT_COL).over(by_date).alias("next_snapshot"),
    )
    nothing = F.lit(None).cast("bigint")
    both = s.join(F.broadcast(snaps), SNAPSHOT_COL).select(
        F.explode(
            F.array(
                F.struct(SNAPSHOT_COL, "n_cases", nothing.alias("previous_n_cases")),
                F.struct(F.col("next_snapshot").alias(SNAPSHOT_COL), nothing.alias("n_cases"), F.col("n_cases").alias("previous_n_cases")),
            )
        ).alias("c"),
        STATE_COL,
        "cohort",
        DATE_COL,
    )
    counts = both.select("c.*", STATE_COL, "cohort", DATE_COL).where(F.col(SNAPSHOT_COL).isNotNull())
    counts = counts.groupBy(SNAPSHOT_COL, STATE_COL, "cohort", DATE_COL).agg(
        F.max("n_cases").alias("n_cases"), F.max("previous_n_cases").alias("previous_n_cases")
    )
    change = F.coalesce("n_cases", F.lit(0)) - F.coalesce("previous_n_cases", F.lit(0))
    return counts.join(F.broadcast(snaps), SNAPSHOT_COL).select(
        SNAPSHOT_COL,
        "previous_snapshot",
        STATE_COL,
        "cohort",
        DATE_COL,
        "n_cases",
        "previous_n_cases",
        F.when(F.col("previous_snapshot").isNotNull(), change).alias("revision"),
    )


def revision_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after admission a day's count stops changing between releases.

    For every state, cohort and admission day, the day settles at the earliest
    release from which every later release gives it the same count; a day that
    vanishes from a release counts as changed to zero there, and the first
    release that shows a day counts as a change. A day whose count changed in
    the newest release is still open. Per state and cohort: ``n_days`` days
    seen, ``n_open_days`` of them still open, and the median, 90th percentile
    and maximum number of days from admission to the settling release (exact
    percentiles, linearly interpolated). Days that never changed after the first
    release may have settled any time before it: they are counted in
    ``n_settled_before`` and left out of the lags.

    Plan: the aggregated series (one row per release and day) is windowed by
    state, cohort and day, then reduced on the same keys, so that step needs no
    further shuffle; only the per-day result is shuffled to state and cohort.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    keys = [STATE_COL, "cohort", DATE_COL]
    s = cohort_series_by_snapshot(spark, tables_dir).where(F.col(SNAPSHOT_COL).isNotNull())
    # One row per release: bounded by the number of publication days, so the
    # unpartitioned window and the broadcasts stay small however large the data.
    snaps = s.select(SNAPSHOT_COL).distinct()
    snaps = snaps.select(
        SNAPSHOT_COL,
        F.row_number().over(Window.orderBy(SNAPSHOT_COL)).alias("idx"),
        F.count("*").over(Window.partitionBy()).alias("n_snapshots"),
    )
    w = Window.partitionBy(*keys).orderBy("idx")
    marked = s.join(F.broadcast(snaps), SNAPSHOT_COL).select(
        *keys,
        "idx",
        "n_snapshots",
        # Changed here: first release showing the day, a gap before it, or a new count.
        F.when(
            F.lag("idx").over(w).isNull()
            | (F.lag("idx").over(w) != F.col("idx") - 1)
            | (F.lag("n_cases").over(w) != F.col("n_cases")),
            F.col("idx"),
        ).alias("changed_at"),
        # Gone from the next release: the count dropped to zero there.
        F.when(
            F.coalesce(F.lead("idx").over(w), F.col("n_snapshots") + 1) != F.col("idx") + 1,
            F.col("idx") + 1,
        ).alias("dropped_at"),
    )
    settle = marked.groupBy(*keys).agg(
        F.max(F.greatest("changed_at", "dropped_at")).alias("idx"),
        F.max("n_snapshots").alias("n_snapshots"),
    )
    per_day = settle.join(
        F.broadcast(snaps.select("idx", F.col(SNAPSHOT_COL).alias("settled_on"))), "idx", "left"
    ).select(
        STATE_COL,
        "cohort",
        (F.col("idx") >= F.col("n_snapshots")).alias("is_open"),
        F.col("idx"),
        F.when((F.col("idx") > 1) & (F.col("idx") < F.col("n_snapshots")), F.datediff("settled_on", DATE_COL)).alias("lag_days"),
    )
    return per_day.groupBy(STATE_COL, "cohort").agg(
        F.count("*").alias("n_days"),
        F.count(F.when(F.col("is_open"), True)).alias("n_open_days"),
        F.count(F.when((F.col("idx") == 1) & ~F.col("is_open"), True)).alias("n_settled_before"),
        F.percentile("lag_days", 0.5).alias("median_settle_days"),
        F.percentile("lag_days", 0.9).alias("p90_settle_days"),
        F.max("lag_days").alias("max_settle_days"),
    )


def cases_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows per snapshot and admission day, over all states and classifications."""
    cases = with_snapshot_date(table(spark, tables_dir, "case_records"))
    return daily_count(cases, by=(SNAPSHOT_COL,)).select(SNAPSHOT_COL, DATE_COL, "n_cases")


def newest_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the newest snapshot, unchanged."""
    return newest_cases(spark, tables_dir)


def series_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admission date and counted column of every case row."""
    return project_series_input(table(spark, tables_dir, "case_records"))


def state_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows of state 9, all snapshots."""
    return filter_state(table(spark, tables_dir, "case_records"))


def suspected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspected case rows, all states and snapshots."""
    return filter_suspected(table(spark, tables_dir, "case_records"))


def confirmed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed case rows, all states and snapshots."""
    return filter_confirmed(table(spark, tables_dir, "case_records"))


def negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative case rows, all states and snapshots."""
    return filter_negative(table(spark, tables_dir, "case_records"))


def confirmed_state_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed case rows of state 9 in one predicate, all snapshots."""
    return filter_cohort(table(spark, tables_dir, "case_records"))



# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the tests compare each job with its statement.

_NEWEST = """
WITH dated AS (
  SELECT *, CAST(try_strptime(substr(source_file, 1, 6), '%y%m%d') AS DATE) AS snapshot_date
  FROM case_records WHERE regexp_matches(source_file, '^[0-9]{6}')
),
newest AS (SELECT * EXCLUDE (snapshot_date) FROM dated WHERE snapshot_date = (SELECT max(snapshot_date) FROM dated))
"""

_COHORT = """CASE WHEN CLASIFICACION_FINAL IN (1, 2, 3) THEN 'confirmed'
     WHEN CLASIFICACION_FINAL = 6 THEN 'suspected'
     WHEN CLASIFICACION_FINAL = 7 THEN 'negative' END"""

_ROLLING = "CASE WHEN count(n_cases) OVER w = 7 THEN avg(n_cases) OVER w END AS rolling_mean"


def _series_sql(codes: str) -> str:
    return (
        _NEWEST
        + f"""SELECT FECHA_INGRESO, count(ORIGEN) AS n_cases FROM newest
WHERE ENTIDAD_UM = 9 AND CLASIFICACION_FINAL IN ({codes}) AND FECHA_INGRESO IS NOT NULL
GROUP BY FECHA_INGRESO"""
    )


def _trend_sql(codes: str) -> str:
    return f"""WITH s AS ({_series_sql(codes)})
SELECT FECHA_INGRESO, n_cases, {_ROLLING}
FROM s WINDOW w AS (ORDER BY FECHA_INGRESO ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


SUSPECTED_SERIES_SQL = _series_sql("6")
CONFIRMED_SERIES_SQL = _series_sql("1, 2, 3")
NEGATIVE_SERIES_SQL = _series_sql("7")
SUSPECTED_TREND_SQL = _trend_sql("6")
CONFIRMED_TREND_SQL = _trend_sql("1, 2, 3")
NEGATIVE_TREND_SQL = _trend_sql("7")

ALL_COHORT_SERIES_SQL = (
    _NEWEST
    + f"""SELECT ENTIDAD_UM, {_COHORT} AS cohort, FECHA_INGRESO, count(ORIGEN) AS n_cases
FROM newest WHERE CLASIFICACION_FINAL IN (1, 2, 3, 6, 7) AND FECHA_INGRESO IS NOT NULL
GROUP BY ALL"""
)

ALL_COHORT_TRENDS_SQL = f"""WITH s AS ({ALL_COHORT_SERIES_SQL})
SELECT ENTIDAD_UM, cohort, FECHA_INGRESO, n_cases, {_ROLLING}
FROM s WINDOW w AS (PARTITION BY ENTIDAD_UM, cohort ORDER BY FECHA_INGRESO ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

_DATED = """WITH dated AS (
  SELECT *, CAST(try_strptime(substr(source_file, 1, 6), '%y%m%d') AS DATE) AS snapshot_date FROM case_records
)
"""

COHORT_SERIES_BY_SNAPSHOT_SQL = (
    _DATED
    + f"""SELECT snapshot_date, ENTIDAD_UM, {_COHORT} AS cohort, FECHA_INGRESO, count(ORIGEN) AS n_cases
FROM dated WHERE CLASIFICACION_FINAL IN (1, 2, 3, 6, 7) AND FECHA_INGRESO IS NOT NULL
GROUP BY ALL"""
)

COHORT_TRENDS_BY_SNAPSHOT_SQL = f"""WITH s AS ({COHORT_SERIES_BY_SNAPSHOT_SQL})
SELECT snapshot_date, ENTIDAD_UM, cohort, FECHA_INGRESO, n_cases, {_ROLLING}
FROM s WINDOW w AS (PARTITION BY snapshot_date, ENTIDAD_UM, cohort ORDER BY FECHA_INGRESO
                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

CASES_PER_DAY_SQL = (
    _DATED
    + """SELECT snapshot_date, FECHA_INGRESO, count(ORIGEN) AS n_cases
FROM dated WHERE FECHA_INGRESO IS NOT NULL GROUP BY ALL"""
)

NEWEST_SNAPSHOT_ROWS_SQL = _NEWEST + "SELECT * FROM newest"
SERIES_INPUT_SQL = "SELECT FECHA_INGRESO, ORIGEN FROM case_records"
STATE_ROWS_SQL = "SELECT * FROM case_records WHERE ENTIDAD_UM = 9"
SUSPECTED_ROWS_SQL = "SELECT * FROM case_records WHERE CLASIFICACION_FINAL = 6"
CONFIRMED_ROWS_SQL = "SELECT * FROM case_records WHERE CLASIFICACION_FINAL IN (1, 2, 3)"
NEGATIVE_ROWS_SQL = "SELECT * FROM case_records WHERE CLASIFICACION_FINAL = 7"
CONFIRMED_STATE_ROWS_SQL = "SELECT * FROM case_records WHERE ENTIDAD_UM = 9 AND CLASIFICACION_FINAL IN (1, 2, 3)"

SNAPSHOT_REVISIONS_SQL = f"""WITH s AS ({COHORT_SERIES_BY_SNAPSHOT_SQL}),
s2 AS (SELECT * FROM s WHERE snapshot_date IS NOT NULL),
snaps AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_snapshot
          FROM (SELECT DISTINCT snapshot_date FROM s2)),
earlier AS (SELECT p.snapshot_date, s2.* EXCLUDE (snapshot_date)
            FROM s2 JOIN snaps p ON p.previous_snapshot = s2.snapshot_date)
SELECT p.snapshot_date, p.previous_snapshot, coalesce(s2.ENTIDAD_UM, e.ENTIDAD_UM) AS ENTIDAD_UM,
       coalesce(s2.cohort, e.cohort) AS cohort, coalesce(s2.FECHA_INGRESO, e.FECHA_INGRESO) AS FECHA_INGRESO,
       s2.n_cases, e.n_cases AS previous_n_cases,
       CASE WHEN p.previous_snapshot IS NOT NULL THEN coalesce(s2.n_cases, 0) - coalesce(e.n_cases, 0) END AS revision
FROM s2 FULL JOIN earlier e ON e.snapshot_date = s2.snapshot_date AND e.cohort = s2.cohort
     AND e.ENTIDAD_UM IS NOT DISTINCT FROM s2.ENTIDAD_UM AND e.FECHA_INGRESO IS NOT DISTINCT FROM s2.FECHA_INGRESO
JOIN snaps p ON p.snapshot_date = coalesce(s2.snapshot_date, e.snapshot_date)"""

REVISION_LAG_SQL = f"""WITH s AS ({COHORT_SERIES_BY_SNAPSHOT_SQL}),
s2 AS (SELECT * FROM s WHERE snapshot_date IS NOT NULL),
snaps AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx,
                 count(*) OVER () AS n_snapshots
          FROM (SELECT DISTINCT snapshot_date FROM s2)),
obs AS (SELECT s2.ENTIDAD_UM, s2.cohort, s2.FECHA_INGRESO, s2.n_cases, p.idx, p.n_snapshots
        FROM s2 JOIN snaps p USING (snapshot_date)),
changes AS (
  SELECT o.ENTIDAD_UM, o.cohort, o.FECHA_INGRESO, o.idx AS change_idx, o.n_snapshots FROM obs o
  WHERE NOT EXISTS (SELECT 1 FROM obs q WHERE q.ENTIDAD_UM = o.ENTIDAD_UM AND q.cohort = o.cohort
                    AND q.FECHA_INGRESO = o.FECHA_INGRESO AND q.idx = o.idx - 1 AND q.n_cases = o.n_cases)
  UNION ALL
  SELECT o.ENTIDAD_UM, o.cohort, o.FECHA_INGRESO, o.idx + 1 AS change_idx, o.n_snapshots FROM obs o
  WHERE o.idx < o.n_snapshots
    AND NOT EXISTS (SELECT 1 FROM obs q WHERE q.ENTIDAD_UM = o.ENTIDAD_UM AND q.cohort = o.cohort
                    AND q.FECHA_INGRESO = o.FECHA_INGRESO AND q.idx = o.idx + 1)
),
settle AS (SELECT ENTIDAD_UM, cohort, FECHA_INGRESO, max(change_idx) AS idx, max(n_snapshots) AS n_snapshots
           FROM changes GROUP BY ALL),
per_day AS (
  SELECT t.ENTIDAD_UM, t.cohort, t.idx >= t.n_snapshots AS is_open,
         t.idx, CASE WHEN t.idx > 1 AND t.idx < t.n_snapshots THEN datediff('day', t.FECHA_INGRESO, p.snapshot_date) END AS lag_days
  FROM settle t LEFT JOIN snaps p ON p.idx = t.idx
)
SELECT ENTIDAD_UM, cohort, count(*) AS n_days, count(*) FILTER (WHERE is_open) AS n_open_days,
       count(*) FILTER (WHERE idx = 1 AND NOT is_open) AS n_settled_before,
       quantile_cont(lag_days, 0.5) AS median_settle_days, quantile_cont(lag_days, 0.9) AS p90_settle_days,
       max(lag_days) AS max_settle_days
FROM per_day GROUP BY ALL"""

POSITIVITY_BY_STATE_SQL = """WITH dated AS (
  SELECT *, CAST(try_strptime(substr(source_file, 1, 6), '%y%m%d') AS DATE) AS snapshot_date
  FROM case_records WHERE regexp_matches(source_file, '^[0-9]{6}')
),
newest AS (SELECT * FROM dated WHERE snapshot_date = (SELECT max(snapshot_date) FROM dated)),
d AS (
  SELECT ENTIDAD_UM, FECHA_INGRESO,
         count(CASE WHEN CLASIFICACION_FINAL IN (1, 2, 3) THEN ORIGEN END) AS n_confirmed,
         count(CASE WHEN CLASIFICACION_FINAL = 7 THEN ORIGEN END) AS n_negative
  FROM newest WHERE CLASIFICACION_FINAL IN (1, 2, 3, 7) AND FECHA_INGRESO IS NOT NULL
  GROUP BY ENTIDAD_UM, FECHA_INGRESO
),
w AS (
  SELECT *,
         count(*) OVER win AS n_rows,
         sum(n_confirmed) OVER win AS c7,
         sum(n_confirmed + n_negative) OVER win AS t7
  FROM d WINDOW win AS (PARTITION BY ENTIDAD_UM ORDER BY FECHA_INGRESO ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT ENTIDAD_UM, FECHA_INGRESO, n_confirmed, n_negative,
       CASE WHEN n_confirmed + n_negative > 0 THEN n_confirmed / (n_confirmed + n_negative) END AS positivity,
       CASE WHEN n_rows = 7 AND t7 > 0 THEN c7 / t7 END AS rolling_positivity
FROM w"""
