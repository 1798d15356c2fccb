"""Daily series and their rolling means.

A series counts case rows per admission day. It is sparse: a day without cases
has no row, and the rolling mean runs over rows, not calendar days. The count is
``count(ORIGEN)``, the number of non-null values of the counted column, never a
sum of its codes and never a distinct count: repeated rows count again.

Counting is a partial (map-side) hash aggregate followed by a shuffle of one row
per key and task, so a state holding a third of all rows costs no more shuffle
than a small one. Windows run only on the aggregated series, which hold one row
per day, partitioned by their series keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrends.operators.filters import class_predicate, filter_cohort
from casetrends.schema import COHORTS, COUNT_COL, DATE_COL, DEFAULT_STATE, STATE_COL


def daily_count(df: DataFrame, date_col: str = DATE_COL, count_col: str = COUNT_COL, by: Sequence[str] = ()) -> DataFrame:
    """``n_cases`` per ``by`` keys and date; rows with a NULL date form no group."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(*by, date_col)
        .agg(F.count(count_col).alias("n_cases"))
    )


def cohort_column(cohorts=COHORTS) -> Column:
    """The cohort name of a row by its final classification, NULL for codes in no cohort.

    The code sets must be disjoint, as the catalog's are.
    """
    expr = None
    for name, codes, _ in cohorts:
        expr = F.when(class_predicate(codes), F.lit(name)) if expr is None else expr.when(class_predicate(codes), F.lit(name))
    return expr


def cohort_series(df: DataFrame, state: int | None = DEFAULT_STATE, by: Sequence[str] = (), cohorts=COHORTS) -> DataFrame:
    """All cohort series from one scan, in long form.

    Returns ``*by, ENTIDAD_UM, cohort, FECHA_INGRESO, n_cases``. ``state=None``
    covers every state. Rows in no cohort are dropped before the aggregate.
    """
    codes = sorted({c for _, cs, _ in cohorts for c in cs})
    rows = filter_cohort(df, codes, state)
    return daily_count(rows.withColumn("cohort", cohort_column(cohorts)), by=(*by, STATE_COL, "cohort"))


def rolling_mean(df: DataFrame, value_col: str = "n_cases", order_col: str = DATE_COL, size: int = 7, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``rolling_mean``: the mean of the current and ``size - 1`` preceding rows.

    The mean is NULL until ``size`` values exist. The order key must be unique
    within each series. Without ``by`` the window runs in a single partition, which
    is right only for one short series.
    """
    w = Window.partitionBy(*by).orderBy(order_col).rowsBetween(1 - size, 0)
    v = F.col(value_col)
    return df.withColumn("rolling_mean", F.when(F.count(v).over(w) == size, F.avg(v).over(w)))


def sort_series(df: DataFrame, by: Sequence[str] = (), date_col: str = DATE_COL, tie: Sequence[str] = ()) -> DataFrame:
    """Orders a series by its keys, then by date ascending."""
    return df.orderBy(*by, date_col, *tie)


def positivity(df: DataFrame, by: Sequence[str] = (STATE_COL,), size: int = 7) -> DataFrame:
    """Daily positivity: confirmed over confirmed plus negative cases per admission day.

    Returns ``*by, FECHA_INGRESO, n_confirmed, n_negative, positivity,
    rolling_positivity``; cases are counted as in :func:`daily_count`. The rolling
    ratio divides the sums over the current and ``size - 1`` preceding rows, and
    is NULL until ``size`` rows exist. Rows of other classifications are dropped
    before the one partial aggregate.
    """
    codes = {name: codes for name, codes, _ in COHORTS}
    conf, neg = class_predicate(codes["confirmed"]), class_predicate(codes["negative"])
    rows = df.where((conf | neg) & F.col(DATE_COL).isNotNull())
    daily = rows.groupBy(*by, DATE_COL).agg(
        F.count(F.when(conf, F.col(COUNT_COL))).alias("n_confirmed"),
        F.count(F.when(neg, F.col(COUNT_COL))).alias("n_negative"),
    )
    tested = F.col("n_confirmed") + F.col("n_negative")
    w = Window.partitionBy(*by).orderBy(DATE_COL).rowsBetween(1 - size, 0)
    rolled_tested = F.sum(tested).over(w)
    return daily.select(
        *by,
        DATE_COL,
        "n_confirmed",
        "n_negative",
        F.when(tested > 0, F.col("n_confirmed") / tested).alias("positivity"),
        F.when((F.count(F.lit(1)).over(w) == size) & (rolled_tested > 0), F.sum("n_confirmed").over(w) / rolled_tested).alias(
            "rolling_positivity"
        ),
    )
