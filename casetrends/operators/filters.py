"""Row filters and projections of the case table.

Each is a ``DataFrame -> DataFrame`` function for ``DataFrame.transform``. The
predicates are plain comparisons and ``IN`` lists, so Catalyst pushes them into
the Parquet scan (``PushedFilters``) and, on a store partitioned by state,
prunes whole directories (``PartitionFilters``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrends.schema import CLASS_COL, COHORT_CODES, COUNT_COL, DATE_COL, DEFAULT_STATE, STATE_COL


def state_predicate(state: int = DEFAULT_STATE) -> Column:
    """The state of the medical unit; where the patient lives plays no part."""
    return F.col(STATE_COL) == F.lit(state)


def class_predicate(codes: Iterable[int]) -> Column:
    codes = tuple(codes)
    if len(codes) == 1:
        return F.col(CLASS_COL) == F.lit(codes[0])
    return F.col(CLASS_COL).isin(*codes)


def filter_state(df: DataFrame, state: int = DEFAULT_STATE) -> DataFrame:
    """Rows of one state, all columns unchanged."""
    return df.where(state_predicate(state))


def filter_suspected(df: DataFrame) -> DataFrame:
    """Suspected cases: final classification 6."""
    return df.where(class_predicate(COHORT_CODES["suspected"]))


def filter_confirmed(df: DataFrame) -> DataFrame:
    """Confirmed cases: final classification 1, 2 or 3."""
    return df.where(class_predicate(COHORT_CODES["confirmed"]))


def filter_negative(df: DataFrame) -> DataFrame:
    """Negative cases: final classification 7."""
    return df.where(class_predicate(COHORT_CODES["negative"]))


def filter_cohort(df: DataFrame, codes: Iterable[int] = COHORT_CODES["confirmed"], state: int | None = DEFAULT_STATE) -> DataFrame:
    """State and classification in one predicate, applied during the scan."""
    pred = class_predicate(codes)
    if state is not None:
        pred = state_predicate(state) & pred
    return df.where(pred)


def project_series_input(df: DataFrame) -> DataFrame:
    """Only the admission date and the counted column."""
    return df.select(DATE_COL, COUNT_COL)
