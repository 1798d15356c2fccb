"""Exported daily-series files read back as rows.

An export is a CSV file ``<yyMMdd>/<label>_<state>_<yyMMdd>.csv`` whose first
line is the header ``FECHA_INGRESO,ORIGEN`` and whose other lines are
``yyyy-MM-dd,<count>`` in ascending date order. Input here is a DataFrame of
lines ``(path, line_no, line)``; each path is one file and one series.

Every operation keys on ``path``: parsing is a per-row projection, the newest
report folder is one small aggregate, and rolling means are windows partitioned
by file, so a window holds one series (one row per calendar day at most).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.functions.fields import parse_date_field, parse_integer_field
from casetrends.functions.names import snapshot_date
from casetrends.operators.series import rolling_mean
from casetrends.schema import COHORTS, DATE_COL


def read_series_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, FECHA_INGRESO, n_cases`` of every data line of every export.

    A trailing carriage return is dropped; empty lines and line 1, the header,
    are skipped, so a file of only a header gives no rows.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (
        lines.where(F.col("line_no") > 1)
        .select("path", "line_no", text.alias("text"))
        .where(F.col("text") != "")
        .select(
            "path",
            "line_no",
            parse_date_field(F.split_part("text", F.lit(","), F.lit(1))).alias(DATE_COL),
            parse_integer_field(F.split_part("text", F.lit(","), F.lit(2))).alias("n_cases"),
        )
    )


def report_folder_date(path: str = "path"):
    """The date of an export's folder: its path's second-to-last segment read as yyMMdd."""
    return snapshot_date(F.regexp_extract(F.col(path), r"([^/]*)/[^/]*$", 1))


def latest_report_folder(series: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows whose file lies in a folder of the newest folder date, over all batches.

    ``lines`` are the raw lines of all exports: a newest folder whose files hold
    only headers has no series rows, and then neither has the result.
    """
    newest = lines.agg(F.max(report_folder_date())).first()[0]
    if newest is None:
        return series.where(F.lit(False))
    return series.where(report_folder_date() == F.lit(newest))


def cohort_of_file(path: str = "path"):
    """The cohort named by an export's file name prefix, NULL for any other name."""
    name = F.regexp_extract(F.col(path), r"([^/]*)$", 1)
    expr = None
    for cohort, _, label in COHORTS:
        cond = name.startswith(f"{label}_")
        expr = F.when(cond, F.lit(cohort)) if expr is None else expr.when(cond, F.lit(cohort))
    return expr


def file_rolling_mean(series: DataFrame, size: int = 7) -> DataFrame:
    """Adds the ``size``-row rolling mean of ``n_cases`` within each file, in line order."""
    return rolling_mean(series, value_col="n_cases", order_col="line_no", size=size, by=("path",))


def sort_file_series(series: DataFrame) -> DataFrame:
    """Series rows by path, then date, then line number."""
    return series.orderBy("path", DATE_COL, "line_no")


def number_lines(df: DataFrame, by: str, order: str, first: int = 1) -> DataFrame:
    """Adds ``line_no`` counting from ``first`` within each ``by`` group in ``order``."""
    w = Window.partitionBy(by).orderBy(order)
    return df.withColumn("line_no", (F.row_number().over(w) + (first - 1)).cast("bigint"))
