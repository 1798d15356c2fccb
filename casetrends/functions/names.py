"""Snapshot ids, dates and names as Column expressions.

A snapshot is one dated national release. Its id is the six digits yyMMdd that
lead the case file's name, ``<yyMMdd>COVID19MEXICO.csv``; report folders carry
the same id. Everything here is a JVM-side expression, so it stays inside
whole-stage code generation and never reads the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetrends.schema import CASE_FILE_PATTERN, CASE_FILE_SUFFIX


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """The last segment of a slash-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def is_case_file(path: str | Column) -> Column:
    """True when the path's last segment is six digits then COVID19MEXICO.csv."""
    return file_name(path).rlike(CASE_FILE_PATTERN)


def snapshot_id(path: str | Column) -> Column:
    """The six-digit id of a case file path, or NULL for any other path.

    Only the file name counts, so digits in folder names never make an id.
    """
    name = file_name(path)
    return F.when(name.rlike(CASE_FILE_PATTERN), F.substring(name, 1, 6))


def snapshot_date(snapshot_id_col: str | Column) -> Column:
    """Reads a six-digit id as yyMMdd (years 2000-2099); NULL when it is no valid date."""
    sid = _col(snapshot_id_col)
    return F.when(sid.rlike(r"^[0-9]{6}$"), F.try_to_date(sid, "yyMMdd"))


def snapshot_date_from_source(source_file: str | Column) -> Column:
    """The snapshot date of a stored case row: the yyMMdd digits leading its source file name."""
    return snapshot_date(F.regexp_extract(_col(source_file), r"^([0-9]{6})", 1))


def publication_day(ts: str | Column, cutoff_hour: int = 21) -> Column:
    """The release a run at local time ``ts`` should use.

    Before ``cutoff_hour`` o'clock the newest release is the previous day's; from
    the cut-off on it is the same day's. ``ts`` should be a timestamp without
    zone, so the answer does not depend on the session time zone.
    """
    t = _col(ts)
    day = F.to_date(t)
    return F.when(F.hour(t) < cutoff_hour, F.date_sub(day, 1)).otherwise(day)


def snapshot_name(day: str | Column, prefix: str = "", suffix: str = CASE_FILE_SUFFIX) -> Column:
    """Formats a date as ``prefix + yyMMdd + suffix``; the inverse of ``snapshot_id``."""
    return F.concat(F.lit(prefix), F.date_format(_col(day), "yyMMdd"), F.lit(suffix))
