"""Readers from storage to typed tables: case files (plain or zipped) and exported series.

These compose the line readers of :mod:`casetrends.sources.files` and
:mod:`casetrends.sources.archives` with the parsers that type the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.operators.report_files import read_series_lines
from casetrends.sources.archives import read_zip_lines
from casetrends.sources.files import read_landed_files, read_line_files
from casetrends.sources.landed import read_case_lines


def read_cases_csv(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Typed case rows, with ``path`` and ``line_no``, of every valid case file under ``path``."""
    return read_case_lines(read_landed_files(spark, path, glob))


def read_cases_zip(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Typed case rows of every valid case file inside the ZIP archives under ``path``."""
    return read_case_lines(read_zip_lines(spark, path, glob))


def read_series_csv(spark: SparkSession, path: str, glob: str = "*/*.csv") -> DataFrame:
    """``path, line_no, FECHA_INGRESO, n_cases`` of the exported series files under ``path``."""
    lines = read_line_files(spark, path, glob)
    return read_series_lines(lines.select(F.col("file").alias("path"), "line_no", "line"))
