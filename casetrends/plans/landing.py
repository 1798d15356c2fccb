"""Jobs over landed case files, given as the ``landed_lines`` table of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrends.plans.tables import table
from casetrends.session import fresh_work_dir
from casetrends.sources.landed import (
    PROBLEM_SCHEMA,
    apply_schema,
    describe_headers,
    parse_dates,
    quarantine_files,
    read_case_lines,
    validate_case_files,
)


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landed_lines")


def typed_case_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed case rows of every valid landed case file, with path and line number; problems of the others are written to a report."""
    return read_case_lines(landed_lines(spark, tables_dir), report=fresh_work_dir(spark, "refused_files"))


def typed_integer_and_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer and text columns of every valid landed case file; problems of the others are written to a report."""
    return apply_schema(landed_lines(spark, tables_dir), report=fresh_work_dir(spark, "refused_files"))


def landed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four dates of every data line of every landed case file, valid or not."""
    return parse_dates(landed_lines(spark, tables_dir))


def landed_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem that makes a landed case file unloadable; these files are copied to a quarantine folder."""
    root = fresh_work_dir(spark, "quarantine")
    return check_landed(landed_lines(spark, tables_dir), root)


def check_landed(lines: DataFrame, root: str) -> DataFrame:
    """Writes the problems of landed files to ``root/problems`` and the files that have any to ``root/files``."""
    validate_case_files(lines).write.parquet(f"{root}/problems")
    problems = lines.sparkSession.read.schema(PROBLEM_SCHEMA).parquet(f"{root}/problems")
    quarantine_files(lines, problems, f"{root}/files")
    return problems


def landed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header of each landed case file against the declared columns."""
    return describe_headers(landed_lines(spark, tables_dir))
