"""Jobs over exported daily-series files, given as the ``report_lines`` table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrends.operators.report_files import (
    cohort_of_file,
    file_rolling_mean,
    latest_report_folder,
    read_series_lines,
    sort_file_series,
)
from casetrends.plans.tables import table
from casetrends.schema import DATE_COL


def exported_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported series row: ``path, line_no, FECHA_INGRESO, n_cases``."""
    return read_series_lines(table(spark, tables_dir, "report_lines"))


def exported_series_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported series rows by path, then date, then line."""
    return sort_file_series(exported_series(spark, tables_dir))


def exported_rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exported series row with the 7-row rolling mean of its file."""
    return file_rolling_mean(exported_series(spark, tables_dir))


def newest_report_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported series of the newest report folder only."""
    return latest_report_folder(exported_series(spark, tables_dir), table(spark, tables_dir, "report_lines"))


def newest_report_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data of the newest report folder: each series with its cohort and rolling mean."""
    trends = file_rolling_mean(newest_report_series(spark, tables_dir))
    return trends.select("path", cohort_of_file().alias("cohort"), "line_no", DATE_COL, "n_cases", "rolling_mean")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

EXPORTED_SERIES_SQL = r"""WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS text FROM report_lines WHERE line_no > 1
)
SELECT path, line_no,
       CASE WHEN regexp_matches(split_part(text, ',', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(split_part(text, ',', 1) AS DATE) END AS FECHA_INGRESO,
       TRY_CAST(split_part(text, ',', 2) AS BIGINT) AS n_cases
FROM l WHERE text <> ''"""

EXPORTED_ROLLING_MEANS_SQL = f"""WITH s AS ({EXPORTED_SERIES_SQL})
SELECT path, line_no, FECHA_INGRESO, n_cases,
       CASE WHEN count(n_cases) OVER w = 7 THEN avg(n_cases) OVER w END AS rolling_mean
FROM s WINDOW w AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

_FOLDER = "CAST(try_strptime(regexp_extract(path, '([^/]*)/[^/]*$', 1), '%y%m%d') AS DATE)"

NEWEST_REPORT_SERIES_SQL = f"""WITH s AS ({EXPORTED_SERIES_SQL})
SELECT * FROM s WHERE {_FOLDER} = (SELECT max({_FOLDER}) FROM report_lines)"""

NEWEST_REPORT_TRENDS_SQL = f"""WITH s AS ({NEWEST_REPORT_SERIES_SQL})
SELECT path,
       CASE WHEN regexp_extract(path, '([^/]*)$', 1) LIKE 'sospechosos\\_%' ESCAPE '\\' THEN 'suspected'
            WHEN regexp_extract(path, '([^/]*)$', 1) LIKE 'confirmados\\_%' ESCAPE '\\' THEN 'confirmed'
            WHEN regexp_extract(path, '([^/]*)$', 1) LIKE 'negativos\\_%' ESCAPE '\\' THEN 'negative' END AS cohort,
       line_no, FECHA_INGRESO, n_cases,
       CASE WHEN count(n_cases) OVER w = 7 THEN avg(n_cases) OVER w END AS rolling_mean
FROM s WINDOW w AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

EXPORTED_SERIES_SORTED_SQL = EXPORTED_SERIES_SQL
