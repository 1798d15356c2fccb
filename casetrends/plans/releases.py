"""Jobs that compare releases with each other and with what was exported from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.operators import audit, releases, waves
from casetrends.operators.snapshots import with_snapshot_date
from casetrends.plans.tables import table
from casetrends.plans.trends import all_cohort_trends, cohort_series_by_snapshot
from casetrends.schema import SNAPSHOT_COL
from casetrends.session import checkpoint_root, fresh_work_dir
from casetrends.sources.history import CONTENT_COLUMNS, add_release, history_days, read_history


def publish_changes(cases: DataFrame, root: str) -> DataFrame:
    """Writes what each release changed and returns that list.

    ``<root>/changes`` has the records that differ and ``<root>/rows`` the new rows of added and changed ones, both
    with one folder per snapshot date, so that a user who holds one release takes only the folders after it.
    """
    spark = cases.sparkSession
    checkpoint_root(spark)
    changes = releases.release_changes(cases)
    changes.hint("rebalance", SNAPSHOT_COL).write.partitionBy(SNAPSHOT_COL).parquet(f"{root}/changes")
    stored = spark.read.schema(changes.schema).parquet(f"{root}/changes").select(*changes.columns)
    releases.changed_rows(cases, stored).hint("rebalance", SNAPSHOT_COL).write.partitionBy(SNAPSHOT_COL).parquet(f"{root}/rows")
    return stored


def release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that each release added, withdrew or changed; their new rows are written beside the list."""
    cases = with_snapshot_date(table(spark, tables_dir, "case_records"))
    return publish_changes(cases, fresh_work_dir(spark, "release_changes"))


def expected_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state's trends of the newest release, corrected for cases that are still to be reported."""
    checkpoint_root(spark)
    return releases.expected_series(cohort_series_by_snapshot(spark, tables_dir))


def audit_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which an exported series file and the stored case table disagree."""
    return audit.audit_exports(table(spark, tables_dir, "report_lines"), cohort_series_by_snapshot(spark, tables_dir), table(spark, tables_dir, "states"))


def epidemic_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, peak and end of the waves of every state and cohort in the newest release."""
    return waves.epidemic_waves(all_cohort_trends(spark, tables_dir))


def add_new_releases(cases: DataFrame, root: str) -> int:
    """Adds the releases of a case table that are newer than the history under ``root``; returns how many."""
    dated = with_snapshot_date(cases)
    known = history_days(root)
    days = dated.select(SNAPSHOT_COL).distinct().where(F.col(SNAPSHOT_COL).isNotNull())
    days = sorted(r[0] for r in days.collect())  # one per publication day
    new = [d for d in days if not known or d > known[-1]]
    for day in new:
        # The file name's beginning reaches the scan, so that other releases are not read.
        add_release(dated.where(F.col("source_file").startswith(f"{day:%y%m%d}") & (F.col(SNAPSHOT_COL) == F.lit(day))), root, day)
    return len(new)


def case_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every case record with the releases that hold it, from a history that takes one release at a time."""
    root = fresh_work_dir(spark, "case_history")
    add_new_releases(table(spark, tables_dir, "case_records"), root)
    return read_history(spark, root)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_SERIES = """dated AS (
  SELECT *, CAST(try_strptime(substr(source_file, 1, 6), '%y%m%d') AS DATE) AS snapshot_date
  FROM case_records WHERE regexp_matches(source_file, '^[0-9]{6}')
),
series AS (
  SELECT snapshot_date, ENTIDAD_UM,
         CASE WHEN CLASIFICACION_FINAL IN (1, 2, 3) THEN 'confirmed' WHEN CLASIFICACION_FINAL = 6 THEN 'suspected' ELSE 'negative' END AS cohort,
         FECHA_INGRESO, count(*) AS n_cases
  FROM dated WHERE CLASIFICACION_FINAL IN (1, 2, 3, 6, 7) AND FECHA_INGRESO IS NOT NULL AND snapshot_date IS NOT NULL
  GROUP BY ALL
)"""

EXPECTED_TRENDS_SQL = f"""WITH {_SERIES},
latest AS (SELECT * FROM series WHERE snapshot_date = (SELECT max(snapshot_date) FROM dated)),
earlier AS (SELECT DISTINCT snapshot_date FROM dated WHERE snapshot_date < (SELECT max(snapshot_date) FROM dated)),
ages AS (SELECT DISTINCT cohort, snapshot_date - FECHA_INGRESO AS age FROM latest),
complete AS (
  SELECT cohort, age,
         sum((SELECT coalesce(sum(n_cases), 0) FROM series s WHERE s.snapshot_date = e.snapshot_date AND s.cohort = a.cohort AND s.FECHA_INGRESO = e.snapshot_date - CAST(a.age AS INTEGER))) AS n_then,
         sum((SELECT coalesce(sum(n_cases), 0) FROM latest s WHERE s.cohort = a.cohort AND s.FECHA_INGRESO = e.snapshot_date - CAST(a.age AS INTEGER))) AS n_now
  FROM ages a CROSS JOIN earlier e GROUP BY cohort, age
),
expected AS (
  SELECT ENTIDAD_UM, cohort, FECHA_INGRESO, n_cases, n_then / nullif(n_now, 0) AS completeness, n_cases / nullif(n_then / nullif(n_now, 0), 0) AS expected_cases
  FROM latest LEFT JOIN complete USING (cohort) WHERE complete.age IS NULL OR complete.age = snapshot_date - FECHA_INGRESO
)
SELECT *, CASE WHEN count(expected_cases) OVER w = 7 THEN avg(expected_cases) OVER w END AS rolling_mean
FROM expected WINDOW w AS (PARTITION BY ENTIDAD_UM, cohort ORDER BY FECHA_INGRESO ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

AUDIT_EXPORTS_SQL = f"""WITH {_SERIES},
named AS (
  SELECT snapshot_date, cohort, CASE WHEN ENTIDAD_UM = 9 THEN 'cdmx' ELSE coalesce(lower(abbreviation), CAST(ENTIDAD_UM AS VARCHAR)) END AS name,
         FECHA_INGRESO, sum(n_cases) AS stored
  FROM series LEFT JOIN states ON state_code = ENTIDAD_UM GROUP BY ALL
),
files AS (
  SELECT DISTINCT path, regexp_extract(path, '([^/_]*)_([^/]*)_([0-9]{{6}})\\.csv$', ['label', 'name', 'day']) AS part FROM report_lines
),
due AS (
  SELECT path, FECHA_INGRESO, stored FROM files JOIN named
    ON part.name = name AND try_strptime(part.day, '%y%m%d') = snapshot_date
   AND cohort = CASE part.label WHEN 'confirmados' THEN 'confirmed' WHEN 'sospechosos' THEN 'suspected' WHEN 'negativos' THEN 'negative' END
),
found AS (
  SELECT path, CAST(split_part(text, ',', 1) AS DATE) AS FECHA_INGRESO, sum(CAST(split_part(text, ',', 2) AS BIGINT)) AS exported
  FROM (SELECT path, rtrim(line, chr(13)) AS text FROM report_lines WHERE line_no > 1) WHERE text <> '' GROUP BY ALL
)
SELECT path, FECHA_INGRESO, CAST(exported AS BIGINT) AS exported, CAST(stored AS BIGINT) AS stored
FROM due FULL JOIN found USING (path, FECHA_INGRESO) WHERE exported IS DISTINCT FROM stored"""


_CONTENT = ", ".join(CONTENT_COLUMNS)

CASE_HISTORY_SQL = f"""WITH dated AS (
  SELECT *, CAST(try_strptime(substr(source_file, 1, 6), '%y%m%d') AS DATE) AS snapshot_date
  FROM case_records WHERE regexp_matches(source_file, '^[0-9]{{6}}')
),
days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS k FROM (SELECT DISTINCT snapshot_date FROM dated WHERE snapshot_date IS NOT NULL)),
held AS (SELECT {_CONTENT}, snapshot_date, k, count(*) AS copies FROM dated JOIN days USING (snapshot_date) GROUP BY ALL),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY {_CONTENT}, copies ORDER BY k) AS run FROM held)
SELECT {_CONTENT}, copies, min(snapshot_date) AS valid_from, nullif(max(snapshot_date), (SELECT max(snapshot_date) FROM days)) AS valid_to
FROM runs GROUP BY {_CONTENT}, copies, run"""
