"""Daily export jobs: the cohort series of the newest snapshot written as CSV files.

Each job finds the newest snapshot ``S`` of ``case_records``, counts the rows of
each requested state and cohort per admission day, and writes one file
``S/<label>_<name>_S.csv`` per state and cohort under the export folder. The
files are then read back and returned line by line (``file, line_no, line``),
so the result is what a reader of the folder sees.

Counting is the usual partial aggregate before one shuffle; the file lines are
built from the aggregated series (one row per day and file), so the writing
tasks handle a few hundred lines per file however large the case table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends.operators.exports import cohort_files, export_lines, state_export_names
from casetrends.operators.filters import filter_state
from casetrends.operators.series import cohort_series
from casetrends.operators.sizing import broadcast_if_small
from casetrends.operators.snapshots import newest_case_snapshot
from casetrends.plans.tables import table
from casetrends.schema import COHORTS, DEFAULT_STATE, STATE_COL, STATE_EXPORT_NAMES
from casetrends.session import fresh_work_dir
from casetrends.sources.files import read_written_files, write_line_files

LINES_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)


def export_series_files(
    cases: DataFrame,
    out_dir: str,
    states: DataFrame | None = None,
    state: int | None = DEFAULT_STATE,
    cohorts=COHORTS,
) -> DataFrame:
    """Writes the cohort series of the newest snapshot of ``cases`` under ``out_dir``.

    ``state`` selects one state; ``None`` exports every state present in the
    newest snapshot, named by ``states`` (``state_code, abbreviation``). A file
    of the same name is replaced. Returns the written lines.
    """
    spark = cases.sparkSession
    newest = newest_case_snapshot(cases)
    if newest is None:
        return spark.createDataFrame([], LINES_SCHEMA)
    sid = newest.strftime("%y%m%d")
    rows = cases.where(F.col("source_file").startswith(sid) & F.col("source_file").rlike(r"^[0-9]{6}"))
    if state is not None:
        rows = filter_state(rows, state)
        name = STATE_EXPORT_NAMES.get(state, str(state))
        present = spark.createDataFrame([(state, name)], f"{STATE_COL} bigint, state_name string")
    else:
        codes = rows.select(STATE_COL).distinct()
        names = state_export_names(states) if states is not None else None
        if names is None:
            present = codes.select(STATE_COL, F.col(STATE_COL).cast("string").alias("state_name"))
        else:
            present = codes.join(broadcast_if_small(names), STATE_COL, "left").select(
                STATE_COL, F.coalesce("state_name", F.col(STATE_COL).cast("string")).alias("state_name")
            )
    series = cohort_series(rows, state=state, cohorts=cohorts)
    files = cohort_files(present, sid, cohorts)
    status = write_line_files(export_lines(series, files), out_dir)
    return read_written_files(spark, out_dir, status)


def _cohort(name: str) -> Sequence[tuple]:
    return [c for c in COHORTS if c[0] == name]


def _export(spark: SparkSession, tables_dir: str, cohorts, state: int | None = DEFAULT_STATE, states=None) -> DataFrame:
    out = fresh_work_dir(spark, "exports")
    return export_series_files(table(spark, tables_dir, "case_records"), out, states=states, state=state, cohorts=cohorts)


def export_suspected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes state 9's suspected series of the newest snapshot; returns its lines."""
    return _export(spark, tables_dir, _cohort("suspected"))


def export_confirmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes state 9's confirmed series of the newest snapshot; returns its lines."""
    return _export(spark, tables_dir, _cohort("confirmed"))


def export_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes state 9's negative series of the newest snapshot; returns its lines."""
    return _export(spark, tables_dir, _cohort("negative"))


def export_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes state 9's three cohort series of the newest snapshot; returns their lines."""
    return _export(spark, tables_dir, COHORTS)


def export_all_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the three cohort series of every state of the newest snapshot; returns their lines."""
    return _export(spark, tables_dir, COHORTS, state=None, states=table(spark, tables_dir, "states"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_LABELS = {name: label for name, _, label in COHORTS}
_CODES = {name: codes for name, codes, _ in COHORTS}


def _export_sql(cohorts: Sequence[str], state: int | None) -> str:
    files = ", ".join(f"('{c}', '{_LABELS[c]}')" for c in cohorts)
    cohort_case = " ".join(
        f"WHEN CLASIFICACION_FINAL IN ({', '.join(map(str, _CODES[c]))}) THEN '{c}'" for c in cohorts
    )
    where_state = f"AND ENTIDAD_UM = {state}" if state is not None else ""
    if state is not None:
        names = f"SELECT {state}::BIGINT AS ENTIDAD_UM, 'cdmx' AS state_name"
    else:
        names = """SELECT p.ENTIDAD_UM,
       CASE WHEN p.ENTIDAD_UM = 9 THEN 'cdmx'
            ELSE coalesce(lower(st.abbreviation), CAST(p.ENTIDAD_UM AS VARCHAR)) END AS state_name
FROM (SELECT DISTINCT ENTIDAD_UM FROM newest) p LEFT JOIN states st ON st.state_code = p.ENTIDAD_UM"""
    return f"""WITH dated AS (
  SELECT *, CAST(try_strptime(substr(source_file, 1, 6), '%y%m%d') AS DATE) AS snapshot_date
  FROM case_records WHERE regexp_matches(source_file, '^[0-9]{{6}}')
),
newest AS (SELECT * FROM dated WHERE snapshot_date = (SELECT max(snapshot_date) FROM dated)),
sid AS (SELECT strftime(max(snapshot_date), '%y%m%d') AS S FROM dated HAVING max(snapshot_date) IS NOT NULL),
names AS ({names}),
labels AS (SELECT * FROM (VALUES {files}) t(cohort, label)),
f AS (SELECT n.ENTIDAD_UM, l.cohort, sid.S || '/' || l.label || '_' || n.state_name || '_' || sid.S || '.csv' AS file
      FROM names n, labels l, sid),
c AS (
  SELECT ENTIDAD_UM, CASE {cohort_case} END AS cohort, FECHA_INGRESO, ORIGEN
  FROM newest WHERE FECHA_INGRESO IS NOT NULL {where_state}
),
s AS (
  SELECT ENTIDAD_UM, cohort, FECHA_INGRESO, count(ORIGEN) AS n_cases
  FROM c WHERE cohort IS NOT NULL GROUP BY ENTIDAD_UM, cohort, FECHA_INGRESO
)
SELECT file, 1::BIGINT AS line_no, 'FECHA_INGRESO,ORIGEN' AS line FROM f
UNION ALL
SELECT f.file, (row_number() OVER (PARTITION BY f.file ORDER BY s.FECHA_INGRESO) + 1)::BIGINT,
       strftime(s.FECHA_INGRESO, '%Y-%m-%d') || ',' || CAST(s.n_cases AS VARCHAR)
FROM s JOIN f USING (ENTIDAD_UM, cohort)"""


EXPORT_SUSPECTED_SQL = _export_sql(["suspected"], DEFAULT_STATE)
EXPORT_CONFIRMED_SQL = _export_sql(["confirmed"], DEFAULT_STATE)
EXPORT_NEGATIVE_SQL = _export_sql(["negative"], DEFAULT_STATE)
EXPORT_STATE_SQL = _export_sql(["suspected", "confirmed", "negative"], DEFAULT_STATE)
EXPORT_ALL_STATES_SQL = _export_sql(["suspected", "confirmed", "negative"], None)
