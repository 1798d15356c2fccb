"""Jobs that store the case table partitioned by state and read it back.

Each run writes under a fresh folder of the session's shared work area, so
repeated runs never see each other's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrends.plans.tables import table
from casetrends.schema import DEFAULT_STATE
from casetrends.session import fresh_work_dir
from casetrends.sources.store import read_partitioned, read_schema_sidecar, write_partitioned


def _stored_cases(spark: SparkSession, tables_dir: str) -> str:
    path = fresh_work_dir(spark, "cases_by_state")
    write_partitioned(table(spark, tables_dir, "case_records"), path)
    return path


def stored_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every case row partitioned by state and returns the whole store read back."""
    return read_partitioned(spark, _stored_cases(spark, tables_dir))


def stored_state_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the case table partitioned by state and reads back state 9's directory only."""
    return read_partitioned(spark, _stored_cases(spark, tables_dir), state=DEFAULT_STATE)


def stored_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the case table partitioned by state and returns the columns its schema sidecar lists."""
    columns = read_schema_sidecar(_stored_cases(spark, tables_dir))
    return spark.createDataFrame(columns, "position int, column_name string, data_type string")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

STORED_CASES_SQL = "SELECT * FROM case_records"
STORED_STATE_CASES_SQL = f"SELECT * FROM case_records WHERE ENTIDAD_UM = {DEFAULT_STATE}"
STORED_SCHEMA_SQL = """SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, column_name,
       CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type = 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'case_records' AND column_name <> 'ENTIDAD_UM'"""
