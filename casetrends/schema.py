"""The case table's declared schema, the cohort catalog and naming rules.

A case file binds its fields to these columns by header name. The order of
``CASE_COLUMNS`` is the canonical column order of every typed case table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of a case file.
TEXT_COLUMNS = ("ID_REGISTRO", "PAIS_NACIONALIDAD", "PAIS_ORIGEN")

# Date columns of a case file, written yyyy-MM-dd.
DATE_COLUMNS = ("FECHA_ACTUALIZACION", "FECHA_INGRESO", "FECHA_SINTOMAS", "FECHA_DEF")

# The 40 declared columns in declaration order: 33 integers, 3 texts, 4 dates.
CASE_COLUMNS = (
    "ID_REGISTRO",
    "ORIGEN",
    "SECTOR",
    "ENTIDAD_UM",
    "SEXO",
    "ENTIDAD_NAC",
    "ENTIDAD_RES",
    "MUNICIPIO_RES",
    "TIPO_PACIENTE",
    "INTUBADO",
    "NEUMONIA",
    "EDAD",
    "NACIONALIDAD",
    "EMBARAZO",
    "HABLA_LENGUA_INDIG",
    "INDIGENA",
    "DIABETES",
    "EPOC",
    "ASMA",
    "INMUSUPR",
    "HIPERTENSION",
    "OTRA_COM",
    "CARDIOVASCULAR",
    "OBESIDAD",
    "RENAL_CRONICA",
    "TABAQUISMO",
    "OTRO_CASO",
    "TOMA_MUESTRA_LAB",
    "RESULTADO_LAB",
    "TOMA_MUESTRA_ANTIGENO",
    "RESULTADO_ANTIGENO",
    "CLASIFICACION_FINAL",
    "MIGRANTE",
    "PAIS_NACIONALIDAD",
    "PAIS_ORIGEN",
    "UCI",
    "FECHA_ACTUALIZACION",
    "FECHA_INGRESO",
    "FECHA_SINTOMAS",
    "FECHA_DEF",
)

INTEGER_COLUMNS = tuple(c for c in CASE_COLUMNS if c not in TEXT_COLUMNS and c not in DATE_COLUMNS)
TYPED_COLUMNS = tuple(c for c in CASE_COLUMNS if c not in DATE_COLUMNS)


def spark_type(column: str) -> T.DataType:
    if column in TEXT_COLUMNS:
        return T.StringType()
    if column in DATE_COLUMNS:
        return T.DateType()
    return T.LongType()


CASE_SCHEMA = T.StructType([T.StructField(c, spark_type(c), True) for c in CASE_COLUMNS])

# Columns the daily series use.
STATE_COL = "ENTIDAD_UM"
CLASS_COL = "CLASIFICACION_FINAL"
DATE_COL = "FECHA_INGRESO"
COUNT_COL = "ORIGEN"
SNAPSHOT_COL = "snapshot_date"

# The state of the reports by default: Mexico City.
DEFAULT_STATE = 9

# Cohorts by final classification: name, codes and export label.
COHORTS = (
    ("confirmed", (1, 2, 3), "confirmados"),
    ("suspected", (6,), "sospechosos"),
    ("negative", (7,), "negativos"),
)
COHORT_CODES = {name: codes for name, codes, _ in COHORTS}
COHORT_LABELS = {name: label for name, _, label in COHORTS}

# Header of an exported daily series; the count keeps the name of the counted column.
SERIES_HEADER = "FECHA_INGRESO,ORIGEN"

# Case files are named <yyMMdd>COVID19MEXICO.csv.
CASE_FILE_SUFFIX = "COVID19MEXICO.csv"
CASE_FILE_PATTERN = r"^[0-9]{6}COVID19MEXICO\.csv$"

# Export name used for Mexico City instead of its catalog abbreviation.
STATE_EXPORT_NAMES = {9: "cdmx"}
