"""The lines of exported daily-series files.

An export file is ``<S>/<label>_<name>_<S>.csv`` for snapshot id ``S``: line 1
is ``FECHA_INGRESO,ORIGEN``, then one ``yyyy-MM-dd,<count>`` line per day in
ascending date order. Every requested file gets its header, so an empty series
still yields a file.

The lines are built from the aggregated series (one row per series and day),
never from case rows, so this stays small however large the case table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrends.operators.report_files import number_lines
from casetrends.operators.sizing import broadcast_if_small
from casetrends.schema import COHORTS, DATE_COL, SERIES_HEADER, STATE_COL, STATE_EXPORT_NAMES


def export_file_name(label: Column, name: Column, snapshot: str) -> Column:
    return F.concat(F.lit(f"{snapshot}/"), label, F.lit("_"), name, F.lit(f"_{snapshot}.csv"))


def state_export_names(states: DataFrame) -> DataFrame:
    """``ENTIDAD_UM, state_name``: a state's lower-case abbreviation, with the fixed
    names of ``STATE_EXPORT_NAMES`` first and the code itself when there is no abbreviation."""
    code = F.col("state_code")
    name = F.coalesce(F.lower("abbreviation"), code.cast("string"))
    for c, fixed in STATE_EXPORT_NAMES.items():
        name = F.when(code == F.lit(c), F.lit(fixed)).otherwise(name)
    return states.select(code.cast("bigint").alias(STATE_COL), name.alias("state_name"))


def cohort_files(states_present: DataFrame, snapshot: str, cohorts=COHORTS) -> DataFrame:
    """``ENTIDAD_UM, cohort, file`` for every state row and cohort.

    ``states_present`` has ``ENTIDAD_UM`` and ``state_name``, one row per state.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("cohort"), F.lit(lbl).alias("label")) for n, _, lbl in cohorts])
    return states_present.select(STATE_COL, "state_name", F.explode(pairs).alias("c")).select(
        STATE_COL,
        F.col("c.cohort").alias("cohort"),
        export_file_name(F.col("c.label"), F.col("state_name"), snapshot).alias("file"),
    )


def export_lines(series: DataFrame, files: DataFrame, keys: Sequence[str] = (STATE_COL, "cohort")) -> DataFrame:
    """``file, line_no, line`` of every export file.

    ``series`` has ``*keys, FECHA_INGRESO, n_cases``; ``files`` maps ``keys`` to
    ``file`` and lists every file to write, with or without data.
    """
    keys = list(keys)
    header = files.select("file", F.lit(1).cast("bigint").alias("line_no"), F.lit(SERIES_HEADER).alias("line"))
    data = series.join(broadcast_if_small(files.select(*keys, "file")), keys)
    body = number_lines(data, "file", DATE_COL, first=2).select(
        "file",
        "line_no",
        F.concat(F.date_format(DATE_COL, "yyyy-MM-dd"), F.lit(","), F.col("n_cases").cast("string")).alias("line"),
    )
    return header.unionByName(body)


def write_series_csv(series: DataFrame, out_dir: str, file: str) -> tuple[int, int]:
    """Writes one series (``FECHA_INGRESO, n_cases``) as ``out_dir/file``: the header,
    then one line per day in date order. Returns the files and lines written."""
    from casetrends.sources.files import run_writes, write_line_files

    spark = series.sparkSession
    keyed = series.select(F.lit(0).alias("__series"), DATE_COL, "n_cases")
    files = spark.createDataFrame([(0, file)], "__series int, file string")
    return run_writes(write_line_files(export_lines(keyed, files, keys=("__series",)), out_dir))
