"""Checking exported daily series against the counts they should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrends.functions.names import file_name, snapshot_date
from casetrends.operators.exports import state_export_names
from casetrends.operators.report_files import cohort_of_file, read_series_lines
from casetrends.operators.sizing import broadcast_if_small
from casetrends.schema import DATE_COL, SNAPSHOT_COL, STATE_COL

_FILE_NAME = r"^[^_]*_(.*)_([0-9]{6})\.csv$"


def audit_exports(lines: DataFrame, series: DataFrame, states: DataFrame) -> DataFrame:
    """Every day on which an exported file and the stored counts disagree: ``path, FECHA_INGRESO, exported, stored``.

    ``lines`` are those of the exports (``path, line_no, line``); a file's name ``<label>_<state>_<yyMMdd>.csv`` tells
    which series it should hold, even if it is a header alone. ``series`` has the counts of all releases
    (``snapshot_date, ENTIDAD_UM, cohort, FECHA_INGRESO, n_cases``). States that share a name are added up, as are
    days that a file repeats. A day that only one side has is null on the other. Files whose name fits no stored
    series have no stored days.
    """
    names = state_export_names(states)
    name = F.coalesce("state_name", F.col(STATE_COL).cast("string"))
    stored = series.join(broadcast_if_small(names), STATE_COL, "left").groupBy(SNAPSHOT_COL, "cohort", name.alias("state_name"), DATE_COL).agg(F.sum("n_cases").alias("stored"))
    files = lines.select("path").distinct().select(
        "path",
        cohort_of_file().alias("cohort"),
        F.regexp_extract(file_name("path"), _FILE_NAME, 1).alias("state_name"),
        snapshot_date(F.regexp_extract(file_name("path"), _FILE_NAME, 2)).alias(SNAPSHOT_COL),
    )
    nothing = F.lit(None).cast("bigint")
    due = files.join(stored, [SNAPSHOT_COL, "cohort", "state_name"]).select("path", DATE_COL, nothing.alias("exported"), "stored")
    found = read_series_lines(lines).select("path", DATE_COL, F.col("n_cases").alias("exported"), nothing.alias("stored"))
    # Both sides meet in one aggregate, which keeps days that only one of them has.
    days = due.unionByName(found).groupBy("path", DATE_COL).agg(F.sum("exported").alias("exported"), F.sum("stored").alias("stored"))
    return days.where(~F.col("exported").eqNullSafe(F.col("stored")))
