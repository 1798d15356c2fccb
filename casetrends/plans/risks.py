"""Jobs that tell who is at higher risk, and where cases pile up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.operators.filters import filter_confirmed
from casetrends.operators.outbreaks import local_outbreaks as outbreaks_of
from casetrends.operators.snapshots import latest_case_snapshot, with_snapshot_date
from casetrends.operators.survival import hazard_ratios
from casetrends.plans.outcomes import CONDITIONS
from casetrends.plans.tables import table
from casetrends.schema import DATE_COL, SNAPSHOT_COL
from casetrends.session import checkpoint_root

UNKNOWN_MUNICIPALITY = 999


def death_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much ten years of age, being a man and each pre-existing condition raise a confirmed case's risk of death.

    Cases of the newest release are followed from admission to death, or alive to the release's date, so those
    admitted lately count for the days that are known.
    """
    checkpoint_root(spark)
    cases = with_snapshot_date(filter_confirmed(latest_case_snapshot(table(spark, tables_dir, "case_records"))))
    yes = {"SEXO": 2} | {c: 1 for c in CONDITIONS}
    followed = cases.select(
        F.datediff(F.coalesce("FECHA_DEF", SNAPSHOT_COL), DATE_COL).alias("days"),
        F.col("FECHA_DEF").isNotNull().alias("died"),
        (F.col("EDAD") / 10).alias("EDAD"),
        *[F.when(F.col(c) == code, 1).otherwise(0).alias(c) for c, code in yes.items()],
    )
    return hazard_ratios(followed, ["EDAD", *yes])


def local_outbreaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities of residence where confirmed cases have piled up in the last four weeks of the newest release."""
    checkpoint_root(spark)
    cases = filter_confirmed(latest_case_snapshot(table(spark, tables_dir, "case_records")))
    return outbreaks_of(cases.where(F.col("MUNICIPIO_RES") != UNKNOWN_MUNICIPALITY), ["ENTIDAD_RES", "MUNICIPIO_RES"])
