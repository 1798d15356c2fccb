"""Jobs that follow cases to their outcome: test results of suspected cases, and severity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.operators.snapshots import latest_case_snapshot, newest_case_snapshot, with_snapshot_date
from casetrends.plans.tables import table
from casetrends.schema import SNAPSHOT_COL, STATE_COL

CONDITIONS = ("DIABETES", "EPOC", "ASMA", "INMUSUPR", "HIPERTENSION", "OTRA_COM", "CARDIOVASCULAR", "OBESIDAD", "RENAL_CRONICA", "TABAQUISMO")


def suspected_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the newest release says of the cases that earlier releases held as suspected.

    Per earlier release and state: how many records were suspected, and how many of them are by now confirmed,
    negative, still suspected, of another class, or withdrawn. A record has one outcome, the first of these that any
    of its rows in the newest release shows. ``confirmed_share`` is that of confirmed among those with a result.
    """
    cases = table(spark, tables_dir, "case_records").select("ID_REGISTRO", STATE_COL, "CLASIFICACION_FINAL", "source_file")
    newest = newest_case_snapshot(cases)
    outcome = F.min(F.when(F.col("CLASIFICACION_FINAL").isin(1, 2, 3), 0).when(F.col("CLASIFICACION_FINAL") == 7, 1).when(F.col("CLASIFICACION_FINAL") == 6, 2).otherwise(3))
    now = latest_case_snapshot(cases).groupBy("ID_REGISTRO").agg(outcome.alias("outcome"))
    suspected = with_snapshot_date(cases.where("CLASIFICACION_FINAL = 6")).where(F.col(SNAPSHOT_COL) < F.lit(newest).cast("date"))
    suspected = suspected.select(SNAPSHOT_COL, STATE_COL, "ID_REGISTRO").distinct().where("ID_REGISTRO is not null")
    names = ("n_confirmed", "n_negative", "n_still_suspected", "n_other", "n_withdrawn")
    counted = suspected.join(now, "ID_REGISTRO", "left").groupBy(SNAPSHOT_COL, STATE_COL).agg(
        F.count("*").alias("n_suspected"), *[F.count(F.when(F.coalesce("outcome", F.lit(4)) == k, 1)).alias(name) for k, name in enumerate(names)]
    )
    return counted.withColumn("confirmed_share", F.try_divide("n_confirmed", F.col("n_confirmed") + F.col("n_negative")))


def severity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How confirmed cases of the newest release ended, by pre-existing condition, its code and ten years of age.

    Each case counts once for every condition, under the code it has there.
    """
    cases = latest_case_snapshot(table(spark, tables_dir, "case_records")).where("CLASIFICACION_FINAL in (1, 2, 3)")
    age = (F.floor(F.col("EDAD") / 10) * 10).cast("bigint").alias("age_from")
    ends = {"n_hospitalized": "TIPO_PACIENTE = 2", "n_intubated": "INTUBADO = 1", "n_intensive": "UCI = 1", "n_deaths": "FECHA_DEF is not null"}
    # Counted per combination first, so that unpivoting multiplies few rows.
    combined = cases.groupBy(*CONDITIONS, age).agg(F.count("*").alias("n_cases"), *[F.count_if(F.expr(c)).alias(n) for n, c in ends.items()])
    counts = ["n_cases", *ends]
    long = combined.unpivot(["age_from", *counts], list(CONDITIONS), "condition", "code")
    profile = long.groupBy("condition", "code", "age_from").agg(*[F.sum(c).alias(c) for c in counts])
    return profile.withColumn("death_share", F.col("n_deaths") / F.col("n_cases"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_DATED = """dated AS (
  SELECT *, CAST(try_strptime(substr(source_file, 1, 6), '%y%m%d') AS DATE) AS snapshot_date
  FROM case_records WHERE regexp_matches(source_file, '^[0-9]{6}')
),
newest AS (SELECT * FROM dated WHERE snapshot_date = (SELECT max(snapshot_date) FROM dated))"""

SUSPECTED_OUTCOMES_SQL = f"""WITH {_DATED},
suspected AS (SELECT DISTINCT snapshot_date, ENTIDAD_UM, ID_REGISTRO FROM dated
              WHERE CLASIFICACION_FINAL = 6 AND ID_REGISTRO IS NOT NULL AND snapshot_date < (SELECT max(snapshot_date) FROM dated)),
now AS (SELECT ID_REGISTRO, bool_or(CLASIFICACION_FINAL IN (1, 2, 3)) AS c, bool_or(CLASIFICACION_FINAL = 7) AS n,
               bool_or(CLASIFICACION_FINAL = 6) AS s FROM newest GROUP BY ID_REGISTRO),
judged AS (SELECT s.*, CASE WHEN now.ID_REGISTRO IS NULL THEN 'withdrawn' WHEN now.c THEN 'confirmed' WHEN now.n THEN 'negative'
                            WHEN now.s THEN 'suspected' ELSE 'other' END AS o
           FROM suspected s LEFT JOIN now ON now.ID_REGISTRO = s.ID_REGISTRO)
SELECT snapshot_date, ENTIDAD_UM, count(*) AS n_suspected, count(*) FILTER (WHERE o = 'confirmed') AS n_confirmed,
       count(*) FILTER (WHERE o = 'negative') AS n_negative, count(*) FILTER (WHERE o = 'suspected') AS n_still_suspected,
       count(*) FILTER (WHERE o = 'other') AS n_other, count(*) FILTER (WHERE o = 'withdrawn') AS n_withdrawn,
       count(*) FILTER (WHERE o = 'confirmed') / nullif(count(*) FILTER (WHERE o IN ('confirmed', 'negative')), 0) AS confirmed_share
FROM judged GROUP BY ALL"""

SEVERITY_PROFILE_SQL = f"""WITH {_DATED},
long AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS condition, {c} AS code, EDAD, TIPO_PACIENTE, INTUBADO, UCI, FECHA_DEF FROM newest WHERE CLASIFICACION_FINAL IN (1, 2, 3)" for c in CONDITIONS
) + """)
SELECT condition, code, CAST(floor(EDAD / 10) * 10 AS BIGINT) AS age_from, count(*) AS n_cases,
       count(*) FILTER (WHERE TIPO_PACIENTE = 2) AS n_hospitalized, count(*) FILTER (WHERE INTUBADO = 1) AS n_intubated,
       count(*) FILTER (WHERE UCI = 1) AS n_intensive, count(FECHA_DEF) AS n_deaths, count(FECHA_DEF) / count(*) AS death_share
FROM long GROUP BY ALL"""
