"""The physical plans keep their scale properties: pushdown, pruning, partial aggregation."""

from __future__ import annotations

import re

from casetrends.plans import trends
from casetrends.plans.landing import typed_case_lines


def _plan(df) -> str:
    """The formatted plan, as ``DataFrame.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_trend_pushes_snapshot_state_and_class_into_the_scan(spark, small_dir):
    plan = _plan(trends.confirmed_trend(spark, small_dir))
    assert "StringStartsWith(source_file," in plan
    assert "EqualTo(ENTIDAD_UM,9)" in plan
    assert "In(CLASIFICACION_FINAL, [1,2,3])" in plan
    # Only the columns the series needs are read.
    assert "ReadSchema: struct<ORIGEN:bigint,ENTIDAD_UM:bigint,CLASIFICACION_FINAL:bigint,FECHA_INGRESO:date,source_file:string>" in plan


def test_series_count_is_partial_before_the_shuffle(spark, small_dir):
    plan = _plan(trends.all_cohort_series(spark, small_dir))
    assert "partial_count" in plan


def test_cohort_series_read_every_cohort_in_one_scan(spark, small_dir):
    plan = _plan(trends.all_cohort_series(spark, small_dir))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1


def test_no_python_in_the_landed_file_parse(spark, small_dir):
    plan = _plan(typed_case_lines(spark, small_dir))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
