"""Physical plans stay on the JVM, read only what they need and push status
predicates into the Parquet scan."""

from __future__ import annotations

import re

import pytest

from loanscope.plans import cleaning


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("job", [cleaning.features_numeric13, cleaning.features_mixed20, cleaning.features_core4,
                                 cleaning.row_funnel, cleaning.train_test_split])
def test_no_python_evaluation_or_cartesian_product(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_status_filter_and_columns_reach_the_scan(spark, small):
    plan = _plan(cleaning.current_cohort(spark, small))
    assert "PushedFilters: [IsNotNull(loan_status), EqualTo(loan_status,Current)]" in plan
    assert "ReadSchema: struct<id:bigint,loan_status:string,extracted_at:timestamp>" in plan


def test_historical_predicates_are_pushed(spark, small):
    plan = _plan(cleaning.historical_cohort(spark, small))
    assert "Not(StringStartsWith(loan_status,Iss))" in plan
