"""Test the scans and shuffles in the corpus queries' physical plans after model fitting."""

from __future__ import annotations

import re

import pytest

from candleworks.llm import queries
from tests.support import physical_plan


@pytest.mark.parametrize(
    ("query", "shuffles", "python_steps"),
    [
        (queries.language_predictions, 0, 1),
        (queries.quality_scores, 0, 1),
        (queries.benchmark_leaks, 0, 1),
        (queries.license_findings, 0, 1),
        (queries.secret_findings, 0, 0),
        (queries.texts_without_repeats, 4, 1),
    ],
)
def test_plan_prunes_columns_and_limits_shuffles_and_python_operators(
    spark, sample_dir, query, shuffles, python_steps
):
    plan = physical_plan(query(spark, sample_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", plan)) == {
        "doc_id:bigint,text:string"
    }
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == python_steps
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
    )
