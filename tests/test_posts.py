"""Current versions without bodies must keep exactly the versions of the full reduction."""

from __future__ import annotations

import pytest

from askwell.plans.inputs import Inputs


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_heads_are_current_versions_without_body(spark, data_dir):
    inp = Inputs(spark, data_dir)
    for full, heads in ((inp.current_questions, inp.question_heads), (inp.current_answers, inp.answer_heads)):
        narrow = full.drop("body")
        assert heads.columns == narrow.columns
        assert heads.exceptAll(narrow).count() == 0
        assert narrow.exceptAll(heads).count() == 0


def test_heads_never_read_bodies(spark, sf_small):
    inp = Inputs(spark, sf_small)
    for heads in (inp.question_heads, inp.answer_heads):
        plan = heads._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
        assert scans and all("body" not in line.split("ReadSchema:")[-1] for line in scans)
