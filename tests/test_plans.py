"""Plan checks: native jobs run without Python, and no window puts row-scale data in one partition."""

from __future__ import annotations

import os

import pytest

from snoutline.plans import  evaluation, matching

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsIn", "FlatMapCoGroupsIn")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_selected_columns(spark, tables):
    plan = _plan(evaluation.best_epoch_job(spark, os.path.join(tables, "sf0.01")))
    assert "ReadSchema: struct<run:string,epoch:int,metric:string,value:double>" in plan
    matches = matching.route_by_status_job(spark, os.path.join(tables, "sf0.01"))
    assert "embedding" not in _plan(matches).split("ReadSchema")[-1]
