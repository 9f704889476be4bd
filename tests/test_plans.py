"""Plan shape: no nested-loop joins anywhere, and Python only where a user function asks for it."""

from __future__ import annotations

import contextlib
import io

import pytest

from clickflow.plans import  salaries

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "ArrowAggregatePython", "AggregateInPandas", "FlatMapGroupsInPandas", "MapInPandas")
LOOP_JOINS = ("NestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_mean_runs_python_only_on_partial_states(spark, small_dir):
    plan = plan_text(salaries.mean_salary_by_dept(spark, small_dir))
    assert "ArrowAggregatePython" in plan
    assert "partial_sum" in plan and "partial_count" in plan
    assert not any(op in plan for op in LOOP_JOINS)
