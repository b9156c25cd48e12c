import datetime as dt

import pytest

from pinglake import jobs
from tests.oracle import plan_text

D = dt.date


def test_summary_plan_has_partial_aggregation_and_no_python(spark, sf001):
    plan = plan_text(jobs.daily_state_summary(spark, sf001))
    assert "Expand" in plan and "HashAggregate" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
