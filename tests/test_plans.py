"""Plan shapes of every job: no Cartesian products or nested-loop joins, and Python only where
words are stemmed."""

import pytest

from tablesmith.run import JOBS

STEMMING_JOBS = {"lexeme_vectors", "parser_lexeme_vectors", "lexeme_postings", "lexeme_search", "generate_phrases"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in STEMMING_JOBS:
        assert "ArrowEvalPython" not in plan
