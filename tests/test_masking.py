"""The masked registry: nothing of the original is left, and its tables still fit together."""

import pytest
from pyspark.sql import functions as F
from tablesmith.plans import masking


def test_candidates_that_occur_are_passed_over(spark):
    old = spark.createDataFrame([(10_000_000,), (10_000_001,), (10_000_001,), (10_000_003,), (None,)], "number long")
    pairs = masking.new_values(old, lambda n: F.lit(masking.FIRST_NUMBER) + F.col("id"), 1).collect()
    assert {r.old for r in pairs} == {10_000_000, 10_000_001, 10_000_003}
    assert {r.new for r in pairs} == {10_000_002, 10_000_004, 10_000_005}
    assert masking.new_values(old.limit(0), masking.plate_code, 1).count() == 0
