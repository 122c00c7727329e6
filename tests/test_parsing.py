"""Times and amounts that only look right are refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwarden.functions.expressions import amount_is_wellformed, parse_trans_date


@pytest.mark.parametrize(("text", "good"), [
    ("2024-03-01 10:00:59", True), ("2024-03-01 10:00:60", False), ("0000-03-01 10:00:00", False),
    ("2024-03-01 10:00:00\n", False), ("2024-02-30 10:00:00", False), (None, False)])
def test_times(spark, text, good):
    row = spark.createDataFrame([(text,)], "t string").select(parse_trans_date("t").isNotNull()).first()
    assert row[0] is good


def test_amount_with_a_line_break(spark):
    assert spark.range(1).select(amount_is_wellformed(F.lit("10,50\n"))).first()[0] is False
