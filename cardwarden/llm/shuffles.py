"""Care for the disks of a cluster while an operator runs many steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

FREE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each step within as soon as the step ends.

    It is meant for steps whose results are written or collected, and read no more than once. Without
    it the files of all steps stay until Spark's driver happens to collect its garbage.
    """
    before = spark.conf.get(FREE_SETTING, None)
    spark.conf.set(FREE_SETTING, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SETTING)
        else:
            spark.conf.set(FREE_SETTING, before)
