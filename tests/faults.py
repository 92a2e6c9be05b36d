"""Fault injection helpers for Spark jobs."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """The same rows, except that computing the column fails with the message 'made-up fault'."""
    return df.withColumn(
        column, F.expr(f"if({column} IS NULL, {column}, raise_error('made-up fault'))")
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    return df.mapInArrow(inject_failure, df.schema)
