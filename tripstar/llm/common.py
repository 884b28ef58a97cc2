"""Helpers shared by the corpus operators.

Every operator works on the columns it is told to use and adds columns of its
own; an input column that already has such a name is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.session import working_path

# Rows handed to Python at a time. Texts can be long, so far fewer than
# Spark's default of 10,000.
PYTHON_BATCH_ROWS = 1_000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then start from stored rows: nothing is computed twice, and a
    lost executor costs only its unfinished tasks. The folder is deleted when the
    process ends.
    """
    path = working_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_python_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Python batch to what long texts allow."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(setting))
    if not 0 < rows <= PYTHON_BATCH_ROWS:
        spark.conf.set(setting, PYTHON_BATCH_ROWS)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))
