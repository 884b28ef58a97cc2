"""Session settings and shared working folders.

Jobs that write intermediate or output data (extracts, staged loads, stream
checkpoints) put it under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting, so every executor can reach it and a lost
executor's work can be recomputed from it.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings that suit the trip workload at any size: adaptive execution to
# coalesce small shuffles and split skewed ones, and a UTC session clock
# (pickup times carry no zone, so no conversion ever applies).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


# The JVM never compiles a method of more bytes of bytecode than this; it interprets it.
COMPILED_METHOD_BYTES = 8000


def build_session(app_name: str = "tripstar", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Queries started in the block run in methods that the JVM compiles.

    Spark fuses a stage's steps into one method. With many computed columns it grows past
    what the JVM compiles and takes several times as long; Spark then splits it up instead.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), COMPILED_METHOD_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; raises when unset."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; name a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tripstar/{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds; only for folders that the caller has just made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def rename_to_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder in one step; False, with nothing changed, if the target exists."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    settings = spark._jsc.hadoopConfiguration()
    store = old.getFileSystem(settings)
    store.mkdirs(new.getParent())
    keep_existing = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        hadoop.FileContext.getFileContext(store.getUri(), settings).rename(old, new, keep_existing)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def working_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for rows that only this run reads.

    It is deleted when the Python process ends with a session still open: results may
    be read from it until then.
    """
    path = scratch_path(spark, name)

    def remove() -> None:
        current = SparkSession.getActiveSession()
        if current is not None and current.sparkContext._jsc is not None:
            remove_folder(current, path)

    atexit.register(remove)
    return path
