"""Session settings and the shared work folder.

Jobs that write intermediate results (stream checkpoints, sink folders,
exported files) place them under the cluster's shared checkpoint folder, named
by ``spark.checkpoint.dir``.  On a cluster nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects: UTC time, adaptive execution with skew-join
#: splitting, and Arrow for the few pandas-backed stateful operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads the folder Spark was started with (``spark.checkpoint.dir``) or one
    set later through ``SparkContext.setCheckpointDir``.  When neither is set,
    a local-mode session (one machine, so every executor sees its disk) gets
    a fresh folder of its own; a cluster session raises, because a job must
    not fall back to a folder only one machine can see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamtable-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`shared_folder` for one run of job ``name``."""
    return f"{shared_folder(spark).rstrip('/')}/streamtable/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_table(spark: SparkSession, df: DataFrame, name: str):
    """``df`` written to a fresh folder and read back, for the duration of a block.

    It is computed once, however often the block uses it.  The folder is removed afterwards.
    """
    path = work_folder(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_work_folder(spark, path)


def remove_work_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that :func:`work_folder` named in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Sets a session setting for the duration of a block, then restores it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
