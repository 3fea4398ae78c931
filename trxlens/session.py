"""Session settings and the shared folder that jobs write their own files to.

The caller owns the :class:`SparkSession`. Jobs that must persist something
(catalog tables they create, streaming checkpoints, quarantine tables, cut
lineage) write under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session, never under a machine-local
temporary folder.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the library's plans are designed for; apply them to a session you build.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings.

    Without ``master`` it runs where it was submitted to, or on this machine
    when started as a plain program; partitions follow the site's settings.
    """
    builder = SparkSession.builder.appName("trxlens")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        conf = {"spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``; an error when it is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is unset: name a folder every executor can reach")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused location under the shared folder for a job's own output."""
    return f"{shared_dir(spark)}/trxlens/{kind}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new catalog identifier, so that repeated runs never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


_scopes = threading.local()


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Remove, when the block ends, the folders that :func:`cut_lineage` staged inside it.

    DataFrames built inside the block may read those folders lazily, so
    consume them (write or collect) before the block ends. Only folders this
    process created in the block are removed, through Hadoop's file system
    API, so any shared store works.
    """
    made: list[str] = []
    stack = getattr(_scopes, "stack", [])
    _scopes.stack = [*stack, made]
    try:
        yield made
    finally:
        _scopes.stack = stack
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back, cutting its lineage.

    Later stages read the saved files, which survive the loss of executors
    (unlike a local checkpoint), and the input is computed once: an RDD
    checkpoint would compute it a second time to write it. Inside
    :func:`staging_scope` the folder is removed when the scope ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    for made in getattr(_scopes, "stack", [])[-1:]:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)
