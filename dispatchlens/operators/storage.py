"""Where jobs keep intermediate and output tables, and how they cut long lineages.

The shared folder is the cluster's ``spark.checkpoint.dir``: reliable storage that
survives the loss of any executor. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a fresh lineage.

    The eager checkpoint writes the rows in one job that computes the plan once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's tables under the shared folder."""
    return posixpath.join(shared_dir(spark).rstrip("/"), "dispatchlens", *parts)


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table has a size that Spark knows, so Spark itself decides
    whether a join can broadcast it. The table goes when the session's JVM ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, a new folder, and read it back. The table stays."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_VERSIONS = ("version-a", "version-b")


def current_output(spark: SparkSession, folder: str) -> str | None:
    """The folder of a job's latest complete output under ``folder``; None before its first run."""
    pointer = posixpath.join(folder, "current")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pointer)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return posixpath.join(folder, spark.read.text(pointer).first()[0])


def replace_output(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder with a job's tables, then make it the current output.

    Two folders take turns, and a small file names the current one. It changes in one step after
    all tables are written: a run that fails leaves the earlier output as it was, and readers of
    the earlier output can finish until the run after this one. One run of a job at a time.
    ``write`` must overwrite what an unfinished run has left in its folder.
    """
    before = current_output(spark, folder)
    name = _VERSIONS[before is not None and before.endswith(_VERSIONS[0])]
    path = posixpath.join(folder, name)
    write(path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(hadoop.Path(folder).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    draft = hadoop.Path(posixpath.join(folder, f"next-{uuid.uuid4().hex}"))
    stream = draft.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(draft)
    stream.write(bytearray(name.encode()))
    stream.close()
    kinds = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(kinds, 1)
    how[0] = kinds.OVERWRITE
    files.rename(draft, hadoop.Path(posixpath.join(folder, "current")), how)
    return path
