"""Shared folders and atomic output.

Jobs write through a staging folder that they create in the same run and
then rename into place, so a stopped run never leaves a partial result at
the target and a rerun never doubles one.  Existing targets are never
deleted: writing to a folder that already exists fails.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach.  A
    session in local mode without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
        )
    folder = tempfile.mkdtemp(prefix="reviewlens-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint folder and read back.

    Later steps start from the written rows, also after an executor is lost.
    The folder stays, as lazy results still read it.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def staging_path(target: str) -> str:
    """A fresh sibling folder name for writing ``target`` before it is renamed into place."""
    target = target.rstrip("/")
    parent, sep, name = target.rpartition("/")
    # Spark skips names that begin with "_", but only without a "=".
    staged = f"_staging-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    return f"{parent}{sep}{staged}" if sep else staged


def commit_folder(spark: SparkSession, staging: str, target: str) -> None:
    """Rename a finished staging folder to ``target``; fails if the target exists."""
    fs, target_path = _fs(spark, target)
    _, staging_hpath = _fs(spark, staging)
    parent = target_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(target_path):
        raise FileExistsError(f"output already exists: {target}")
    if not fs.rename(staging_hpath, target_path):
        raise OSError(f"could not move {staging} to {target}")


def write_atomically(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    *,
    partition_by: list[str] | None = None,
    **options,
) -> str:
    """Write ``df`` to a new folder ``target`` as one complete unit.

    Fails before any work if ``target`` exists.  The data goes to a staging
    folder first; only a finished write is renamed to ``target``.  If the
    write fails, the staging folder (made by this call) is removed again.
    """
    spark = df.sparkSession
    if path_exists(spark, target):
        raise FileExistsError(f"output already exists: {target}")
    staging = staging_path(target)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    try:
        writer.save(staging)
        commit_folder(spark, staging, target)
    except BaseException:
        remove_made_folder(spark, staging)
        raise
    return target


@contextmanager
def staged_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """A staging folder for several outputs, renamed to ``target`` when the block ends.

    Fails before any work if ``target`` exists.  A run that is stopped leaves
    no ``target`` and can be repeated with the same one.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"output already exists: {target}")
    staging = staging_path(target)
    try:
        yield staging
        commit_folder(spark, staging, target.rstrip("/"))
    except BaseException:
        remove_made_folder(spark, staging)
        raise


def remove_made_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this process made; never called on other paths."""
    fs, hpath = _fs(spark, folder)
    if fs.exists(hpath):
        fs.delete(hpath, True)
