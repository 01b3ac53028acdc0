"""Locations for tables that jobs write for themselves.

Intermediate and output tables of the named jobs go under the cluster's
shared checkpoint folder (``spark.checkpoint.dir`` or the SparkContext's
checkpoint directory), so every executor can read them and a lost executor
never takes a written table with it.  Each call returns a fresh sub-folder,
so concurrent or repeated runs never overwrite each other.

Only a local-mode session, whose executors all share one machine, may fall
back to a new private temporary folder when no checkpoint folder is set.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session (set for local mode if absent)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if re.match(r"local(\[|$)", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerscore-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
        "(HDFS, S3, ABFS, ...) before running jobs that write intermediate tables"
    )


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def remove_made(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller itself wrote in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def new_run_dir(parent: str) -> str:
    """A fresh ``run=<id>`` folder under ``parent`` for one write attempt."""
    return os.path.join(parent, f"run={uuid.uuid4().hex}")



@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder beside ``path`` to write to, renamed to ``path`` once the block has ended well.

    If the block fails, the folder goes and ``path`` never exists, so that
    readers see a whole output or none.
    """
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists")
    staged = f"{path.rstrip('/')}.unfinished-{uuid.uuid4().hex}"
    try:
        yield staged
        fs, source = _fs_path(spark, staged)
        if not fs.rename(source, _fs_path(spark, path)[1]):
            raise OSError(f"{staged} could not be renamed to {path}")
    except BaseException:
        remove_made(spark, staged)
        raise
