"""Where jobs write their tables.

Jobs that publish or persist results write below the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system on a real cluster). Each run
takes a fresh sub-folder, so a run never overwrites or deletes another's
output. Only when no checkpoint folder is configured (a local session) is a
fresh local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="trackframe-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder ``<checkpoint root>/trackframe/<job>-<uuid>`` for one run."""
    return os.path.join(checkpoint_root(spark), "trackframe", f"{job}-{uuid.uuid4().hex[:12]}")


def stored_table(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh job folder and read back, which cuts its lineage."""
    out = job_folder(df.sparkSession, job)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def absolute_path(spark: SparkSession, path: str) -> str:
    """``path`` in full, without scheme and host."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-supported file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_versions(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and time of change of the file at ``path``, or of those directly in it."""
    fs, p = _fs(spark, path)
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)))


#: Tables kept for as long as their application runs, by what they were made from.
_kept: dict[tuple, str] = {}


def table_of_session(df: DataFrame, job: str, source: str) -> DataFrame:
    """``df`` as a table that is written once for an application and a version of ``source``.

    Calls with the same ``job`` and unchanged files at ``source`` read the first one's table.
    """
    spark = df.sparkSession
    key = (spark.sparkContext.applicationId, job, source, file_versions(spark, source))
    if key not in _kept or not path_exists(spark, os.path.join(_kept[key], "_SUCCESS")):
        folder = job_folder(spark, job)
        df.write.parquet(folder)
        _kept[key] = folder
    return spark.read.schema(df.schema).parquet(_kept[key])
