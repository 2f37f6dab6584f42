"""Where jobs keep the tables and staged copies they write.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``, never into a machine-local temporary folder. Only a
local session (tests, a laptop) that has no checkpoint folder gets a fresh
temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tickwise-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared folder."""
    return f"{shared_dir(spark)}/tickwise/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging copies)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that is there in full or not at all."""
    fs, p = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{p.getParent()}/.{p.getName()}")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, p):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Text of a small file."""
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return text


def kept(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a table of its own and return the stored rows."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for small intermediate results that several branches of a job read:
    they are computed once, and the lineage behind them is cut, so a lost
    executor does not trigger a recomputation of everything upstream.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
