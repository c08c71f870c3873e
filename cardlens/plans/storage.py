"""Where jobs keep what they write between steps.

Jobs that persist tables (typed ingests, kept upsert tables, streaming
state) or cut long lineages write under the cluster's shared checkpoint
folder, the one named by ``spark.checkpoint.dir``, so that every executor
can read it and a lost executor never loses data.  Each run takes a fresh,
uniquely named sub-folder, so re-runs never collide and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a private one only for a local session with none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardlens-checkpoint-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder ``<checkpoint dir>/cardlens/<job>/<unique id>`` for one run of ``job``."""
    root = ensure_checkpoint_dir(spark)
    return "/".join([root.rstrip("/"), "cardlens", job, uuid.uuid4().hex])


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a new run folder and read it back, for results that several later steps use."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _at(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, so any shared store works, and the path itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _at(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file (a commit marker) at ``path``, which appears with its whole text or not at all."""
    fs, started = _at(spark, f"{path}.started")
    out = fs.create(started, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(started, _at(spark, path)[1]):
        raise FileExistsError(f"cannot create {path}")


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _at(spark, path)
    source = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    fs, hpath = _at(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
