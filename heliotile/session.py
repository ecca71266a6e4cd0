"""Session helpers: where jobs keep durable intermediate tables.

Jobs never write to machine-local temporary folders.  Durable state (written
tables that cut lineage, forecast checkpoints, job outputs) lives under the
cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or the SparkContext checkpoint directory).  An
explicit ``heliotile.output.dir`` setting overrides the output root.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    return str(root).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: heliotile.output.dir, else under the checkpoint folder."""
    root = spark.conf.get("heliotile.output.dir", None)
    if root:
        return str(root).rstrip("/")
    return checkpoint_root(spark) + "/heliotile-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def job_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the table ``name`` that a job writes for ``data_dir``; every data folder has its own."""
    return output_path(spark, name, run_key(data_dir.rstrip("/")))


def run_key(*values: object) -> str:
    """Stable short key for a job's inputs and parameters (folder names for resumable state)."""
    h = hashlib.sha1(repr(values).encode("utf-8")).hexdigest()
    return h[:16]


def content_key(df: DataFrame) -> str:
    """Short key of a table's rows, whatever their order: any changed value gives another key.

    Fractions are compared to six decimals, so that sums added up in another
    order don't count as a change.
    """
    values = [F.round(c, 6) if t in ("double", "float") else F.col(c) for c, t in df.dtypes]
    rows, total = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(38,0)"))).first()
    return run_key(df.columns, rows, str(total))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder in whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/heliotile-scratch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, cutting lineage.

    Used where a plan is consumed several times with non-reproducible steps
    (range partitioning, sampling) or where a loop would grow the plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (its _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return bool(p.getFileSystem(conf).exists(p))
