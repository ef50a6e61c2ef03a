"""Session settings and per-run working folders.

Jobs that write tables or keep streaming checkpoints place them under the
shared folder the cluster names as its checkpoint directory
(``spark.checkpoint.dir``), so that a lost executor or a restarted driver can
pick them up.  Only a local-mode session without that setting gets a private
temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution with skew
# splitting for hot keys, and partition coalescing after shuffles.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "cafecast",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting a private one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cafecast-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cafecast-runs/{job}-{uuid.uuid4().hex[:12]}"


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back; Spark removes the shuffle files of the write, which nothing needs any more."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(key, before)
    return spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh run folder and return it read back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and, unlike ``checkpoint()``, computes the plan once.
    """
    return _write(spark, df, f"{run_folder(spark, name)}/data")


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function ``(df, name)`` that works like ``materialize``, whose tables are removed when the block ends.

    Nothing that is still to be computed afterwards may read them.
    """
    folder = run_folder(spark, job)
    try:
        yield lambda df, name: _write(spark, df, f"{folder}/{name}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
