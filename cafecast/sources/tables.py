"""Input tables of a data folder and the keyed output tables the jobs publish.

Input tables are one Parquet dataset each, read lazily so that Catalyst prunes
columns and pushes filters into the scan.

Output tables are versioned Parquet snapshots: each write goes to a new
``v<NNNNNN>`` sub-folder and becomes current once Spark has committed it
(``_SUCCESS``).  Readers always see a complete version, a failed write leaves
the previous version current, and an upsert can read the current version while
writing the next one.  ``upsert`` replaces stored rows that share a key with
the new rows and keeps all others; ``replace`` swaps the whole content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[1:]))
    return sorted(found)


def current_version(spark: SparkSession, path: str) -> int | None:
    versions = _versions(spark, path)
    return versions[-1] if versions else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """The current version of an output table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(f"{path}/v{version:06d}")


def replace(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Write ``df`` as the new whole content of the table; returns the version written."""
    version = (current_version(spark, path) or 0) + 1
    df.write.mode("overwrite").parquet(f"{path}/v{version:06d}")
    return version


def upsert(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> int:
    """Insert ``df``'s rows, replacing stored rows with the same key whole.

    ``df`` must hold at most one row per key.  Stored rows with other keys stay,
    so loading the same rows twice leaves the table unchanged.  Columns the
    stored table has and ``df`` lacks (such as an enrichment written back later)
    are null on the replacing rows.
    """
    if table_exists(spark, path):
        stored = read_output(spark, path)
        kept = stored.join(df.select(*keys), keys, "left_anti").select(*stored.columns)
        merged = kept.unionByName(df, allowMissingColumns=True)
    else:
        merged = df
    return replace(spark, merged, path)


def same_content(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same multiset of rows."""
    if a.schema.simpleString() != b.schema.simpleString():
        return False
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def row_count(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]


def _kept_rows(stored: DataFrame, new_keys: DataFrame, keys: list[str], partition_by: str, values: list) -> DataFrame:
    """Stored rows of the partitions ``values`` whose key is not among the new ones."""
    if not values:
        return stored.limit(0)
    return stored.where(F.col(partition_by).isin(values)).join(new_keys, keys, "left_anti")


def upsert_partitioned(spark: SparkSession, df: DataFrame, path: str, keys: list[str], partition_by: str) -> None:
    """Upsert into a table partitioned by ``partition_by``, rewriting only the partitions it touches.

    Touched partitions are those of the new rows and those still holding a
    stored row whose key is being replaced (a row may move between
    partitions).  A partition whose stored rows are all replaced is not read again.  Dynamic partition overwrite stages their merged content and
    swaps it in when all of it is written, so each is written once, and
    untouched partitions are never read whole nor written; a partition whose last row has
    moved away is overwritten with no rows.  ``df`` holds at most one row per key and no null
    partition value.
    """
    if not _exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
        return
    stored = spark.read.parquet(path)
    new_keys = df.select(*keys)
    replaced = dict(stored.join(new_keys, keys, "left_semi").groupBy(partition_by).count().collect())
    filled = {r[0] for r in df.select(partition_by).distinct().collect()}
    held = dict(stored.groupBy(partition_by).count().collect())
    emptied = [value for value in replaced.keys() - filled if held[value] == replaced[value]]
    kept = _kept_rows(stored, new_keys, keys, partition_by,
                      [value for value in replaced.keys() | filled if held.get(value, 0) > replaced.get(value, 0)])
    merged = kept.select(*stored.columns).unionByName(df, allowMissingColumns=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
    for value in emptied:
        merged.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")
