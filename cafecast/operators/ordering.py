"""Gap-free positions in a global sort order without a single-task window.

A ``row_number()`` over an unpartitioned window would move every row into one
task.  Instead Spark range-partitions and sorts the rows and writes them once
as Parquet, one file per sorted partition, in order.  A row's position is then
the number of rows in the files of earlier partitions plus its index inside
its own file (``_metadata.row_index``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafecast.session import run_folder

# Partition number in the name of a file written by a Spark task (part-00042-...).
_PART_NUMBER = r"^part-([0-9]+)-"


def number_in_order(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: 1-based position when sorted by ``order`` ascending, nulls last."""
    spark = df.sparkSession
    path = f"{run_folder(spark, 'ordered')}/data"
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    ordered.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)
    written = spark.read.parquet(path)
    part = F.regexp_extract(F.col("_metadata.file_name"), _PART_NUMBER, 1).cast("long")
    tagged = written.select("*", part.alias("_part"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_row") + 1
    return tagged.join(offsets, "_part").select(*df.columns, position.cast("bigint").alias(name))
